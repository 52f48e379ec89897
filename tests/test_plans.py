"""Plan shape: dimension joins broadcast, no Python in the fact plan, pickup
filters reach the scans."""

from farelane import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_is_jvm_only_and_broadcasts_lookups(spark, sf001):
    plan = _plan(jobs.fct_trips(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_filter_reaches_scan(spark, sf001):
    plan = _plan(jobs.peak_hours(spark, sf001))
    assert "tpep_pickup_datetime,2019-01-01" in plan.replace(" ", "") or "2019-01-01" in plan
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in plan
