"""Every report and model with reference SQL gives the same rows in Spark
and in DuckDB over the sf0.01 tables."""

import pytest

from farelane import jobs
from farelane.plans import analytics_sql, audit_sql, gold_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    ("silver_trips", jobs.silver_trips, gold_sql.SILVER_TRIPS),
    ("dim_zone", jobs.dim_zone, gold_sql.DIM_ZONE),
    ("dropoff_revenue_by_borough", jobs.dropoff_revenue_by_borough, analytics_sql.DROPOFF_REVENUE_BY_BOROUGH),
    ("trips_by_weekday_hour", jobs.trips_by_weekday_hour, analytics_sql.TRIPS_BY_WEEKDAY_HOUR),
    ("peak_hours", jobs.peak_hours, analytics_sql.PEAK_HOURS),
    ("monthly_rollup", jobs.monthly_rollup, analytics_sql.MONTHLY_ROLLUP),
    ("od_flows_top", jobs.od_flows_top, analytics_sql.OD_FLOWS_TOP),
    ("monthly_kpis", jobs.monthly_kpis, analytics_sql.MONTHLY_KPIS),
    ("daily_trips", jobs.daily_trips, analytics_sql.DAILY_TRIPS),
    ("zone_hour_demand", jobs.zone_hour_demand, analytics_sql.ZONE_HOUR_DEMAND),
    ("tip_rate_by_payment", jobs.tip_rate_by_payment, analytics_sql.TIP_RATE_BY_PAYMENT),
    ("vendor_share_by_month", jobs.vendor_share_by_month, analytics_sql.VENDOR_SHARE_BY_MONTH),
    ("trips_by_ratecode", jobs.trips_by_ratecode, analytics_sql.TRIPS_BY_RATECODE),
    ("payment_mix_by_borough", jobs.payment_mix_by_borough, analytics_sql.PAYMENT_MIX_BY_BOROUGH),
    ("gold_coverage", jobs.gold_coverage, analytics_sql.GOLD_COVERAGE),
    ("bronze_volume", jobs.bronze_volume, audit_sql.BRONZE_VOLUME),
    ("misfiled_trips", jobs.misfiled_trips, audit_sql.MISFILED_TRIPS),
    ("quality_audit", jobs.quality_audit, audit_sql.QUALITY_AUDIT),
    ("load_audit", jobs.load_audit, audit_sql.LOAD_AUDIT),
    ("duplicate_loads", jobs.duplicate_loads, audit_sql.DUPLICATE_LOADS),
    ("source_manifest", jobs.source_manifest, audit_sql.SOURCE_MANIFEST),
    ("orphan_codes", jobs.orphan_codes, audit_sql.ORPHAN_CODES),
    ("check_not_null", jobs.check_not_null_default, audit_sql.CHECK_NOT_NULL),
    ("check_unique", jobs.check_unique_default, audit_sql.CHECK_UNIQUE),
    ("check_relationships", jobs.check_relationships_default, audit_sql.CHECK_RELATIONSHIPS),
    ("layer_reconciliation", jobs.layer_reconciliation, audit_sql.LAYER_RECONCILIATION),
    ("passenger_imputation", jobs.passenger_imputation, audit_sql.PASSENGER_IMPUTATION),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf001)), rows_of_duck(duck001, sql))


def test_fact_matches_reference_sql_except_key(spark, sf001, duck001):
    fact = jobs.fct_trips(spark, sf001)
    cols = [c for c in fact.columns if c != "trip_sk"]
    assert_same_rows(rows_of_spark(fact.select(*cols)), rows_of_duck(duck001, gold_sql.FACT_WITHOUT_KEY))
    assert fact.select("trip_sk").distinct().count() == fact.count()
