"""Reloads and value drift between file months, on hand-worked rows and by brute force. All trips are made up for the tests."""

import datetime as dt
from bisect import bisect_right
from collections import defaultdict

import pytest

from farelane.plans import drift, reloads
from farelane.schemas import bronze_schema
from farelane.sources.tables import Tables

T0 = dt.datetime(2019, 1, 5, 10)


def bronze(spark, service, rows):
    """Bronze rows from dicts; a trip is told apart by its ``total_amount`` unless more is given."""
    schema = bronze_schema(service)
    base = {"vendorid": 1, f"{'tpep' if service == 'yellow' else 'lpep'}_pickup_datetime": T0, "year": 2019, "month": 1, "service_type": service, "run_id": "a", "ingest_ts": "2020-01-01 00:00:00"}
    return spark.createDataFrame([tuple((base | r).get(n) for n in schema.fieldNames()) for r in rows], schema)


def test_reload_changes(spark):
    first = {"run_id": "z", "ingest_ts": "n/a"}  # unreadable, so the first load
    second, third = {"run_id": "b", "ingest_ts": "2020-01-01T00:00:00Z"}, {"run_id": "a", "ingest_ts": "2020-01-01 00:00:01"}
    yellow = bronze(spark, "yellow", [
        first | {"total_amount": 1.0}, first | {"total_amount": 2.0, "tip_amount": 0.5}, first | {"total_amount": 3.1}, first | {"total_amount": None},
        second | {"total_amount": 1.0, "source_url": "new"}, second | {"total_amount": 1.0}, second | {"total_amount": 2.0, "tip_amount": 0.7}, second | {"total_amount": 4.35}, second | {"total_amount": None},
        third | {"total_amount": 1.0}, third | {"total_amount": 1.0, "tip_amount": 9.0},
        {"month": 2, "total_amount": 5.0}])
    got = [tuple(r) for r in reloads.reload_changes(yellow, bronze(spark, "green", [])).collect()]
    assert got == [("yellow", 2019, 1, "b", "z", 5, 4, 1, 1, 1, 2, 1.25), ("yellow", 2019, 1, "a", "b", 2, 5, 0, 3, 1, 0, -6.35)]


def test_reload_changes_equal_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    got = {(r["service_type"], r["year"], r["month"], r["run_id"]): r for r in reloads.reload_changes(t.yellow_trips, t.green_trips).collect()}
    assert got
    for service, table in (("yellow", t.yellow_trips), ("green", t.green_trips)):
        pickup = [c for c in table.columns if c.endswith("_datetime")]
        key = ["vendorid", *pickup, "pulocationid", "dolocationid", "payment_type", "ratecodeid", "trip_distance", "total_amount"]
        data = [c for c in table.columns if c not in ("run_id", "ingest_ts", "source_url")]
        loads = defaultdict(lambda: defaultdict(set))
        for r in table.collect():
            loads[r["year"], r["month"], r["run_id"]][tuple(r[c] for c in key)].add(tuple(r[c] for c in data))
        for (s, y, m, run), r in got.items():
            if s == service:
                new, old = loads[y, m, run], loads[y, m, r["prev_run_id"]]
                assert (r["added"], r["withdrawn"]) == (len(new.keys() - old.keys()), len(old.keys() - new.keys()))
                assert r["unchanged"] == sum(new[k] == old[k] for k in new.keys() & old.keys())
                assert r["withdrawn"] + r["revised"] + r["unchanged"] == len(old)


def test_drift_of_codes_and_measures(spark):
    months = [(1, 1, "N", 1.0), (1, 1, "N", 2.0), (3, 2, "Y", 2.0), (3, 1, "N", 5.0), (3, 1, None, float("nan"))]
    rows = [{"month": m, "vendorid": v, "store_and_fwd_flag": f, "fare_amount": a} for m, v, f, a in months]
    run = lambda r: {(x["service_type"], x["column_name"]): tuple(x)[4:] for x in drift.value_drift_by_month(bronze(spark, "yellow", r), bronze(spark, "green", [])).collect()}
    got = run(rows)
    assert len(got) == 18 and got["yellow", "vendorid"] == (2019, 1, 3, 2, pytest.approx(1 / 3, abs=1e-9))
    assert got["yellow", "store_and_fwd_flag"] == (2019, 1, 2, 2, 0.5) and got["yellow", "fare_amount"] == (2019, 1, 2, 2, 0.5)
    assert got["yellow", "airport_fee"] == (2019, 1, 0, 0, None)
    assert {k: v[-1] for k, v in run(rows + rows[2:]).items()} == {k: v[-1] for k, v in got.items()}  # a month's rows doubled


def test_measure_drift_equals_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    values = defaultdict(list)
    for r in t.green_trips.select("year", "month", "trip_distance").where("trip_distance is not null").collect():
        values[r["year"], r["month"]].append(r["trip_distance"])
    values = {k: sorted(v) for k, v in values.items()}
    got = drift.value_drift_by_month(t.yellow_trips, t.green_trips).where("service_type = 'green' and column_name = 'trip_distance'").collect()
    assert len(got) == len(values) - 1
    for r in got:
        new, old = values[r["year"], r["month"]], values[r["prev_year"], r["prev_month"]]
        assert r["drift"] == pytest.approx(max(abs(bisect_right(new, x) / len(new) - bisect_right(old, x) / len(old)) for x in {*new, *old}), abs=2e-9)
