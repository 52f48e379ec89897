"""Fleet, demand, fare and layout reports on hand-worked rows and by brute force. All trips are made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pytest

from farelane import jobs
from farelane.plans import estimate, fleet, forecast


def rides(spark, rows):
    """Fact rows from ``(service, pickup, dropoff)``."""
    full = [(s, a, b, int(b.timestamp() // 60 - a.timestamp() // 60) if a and b else None) for s, a, b in rows]
    return spark.createDataFrame(full, "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_minutes long")


def at(text):
    return dt.datetime.fromisoformat(f"2019-01-{text}")


def test_trips_in_progress_at_midnight_and_equal_instants(spark):
    fact = rides(spark, [
        ("yellow", at("01 10:00"), at("01 10:30")), ("yellow", at("01 10:30"), at("01 11:00")),  # one ends as the other starts
        ("yellow", at("01 23:50"), at("02 00:20")), ("yellow", at("02 00:00"), at("02 00:10")),  # two at midnight
        ("yellow", at("02 23:30"), at("03 00:00")),                                              # only reaches the next date
        ("green", at("01 10:00"), at("01 14:00")), ("green", at("01 10:00"), at("01 10:00")), ("green", at("01 10:00"), None)])
    got = [tuple(r) for r in fleet.trips_in_progress(fact).collect()]
    day = [dt.date(2019, 1, d) for d in (1, 2)]
    assert got == [("yellow", day[0], 1, at("01 10:00"), pytest.approx(70 / 60)), ("yellow", day[1], 2, at("02 00:00"), pytest.approx(1.0))]


def test_trips_in_progress_equal_brute_force(spark):
    pick = random.Random(1)
    rows = [(pick.choice(["yellow", "green"]), at("05 00:00") + dt.timedelta(seconds=pick.randrange(3 * 86400)), pick.randrange(60, 15_000)) for _ in range(400)]
    rows = [(s, a, a + dt.timedelta(seconds=n)) for s, a, n in rows]
    for r in fleet.trips_in_progress(rides(spark, rows)).collect():
        own = [(a, b) for s, a, b in rows if s == r["service_type"] and b.timestamp() // 60 - a.timestamp() // 60 < 240]
        midnight = dt.datetime.combine(r["trip_date"], dt.time())
        instants = {midnight, *(a for a, _ in own if a.date() == r["trip_date"])}
        busy = {t: sum(a <= t < b for a, b in own) for t in instants}
        assert r["peak_trips"] == max(busy.values()) and r["peak_at"] == min(t for t, n in busy.items() if n == r["peak_trips"])


def test_forecast_learns_shape_and_level_from_the_past_only(spark):
    pick, cutoff = random.Random(2), dt.datetime(2019, 6, 3)
    rush = [h for h in range(24) for _ in range(9 if h in (8, 18) else 1)]
    rows = [(z, cutoff + dt.timedelta(days=pick.randrange(-120, 28), hours=pick.choice(rush), minutes=pick.randrange(60))) for z in "aaab" for _ in range(4000)]
    rows += [("unlisted", cutoff - dt.timedelta(hours=1)), (None, cutoff), ("old", dt.datetime(2015, 1, 1)), ("new", cutoff)]
    zones = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), ("b", 2, "x"), ("old", 3, "x"), ("new", 4, "x")], "zone_sk string, zone_id int, zone string")
    run = lambda r: forecast.demand_forecast(spark.createDataFrame(r, "pu_zone_sk string, pickup_datetime timestamp_ntz"), zones, str(cutoff)).toPandas()
    got = run(rows)
    assert len(got) == 3 * 672 and set(got["zone_id"]) == {1, 2, 3} and (got["predicted"] >= 0).all()
    assert got["trips"].sum() == sum(t >= cutoff and z in ("a", "b") for z, t in rows)
    assert abs(got["predicted"].sum() / got["trips"].sum() - 1) < 0.1
    recent = Counter(z for z, t in rows if cutoff - dt.timedelta(hours=672) <= t < cutoff)
    flat = got["zone_id"].map({1: recent["a"] / 672, 2: recent["b"] / 672, 3: 0.0})
    assert ((got["predicted"] - got["trips"]) ** 2).sum() < 0.8 * ((flat - got["trips"]) ** 2).sum()
    assert (run([r for r in rows if r[1] < cutoff])["predicted"] - got["predicted"]).abs().max() < 1e-12


def test_forecast_without_past_is_empty(spark):
    zones = spark.createDataFrame([("a", 1)], "zone_sk string, zone_id int")
    fact = spark.createDataFrame([("a", dt.datetime(2020, 1, 1))], "pu_zone_sk string, pickup_datetime timestamp_ntz")
    assert forecast.demand_forecast(fact, zones).count() == 0


def test_clustered_layout_reads_less(spark, sf001):
    rows = {(r["query"], r["layout"]): r for r in jobs.layout_scan_report(spark, sf001).collect()}
    assert len(rows) == 6
    for query in ("date_range", "date_range_zones", "monthly"):
        plain, clustered = rows[query, "unclustered"], rows[query, "clustered"]
        assert plain["matching_rows"] == clustered["matching_rows"] > 0 and plain["table_rows"] == clustered["table_rows"]
        assert clustered["matching_rows"] <= clustered["rows_read"] < clustered["table_rows"] / 2 < plain["rows_read"] <= plain["table_rows"]
    assert rows["date_range", "clustered"]["bytes_read"] < rows["date_range", "unclustered"]["bytes_read"] / 2
    assert rows["monthly", "clustered"]["bytes_read"] < rows["date_range", "clustered"]["bytes_read"]  # three columns instead of all


def test_fare_estimate_beats_one_price_for_all(spark):
    pick, cutoff = random.Random(3), dt.datetime(2020, 1, 1)
    schema = "service_type string, pickup_datetime timestamp_ntz, pu_zone_sk string, do_zone_sk string, passenger_count int, trip_distance double, total_amount double"

    def trip(days, miles, **other):
        fare = 52.0 if other.get("pu_zone_sk") == "airport" else 4 + 3 * miles
        row = {"service_type": "yellow", "pu_zone_sk": "a", "do_zone_sk": "b", "passenger_count": 1} | other
        return (row["service_type"], cutoff + dt.timedelta(days=days), row["pu_zone_sk"], row["do_zone_sk"], row["passenger_count"], miles, row.get("total", fare + pick.random()))

    past = [trip(-pick.randrange(1, 300), pick.choice([1.1, 3.1, 8.2])) for _ in range(900)] + [trip(-pick.randrange(1, 300), 8.2, pu_zone_sk="airport") for _ in range(100)]
    past += [trip(-5, 3.1, total=None), trip(-5, 3.1, total=float("nan"))]
    asked = [
        trip(1, 1.1), trip(1, 8.2), trip(1, 8.2, pu_zone_sk="airport"), trip(1, 1e300, do_zone_sk="unseen"), trip(1, float("nan"))]
    unknown = (None, cutoff, None, None, None, None, None)
    model = estimate.fit_fares(spark.createDataFrame(past + asked, schema), str(cutoff))
    got = [r["estimate"] for r in estimate.quote_fares(spark.createDataFrame([*asked, unknown], schema).coalesce(1), model).collect()]
    assert got[:3] == [pytest.approx(7.8, abs=0.5), pytest.approx(29.1, abs=0.5), pytest.approx(52.5, abs=0.5)]
    assert all(4 < e < 60 for e in got)
    only_past = estimate.fit_fares(spark.createDataFrame(past, schema), str(cutoff))
    assert sorted(map(str, only_past.collect())) == sorted(map(str, model.collect()))
    empty = estimate.fit_fares(spark.createDataFrame([], schema), str(cutoff))
    assert [r["estimate"] for r in estimate.quote_fares(spark.createDataFrame([unknown], schema), empty).collect()] == [None]
