"""The models and reports on hand-written edge trips, under a non-UTC
session time zone."""

import pytest
from pyspark.sql import functions as F

from farelane.plans import analytics, gold, silver
from tests.compare import assert_same_rows, rows_of_spark
from tests.edge_trips import bronze_tables


@pytest.fixture(scope="module")
def edge(spark):
    y, g, z = bronze_tables(spark)
    fact = gold.fct_trips(y, g, z)
    return {"y": y, "g": g, "z": z, "fact": fact, "dim": gold.dim_zone(z)}


def test_silver_and_fact_counts(edge):
    assert silver.silver_trips(edge["y"], edge["g"], edge["z"]).count() == 9
    assert edge["fact"].count() == 8
    assert edge["fact"].select("trip_sk").distinct().count() == 8


def test_latest_load_wins_and_minutes_count_boundaries(edge):
    row = edge["fact"].where((F.col("service_type") == "yellow") & (F.col("vendor_id") == 1)
                             & (F.col("total_amount") == 10.0)).collect()
    assert len(row) == 1
    assert row[0]["tip_amount"] == 2.0 and row[0]["passenger_count"] == 2 and row[0]["trip_minutes"] == 1
    dst = edge["fact"].where(F.col("month") == 2).collect()[0]
    assert dst["trip_minutes"] == 20


def test_cleaning(edge):
    r4 = edge["fact"].where(F.col("total_amount") == -50.0).collect()[0]
    assert r4["trip_distance"] is None and r4["tip_amount"] == -1.0
    r5 = edge["fact"].where(F.col("trip_distance") == 2.0).collect()[0]
    assert r5["total_amount"] is None
    r6 = edge["fact"].where(F.col("trip_distance") == 8.0).collect()[0]
    assert r6["pu_zone_sk"] is None and r6["payment_type_sk"] is None and r6["trip_minutes"] == 240


def test_revenue_by_borough(edge):
    got = rows_of_spark(analytics.revenue_by_borough(edge["fact"], edge["dim"]))
    assert_same_rows(got, [("AMERICA", 2019, 1, 20.0), ("ASIA", 2019, 1, -50.0), (None, 2019, 1, 40.0),
                           ("AMERICA", 2019, 2, 20.0), (None, 2019, 12, 5.0)])


def test_tips_by_borough(edge):
    got = rows_of_spark(analytics.tips_by_borough(edge["fact"], edge["dim"]).select(
        "borough", "month", "revenue_gross_usd", "tips_usd", "tip_pct"))
    assert_same_rows(got, [("AMERICA", 1, 20.0, 2.0, 10.0), ("ASIA", 1, -50.0, -1.0, 2.0),
                           (None, 1, 40.0, 4.0, 10.0), ("AMERICA", 2, 20.0, 0.0, None),
                           (None, 12, 12.0, 1.0, 8.33)])


def test_exact_halves_are_rounded_away_from_zero(spark):
    """Tips of 23 on 160 are 14.375 %."""
    fact = spark.createDataFrame([("2019-05-01", 2019, 5, "k", "k", total, tip) for total, tip in ((160.0, 23.0), (-160.0, 0.0), (160.0, 0.0))],
                                 "day string, year int, month int, pu_zone_sk string, payment_type_sk string, total_amount double, tip_amount double")
    fact = fact.withColumn("pickup_datetime", F.col("day").cast("timestamp_ntz"))
    zones = spark.createDataFrame([("k", 1, "AMERICA", "x")], "zone_sk string, zone_id int, borough string, zone string")
    assert analytics.tips_by_borough(fact, zones).first()["tip_pct"] == 14.38
    assert analytics.tip_rate_by_payment(fact.withColumn("tip_amount", -F.col("tip_amount")), gold.dim_payment_type(spark)).first()["tip_pct"] == -14.38


def test_speed_by_band(edge):
    got = rows_of_spark(analytics.speed_by_band(edge["fact"], edge["dim"]))
    assert_same_rows(got, [("AMERICA", "day", 60.0), ("AMERICA", "night", 15.0), ("ASIA", "day", 12.0),
                           (None, "night", 2.0)])


def test_duration_percentiles(edge):
    got = rows_of_spark(analytics.duration_percentiles(edge["fact"], edge["dim"]))
    assert_same_rows(got, [(1, 1.0, 16.2, 3), (2, 10.0, 10.0, 2)])


def test_weekday_hour(edge):
    got = rows_of_spark(analytics.trips_by_weekday_hour(edge["fact"]))
    assert_same_rows(got, [(0, 1, 1), (0, 10, 2), (1, 5, 1), (1, 21, 1), (2, 0, 1), (2, 22, 1)], ordered=True)


def test_top_zones(edge):
    """A tie goes to the smaller id; an unmatched zone counts as one without a name."""
    columns = ("year", "month", "zone_id", "borough", "zone", "trips")
    pickups = rows_of_spark(analytics.top_pickup_zones(edge["fact"], edge["dim"]).select(*columns))
    assert_same_rows(pickups, [(2019, 1, 1, "AMERICA", "Zone One", 2), (2019, 1, 2, "ASIA", "Zone Two", 2),
                               (2019, 1, None, None, None, 1), (2019, 2, 1, "AMERICA", "Zone One", 1),
                               (2019, 12, 25, None, "Outside", 1)], ordered=True)
    dropoffs = rows_of_spark(analytics.top_dropoff_zones(edge["fact"], edge["dim"]).select("month", "zone_id", "trips"))
    assert_same_rows(dropoffs, [(1, 1, 5), (2, 1, 1), (12, 1, 1)], ordered=True)
