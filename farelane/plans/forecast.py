"""Forecast of hourly pickups per zone.

A zone's forecast is its level times the share of each hour of the week. The level
follows all pickups of the last four weeks, split by the zones' shares over the last
year. Hours are shaped by the zone's own day as far as it has trips to tell, else by
the city's. Everything is fitted by grouped sums over weekly slots, whose number
depends on zones, not on trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.timestamps import ntz_literal, wall_seconds
from farelane.operators.joins import broadcast_if_bounded
from farelane.sources.sinks import stored_once

WEEK = 168
# Hours forecast, hours that set the level and hours that set the shares and shapes.
HORIZON, RECENT, HISTORY = 4 * WEEK, 4 * WEEK, 52 * WEEK
# Trips of the city's day that are mixed into a zone's own.
CITY_TRIPS = 500


def zone_slots(fact: DataFrame, dim_zone: DataFrame, cutoff: str) -> DataFrame:
    """Pickups per zone and hour; ``hour`` counts from ``cutoff``, negative before it."""
    zones = broadcast_if_bounded(dim_zone.where(F.col("zone_id").isNotNull()).select(F.col("zone_sk").alias("pu_zone_sk"), "zone_id").distinct())
    hour = F.floor((wall_seconds("pickup_datetime") - wall_seconds(ntz_literal(cutoff))) / 3600)
    return fact.select("pu_zone_sk", hour.alias("hour")).where(F.col("hour") < HORIZON).join(zones, "pu_zone_sk").select("zone_id", "hour")


def fit_demand(slots: DataFrame) -> DataFrame:
    """``(zone_id, slot, rate)``: expected pickups in each of the 168 hours of a week, from hours before the cutoff."""
    past = slots.where("hour < 0").select("zone_id", F.pmod("hour", F.lit(WEEK)).cast("int").alias("slot"),
                                          (F.col("hour") >= -RECENT).cast("long").alias("recent"), (F.col("hour") >= -HISTORY).cast("long").alias("year"))
    counts = stored_once(past.groupBy("zone_id", "slot").agg(F.sum("recent").alias("recent"), F.sum("year").alias("n")), "weekly-pickups")
    total = counts.agg(F.sum("recent").alias("all_recent"), F.sum("n").alias("all_n"))
    days = counts.groupBy(F.floor(F.col("slot") / 24).alias("day")).agg(F.sum("n").alias("day_n"))
    city = counts.groupBy((F.col("slot") % 24).alias("hour")).agg(F.sum("n").alias("city_n"))
    own = counts.groupBy("zone_id", (F.col("slot") % 24).alias("hour")).agg(F.sum("n").alias("own_n"))
    zones = counts.groupBy("zone_id").agg(F.sum("n").alias("zone_n"), F.sum("recent").alias("zone_recent"))
    week = zones.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1)))).withColumn("day", F.floor(F.col("slot") / 24)).withColumn("hour", F.col("slot") % 24)
    joined = (week.join(F.broadcast(total)).join(F.broadcast(days), "day", "left").join(F.broadcast(city), "hour", "left")
              .join(own, ["zone_id", "hour"], "left").na.fill(0, ["day_n", "city_n", "own_n"]))
    level = F.col("all_recent") / RECENT * F.try_divide(F.col("zone_n") + F.col("zone_recent"), F.col("all_n") + F.col("all_recent"))
    of_day = F.try_divide(7 * F.col("day_n"), F.col("all_n"))
    of_hour = 24 * (F.col("own_n") + CITY_TRIPS * F.try_divide("city_n", "all_n")) / (F.col("zone_n") + CITY_TRIPS)
    return joined.select("zone_id", "slot", F.coalesce(level * of_day * of_hour, F.lit(0.0)).alias("rate"))


def demand_forecast(fact: DataFrame, dim_zone: DataFrame, cutoff: str = "2019-11-01 00:00:00") -> DataFrame:
    """Forecast and actual pickups of each zone for each of the 672 hours from ``cutoff`` on.

    Covers every zone with a pickup before; the forecast uses no later trip.
    """
    slots = zone_slots(fact, dim_zone, cutoff)
    actual = slots.where("hour >= 0").groupBy("zone_id", "hour").agg(F.count(F.lit(1)).alias("trips"))
    rates = fit_demand(slots)
    hours = rates.select("zone_id", F.col("rate").alias("predicted"), F.explode(F.sequence(F.col("slot").cast("long"), F.lit(HORIZON - 1).cast("long"), F.lit(WEEK).cast("long"))).alias("hour"))
    start = ntz_literal(cutoff) + F.make_dt_interval(hours=F.col("hour").cast("int"))
    return hours.join(actual, ["zone_id", "hour"], "left").select(
        "zone_id", start.alias("hour_start"), F.coalesce("trips", F.lit(0).cast("long")).alias("trips"), "predicted").orderBy("zone_id", "hour_start")
