"""How many cabs are needed: trips under way at the same time.

A trip adds one at its pickup and takes one away at its dropoff; the running sum of
these changes is the number of trips under way. Changes are first summed by instant,
then hour by hour, each hour starting from what the hours before it left, so no task
holds a day's trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.timestamps import calendar_date, wall_seconds


def trips_in_progress(fact: DataFrame) -> DataFrame:
    """Most trips under way at once per service and day, the first instant of that, and hours under way.

    Over trips of 1 to 239 minutes. A trip is under way from its pickup to just before its
    dropoff; one that passes midnight counts on both dates.
    """
    trips = fact.where((F.col("trip_minutes") > 0) & (F.col("trip_minutes") < 240)).select(
        "service_type", F.col("pickup_datetime").alias("start"), F.col("dropoff_datetime").alias("end"), calendar_date("pickup_datetime").alias("day"))
    midnight = F.date_add("day", 1).cast("timestamp_ntz")
    stay = F.explode(F.array(
        F.struct(F.col("day").alias("trip_date"), "start", F.least("end", midnight).alias("end")),
        F.struct(F.date_add("day", 1).alias("trip_date"), midnight.alias("start"), "end")))
    stays = trips.select("service_type", stay.alias("s")).select("service_type", "s.*").where("start < end")
    # What is still under way at midnight needs no end: the next date counts it anew.
    change = F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (wall_seconds("end") - wall_seconds("start")).alias("seconds")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("seconds"))))
    day = ["service_type", "trip_date"]
    changes = (stays.select(*day, change.alias("c")).select(*day, "c.*").where(calendar_date("at") == F.col("trip_date"))
               .groupBy(*day, "at").agg(F.sum("change").alias("change"), F.sum("seconds").alias("seconds")).withColumn("hour", F.hour("at")))
    before = Window.partitionBy(*day).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy(*day, "hour").agg(F.sum("change").alias("change")).select(
        *day, "hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy(*day, "hour").orderBy("at")
    running = changes.withColumn("sum", F.sum("change").over(within)).join(hours, [*day, "hour"]).withColumn("trips", F.col("carried") + F.col("sum"))
    peak = F.min(F.struct((-F.col("trips")).alias("least"), "at")).alias("peak")
    return running.groupBy(*day).agg(peak, F.sum("seconds").alias("seconds")).select(
        *day, (-F.col("peak.least")).alias("peak_trips"), F.col("peak.at").alias("peak_at"), (F.col("seconds") / 3600).alias("busy_hours")).orderBy(*day)
