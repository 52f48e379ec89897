"""What each reload of a file month changed against the load before it.

A trip of a load is compared with the same trip of the load before through grouped
flags, so no trip's rows are gathered and months loaded once drop out before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.timestamps import parse_iso_utc
from farelane.operators.joins import broadcast_if_bounded
from farelane.plans.fares import money
from farelane.plans.ingest import rename_trip_times
from farelane.schemas import LOAD_KEY
from farelane.sources.sinks import stored_once

# Columns by which two rows are the same trip.
TRIP = ("vendorid", "pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid", "payment_type", "ratecodeid", "trip_distance", "total_amount")


def load_order(rows: DataFrame) -> DataFrame:
    """The loads of each file month, numbered from 1, with the load before each.

    Loads follow each other by their latest readable load time (none: first), then run id.
    """
    month = Window.partitionBy(*LOAD_KEY)
    order = month.orderBy(F.col("latest").asc_nulls_first(), "run_id")
    loads = rows.groupBy(*LOAD_KEY, "run_id").agg(F.count(F.lit(1)).alias("rows"), F.max(parse_iso_utc("ingest_ts")).alias("latest"))
    return loads.select(*LOAD_KEY, "run_id", "rows", F.row_number().over(order).alias("load"), F.count(F.lit(1)).over(month).alias("loads"),
                        F.lag("run_id").over(order).alias("prev_run_id"), F.lag("rows").over(order).alias("prev_rows"))


def reload_changes(yellow_trips: DataFrame, green_trips: DataFrame) -> DataFrame:
    """Trips that each reload added, withdrew, revised or left unchanged, and what that did to revenue.

    A trip in both loads is unchanged when its distinct rows are the same in all columns
    but the lineage. Repeated rows only show in ``rows`` and ``prev_rows``.
    """
    tables = [rename_trip_times(b, s) for b, s in ((yellow_trips, "yellow"), (green_trips, "green"))]
    rows = tables[0].unionByName(tables[1], allowMissingColumns=True)
    loads = stored_once(load_order(rows), "loads")
    data = [c for c in rows.columns if c not in (*LOAD_KEY, "run_id", "ingest_ts", "source_url")]
    reloaded = broadcast_if_bounded(loads.where("loads > 1").select(*LOAD_KEY, "run_id", F.col("load").alias("own"), "loads"))

    # A row belongs to its own load, and to the next one as what was there before.
    ordered = rows.drop("ingest_ts", "source_url").join(reloaded, [*LOAD_KEY, "run_id"])
    sides = F.array(F.struct(F.col("own").alias("load"), F.lit(True).alias("now")), F.struct((F.col("own") + 1).alias("load"), F.lit(False).alias("now")))
    compared = ordered.select(*LOAD_KEY, *data, "loads", F.explode(sides).alias("side")).where("side.load between 2 and loads")
    distinct = compared.groupBy(*LOAD_KEY, F.col("side.load").alias("load"), *data).agg(F.bool_or("side.now").alias("now"), F.bool_or(~F.col("side.now")).alias("before"))
    trips = distinct.groupBy(*LOAD_KEY, "load", *TRIP).agg(
        F.bool_or("now").alias("now"), F.bool_or("before").alias("before"), F.bool_and(F.col("now") & F.col("before")).alias("same"))

    added, withdrawn = ~F.col("before"), ~F.col("now")
    dollars = F.coalesce(money("total_amount"), F.lit(0).cast("decimal(20,6)"))
    changes = trips.groupBy(*LOAD_KEY, "load").agg(
        F.count_if(added).alias("added"), F.count_if(withdrawn).alias("withdrawn"), F.count_if(F.col("now") & F.col("before") & ~F.col("same")).alias("revised"),
        F.count_if("same").alias("unchanged"), F.sum(F.when(added, dollars).when(withdrawn, -dollars).otherwise(0)).alias("dollars"))
    return loads.join(changes, [*LOAD_KEY, "load"]).select(
        *LOAD_KEY, "run_id", "prev_run_id", "rows", "prev_rows", "added", "withdrawn", "revised", "unchanged",
        F.round("dollars", 2).cast("double").alias("revenue_change_usd")).orderBy(*LOAD_KEY, "load")
