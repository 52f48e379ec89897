"""Running trip counts per service and pickup hour from streamed bronze rows.

Counts are kept in the state store (one entry per service and hour) and
emitted in update mode; with no watermark, a late row (a pickup months
before its file) still counts in its own hour. Each micro-batch's updates
are appended to a change log; the result is the latest count per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelane.operators.dedup import keep_latest


def hour_start(ts) -> "F.Column":
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def hourly_counts(rows: DataFrame, pickup: str) -> DataFrame:
    p = rows.where(F.col(pickup).isNotNull())
    return p.groupBy("service_type", hour_start(pickup).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips"))


def start_hourly_stream(yellow_stream: DataFrame, green_stream: DataFrame, changes: str,
                        checkpoint: str) -> StreamingQuery:
    rows = yellow_stream.select("service_type", F.col("tpep_pickup_datetime").alias("pickup")).unionByName(
        green_stream.select("service_type", F.col("lpep_pickup_datetime").alias("pickup")))
    counts = hourly_counts(rows, "pickup")

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(changes, f"batch={batch_id}"))

    return (counts.writeStream.outputMode("update").foreachBatch(append)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def counts_from_changes(spark: SparkSession, changes: str) -> DataFrame:
    """Latest count per (service_type, hour_start)."""
    log = spark.read.parquet(changes).drop("batch")
    return keep_latest(log, ["service_type", "hour_start"], ["batch_id"], ["trips"]).select(
        "service_type", "hour_start", "trips").orderBy("service_type", "hour_start")
