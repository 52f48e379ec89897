"""Maintain the de-duplicated trip fact from bronze rows read as a stream.

The stream keeps no state. Each micro-batch is reduced to its best copy of every
trip (by the order a full rebuild uses) and written to a change log under its batch
id; replaying a batch after a failure rewrites the same folder, so nothing is
counted twice. The fact is the best copy over the whole log, so no row is ever late: a
trip shipped again in a later month's file, or reloaded by a later run, simply wins.

The log is compacted into one table with a row per trip each time it has doubled, and
later readers start from there. So all compactions together cost about as much as reading
the log twice, however long the stream runs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelane.operators.dedup import keep_latest
from farelane.plans.gold import FACT_ORDER, _GROUP_GRAIN, fact_candidates, latest_per_grain, publish_fact
from farelane.sources.sinks import overwrite_table

# Batches before the first compaction; each later one waits for twice as many.
COMPACT_EVERY = 20


def compaction_due(batches: int, first: int) -> bool:
    """True after ``first`` batches, twice as many, four times as many and so on."""
    times, rest = divmod(batches, first)
    return rest == 0 and times > 0 and times & (times - 1) == 0


def best_copies(rows: DataFrame) -> DataFrame:
    """One row per trip: the copy with the greatest ordering tuple."""
    return keep_latest(rows, list(_GROUP_GRAIN), list(FACT_ORDER), [])


def start_fact_stream(yellow_stream: DataFrame, green_stream: DataFrame, taxi_zones: DataFrame,
                      changes: str, checkpoint: str, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the stream; ``changes`` receives the log of batches and its compacted versions,
    the first after ``compact_every`` batches."""
    def append(batch: DataFrame, batch_id: int) -> None:
        overwrite_table(best_copies(batch), f"{changes}/log/batch={batch_id}")
        if compaction_due(batch_id + 1, compact_every):
            compact(batch.sparkSession, changes, batch_id)

    return (fact_candidates(yellow_stream, green_stream, taxi_zones).writeStream.foreachBatch(append)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _folders(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    """A table whose folders are numbered by ``key``, or None before the first."""
    try:
        return spark.read.option("basePath", path).parquet(f"{path}/{key}=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def changed_rows(spark: SparkSession, changes: str, up_to: int | None = None) -> DataFrame:
    """The newest compacted table and the batches after it, up to batch ``up_to``."""
    log, base, done = _folders(spark, f"{changes}/log", "batch"), _folders(spark, f"{changes}/compacted", "through"), -1
    if base is not None:
        # Only tables before ``up_to``: a replayed compaction must not read what it rewrites.
        base = base if up_to is None else base.where(F.col("through") < up_to)
        done = base.agg(F.max("through")).first()[0]
        done = -1 if done is None else done
    rows = log.where((F.col("batch") > done) & (F.lit(True) if up_to is None else F.col("batch") <= up_to)).drop("batch")
    return rows if done < 0 else rows.unionByName(base.where(F.col("through") == done).drop("through"))


def compact(spark: SparkSession, changes: str, batch_id: int) -> None:
    """Write one row per trip for all batches through ``batch_id``."""
    overwrite_table(best_copies(changed_rows(spark, changes, batch_id)), f"{changes}/compacted/through={batch_id}")


def fact_from_changes(spark: SparkSession, changes: str) -> DataFrame:
    """The fact: per trip, the best copy in the log."""
    return publish_fact(latest_per_grain(changed_rows(spark, changes)))
