"""How far the values of each column moved from one file month to the next.

Rows are first counted per month, column and value; everything after works on these
counts. Running shares are taken in blocks of values and carried over from block
to block, so a column with very many values is not put in order by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.numeric import nan_to_null
from farelane.operators.joins import broadcast_if_bounded
from farelane.schemas import LOAD_KEY, trip_data_schema
from farelane.sources.sinks import stored_once

# Blocks that the values of a column are split into.
BLOCKS = 64
PAIR = (*LOAD_KEY, "prev_year", "prev_month", "column_name")


def value_counts(bronze: DataFrame, columns: Sequence[str], kind: str) -> DataFrame:
    """Rows per file month, column and value; a missing value has a row that counts 0."""
    typed = [nan_to_null(F.col(c).cast(kind)) if kind == "double" else F.col(c).cast(kind) for c in columns]
    values = bronze.select(*LOAD_KEY, *[v.alias(c) for v, c in zip(typed, columns)])
    return values.unpivot(list(LOAD_KEY), list(columns), "column_name", "value").groupBy(*LOAD_KEY, "column_name", "value").agg(F.count("value").alias("n"))


def pair_months(counts: DataFrame) -> DataFrame:
    """``n`` and ``m``: how often each value occurs in a file month and in the one before it."""
    order = Window.partitionBy("service_type").orderBy("year", "month")
    pair = F.struct("year", "month", F.lag("year").over(order).alias("prev_year"), F.lag("month").over(order).alias("prev_month"))
    months = counts.select(*LOAD_KEY).distinct().select(*LOAD_KEY, pair.alias("own")).withColumn("next", F.lead("own").over(order))
    sides = F.array(F.struct("own.*", F.col("n"), F.lit(0).cast("long").alias("m")), F.struct("next.*", F.lit(0).cast("long").alias("n"), F.col("n").alias("m")))
    both = counts.join(broadcast_if_bounded(months), list(LOAD_KEY)).select("service_type", "column_name", "value", F.explode(sides).alias("s"))
    return both.select("service_type", "column_name", "value", "s.*").where("prev_year is not null").groupBy(*PAIR, "value").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))


def code_drift(counts: DataFrame) -> DataFrame:
    """Half the summed difference between the shares of each code in the two months."""
    pairs = pair_months(counts)
    totals = pairs.groupBy(*PAIR).agg(F.sum("n").alias("n_values"), F.sum("m").alias("n_prev"))
    gap = F.abs(F.try_divide("n", "n_values") - F.try_divide("m", "n_prev"))
    return pairs.join(totals, list(PAIR)).groupBy(*PAIR, "n_values", "n_prev").agg((F.sum(gap) / 2).alias("drift"))


def measure_drift(counts: DataFrame) -> DataFrame:
    """The greatest difference between the shares of values up to any x in the two months."""
    edges = counts.groupBy("service_type", "column_name").agg(F.percentile_approx("value", [i / BLOCKS for i in range(1, BLOCKS)], 1000).alias("edges"))
    block = F.coalesce(F.size(F.filter("edges", lambda e: e < F.col("value"))), F.lit(0))
    pairs = stored_once(pair_months(counts).join(broadcast_if_bounded(edges), ["service_type", "column_name"]).withColumn("block", block).drop("edges"), "value-pairs")
    column = Window.partitionBy(*PAIR)
    through = column.orderBy("block")
    blocks = pairs.groupBy(*PAIR, "block").agg(F.sum("n").alias("bn"), F.sum("m").alias("bm"))
    blocks = blocks.select(*PAIR, "block", (F.sum("bn").over(through) - F.col("bn")).alias("n_below"), (F.sum("bm").over(through) - F.col("bm")).alias("m_below"),
                           F.sum("bn").over(column).alias("n_values"), F.sum("bm").over(column).alias("n_prev"))
    running = Window.partitionBy(*PAIR, "block").orderBy("value")
    placed = pairs.select(*PAIR, "block", F.sum("n").over(running).alias("n"), F.sum("m").over(running).alias("m")).join(blocks, [*PAIR, "block"])
    gap = F.abs(F.try_divide(F.col("n_below") + F.col("n"), F.col("n_values")) - F.try_divide(F.col("m_below") + F.col("m"), F.col("n_prev")))
    return placed.groupBy(*PAIR, "n_values", "n_prev").agg(F.max(gap).alias("drift"))


def value_drift_by_month(yellow_trips: DataFrame, green_trips: DataFrame) -> DataFrame:
    """Drift from 0 (same distribution) to 1 of every data column but the trip times, against the
    service's previous file month with rows; NULL when either month has no value.

    Amounts, distances and passenger counts are compared by their running shares, all other columns as codes.
    """
    measures, codes = [], []
    for service, bronze in (("yellow", yellow_trips), ("green", green_trips)):
        types = {f.name: f.dataType.simpleString() for f in trip_data_schema(service) if f.dataType.simpleString() != "timestamp_ntz"}
        measured = [c for c, t in types.items() if t == "double" or c == "passenger_count"]
        measures.append(value_counts(bronze, measured, "double"))
        codes.append(value_counts(bronze, [c for c in types if c not in measured], "string"))
    drifts = [drift(stored_once(parts[0].unionByName(parts[1]), "value-counts")) for drift, parts in ((measure_drift, measures), (code_drift, codes))]
    return drifts[0].unionByName(drifts[1]).select(
        *LOAD_KEY, "column_name", "prev_year", "prev_month", "n_values", "n_prev", F.round("drift", 9).alias("drift")).orderBy(*LOAD_KEY, "column_name")
