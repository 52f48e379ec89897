"""Median imputation of numeric columns.

The exact mode finds each column's upper median ``sorted[floor(n / 2)]`` in two
passes: a quantile sketch brackets it, then values below the bracket are counted
and only the distinct values inside, about a thousandth of a column, are put in
order. The approximate mode is one sketch with a bounded rank error. Only counts,
brackets and fill values (a few numbers per column) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The sketch's greatest rank error is 1 / accuracy; brackets reach further to both sides.
SKETCH_ACCURACY, MARGIN = 10_000, 0.0005


def upper_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact upper median of each column's non-NULL values (None if none); NaN is above all numbers."""
    values = {c: F.col(c).cast("double") for c in columns}
    ends = df.agg(*[F.percentile_approx(v, [0.5 - MARGIN, 0.5 + MARGIN], SKETCH_ACCURACY).alias(c) for c, v in values.items()]).first().asDict()
    parts = []
    for c, v in values.items():
        if ends[c]:
            low, high = (F.lit(e) for e in ends[c])
            # All values below the bracket are counted as one.
            parts.append(F.struct(F.lit(c).alias("name"), (v < low).alias("below"), F.when(v.between(low, high), v).alias("v"), v.isNotNull().alias("filled")))
    if not parts:
        return dict.fromkeys(columns)
    counts = df.select(F.explode(F.array(*parts)).alias("p")).select("p.*").where("filled").groupBy("name", "below", "v").agg(F.count(F.lit(1)).alias("k"))
    order = Window.partitionBy("name").orderBy(F.desc("below"), F.col("v").asc_nulls_last())
    placed = counts.select("name", "v", "k", F.sum("k").over(order).alias("through"), F.sum("k").over(Window.partitionBy("name")).alias("n"))
    middle = F.floor(F.col("n") / 2)
    found = placed.where((F.col("through") - F.col("k") <= middle) & (middle < F.col("through"))).select("name", "v").collect()
    return dict.fromkeys(columns) | {r["name"]: r["v"] for r in found}


def approx_upper_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> dict[str, float | None]:
    """Upper medians from a quantile sketch: each value's rank is within
    ``n / accuracy`` of ``floor(n / 2)``. Two passes: counts, then sketches."""
    counts = df.agg(*[F.count(c).alias(c) for c in columns]).first().asDict()
    aggs = []
    for c in columns:
        n = counts[c]
        if n:
            p = min(1.0, (n // 2 + 0.5) / n)
            aggs.append(F.percentile_approx(F.col(c).cast("double"), p, accuracy).alias(c))
    got = df.agg(*aggs).first().asDict() if aggs else {}
    return {c: got.get(c) for c in columns}


def fill_with(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace NULLs by the fill values, cast to each column's own type.

    A column whose fill value is None is left as it is."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in df.columns:
        v = fills.get(c)
        if v is None:
            out.append(F.col(c))
        else:
            lit = F.lit(v).cast(types[c]) if not isinstance(types[c], T.DoubleType) else F.lit(float(v))
            out.append(F.coalesce(F.col(c), lit).alias(c))
    return df.select(*out)


def impute_median(df: DataFrame, columns: Sequence[str] | None = None, approximate: bool = False,
                  accuracy: int = 10000) -> DataFrame:
    """Fill each column's NULLs with its upper median (exact or approximate)."""
    columns = list(columns or df.columns)
    fills = approx_upper_medians(df, columns, accuracy) if approximate else upper_medians(df, columns)
    return fill_with(df, fills)
