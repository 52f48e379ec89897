"""Join helpers.

A lookup side is broadcast only after its row count has been checked against
a bound; beyond the bound the join is left to the planner (shuffle join), so
a lookup that grows with the data can never be shipped whole to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


# Proven bounds, keyed by the relation's plan and the exact files it reads.
# Rewritten tables get new file names, so a changed input is checked again.
_BOUNDED: dict[tuple, bool] = {}


def bounded_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (reads at most one more)."""
    try:
        key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    except Exception:
        key = None
    if key is not None and key in _BOUNDED:
        return _BOUNDED[key]
    result = df.limit(max_rows + 1).count() <= max_rows
    if key is not None and df.inputFiles():
        _BOUNDED[key] = result
    return result


def broadcast_if_bounded(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, source: DataFrame | None = None
) -> DataFrame:
    """``broadcast(df)`` when its size is within the bound, else ``df``.

    ``source`` is a relation ``df`` is derived from without adding rows (for
    instance the raw lookup behind a distinct projection); checking it avoids
    running the derivation twice.
    """
    return F.broadcast(df) if bounded_rows(source if source is not None else df, max_rows) else df


def lookup_join(
    left: DataFrame,
    lookup: DataFrame,
    left_key: str,
    lookup_key: str,
    columns: dict[str, str],
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``lookup`` on ``left_key = lookup_key`` and add its columns.

    ``columns`` maps lookup column names to output names. A key listed twice
    in the lookup yields one output row per match; unmatched rows get NULLs.
    """
    side = lookup.select(
        F.col(lookup_key).alias("__lk"), *[F.col(s).alias(d) for s, d in columns.items()]
    ).where(F.col("__lk").isNotNull())
    side = broadcast_if_bounded(side, max_rows, source=lookup)
    return left.join(side, left[left_key] == side["__lk"], "left").drop("__lk")


def map_distinct(df: DataFrame, column: str, fn, out: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``out = fn(column)`` computed once per distinct value of ``column``.

    For costly expressions over low-cardinality columns (a load stamp shared
    by every row of a run): the distinct values are mapped in a small side
    table joined back by value, broadcast after a size check. NULL input
    gives NULL output.
    """
    values = df.select(F.col(column).alias("__v")).where(F.col("__v").isNotNull()).distinct()
    side = broadcast_if_bounded(values.select("__v", fn(F.col("__v")).alias(out)), max_rows)
    return df.join(side, df[column] == side["__v"], "left").drop("__v")
