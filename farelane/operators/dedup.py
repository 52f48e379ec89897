"""De-duplication and ranking.

``keep_latest`` keeps one whole row per key with an aggregate rather than a
window: the row with the greatest ordering tuple wins, compared field by
field with NULLs losing. The aggregate combines rows on the map side before
the shuffle, so a key repeated millions of times (a skewed key) reaches its
reducer as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys`` (NULLs equal): the one with the greatest ``order``.

    Ordering columns compare in turn, descending, with NULL below any value;
    remaining ties go to the greatest payload, so the result is deterministic.
    Output columns: keys, then order, then payload.
    """
    keys = list(keys)
    order = list(order)
    if payload is None:
        payload = [c for c in df.columns if c not in keys and c not in order]
    fields = order + [c for c in payload if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in fields])


def one_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order`` value."""
    return keep_latest(df, [key], [order])


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_column: str | None = None
) -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (``row_number() <= n``).

    Spark inserts a partial group limit before the shuffle, so each map task
    sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n)
    if rank_column:
        return out.withColumnRenamed("__rn", rank_column)
    return out.drop("__rn")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Global top-k: ``orderBy(...).limit(k)``, planned as a take-ordered."""
    return df.orderBy(*order).limit(k)


def sort_nulls_last(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Sort ascending on every key with NULLs last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() if isinstance(k, str) else k for k in keys])
