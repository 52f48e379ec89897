"""Mixing sources to target weights over a tree of groups.

A token budget flows from the root to the leaves of a tree such as domain,
language, source. Children share their parent's budget by weight; a child that
cannot fill its share gets all it has, and its siblings take over the rest by
their weights. Only what a whole group lacks goes to the group's own siblings.
Each leaf then supplies its budget from epochs: whole passes over its
documents, and the first documents of one more pass in seeded random order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.staging import staged
from farelane.operators.joins import broadcast_if_bounded

# Documents in one stretch of a leaf's random order; only the stretch where the budget ends is sorted.
STRETCH = 2_000


def _weight(levels: list[str], weights: Mapping[str, float]) -> Column:
    """Weight of the node that ``levels`` name: that of its path, as in ``en/news``, or 1."""
    path = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in levels])
    entries = [F.lit(x) for k, w in weights.items() for x in (k, float(w))]
    return F.coalesce(F.try_element_at(F.create_map(*entries), path), F.lit(1.0)) if entries else F.lit(1.0)


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: float, weights: Mapping[str, float], max_epochs: int) -> DataFrame:
    """``leaves`` (``levels`` and ``supply``) with the ``budget`` of each, in tokens.

    No leaf gets more than ``max_epochs`` times its supply. If all that have a
    weight together hold less than ``budget``, each gets all it can give.
    """
    depth = len(levels)
    # Most that a node can take; a weight of 0 anywhere above shuts a leaf out.
    open_ = F.lit(True)
    for k in range(1, depth + 1):
        open_ = open_ & (_weight(levels[:k], weights) > 0)
    rows = leaves.withColumn("__room_%d" % depth, F.when(open_, F.col("supply") * max_epochs).otherwise(0).cast("double"))
    for k in range(depth - 1, -1, -1):
        rows = rows.withColumn("__room_%d" % k, F.sum("__room_%d" % depth).over(Window.partitionBy(F.lit(0), *levels[:k])))
    given = rows.withColumn("__budget_0", F.least(F.lit(float(budget)), F.col("__room_0")))
    for k in range(1, depth + 1):
        # One leaf of each node stands for it, so that its weight and room count once.
        room, above = F.col("__room_%d" % k), "__budget_%d" % (k - 1)
        given = given.withColumn("__one", F.row_number().over(Window.partitionBy(*levels[:k]).orderBy(*levels)) == 1)
        w = F.when(F.col("__one") & (room > 0), _weight(levels[:k], weights)).otherwise(0.0)
        given = given.withColumns({"__w": w, "__r": F.when(F.col("__one"), room).otherwise(0.0)})
        siblings = Window.partitionBy(F.lit(0), *levels[: k - 1])
        # In order of room by weight, the level is right at the first sibling that it does not fill, and lower elsewhere.
        filled = siblings.orderBy(F.when(F.col("__w") > 0, F.col("__r") / F.col("__w")).asc_nulls_first(), *levels)
        before = F.coalesce(F.sum("__r").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("__w").over(filled.rowsBetween(0, Window.unboundedFollowing))
        given = given.withColumn("__level", F.when(F.col("__w") > 0, (F.col(above) - before) / left))
        level = F.max("__level").over(siblings)
        given = given.withColumn("__budget_%d" % k, F.when(room > 0, F.least(room, _weight(levels[:k], weights) * level)).otherwise(0.0))
    return given.select(*leaves.columns, F.col("__budget_%d" % depth).alias("budget"))


def mix(
    documents: DataFrame, levels: list[str], weights: Mapping[str, float], budget: float | None = None,
    id_column: str = "doc_id", tokens: str = "n_tokens", max_epochs: int = 4, seed: int = 0,
) -> DataFrame:
    """Documents to train on: id, ``levels``, ``tokens`` and ``epochs``, how often each is read.

    ``weights`` maps paths of ``levels`` to weights among siblings; 1 where it
    has none. ``budget`` is in tokens, by default all that ``documents`` holds.
    A leaf's last document is taken if at least half of it fits. NULL levels are groups of
    their own; NULL tokens count as 0; documents without tokens come along
    only with whole epochs; rows equal in all of these columns get the same epochs.
    """
    rows = staged(documents.select(F.col(id_column).alias("id"), *levels, F.coalesce(F.col(tokens), F.lit(0)).cast("long").alias("n")), "mixture-rows")
    leaves = rows.groupBy(*levels).agg(F.sum("n").alias("supply"), F.count("*").alias("n_documents"))
    if budget is None:
        budget = float(leaves.agg(F.sum("supply")).first()[0] or 0)
    named = {c: f"__{i}" for i, c in enumerate(levels)}
    full = F.when(F.col("supply") > 0, F.floor(F.col("budget") / F.col("supply") + 1e-9)).otherwise(0).cast("int")
    planned = staged(
        leaf_budgets(leaves, levels, budget, weights, max_epochs)
        .withColumn("full", full).withColumn("rest", F.col("budget") - F.col("full") * F.col("supply"))
        .withColumn("stretches", F.ceil(F.col("n_documents") / STRETCH)).withColumn("leaf", F.xxhash64(*levels, F.concat_ws("/", *levels)))
        .select(*[F.col(c).alias(n) for c, n in named.items()], "leaf", "full", "rest", "stretches"), "mixture-leaves")
    same = F.lit(True)
    for column, name in named.items():
        same = same & rows[column].eqNullSafe(F.col(name))
    order = F.xxhash64(F.lit(seed), "full", "id")
    placed = rows.join(broadcast_if_bounded(planned), same).withColumn("order", order).withColumn(
        "stretch", F.floor((F.col("order") / F.lit(2.0**64) + 0.5) * F.col("stretches")))
    sums = placed.groupBy("leaf", "stretch").agg(F.sum("n").alias("size"), F.first("rest").alias("rest"))
    before = F.coalesce(F.sum("size").over(Window.partitionBy("leaf").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = sums.withColumn("before", before).where("before < rest").groupBy("leaf").agg(F.max_by(F.struct("stretch", "before"), "stretch").alias("last"))
    last = broadcast_if_bounded(last.select(F.col("leaf").alias("in"), "last.stretch", "last.before").withColumnRenamed("stretch", "last"))
    placed = placed.join(last, F.col("leaf") == F.col("in"), "left")
    columns = ["id", *levels, "n"]
    sure = placed.where("last is null or stretch <> last").select(*columns, (F.col("full") + F.coalesce(F.col("stretch") < F.col("last"), F.lit(False)).cast("int")).alias("epochs"))
    running = F.sum("n").over(Window.partitionBy("leaf").orderBy("order", "id", "n")) - F.col("n")  # equal rows get equal sums
    edge = placed.where("stretch = last").withColumn("running", F.col("before") + running).select(
        *columns, (F.col("full") + ((F.col("n") > 0) & (2 * F.col("running") + F.col("n") <= 2 * F.col("rest"))).cast("int")).alias("epochs"))
    return sure.unionByName(edge).where("epochs > 0").select(F.col("id").alias(id_column), *levels, F.col("n").alias(tokens), "epochs")
