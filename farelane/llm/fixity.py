"""Fixity audit of web archives by Merkle trees over record offsets.

Each record's digest is a leaf at its offset. Leaves of one megabyte of an
archive, then 64 such ranges and so on, are digested into the nodes above, up
to one root for each archive. Replicas with equal roots are equal. Otherwise
only the branches that differ are followed down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.staging import staged

# Bits of the offset that a node of each level spans; the last spans any archive below 16 TB.
SPANS = (0, 20, 26, 32, 38, 44)


def build_tree(records: DataFrame, archive: str = "archive", offset: str = "offset", record: str = "record") -> DataFrame:
    """The nodes ``(archive, level, node, digest)`` of every archive's tree, as a stored table.

    ``record`` is text or bytes; NULL counts as missing content, not as an
    empty record. A record listed more than once at an offset makes a leaf
    unlike a single one. Rows without an archive or offset cannot be placed
    and raise an error.
    """
    placed = records.select(
        F.when(F.col(archive).isNull() | F.col(offset).isNull(), F.raise_error(F.lit("a record lacks its archive or offset"))).otherwise(F.col(archive).cast("string")).alias("archive"),
        F.col(offset).cast("long").alias("node"), F.coalesce(F.sha2(F.col(record).cast("binary"), 256), F.lit("-")).alias("digest"))
    several = F.sha2(F.concat_ws(",", F.min("digest"), F.max("digest"), F.count("*").cast("string")), 256)
    leaves = placed.groupBy("archive", "node").agg(F.when(F.count("*") == 1, F.min("digest")).otherwise(several).alias("digest"))
    level = staged(leaves.select("archive", F.lit(0).alias("level"), "node", "digest"), "fixity-leaves")
    tree = level
    for number, (below, span) in enumerate(zip(SPANS, SPANS[1:]), 1):
        children = F.array_sort(F.collect_list(F.struct("node", "digest")))
        text = F.concat_ws("\n", F.transform(children, lambda c: F.concat_ws(" ", c["node"].cast("string"), c["digest"])))
        level = level.groupBy("archive", F.shiftright("node", span - below).alias("parent")).agg(F.sha2(text, 256).alias("digest")).select(
            "archive", F.lit(number).alias("level"), F.col("parent").alias("node"), "digest")
        if number == 1:
            level = staged(level, "fixity-ranges")
        tree = tree.unionByName(level)
    return staged(tree, "fixity-tree")


def compare_trees(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records that differ between two replicas: ``(archive, offset, status)``.

    ``status`` is ``changed``, ``missing`` (only in ``left``) or ``extra`` (only
    in ``right``). An archive that one side lacks has all its records listed.
    """
    suspects = None
    for level in range(len(SPANS) - 1, -1, -1):
        sides = []
        for tree, name in ((left, "old"), (right, "new")):
            nodes = tree.where(F.col("level") == level).select("archive", "node", F.col("digest").alias(name))
            if suspects is not None:
                nodes = nodes.withColumn("parent", F.shiftright("node", SPANS[level + 1] - SPANS[level])).join(suspects, ["archive", "parent"], "left_semi").drop("parent")
            sides.append(nodes)
        differ = staged(sides[0].join(sides[1], ["archive", "node"], "full").where(~F.col("old").eqNullSafe(F.col("new"))), "fixity-branches")
        suspects = differ.select("archive", F.col("node").alias("parent"))
    status = F.when(F.col("new").isNull(), "missing").when(F.col("old").isNull(), "extra").otherwise("changed")
    return differ.select("archive", F.col("node").alias("offset"), status.alias("status"))
