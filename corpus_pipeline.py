"""From raw documents to token files, in stages that each store their result.

Every stage takes ``(spark, docs, sf_dir)``: the documents that the stage before
kept, and the folder of the side tables. All but the last return the columns
of the documents, whatever these are called. Documents without an id are judged
like others, and so is each of several documents that share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm import decontamination, jobs, quality_classifier, simhash
from farelane.llm.staging import staged
from farelane.operators.joins import broadcast_if_bounded


def keyed(docs: DataFrame) -> DataFrame:
    """``(key, row)`` of each document.

    Ids may be missing or repeated; only rows alike in every column share a
    key. Keys sort by id, those without one last.
    """
    digest = F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns])
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", digest.alias("digest"))
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_classifier.fit(docs, jobs.table(spark, sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "source", "lang", "text")
    return quality_classifier.classify(rows, model, keep=("row",)).where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group; one row of it if it is repeated."""
    rows = keyed(docs)
    groups = simhash.near_duplicates(rows.select("key", "row.text"), "key", shingle=3, radius=2)
    # Documents that go, and those that stay but are listed more than once.
    shared = groups.groupBy("key").agg(F.first("component_id").alias("first"), F.count("*").alias("n"))
    shared = staged(shared.where("key <> first or n > 1"), "pipeline-copies")
    repeated = broadcast_if_bounded(shared.where("key = first").select("key"))
    once = rows.join(repeated, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row"))
    return rows.join(shared, "key", "left_anti").unionByName(once).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    rows = keyed(docs)
    found = decontamination.find_overlaps(rows.select("key", "row.text"), jobs.table(spark, sf_dir, "benchmark"), "key")
    return rows.join(found.select("key").distinct(), "key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the target mixture, repeated as often as they are read."""
    rows = keyed(docs)
    chosen = jobs.mix_documents(rows.select(F.col("key").alias("doc_id"), "row.text", "row.lang", "row.source"))
    epochs = chosen.select(F.col("doc_id").alias("key"), "epochs").distinct()  # rows alike get the same number
    return rows.join(epochs, "key").select("row", F.explode(F.sequence(F.lit(1), "epochs"))).select("row.*")


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the token files."""
    return jobs.encode_documents(spark, docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
