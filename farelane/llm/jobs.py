"""The corpus operators applied to the tables of one folder.

Each job takes ``(spark, folder)`` and covers the whole table. Vocabulary files
are read from the folder that the environment variable ``TOKENIZER_DIR`` names
on every worker.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm import (
    decontamination, license_scan, mixture, periodic_runs, quality_classifier, quality_rules, simhash, token_archive, token_counts, toxicity, whitening)
from farelane.llm.repeated_text import remove_repeats
from farelane.session import run_folder

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
LEVELS = ["domain", "lang", "source"]
# Long texts are rare and worth reading more often; English is capped at half.
WEIGHTS = {"long": 1.0, "short": 2.0, "long/en": 3.0, "short/en": 3.0}
LONG_WORDS = 1000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the group of documents within two bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, radius=2)


def encode_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Write token files of ``documents`` and list what they hold.

    ``start`` counts the tokens before the document; the checksum covers its
    tokens as little-endian 32-bit numbers.
    """
    path = f"{run_folder(spark, 'token-files')}/tokens"
    token_archive.write_tokens(documents, path, vocabulary_path(), END_ID)
    return token_archive.read_documents(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, read back as place, length and checksum."""
    return encode_documents(spark, table(spark, folder, "documents"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), vocabulary_path(), limit=2048)


def mix_documents(documents: DataFrame) -> DataFrame:
    """Documents chosen for training by domain, language and source, with their epochs."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0))
    counted = documents.select("doc_id", "lang", "source", words.alias("n_words"))
    counted = counted.withColumn("domain", F.when(F.col("n_words") >= LONG_WORDS, "long").otherwise("short"))
    return mixture.mix(counted, LEVELS, WEIGHTS, tokens="n_words")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture of all documents; lengths are in words."""
    return mix_documents(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, from its text and from where it comes."""
    documents = table(spark, folder, "documents")
    model = quality_classifier.fit(documents, table(spark, folder, "labels"))
    return quality_classifier.classify(documents, model)


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line-cleaning counts and verdict for each document."""
    return quality_rules.clean_documents(table(spark, folder, "documents")).drop("clean_text")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return decontamination.find_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in each document.

    Labels only say whether a text is toxic. Toxic texts get grade 1, or 2
    where the classifier of low quality labels agrees that they are no use.
    """
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("toxic") > 0, F.when(F.col("quality") == 0, 2).otherwise(1))
    return toxicity.score_severity(documents, toxicity.fit(documents, labels.select("doc_id", grade.alias("grade"))))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 100 bytes seen earlier."""
    found = remove_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Periodic runs of each document: their number, the one with most periods, and checksums.

    ``runs_sha256`` covers a line ``start,length,period`` for each run, ``collapsed_sha256`` the text without repeated periods.
    """
    found = periodic_runs.periodic_runs(documents)
    # Of runs with equally many periods the first, then the one with the shortest period.
    best = F.expr("array_max(transform(runs, r -> struct(r.length / r.period as periods, -r.start as start, -r.period as period, r.length as length)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "collapsed").select(
        "doc_id", "n_runs", (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"), F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 directions of greatest variance, each scaled to variance 1."""
    return whitening.whiten(table(spark, folder, "embeddings"), components=16)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names, by fixed phrases and by likeness to usual notices.

    ``n_base``, ``first_word`` and ``last_word`` are about places of the phrases;
    ``score`` is the greatest share of a template's words found together.
    """
    templates = license_scan.PHRASES + license_scan.NOTICES
    found = license_scan.find_licenses(table(spark, folder, "documents"), templates)
    label = F.array(*[F.lit(t.label) for t in templates])
    exact = F.array(*[F.lit(t.consecutive) for t in templates])
    named = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: F.get(label, m["template"])))), ",")
    base = F.filter("matches", lambda m: F.get(exact, m["template"]))
    places = F.flatten(F.transform(base, lambda m: m["places"]))
    return found.select("doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        named(base).alias("base_labels"), named(F.col("matches")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"))
