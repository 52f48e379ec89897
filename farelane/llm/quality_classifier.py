"""Text quality from the document and from the sites it comes from.

A logistic classifier on the make-up of the text gives each document's
evidence. The expected share of good documents is then estimated for each host
and for each path below it: a beta prior is fitted to how much hosts differ,
and sites with few documents stay near it, paths near their host. A document's
final odds are its own evidence times the odds of its path in place of the
odds of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.llm.staging import staged
from farelane.llm.words import byte_slices, owners, split_words, sums
from farelane.operators.joins import broadcast_if_bounded

# Bytes of texts measured at a time.
SLICE_BYTES = 8 << 20
# Labelled rows used to fit the classifier.
TRAINING_ROWS = 20_000
# Evidence beyond these log-odds counts as these; keeps one feature from deciding alone.
MAX_EVIDENCE = 12.0
FEATURES = ("capitals", "marks", "separators", "repeats", "doubled_lines", "word_length", "log_words", "digits", "bangs")


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised features; the last one is the constant."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    base: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of good quality beyond those of the training rows."""
        z = (features - self.mean) / self.scale
        return np.clip(z @ self.weights[:-1] + self.weights[-1] - self.base, -MAX_EVIDENCE, MAX_EVIDENCE)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text."""
    texts = pc.fill_null(texts, "")
    starts, words = split_words(texts)
    coded = words.dictionary_encode()
    n = np.maximum(np.diff(starts), 1)
    vocabulary, which = coded.dictionary, coded.indices.to_numpy()

    def share(test: pa.Array) -> np.ndarray:
        return sums(test.to_numpy(zero_copy_only=False)[which].astype(np.int64), starts) / n

    # Words that follow themselves or were seen in the text before.
    pair = owners(starts) * np.int64(len(vocabulary)) + which
    first = np.zeros(len(pair), bool)
    first[np.unique(pair, return_index=True)[1]] = True
    lines = pc.split_pattern(texts, "\n")
    n_lines = np.maximum(pc.list_value_length(lines).to_numpy(), 1)
    line = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy()) * np.int64(1 << 40) + lines.flatten().dictionary_encode().indices.to_numpy()
    distinct = np.bincount(np.unique(line) >> 40, minlength=len(texts))
    return np.stack([
        share(pc.match_substring_regex(vocabulary, r"^\p{Lu}{2,}\P{L}*$")),
        share(pc.match_substring_regex(vocabulary, r"[#*$%&]{2}")),
        share(pc.is_in(vocabulary, pa.array(["|", "›", "»", "•", ">", "/"], vocabulary.type))),
        np.sqrt(np.maximum(0, 1 - sums(first.astype(np.int64), starts) / n - np.log(n) / 20)),
        1 - distinct / n_lines,
        np.minimum(sums(pc.utf8_length(vocabulary).to_numpy()[which].astype(np.int64), starts) / n, 20),
        np.minimum(np.log(n), 5),
        share(pc.match_substring_regex(vocabulary, r"\d")),
        share(pc.match_substring(vocabulary, "!!")),
    ], axis=1)


def fit(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit the document classifier on up to ``rows`` labelled documents.

    The sample is the labelled ids with the smallest hashes. Rows without a
    label are left out; with one class or no rows, evidence is 0 throughout.
    """
    sample = (labels.where(F.col(label_column).isNotNull()).select(F.col(id_column).alias("id"), (F.col(label_column) > 0).cast("double").alias("good"))
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).join(F.broadcast(sample), "id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text", SLICE_BYTES):
            found = text_features(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("good"), pa.array(list(found), pa.list_(pa.float64()))], ["good", "x"])

    found = texts.select("text", "good").mapInArrow(measure, "good double, x array<double>").toArrow()
    width = len(FEATURES)
    x = np.array(found["x"].to_pylist(), float).reshape(-1, width)
    y = found["good"].to_numpy()
    if not len(y) or y.min() == y.max():
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width + 1), 0.0)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    z, weights = np.column_stack([(x - mean) / scale, np.ones(len(x))]), np.zeros(width + 1)
    penalty = np.append(np.ones(width), 1e-6)
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        slope = z.T @ (y - p) - penalty * weights
        weights = weights + np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty), slope)
    return QualityModel(mean, scale, weights, float(np.log(y.mean() / (1 - y.mean()))))


def add_evidence(documents: DataFrame, model: QualityModel, text_column: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the document's ``__evidence``."""
    rows = documents.select(*keep, F.col(text_column).cast("string").alias("__text"))
    schema = T.StructType([*(rows.schema[c] for c in keep), T.StructField("__evidence", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "__text", SLICE_BYTES):
            found = model.evidence(text_features(part.column("__text")))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(found)], schema.names)

    return rows.mapInArrow(score, schema)


def _strength(groups: DataFrame, n: str, mean: str, around: str) -> float:
    """How many documents the prior of a group is worth, from how much groups differ (method of moments).

    ``groups`` has a row per group; only sums leave the cluster.
    """
    g = groups.where(F.col(n) > 1).agg(
        F.count("*").alias("k"), F.sum(n).alias("n"), F.sum(F.col(n) * F.col(n)).alias("nn"),
        F.sum(F.col(n) * (F.col(mean) - F.col(around)) ** 2).alias("between"), F.sum(F.col(n) * F.col(around) * (1 - F.col(around))).alias("spread")).first()
    if g["k"] < 2:
        return 100.0
    within = g["spread"] / g["n"]
    excess = (g["between"] - (g["k"] - 1) * within) / (g["n"] - g["nn"] / g["n"])
    return float(np.clip(within / max(excess, 1e-9) - 1, 2.0, 10_000.0))


def site_priors(scored: DataFrame, base: float) -> DataFrame:
    """``(host, path, n_path, host_share, path_share, __prior)`` for every path.

    ``scored`` has ``host``, ``path`` and ``__evidence``. ``__prior`` is the log-odds
    by which documents of the path are better or worse than the corpus.
    """
    good = 1 / (1 + F.exp(-(F.col("__evidence") + F.lit(base))))
    paths = staged(scored.groupBy("host", "path").agg(F.count("*").alias("n_path"), F.sum(good).alias("good_path")), "site-paths")
    hosts = paths.groupBy("host").agg(F.sum("n_path").alias("n_host"), F.sum("good_path").alias("good_host"))
    total = hosts.agg(F.sum("good_host"), F.sum("n_host")).first()
    overall = min(max((total[0] or 0.0) / (total[1] or 1), 1e-3), 1 - 1e-3)
    strength = _strength(hosts.select("n_host", (F.col("good_host") / F.col("n_host")).alias("m"), F.lit(overall).alias("o")), "n_host", "m", "o")
    hosts = hosts.withColumn("host_share", (F.col("good_host") + strength * overall) / (F.col("n_host") + strength))
    joined = paths.join(hosts.select(F.col("host").alias("h"), "host_share"), F.col("host").eqNullSafe(F.col("h"))).drop("h")
    strength = _strength(joined.select("n_path", (F.col("good_path") / F.col("n_path")).alias("m"), "host_share"), "n_path", "m", "host_share")
    share = (F.col("good_path") + strength * F.col("host_share")) / (F.col("n_path") + strength)
    return joined.withColumn("path_share", share).select(
        "host", "path", "n_path", "host_share", "path_share", (F.ln(F.col("path_share") / (1 - F.col("path_share"))) - F.lit(float(np.log(overall / (1 - overall))))).alias("__prior"))


def classify(
    documents: DataFrame, model: QualityModel, host: str = "source", path: str = "lang", text_column: str = "text",
    keep: tuple[str, ...] = ("doc_id",), threshold: float = 0.5,
) -> DataFrame:
    """The columns ``keep``, the shares of good documents of the row's host and path, ``quality`` and ``kept``.

    ``quality`` is the probability of a good document. NULL hosts and paths
    are sites of their own; NULL and empty texts are judged by the features of
    an empty text; repeated rows are judged each.
    """
    named = documents.withColumns({"__host": F.col(host), "__path": F.col(path)})
    sites = add_evidence(named.select("__host", "__path", F.col(text_column).alias("__body")), model, "__body", ["__host", "__path"])
    priors = staged(site_priors(sites.withColumnsRenamed({"__host": "host", "__path": "path"}), model.base), "site-priors")
    scored = add_evidence(named, model, text_column, [*keep, "__host", "__path"])
    priors = broadcast_if_bounded(priors)
    odds = F.col("__evidence") + F.lit(model.base) + F.col("__prior")
    joined = scored.join(priors, scored["__host"].eqNullSafe(priors["host"]) & scored["__path"].eqNullSafe(priors["path"]))
    quality = 1 / (1 + F.exp(-odds))
    return joined.select(*[scored[c] for c in keep], priors["host_share"], priors["path_share"], quality.alias("quality"), (quality >= threshold).alias("kept"))
