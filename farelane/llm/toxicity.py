"""Severity of toxic language by cumulative-link ordinal regression.

Severity grades are ordered. One set of word weights gives a text's score, and
increasing thresholds cut the score into grades: P(grade > k) is the logistic
function of the score less threshold k. Features are the distinct words of a
text that labelled texts of different grades use at clearly different rates.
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
from farelane.llm.words import PUNCTUATION, byte_slices, owners, split_words

# Labelled rows used to fit, and words that the model may hold.
TRAINING_ROWS, MAX_WORDS = 20_000, 5_000
# Standard errors by which a word's rate in toxic texts must exceed its rate in others.
SIGNIFICANT = 5.0


@dataclass(frozen=True)
class SeverityModel:
    """Words with their weights, and the thresholds between grades."""

    words: tuple[str, ...]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text and threshold k."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds[None, :], -30, 30)))


def text_words(texts: pa.Array, vocabulary: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Distinct words of each text: the text's number, the word's, and the words.

    Words are in lower case without punctuation around them. With a
    ``vocabulary``, only its words count, by their places in it.
    """
    starts, words = split_words(texts)
    coded = words.dictionary_encode()
    plain = pc.utf8_trim(pc.utf8_lower(coded.dictionary), characters=PUNCTUATION)
    vocabulary = plain.unique() if vocabulary is None else vocabulary.cast(plain.type)
    place = pc.fill_null(pc.index_in(plain, vocabulary), -1).to_numpy()[coded.indices.to_numpy()]
    found = place >= 0
    pairs = np.unique(owners(starts)[found] * np.int64(1 << 32) + place[found])
    return pairs >> 32, pairs & ((1 << 32) - 1), vocabulary


def _word_lists(labelled: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text"):
            text, word, vocabulary = text_words(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(text)), part.column("grade").take(pa.array(text)), vocabulary.take(pa.array(word)).cast(pa.string())],
                ["id", "grade", "word"])

    return labelled.mapInArrow(cut, T.StructType([labelled.schema["id"], labelled.schema["grade"], T.StructField("word", T.StringType())]))


def telling_words(words: DataFrame, n_toxic: int, n_other: int) -> list[str]:
    """Up to ``MAX_WORDS`` words that texts with a grade over 0 use clearly more often."""
    p, q = F.col("toxic") / n_toxic, F.col("other") / n_other
    both = (F.col("toxic") + F.col("other") + 1) / (n_toxic + n_other + 2)
    z = (p - q) / F.sqrt(both * (1 - both) * (1 / n_toxic + 1 / n_other))
    counts = words.groupBy("word").agg(F.count_if(F.col("grade") > 0).alias("toxic"), F.count_if(F.col("grade") == 0).alias("other"))
    ranked = counts.where((F.col("toxic") >= 3) & (F.col("word") != "")).select("word", z.alias("z")).where(F.col("z") > SIGNIFICANT)
    return [r["word"] for r in ranked.orderBy(F.desc("z"), "word").limit(MAX_WORDS).collect()]


def fit(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", grade_column: str = "grade", rows: int = TRAINING_ROWS
) -> SeverityModel:
    """Fit on the texts of up to ``rows`` labels with grades 0 (harmless), 1, 2 and so on.

    The sample is the labelled ids with the smallest hashes; repeated rows count
    once. Labels without an id, a grade or a document are left out. If no grade
    over 0 occurs, every text gets severity 0.
    """
    graded = labels.select(F.col(id_column).alias("of"), F.col(grade_column).cast("int").alias("grade")).dropna().distinct()
    chosen = staged(graded.orderBy(F.xxhash64("of"), "of", "grade").limit(rows), "graded-sample")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sample = texts.join(F.broadcast(chosen), F.col("id") == F.col("of")).select("id", "grade", "text")  # at most ``rows`` ids are sent
    grades = dict(sample.select("id", "grade").distinct().groupBy("grade").count().collect())
    n_other = grades.get(0, 0)
    n_toxic = sum(grades.values()) - n_other
    if not n_toxic or not n_other:
        return SeverityModel((), np.zeros(0), np.full(1, np.inf if not n_toxic else -np.inf))
    words = staged(_word_lists(sample).distinct(), "graded-words")
    telling = telling_words(words, n_toxic, n_other)
    place = {w: i for i, w in enumerate(telling)}
    used = words.where(F.col("word").isin(telling)).groupBy("id", "grade").agg(F.collect_set("word").alias("words"))
    kinds = used.groupBy("grade", F.array_sort("words").alias("words")).count().collect()  # at most one row per sampled text
    text = np.repeat(np.arange(len(kinds)), [len(k["words"]) for k in kinds])
    word = np.array([place[w] for k in kinds for w in k["words"]], int)
    y, times = np.array([k["grade"] for k in kinds], int), np.array([k["count"] for k in kinds], float)
    plain = {g: n - times[y == g].sum() for g, n in grades.items()}  # texts without any telling word
    y, times = np.append(y, list(plain)), np.append(times, list(plain.values()))
    return SeverityModel(tuple(telling), *fit_thresholds(text, word, len(telling), y, times))


def fit_thresholds(
    text: np.ndarray, word: np.ndarray, n: int, y: np.ndarray, times: np.ndarray, steps: int = 1500, rate: float = 0.05, ridge: float = 1e-3
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and increasing thresholds that maximise the likelihood of grades ``y``.

    Text ``text[i]`` holds word ``word[i]``, one of ``n``; text ``k`` counts
    ``times[k]``. Gradient steps with per-parameter rates;
    thresholds are a first one and the logarithms of the gaps between them.
    """
    top = int(y.max())
    share = times / times.sum()
    over = np.array([share[y > k].sum() for k in range(top)])
    start = -np.log(np.clip(over, 1e-4, 1 - 1e-4) / (1 - np.clip(over, 1e-4, 1 - 1e-4)))
    parameters = np.concatenate([np.zeros(n), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        gaps = np.exp(parameters[n + 1 :])
        thresholds = parameters[n] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(text, parameters[word], len(y))
        above = np.ones((len(y), top + 2))
        above[:, 1:-1] = 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -30, 30)))
        above[:, -1] = 0
        at = np.arange(len(y))
        upper, lower = above[at, y], above[at, y + 1]
        chance = np.maximum(upper - lower, 1e-12)
        d_upper, d_lower = upper * (1 - upper) / chance * share, lower * (1 - lower) / chance * share
        slope = np.zeros_like(parameters)
        slope[:n] = np.bincount(word, (d_upper - d_lower)[text], n) - ridge * parameters[:n]
        by_threshold = np.bincount(y + 1, d_lower, top + 2)[1:-1] - np.bincount(y, d_upper, top + 2)[1:-1]
        slope[n] = by_threshold.sum()
        slope[n + 1 :] = gaps * np.cumsum(by_threshold[::-1])[::-1][1:]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        parameters += rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return parameters[:n], parameters[n] + np.concatenate([[0], np.cumsum(np.exp(parameters[n + 1 :]))])


def score_severity(documents: DataFrame, model: SeverityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Expected severity, most likely side of each threshold and a verdict for each text.

    ``severity`` is the expected grade, ``grade`` the number of thresholds that
    are more likely passed than not, ``toxic`` whether that is one or more.
    NULL and empty texts have no words and get the lowest score.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("severity", T.DoubleType()), T.StructField("grade", T.IntegerType())])
    vocabulary = pa.array(model.words, pa.string())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text"):
            text, word, _ = text_words(part.column("text"), vocabulary)
            above = model.above(np.bincount(text, model.weights[word], part.num_rows))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(above.sum(axis=1)), pa.array((above > 0.5).sum(axis=1), pa.int32())], schema.names)

    return rows.mapInArrow(score, schema).select(F.col("id").alias(id_column), "severity", "grade", (F.col("grade") > 0).alias("toxic"))
