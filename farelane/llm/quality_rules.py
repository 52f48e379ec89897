"""Line-first cleaning: drop bad lines, then documents that lose too much.

Every line is judged by itself for shouting or marks in place of words
(punctuation), for menus (navigation) and for notices (boilerplate); a line
already seen in the document is a repeat. What is left is the cleaned text. A
document whose lost words exceed a share of all its words is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.llm.words import byte_slices, owners, split_words

WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
# Largest share of a document's words that its bad lines may hold.
MAX_LOST = 0.4
SYMBOLS = re.compile(r"[#*$%&|<>]")
SEPARATORS = re.compile(r"(?:^|\s)[|»›•·>/](?=\s|$)")
SHOUTS = re.compile(r"[^\W\d_]!!+(?=\s|$)|[#*$%&]{2,}(?=[\s.,!?]|$)")
# What a line must hold for the two patterns above to match; much faster to look for.
MARKS, BARS = re.compile(r"[!#*$%&]"), re.compile(r"[|»›•·>/]")
# Wordings of notices, and lines that hold nothing but an invitation to click.
NOTICES = re.compile(
    r"\ball rights reserved\b|\bcopyright (?:©|\(c\)|\d{4})|©\s*\d{4}|\b(?:use|uses|accept|accept all|allow|these) cookies\b|\bcookie (?:policy|settings|preferences)\b"
    r"|\bprivacy policy\b|\bterms of (?:use|service)\b|\blicen[sc]ed under\b|\b(?:enable|requires|turn on|without) javascript\b"
    r"|^\W*(?:read more|sign (?:in|up)(?: now)?|log ?in|subscribe(?: now| to (?:our|the) .*)?|click here(?: (?:to|for) .*)?|share (?:this|on \w+))\W*$", re.I)
COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def line_fault(line: str) -> str | None:
    """``punctuation``, ``navigation``, ``boilerplate`` or None for one line."""
    n = len(line.split())
    if n and MARKS.search(line) and 3 * len(SHOUTS.findall(line)) > n:
        return "punctuation"
    if n >= 4 and BARS.search(line) and 5 * len(SEPARATORS.findall(line)) > n:
        return "navigation"
    if n <= 40 and NOTICES.search(line):
        return "boilerplate"
    return None


def clean_lines(text: str) -> tuple[str, int, int]:
    """The text without its bad and repeated lines, the words that these held, and the repeated lines."""
    seen, kept, lost, repeats = set(), [], 0, 0
    for line in text.split("\n"):
        words = len(line.encode().split())
        again = bool(words) and line in seen
        repeats += again
        if again or words and line_fault(line):
            lost += words
        else:
            kept.append(line)
        seen.add(line)
    return "\n".join(kept), lost, repeats


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of 8 words that occur twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def _may_repeat(starts: np.ndarray, words: pa.Array) -> np.ndarray:
    """For each text, whether hashes of its windows repeat; never false where windows do."""
    code = words.dictionary_encode().indices.to_numpy().astype(np.uint64)
    code = (code + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    code ^= code >> np.uint64(29)
    owner, found = owners(starts), np.zeros(len(starts) - 1, bool)
    n = len(code) - WINDOW + 1
    if n > 0:
        key = owner[:n].astype(np.uint64)
        for i in range(WINDOW):
            key = key * np.uint64(0xBF58476D1CE4E5B9) + code[i : i + n]
        inside = owner[:n] == owner[WINDOW - 1 :]
        key, owner = key[inside], owner[:n][inside]
        order = np.sort(key)
        again = np.unique(order[1:][order[1:] == order[:-1]])
        if len(again):
            found[owner[again[np.minimum(np.searchsorted(again, key), len(again) - 1)] == key]] = True
    return found


def clean_documents(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_lost: float = MAX_LOST
) -> DataFrame:
    """Counts, verdict and cleaned text of each document.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated
    windows of 8. ``kept``: not failed, and bad lines held at most ``max_lost``
    of the words. NULL and empty texts have no words and fail. Repeated rows
    are judged each.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), *[T.StructField(c, T.LongType()) for c in (*COLUMNS, "n_lost_words")],
                           T.StructField("clean_text", T.StringType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text"):
            texts = pc.fill_null(part.column("text"), "")
            starts, words = split_words(texts)
            repeats, rows = _may_repeat(starts, words), []
            for text, n, again in zip(texts.to_pylist(), np.diff(starts).tolist(), repeats.tolist()):
                clean, lost, lines = clean_lines(text)
                blanks = sum(map(text.count, " \t\n\v\f\r"))
                rows.append((n, len(text) - blanks, len(SYMBOLS.findall(text)), lines,
                             repeated_words(text.encode().split()) if again else 0, lost, clean))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *[pa.array(c, pa.int64()) for c in columns[:-1]], pa.array(columns[-1], pa.string())], schema.names)

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.mapInArrow(judge, schema).select(
        F.col("id").alias(id_column), *COLUMNS, failed.alias("base_failed"),
        (~failed & (F.col("n_lost_words") <= max_lost * F.col("n_words"))).alias("kept"), "n_lost_words", "clean_text")
