"""Stretches of a text in which a few words repeat in a fixed rhythm.

A run with period ``q`` shows up as a maximal pair: its words are repeated ``q``
words later, and neither side can be extended. All such pairs come from the
text's suffixes in order, joined bottom-up into intervals that share a beginning
(an LCP-interval tree). When two intervals are joined, each suffix of the smaller
one meets its neighbours in the larger one; suffixes in the same class, after the
same word, make no maximal pair. A pair whose distance is short enough against
what it shares is a run as it stands.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.llm.words import byte_slices, owners, split_words

SLICE_BYTES = 4 << 20
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def suffix_order(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places of ``words`` ordered by what follows them up to their text's end.

    ``ends`` holds the end of each word's text. Ranks by 1, 2, 4, ... words are
    refined until all differ; places of different texts are kept apart.
    """
    n = len(words)
    key = ends * (int(words.max(initial=0)) + 1) + words
    order, at = np.argsort(key, kind="stable"), np.arange(n)
    key, rank, reach = key[order], np.empty(n, np.int64), 1
    while len(at):
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[at]] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        at = at[~(new & np.append(new[1:], True))]  # ranks held by one place only are final
        place = order[at]
        after = place + reach
        beyond = after >= ends[place]
        key = rank[place] * (n + 1) + np.where(beyond, 0, rank[np.where(beyond, 0, after)] + 1)
        by_key = np.argsort(key, kind="stable")
        order[at], key = place[by_key], key[by_key]
        reach *= 2
    return order


def branching(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, order: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes, in order, whose first ``shared`` words also follow another word in their text.

    Also tells which of them share these words with the one before, and the class
    of each place: the word before it, -1 at a text's start. All others have
    only members of their own class beside them, so no maximal pair.
    """
    before = np.where(np.arange(len(words)) > starts, words[np.arange(len(words)) - 1], -1)
    a, b = order[:-1], order[1:]
    same = (ends[a] == ends[b]) & (np.maximum(a, b) + shared <= ends[a])
    for i in range(shared):
        at = np.flatnonzero(same)
        same[at] = words[a[at] + i] == words[b[at] + i]
    joined = np.concatenate([[False], same])
    first = np.flatnonzero(~joined)
    mixed = np.minimum.reduceat(before[order], first) != np.maximum.reduceat(before[order], first)
    keep = np.repeat(mixed, np.diff(np.append(first, len(order))))
    return order[keep], joined[keep], before


def shared_lengths(words: np.ndarray, ends: np.ndarray, order: np.ndarray, joined: np.ndarray, shared: int) -> np.ndarray:
    """Words that each suffix has in common with the one before it in ``order``, 0 if under ``shared``.

    Goes through the suffixes by place: the next one shares at least what is
    left of the last one's words, so each word is compared about once.
    """
    found, last, length = np.zeros(len(order), np.int64), 0, 0
    by_place = np.argsort(order)
    for t in by_place[joined[by_place]].tolist():
        place, other = int(order[t]), int(order[t - 1])
        length = max(shared, length - (place - last))
        room, step = int(ends[place]) - max(place, other), 16
        while length < room:
            part = min(step, room - length)
            differ = words[place + length : place + length + part] != words[other + length : other + length + part]
            if (stop := int(differ.argmax())) or differ[0]:
                length += stop
                break
            length, step = length + part, step * 4
        found[t], last = length, place
    return found


def maximal_pairs(order: list[int], lengths: list[int], before: np.ndarray, exponent: int, least: int) -> dict[tuple[int, int], int]:
    """Smallest period by start and end of each run.

    ``lengths[t]`` words are shared by the suffixes ``t - 1`` and ``t``.
    """
    runs: dict[tuple[int, int], int] = {}
    open_intervals: list[tuple[int, list[int]]] = []

    def close(down_to: int) -> None:
        while open_intervals and open_intervals[-1][0] > down_to:
            length, small = open_intervals.pop()
            upper, large = open_intervals[-1]
            if len(small) > len(large):
                small, large = large, small
            for place in small:
                at = bisect_left(large, place)
                for other in large[max(0, at - 1) : at + 1]:
                    start, period = min(place, other), abs(place - other)
                    if length >= max((exponent - 1) * period, least - period) and before[place] != before[other]:
                        end = start + period + length
                        runs[start, end] = min(period, runs.get((start, end), period))
            for place in small:
                insort(large, place)
            open_intervals[-1] = upper, large

    for place, length in zip(order, lengths):
        close(length)
        open_intervals.append((length, [place]))
    close(0)
    return runs


def find_runs(words: np.ndarray, text_starts: np.ndarray, exponent: int, least: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs, by start, then period.

    ``words`` are numbers of words; text ``i`` has those from ``text_starts[i]`` to ``text_starts[i + 1]``.
    """
    text = owners(text_starts)
    starts, ends = text_starts[text], text_starts[text + 1]
    # The fewest words that a run's first and second period can have in common.
    shared = min(max((exponent - 1) * q, least - q) for q in range(1, max(least, 2)))
    if len(words) < 2:
        return np.empty((0, 3), np.int64)
    order, joined, before = branching(words, starts, ends, suffix_order(words, ends), shared)
    lengths = shared_lengths(words, ends, order, joined, shared)
    runs = maximal_pairs(order.tolist(), lengths.tolist(), before, exponent, least)
    return np.array(sorted((s, e - s, q) for (s, e), q in runs.items()), np.int64).reshape(-1, 3)


def periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", exponent: int = 4, least: int = 6) -> DataFrame:
    """``(id, runs, collapsed)`` of each document.

    A run is a stretch of at least ``least`` words and ``exponent`` (2 or more)
    periods in which words a period apart are equal, as long as it can be; its period is the smallest one. ``start``
    counts words from 0. ``collapsed`` has the words joined by blanks, without those that repeat a run's first period.
    NULL and empty texts have no runs and an empty ``collapsed``. Every row is judged by itself, also where ids repeat.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("runs", T.ArrayType(T._parse_datatype_string(RUN))), T.StructField("collapsed", T.StringType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text", SLICE_BYTES):
            text_starts, words = split_words(part.column("text"))
            found = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), text_starts, exponent, least)
            start, length, period = found.T
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            keep = np.cumsum(change[:-1]) == 0
            kept = np.concatenate([[0], np.cumsum(keep)])[text_starts]
            text = np.searchsorted(text_starts, start, "right") - 1
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)), pa.int32()),
                                             pa.StructArray.from_arrays([pa.array(v) for v in (start - text_starts[text], length, period)], ["start", "length", "period"]))
            collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept, pa.int32()), words.filter(pa.array(keep))), pa.scalar(" ", pa.large_string()))
            yield pa.RecordBatch.from_arrays([part.column("id"), lists, collapsed.cast(pa.string())], ["id", "runs", "collapsed"])

    return rows.mapInArrow(search, schema).withColumnRenamed("id", id_column)
