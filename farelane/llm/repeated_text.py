"""Removal of long repeated strings, across and within documents.

A byte goes if a string of 100 bytes that covers it also starts earlier in the
corpus. Sorting all suffixes would show such strings side by side, but takes
many rows for each byte. Here a cover of the text is sampled instead: in every
string of 100 bytes, the 32 bytes with the smallest hash. As the text itself
decides, equal strings have their sample at the same place, so that

1. neighbouring strings with one sample form a run, and a sampled triple (first
   string, last string, place of the sample) names the whole run;
2. runs are sorted by sample and name: every run but the earliest of its name is
   repeated as a whole, and a run whose sample has one name only is not at all;
3. runs whose sample has several names agree in part; they are cut into shorter
   runs, down to single strings, and compared again.

The result is that of comparing all strings, by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial as partial_function

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.llm.staging import staged
from farelane.llm.words import byte_slices
from farelane.operators.joins import broadcast_if_bounded

LENGTH, GRAM = 100, 32
# Bytes of text hashed at a time; each takes about 100 bytes of memory meanwhile.
SLICE = 1 << 20
# Most strings in a run, from one comparison to the next.
BLOCKS = (128, 8, 1)
# A place in a text as one number: version of the text, start, and further strings that follow.
VERSION_BITS, SPAN_BITS = 24, 7


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two hashes in order."""
    x = (a * np.uint64(0x9E3779B97F4A7C15)) ^ b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def string_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the 32, of the 64 and of the 100 bytes from each place on."""
    h, found = mix(np.arange(256, dtype=np.uint64), np.full(256, 77, np.uint64))[data], []
    for step in (1, 2, 4, 8, 16, 32, LENGTH - 64):
        h = mix(h[:-step], h[step:])
        found.append(h)
    return found[4], found[5], found[6]


def sampled_strings(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes as ``string_hashes``, then the strings inside one text and the place of each one's sample.

    ``ends`` are the ends of the texts that ``data`` joins.
    """
    if len(data) < LENGTH:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.uint64, np.int64, np.int64))
    gram, middle, whole = string_hashes(data)
    bits = np.uint64(len(gram).bit_length())
    least = gram >> bits << bits | np.arange(len(gram), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 32, LENGTH - GRAM + 1 - 64):
        least = np.minimum(least[:-step], least[step:])
    inside = np.ones(len(whole), bool)
    for end in ends:
        inside[max(0, end - LENGTH + 1) : end] = False
    at = np.flatnonzero(inside)
    return gram, middle, whole, at, (least[at] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)


def named_runs(gram: np.ndarray, middle: np.ndarray, whole: np.ndarray, at: np.ndarray, sample: np.ndarray, block: int) -> tuple[np.ndarray, ...]:
    """Key, name, first string and further strings of each run of strings ``at``.

    A run has one sample and ends where the distance to it is a multiple of
    ``block``. The key is what all strings of such a block have in common, so
    equal strings are in runs with the same key.
    """
    part = (sample - at) // block
    new = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(sample) != 0) | (np.diff(part) != 0)])[: len(at)]
    first, last = at[new], at[np.append(np.flatnonzero(new)[1:], len(at)) - 1] if len(at) else at
    if block > LENGTH:
        key = gram[sample[new]]
    else:
        end = sample[new] - part[new] * block
        key = mix(middle[end], middle[end - block + 1 + LENGTH - 64])
    place = ((sample[new] - first) << 8 | (last - first)).astype(np.uint64)
    return key, mix(key, mix(mix(whole[first], whole[last]), place)), first, last - first


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int]]:
    """Texts as bytes with their ends; texts over the slice size in overlapping pieces, with the start of each."""
    for part in byte_slices(batches, "text", SLICE):
        data = np.frombuffer(b"".join(part.column("text").to_pylist()), np.uint8)
        if part.num_rows > 1:
            yield part, data, np.cumsum(pc.binary_length(part.column("text")).to_numpy(), dtype=np.int64), 0
        else:
            for start in range(0, max(1, len(data) - LENGTH + 1), SLICE):
                piece = data[start : start + SLICE + LENGTH - 1]
                yield part, piece, np.array([len(piece)]), start


def _rows(part: pa.RecordBatch, ends: np.ndarray, start: int, key: np.ndarray, name: np.ndarray, first: np.ndarray, more: np.ndarray) -> pa.RecordBatch:
    """Rows ``(key, name, id, at)``; all but the earliest of a name get no name and a key of their own.

    They are known to be repeated, so that however often a string occurs, its
    group gets one row from each slice.
    """
    text = np.searchsorted(ends, first, "right")
    starts = np.concatenate([[0], ends[:-1]])
    version = part.column("version").to_numpy()[text].astype(np.int64)
    at = (version << (31 + SPAN_BITS)) | ((first - starts[text] + start) << SPAN_BITS) | more
    order = pc.sort_indices(pa.table([part.column("id"), part.column("version")], ["id", "version"]), sort_keys=[("id", "ascending"), ("version", "ascending")], null_placement="at_start").to_numpy()
    same = pa.table([part.column("id"), part.column("version")], ["id", "version"]).take(pa.array(order)).to_pylist()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum([0] + [a != b for a, b in zip(same, same[1:])])
    by = np.lexsort((at, rank[text], name))
    opens = np.concatenate([[True], name[by][1:] != name[by][:-1]])
    head = by[opens][np.cumsum(opens) - 1]
    later = np.empty(len(by), bool)
    later[by] = (rank[text][by] != rank[text][head]) | (at[by] != at[head])
    key = np.where(later, mix(name, at.astype(np.uint64)), key)
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(name.view(np.int64), mask=later), part.column("id").take(pa.array(text)), pa.array(at)], ["key", "name", "id", "at"])


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's bytes without repeated strings: ``(id, n_bytes, spans, kept)``.

    ``spans`` lists start and end of the removed runs; ``kept`` is binary, as a
    run may end inside a character. Earlier means a smaller id, or an earlier
    start in the same document. NULL texts are empty; texts under 100 bytes
    stay whole. Repeated rows count as one document and share its result; rows
    that share an id only are documents in order of their texts' hashes.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"), text.cast("binary").alias("text"), F.xxhash64(text).bitwiseAND(F.lit((1 << VERSION_BITS) - 1)).alias("version"))
    id_field = rows.schema["id"]
    named = T.StructType([T.StructField("key", T.LongType()), T.StructField("name", T.LongType()), id_field, T.StructField("at", T.LongType())])

    def runs(block: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, ends, start in _pieces(batches):
            *hashes, at, sample = sampled_strings(data, ends)
            if "open" in part.schema.names:
                wanted = _covered(part, ends, start, len(data))[at]
                at, sample = at[wanted], sample[wanted]
            if len(at):
                yield _rows(part, ends, start, *named_runs(*hashes, at, sample, block))

    place, repeated, partial = F.struct("id", "at"), None, rows
    of_key, of_name = Window.partitionBy("key"), Window.partitionBy("key", "name")
    for block in BLOCKS:
        marked = partial.mapInArrow(partial_function(runs, block), named).withColumn("several", F.min("name").over(of_key) != F.max("name").over(of_key))
        marked = marked.withColumn("again", F.col("name").isNull() | (F.min(place).over(of_name) != place))
        marked = staged(marked.where("again or several" if block > 1 else "again").select("id", "at", "again"), "repeated-runs")
        again = marked.where("again").select("id", "at")
        repeated = again if repeated is None else repeated.unionByName(again)
        opened = marked.where("not again").groupBy("id").agg(F.collect_set("at").alias("open")).withColumnRenamed("id", "of")
        ids = broadcast_if_bounded(opened.select(F.col("of").alias("with")))
        some = rows.join(ids, F.col("id").eqNullSafe(F.col("with")), "left_semi")
        partial = some.join(opened, some["id"].eqNullSafe(opened["of"])).drop("of")
    repeated = repeated.groupBy("id").agg(F.collect_set("at").alias("again")).withColumnRenamed("id", "of")
    full = rows.join(repeated, rows["id"].eqNullSafe(repeated["of"]), "left").select("id", "text", "version", F.coalesce("again", F.array().cast("array<long>")).alias("again"))
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    result = T.StructType([id_field, T.StructField("n_bytes", T.LongType()), T.StructField("spans", T.ArrayType(span)), T.StructField("kept", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text", SLICE):
            sizes, spans, kept = [], [], []
            for data, version, again in zip(part.column("text"), part.column("version").to_pylist(), part.column("again")):
                data = data.as_py()
                of, low, more = _place(again.values.to_numpy())
                found = merged(low[of == version], more[of == version])
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in found])
                edges = [0, *(x for s in found for x in s), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())], result.names)

    return full.mapInArrow(cut, result).withColumnRenamed("id", id_column)


def _covered(part: pa.RecordBatch, ends: np.ndarray, start: int, size: int) -> np.ndarray:
    """Whether each of ``size`` strings is in one of the runs that ``open`` lists."""
    owner = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column("open")).to_numpy())
    version, low, more = _place(part.column("open").flatten().to_numpy())
    low = low - start + np.concatenate([[0], ends[:-1]])[owner]
    own = (version == part.column("version").to_numpy()[owner]) & (low >= 0) & (low + more < size)
    change = np.bincount(low[own], minlength=size + 1) - np.bincount(low[own] + more[own] + 1, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def _place(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Version, start and further strings from places as packed in ``at``."""
    return at >> (31 + SPAN_BITS), (at >> SPAN_BITS) & ((1 << 31) - 1), at & ((1 << SPAN_BITS) - 1)


def merged(low: np.ndarray, more: np.ndarray) -> list[tuple[int, int]]:
    """Bytes covered by strings at ``low`` and the ``more`` places after it, as maximal runs."""
    if not len(low):
        return []
    order = np.argsort(low)
    low, reach = low[order], np.maximum.accumulate((low + more)[order] + LENGTH)
    new = np.concatenate([[True], low[1:] > reach[:-1]])
    return list(zip(low[new].tolist(), reach[np.append(np.flatnonzero(new)[1:] - 1, len(low) - 1)].tolist()))
