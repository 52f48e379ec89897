"""Benchmark decontamination by spaced seeds.

A seed is a mask over consecutive words that reads some positions and ignores
the others, so that a passage with replaced words still hits. Training text
and benchmark items are joined on the masked hashes; around each hit the words
themselves are compared at the same alignment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.llm.staging import staged
from farelane.llm.words import PUNCTUATION, byte_slices, owners, split_words
from farelane.operators.joins import broadcast_if_bounded

MIN_OVERLAP, MIN_EQUAL = 13, 0.8
# Bytes of texts searched at a time.
SLICE_BYTES = 8 << 20
# Words that an item needs to be searched.
MIN_WORDS = 8
# Masks by the words of a passage; 1 reads a word, 0 ignores it. Wherever a fifth of the words is replaced,
# one mask of the row still hits. The last row is for all longer passages too; under five words, all must be equal.
MASKS = {
    5: ("1111", "11011", "10111", "11101"),
    6: ("1111", "11011"),
    7: ("11111", "110111", "111011"),
    8: ("111111", "1101111", "11110011", "111010011", "110101011", "110010111"),
}
LONG = max(MASKS)
# Bits of the table of benchmark hashes that every task gets: 2 MB, whatever the benchmark's size.
TABLE_BITS = 1 << 24


def masks_for(n: int, equal: float = MIN_EQUAL) -> tuple[str, ...]:
    """Masks of which one hits any passage of ``n`` words that has the share ``equal`` in common with an item."""
    if equal < MIN_EQUAL:
        # So many equal words stand together somewhere, in longer passages too.
        return ("1" * max(1, math.ceil(equal * n / ((1 - equal) * n + 1) - 1e-9)),)
    return MASKS[min(n, LONG)] if n >= min(MASKS) else ("1" * n,)


def normal_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Words in lower case without punctuation around them, and where each text's start.

    Words of nothing but punctuation stay, as empty strings.
    """
    starts, words = split_words(texts)
    coded = words.dictionary_encode()
    plain = pc.utf8_trim(pc.utf8_lower(coded.dictionary), characters=PUNCTUATION)
    return starts, pa.DictionaryArray.from_arrays(coded.indices, plain)


def word_hashes(words: pa.DictionaryArray) -> np.ndarray:
    """64-bit hash of each word."""
    digest = xxhash.xxh3_64_intdigest
    table = np.fromiter((digest(w) for w in words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    return table[words.indices.to_numpy()]


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words that ``mask`` reads, for each place where it fits."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    key = np.full(n, xxhash.xxh3_64_intdigest(mask), np.uint64)
    for i, reads in enumerate(mask):
        if reads == "1":
            key = (key ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
    return key


def _seeds(rows: DataFrame, masks: dict[str, set[int]], table: np.ndarray | None = None) -> DataFrame:
    """``(id, at, seed)`` of each text: the seeds in ``table``, or without one those of the masks meant for the text's length."""
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("at", T.LongType()), T.StructField("seed", T.LongType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text", SLICE_BYTES):
            starts, words = normal_words(part.column("text"))
            hashed, owner, length = word_hashes(words), owners(starts), np.minimum(np.diff(starts), LONG)
            for mask in masks:
                key = seed_hashes(hashed, mask)
                fits = owner[: len(key)] == owner[len(mask) - 1 :] if len(key) else np.empty(0, bool)
                if table is None:
                    fits &= np.isin(length, list(masks[mask]))[owner[: len(key)]]
                else:
                    slot = key % np.uint64(TABLE_BITS)
                    fits &= (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                at = np.flatnonzero(fits)
                if len(at):
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(owner[at])), pa.array(at - starts[owner[at]]), pa.array(key[at].view(np.int64))],
                        schema.names)

    return rows.mapInArrow(find, schema)


def _table(seeds: DataFrame) -> np.ndarray:
    """The table of benchmark seeds as bits; at most ``TABLE_BITS / 8`` bytes reach the driver."""
    slot = F.col("seed").bitwiseAND(F.lit(TABLE_BITS - 1)) + 1  # Spark's bitmaps count from 1
    part = seeds.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
    table = np.zeros(TABLE_BITS // 8 + 8192, np.uint8)
    for row in part.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        start = (row["bucket"] - 1) * len(bits)
        table[start : start + len(bits)] |= bits
    return table


def best_overlap(document: np.ndarray, item: np.ndarray, shift: int, least: int, equal: float) -> tuple[int, int, int] | None:
    """Longest run of aligned words with enough equal ones: its start in the document, length and equal words.

    ``shift`` is the place in the document of the item's first word. The run
    has ``least`` words (or all of a shorter item's) and at least the share
    ``equal`` of them the same. Replaced words at its ends only count where
    it would be too short without them.
    """
    first, last = max(0, -shift), min(len(item), len(document) - shift)
    same = document[first + shift : last + shift] == item[first:last]
    places, least = np.flatnonzero(same), min(least, len(item))
    if not len(places) or len(same) < least:
        return None
    # Over equal places i <= j, the run i..j holds j - i + 1 equal words among places[j] - places[i] + 1.
    rank = np.arange(len(places))
    gain = rank - equal * places
    lowest = np.minimum.accumulate(gain)
    best = None
    for j in rank:
        i = int(np.searchsorted(-lowest[: j + 1], -(gain[j] + 1 - equal + 1e-9)))
        length = max(int(places[j] - places[min(i, j)]) + 1, least)
        if i <= j and j - i + 1 >= equal * length - 1e-9 and (best is None or length > best[1]):
            best = min(int(places[i]), len(same) - length), length
    if best is None:
        return None
    start, length = best
    return start + first + shift, length, int(same[start : start + length].sum())


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", min_overlap: int = MIN_OVERLAP, min_equal: float = MIN_EQUAL,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Benchmark passages inside documents, one row per document and item.

    A passage counts if a run of at least ``min_overlap`` words (all words of a
    shorter item), at one alignment, has the share ``min_equal`` of its words
    in common with the item. Items under ``min_words`` words, such as "Yes", are not
    searched: such words stand in many texts that never saw the benchmark. Case and punctuation around words are ignored.
    NULL and empty texts on either side match nothing; items with equal texts
    are reported by the smallest id; repeated documents are found each, under
    their common id once. A NULL id is an id like any other.
    """
    # Ids are wrapped, so that NULL ids join like any other.
    rows = documents.select(F.struct(F.col(id_column).alias("of")).alias("id"), F.col(text_column).cast("string").alias("text"))
    items = staged(benchmark.where(F.trim(item_text_column) != "").groupBy(F.col(item_text_column).alias("text"))
                   .agg(F.struct(F.min(item_column).alias("of")).alias("id")).select("id", "text"), "benchmark-items")
    words = F.size(F.filter(F.split("text", r"[ \t\n\x0B\f\r]+"), lambda w: w != ""))
    items = items.where(words >= min_words)
    masks = {}  # and the lengths of the items that each is for
    for (length,) in items.select(F.least(words, F.lit(LONG))).distinct().collect():
        for n in range(max(1, min(min_overlap, length)), length + 1):
            for mask in masks_for(n, min_equal):
                masks.setdefault(mask, set()).add(length)
    known = staged(_seeds(items, masks), "benchmark-seeds")
    hits = _seeds(rows, masks, _table(known))
    joined = hits.join(broadcast_if_bounded(known.select(F.col("id").alias("item"), F.col("at").alias("item_at"), "seed")), "seed")
    found = staged(joined.groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).agg(F.count("*").alias("hits")), "benchmark-hits")
    per_item = found.groupBy("id", "item").agg(F.collect_set("shift").alias("shifts"))
    texts = rows.join(broadcast_if_bounded(found.select("id").distinct()), "id", "left_semi")
    pairs = (texts.join(per_item, "id").withColumnRenamed("text", "document")
             .join(broadcast_if_bounded(items.select(F.col("id").alias("item"), F.col("text").alias("item_text"))), "item")
             .select("id", "item", "document", "item_text", "shifts"))
    schema = T.StructType([pairs.schema["id"], pairs.schema["item"], *[T.StructField(c, T.LongType()) for c in ("start", "n_words", "n_equal")]])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "document"):
            out = []
            for row in range(part.num_rows):
                both = pa.concat_arrays([part.column(c).slice(row, 1) for c in ("document", "item_text")])
                starts, words = normal_words(both)
                codes = pc.index_in(words.dictionary_decode(), words.dictionary.unique()).to_numpy()
                runs = (best_overlap(codes[: starts[1]], codes[starts[1] :], s, min_overlap, min_equal) for s in part.column("shifts")[row].as_py())
                if best := max((r for r in runs if r), key=lambda r: (r[2], -r[0]), default=None):
                    out.append((row, *best))
            if out:
                row, *columns = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), part.column("item").take(pa.array(row)), *[pa.array(c, pa.int64()) for c in columns]],
                    schema.names)

    found = pairs.mapInArrow(verify, schema).groupBy("id", "item").agg(F.max(F.struct("n_equal", "n_words", "start")).alias("best"))
    return found.select(F.col("id.of").alias(id_column), F.col("item.of").alias(item_column), "best.start", "best.n_words", "best.n_equal")
