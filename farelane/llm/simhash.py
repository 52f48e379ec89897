"""SimHash near-duplicates by exact, tiled comparison of fingerprints.

Equal fingerprints are merged first. The rest are laid out in tiles by the bit
counts of four 16-bit parts: two fingerprints can differ in at most ``radius``
bits only if these counts differ by no more than ``radius`` in sum, so all
other pairs of tiles are skipped. Within a pair of tiles, numpy compares every
fingerprint with every other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.llm.components import connected_components
from farelane.llm.staging import staged
from farelane.llm.words import byte_slices

SEED = 42
TILE = 8192
PARTS, PART_BITS = 4, 16
BLOCK = 1 << 20


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text's word shingles as an unsigned 64-bit number.

    Words are lower-cased in A-Z only. A text with fewer words than a shingle
    has one shingle of all its words; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([digest(join(run), SEED) for run in runs], ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """``(id, code)`` per row of ``documents``; the code is the fingerprint as a signed long."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").cast("binary").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("code", T.LongType())])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text"):
            codes = np.fromiter((fingerprint(t.as_py(), shingle) for t in part.column("text")), np.uint64, part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(codes.view(np.int64))], ["id", "code"])

    return rows.mapInArrow(mark, schema)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as ``a[i]``-``b[i]`` do, fewer than there are nodes."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right, top = ends[: len(a)], ends[len(a) :], np.arange(len(nodes))
    while True:
        high, low = np.maximum(top[left], top[right]), np.minimum(top[left], top[right])
        apart = high != low
        if not apart.any():
            below = np.flatnonzero(top != np.arange(len(nodes)))
            return nodes[below], nodes[top[below]]
        left, right = left[apart], right[apart]
        np.minimum.at(top, high[apart], low[apart])
        while (top != top[top]).any():
            top = top[top]


def compare_tiles(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of two tiles that differ in 1 to ``radius`` bits."""
    step, found_a, found_b = max(1, BLOCK // max(1, len(b))), np.empty(0, np.uint64), np.empty(0, np.uint64)
    for start in range(0, len(a), step):
        rows = a[start : start + step]
        apart = np.bitwise_count(rows[:, None] ^ b[None, :])
        i, j = np.nonzero((apart <= radius) & (apart > 0))
        found_a, found_b = np.concatenate([found_a, rows[i]]), np.concatenate([found_b, b[j]])
        if len(found_a) > len(a) + len(b):
            found_a, found_b = forest(found_a, found_b)
    return found_a, found_b


def near_steps(radius: int) -> list[int]:
    """Differences of cell numbers between cells that may hold linked fingerprints.

    One of each pair of opposite steps, and 0 for a cell with itself.
    """
    steps = [s for s in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, s)) <= radius and s >= (0,) * PARTS]
    return [sum(x * CELL_BASE**i for i, x in enumerate(reversed(s))) for s in steps]


# Part counts 0..16 with room on either side, so that steps never wrap into another cell.
CELL_BASE = 3 * PART_BITS


def near_links(codes: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``code``s within ``radius`` bits.

    Pairs in one tile pair are thinned to a forest: what they connect stays
    connected, while dense groups do not multiply.
    """
    parts = [F.bit_count(F.shiftrightunsigned("code", PART_BITS * i).bitwiseAND(F.lit((1 << PART_BITS) - 1))) for i in range(PARTS)]
    cell = sum((p.cast("long") * CELL_BASE**i for i, p in enumerate(parts)), F.lit(0).cast("long"))
    placed = codes.select("code", cell.alias("cell"))
    # At most 17 ** 4 cells exist, whatever the number of rows.
    cells = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiles = staged(
        placed.join(F.broadcast(cells), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("code"), F.col("tiles")).cast("int").alias("tile"))
        .agg(F.collect_list("code").alias("codes")), "simhash-tiles")
    cells = tiles.groupBy("cell").agg((F.max("tile") + 1).alias("tiles"))
    near = (
        tiles.select("cell", "tile", F.col("codes").alias("a"), F.explode(F.array(*[F.lit(s).cast("long") for s in near_steps(radius)])).alias("step"))
        .withColumn("to", F.col("cell") + F.col("step"))
        .join(F.broadcast(cells.select(F.col("cell").alias("to"), "tiles")), "to")
        .withColumn("to_tile", F.explode(F.sequence(F.when(F.col("step") == 0, F.col("tile")).otherwise(0), F.col("tiles") - 1)))
        .select("a", "to", "to_tile"))
    pairs = near.join(tiles.select(F.col("cell").alias("to"), F.col("tile").alias("to_tile"), F.col("codes").alias("b")), ["to", "to_tile"]).select("a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column("a"), batch.column("b")):
                x, y = (c.values.to_numpy().view(np.uint64) for c in (a, b))
                found = compare_tiles(x, y, radius)
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(f.view(np.int64)) for f in found], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Fingerprint and group of each document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that links reach, the row's own
    included. Texts without words have fingerprint 0 and are linked by it like
    any other. Rows sharing an id are rows of the result each; NULL ids are
    kept but never name a group unless it has no other id.
    """
    marked = staged(fingerprints(documents, id_column, text_column, shingle), "simhash-codes")
    codes = marked.groupBy("code").agg(F.min("id").alias("first"))
    reached = connected_components(near_links(codes.select("code"), radius))
    grouped = codes.join(reached, codes["code"] == reached["node"], "left").select("code", "first", F.coalesce("component", "code").alias("component"))
    grouped = staged(grouped, "simhash-groups")
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "component").select("code", "component_id")
    return marked.join(named, "code").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
