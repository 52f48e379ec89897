"""Token files compressed by Re-Pair grammars, readable from any position.

A file is a Parquet folder whose rows are shards: the tokens of consecutive
documents in ascending order of id. Frequent pairs of symbols are replaced by
new symbols again and again; the shard keeps these rules, the length in tokens
that each new symbol stands for, and the symbols left. With the lengths, a
range of tokens is decoded without the rest of the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.llm.encoding import encoder
from farelane.llm.words import byte_slices

SHARD_BYTES = 8 << 20
# Symbols that 2 and 4 bytes can number.
NARROW, WIDE = 1 << 16, 1 << 32
# Rounds of replacement, pairs replaced in one round, and how often a pair must occur.
ROUNDS, PAIRS, LEAST = 8, 2000, 16


def compress(tokens: np.ndarray, limit: int = WIDE) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """First rule's number, rules as symbol pairs, tokens behind each rule, and the symbols left.

    Symbols below the first rule's number are tokens; rules are numbered below
    ``limit``. Each round counts all
    neighbouring pairs and replaces the most frequent ones from left to right.
    """
    first = int(tokens.max()) + 1 if len(tokens) else 0
    # A pair is one number, twice as wide as a symbol.
    symbol, pair, bits = (np.uint16, np.uint32, 16) if limit <= NARROW else (np.uint32, np.uint64, 32)
    symbols, rules, lengths = tokens.astype(symbol), np.empty((0, 2), np.uint32), np.empty(0, np.int64)
    for _ in range(ROUNDS):
        room = min(PAIRS, limit - first - len(rules))
        if room <= 0 or len(symbols) < 2:
            break
        pairs = np.sort(symbols[:-1].astype(pair) << pair(bits) | symbols[1:])
        runs = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1], [True]]))
        times = np.diff(runs)
        often = np.flatnonzero(times >= LEAST)
        chosen = pairs[runs[often[np.argsort(-times[often], kind="stable")[:room]]]]
        if not len(chosen):
            break
        left, right = (chosen >> pair(bits)).astype(np.int64), (chosen & pair((1 << bits) - 1)).astype(np.int64)
        # Numbers of the symbols that begin or end a chosen pair, and a table from both to the rule.
        size = first + len(rules)
        begins, ends = np.zeros(size, np.int64), np.zeros(size, np.int64)
        lefts, rights = np.unique(left), np.unique(right)
        begins[lefts], ends[rights] = np.arange(1, len(lefts) + 1) * (len(rights) + 1), np.arange(1, len(rights) + 1)
        table = np.zeros((len(lefts) + 1) * (len(rights) + 1), np.uint16)
        table[begins[left] + ends[right]] = np.arange(1, len(chosen) + 1)
        places = symbols.astype(np.int64)
        rule = table[begins[places[:-1]] + ends[places[1:]]]
        at = np.flatnonzero(rule)
        start = np.concatenate([[True], np.diff(at) > 1])
        at = at[(at - at[start][np.cumsum(start) - 1]) % 2 == 0]  # overlapping pairs: every other one
        of = np.concatenate([np.ones(first, np.int64), lengths])
        symbols[at] = rule[at] + np.int64(size - 1)
        symbols = np.delete(symbols, at + 1)
        rules, lengths = np.vstack([rules, np.column_stack([left, right]).astype(np.uint32)]), np.concatenate([lengths, of[left] + of[right]])
    return first, rules, lengths, symbols.astype(np.uint32)


def symbol_width(first: int, rules: np.ndarray) -> int:
    """Bytes of a symbol in a shard with these rules."""
    return 2 if first + len(rules) <= NARROW else 4


def compress_shard(tokens: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """As ``compress``, with the number of rules that makes the shard smallest.

    Where token ids leave too few 2-byte numbers for all rules, this is either
    as many rules as fit, or all rules and symbols of 4 bytes.
    """
    first = int(tokens.max(initial=0)) + 1
    if first + ROUNDS * PAIRS <= NARROW:
        return compress(tokens, NARROW)
    shards = [compress(tokens, limit) for limit in (NARROW, WIDE) if first <= limit]
    return min(shards, key=lambda s: symbol_width(*s[:2]) * (s[1].size + len(s[3])) + s[2].nbytes)


def expand(first: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The tokens that ``symbols`` stand for."""
    while len(at := np.flatnonzero(symbols >= first)) and len(rules):
        pair = rules[symbols[at] - first]
        grown = np.insert(symbols, at + 1, pair[:, 1])
        grown[at + np.arange(len(at))] = pair[:, 0]
        symbols = grown
    return symbols


def decode(first: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, start: int = 0, end: int | None = None) -> np.ndarray:
    """Tokens ``start`` to ``end`` of a shard; only symbols that reach into the range are expanded."""
    lengths = np.concatenate([np.ones(first, np.int64), lengths])
    ends = np.cumsum(lengths[symbols])
    end = int(ends[-1]) if len(ends) and end is None else end or 0
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
    part = symbols[low:high]
    if not len(part) or end <= start:
        return np.empty(0, np.uint32)
    # Each distinct symbol is expanded once, then copied to its places.
    held = np.zeros(len(lengths), bool)
    held[part] = True
    used, offset = np.flatnonzero(held), np.cumsum(np.where(held, lengths, 0)) - lengths
    flat, offset, sizes = expand(first, rules, used), offset[part], lengths[part]
    at = np.repeat(offset - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    before = int(ends[low] - sizes[0])
    return flat[at][start - before : end - before].astype(np.uint32)


def _unpack(shard: dict) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    kind = f"<u{shard['width']}"
    return (shard["first_rule"], np.frombuffer(shard["rules"], kind).reshape(-1, 2).astype(np.uint32), np.frombuffer(shard["rule_lengths"], "<i8"),
            np.frombuffer(shard["symbols"], kind).astype(np.uint32))


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, end it with ``end_id`` and write token files to ``path``.

    Documents are in ascending order of id, NULL first, rows sharing an id in
    order of their texts' hashes. NULL and empty texts have only the end id.
    Fails if ``path`` exists.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    order = [F.col("id").asc_nulls_first(), F.col("tie")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    fields = {"part": T.IntegerType(), "shard": T.IntegerType(), "part_start": T.LongType(), "n_tokens": T.LongType(), "ids": T.ArrayType(rows.schema["id"].dataType),
              "sizes": T.ArrayType(T.IntegerType()), "first_rule": T.IntegerType(), "width": T.IntegerType(), "rules": T.BinaryType(), "rule_lengths": T.BinaryType(), "symbols": T.BinaryType()}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for number, texts in enumerate(byte_slices(batches, "text", SHARD_BYTES)):
            sizes, ids = encoder(tokenizer).ids(texts.column("text"))
            ends = np.cumsum(sizes + 1)
            tokens = np.full(ends[-1], end_id, np.uint32)
            own = np.ones(len(tokens), bool)
            own[ends - 1] = False
            tokens[own] = ids
            first, rules, lengths, symbols = compress_shard(tokens)
            width = symbol_width(first, rules)
            ids_list = pa.ListArray.from_arrays(pa.array([0, texts.num_rows], pa.int32()), texts.column("id"))
            values = [part, number, start, len(tokens), None, (sizes + 1).tolist(), first, width, rules.astype(f"<u{width}").tobytes(), lengths.astype("<i8").tobytes(), symbols.astype(f"<u{width}").tobytes()]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), None, pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) if k else ids_list for v, k in zip(values, kinds)], list(fields))
            start += len(tokens)
        pa.default_memory_pool().release_unused()  # the worker may wait long for its next task

    rows.select("id", "text").mapInArrow(pack, T.StructType([T.StructField(n, k) for n, k in fields.items()])).write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of token files, with ``start``: the tokens of all shards before."""
    shards = spark.read.parquet(path)
    # One row per writing task.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return shards.join(F.broadcast(parts.select("part", before.alias("before"))), "part").withColumn("start", F.col("before") + F.col("part_start")).drop("before", "part_start")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, n_tokens, tokens)`` of each document; ``tokens`` as little-endian 32-bit numbers."""
    shards = read_shards(spark, path)
    columns = [c for c in shards.columns if c not in ("part", "shard")]
    schema = T.StructType([T.StructField("id", shards.schema["ids"].dataType.elementType), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("tokens", T.BinaryType())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {c: batch.column(c)[row] for c in columns}
                sizes = shard["sizes"].values.to_numpy()
                ends = np.cumsum(sizes, dtype=np.int64)
                tokens = decode(*_unpack({c: v.as_py() for c, v in shard.items() if c not in ("ids", "sizes")})).astype("<u4")
                at = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32).tobytes())
                texts = pa.Array.from_buffers(pa.binary(), len(ends), [None, at, pa.py_buffer(tokens.tobytes())])
                yield pa.RecordBatch.from_arrays([shard["ids"].values, pa.array(shard["start"].as_py() + ends - sizes), pa.array(sizes, pa.int64()), texts], schema.names)

    return shards.select(*columns).mapInArrow(unpack, schema)


def read_range(spark: SparkSession, path: str, start: int, end: int) -> np.ndarray:
    """Tokens ``start`` to ``end`` of the whole file, from the shards that hold them."""
    near = read_shards(spark, path).where((F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)).orderBy("start")
    parts = [decode(*_unpack(s.asDict()), max(0, start - s["start"]), min(s["n_tokens"], end - s["start"])) for s in near.toLocalIterator()]
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)
