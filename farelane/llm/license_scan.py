"""License notices in texts, found by an exact set-similarity join with templates.

Texts are cut into overlapping blocks of words, so that each stretch as long as a
template lies whole in one. A block matches when it holds a given share of a
template's distinct words. Words are numbered by how often the whole corpus
uses them, rarest first. Three filters then leave few pairs to compare, and lose
none: a template and a matching block share a word among the template's rarest
ones (prefix), the block has enough words (length), and enough words follow in
both from the rarest shared one on (position).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.llm.staging import staged
from farelane.llm.words import byte_slices, owners, split_words
from farelane.operators.joins import broadcast_if_bounded


class Template(NamedTuple):
    """A notice, the share of its words that a block must hold, and whether these must stand one after another."""

    label: str
    text: str
    containment: float = 0.8
    consecutive: bool = False


# Short forms that name a license wherever they stand.
PHRASES = (
    Template("mit", "under the mit license", 1.0, True),
    Template("apache-2", "apache license version 2", 1.0, True),
    Template("cc-by-nc", "cc by nc", 1.0, True),
)

# Usual notices of well-known licenses.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
             "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    Template("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Template("apache-2", "Licensed under the Apache License, Version 2.0"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Template("gpl", "This work is licensed under the GNU General Public License, version 3"),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    Template("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
)

# ASCII letters in lower case, digits as they are, other ASCII characters as blanks.
PLAIN = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by its lower-case words, parted by white space.

    A word is a run of ASCII letters and digits and of characters beyond ASCII.
    """
    for batch in batches:
        text = batch.column("text")
        valid, ends, data = text.buffers()
        changed = pa.Array.from_buffers(text.type, len(text), [valid, ends, pa.py_buffer((data or b"") and data.to_pybytes().translate(PLAIN))], offset=text.offset)
        yield batch.set_column(batch.schema.get_field_index("text"), "text", changed)


def template_words(text: str) -> list[str]:
    return text.encode().translate(PLAIN).decode().split()


def words_by_frequency(rows: DataFrame, words: Sequence[str]) -> list[str]:
    """``words`` from the rarest to the most frequent in all texts of ``rows``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known = np.zeros(len(words), np.int64), pa.array(words, pa.large_string())
        for part in byte_slices(plain(batches), "text"):
            number = pc.index_in(split_words(part.column("text"))[1], known).drop_null()
            total += np.bincount(number.to_numpy(), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], ["word", "n"])

    found = rows.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    times = {r["word"]: r["n"] for r in found.collect()}  # one row for each word of the templates
    return [w for _, w in sorted((times.get(i, 0), w) for i, w in enumerate(words))]


def least_shared(template: Template, n: int) -> int:
    return max(1, math.ceil(template.containment * n - 1e-9))


def block_size(template: Template) -> int:
    """Words of a block for this template: a power of two that is at least twice its length, less two."""
    return 1 << max(1, 2 * len(template_words(template.text)) - 3).bit_length()


def cut_blocks(rows: DataFrame, words: Sequence[str], rare: dict[int, list[int]]) -> DataFrame:
    """Number of words of each text, and its blocks that hold a ``rare`` word of their size.

    Blocks of ``size`` words start every half size; ``words`` has the number of each
    word, -1 for one that no template has.
    """
    block = "array<struct<size:int,start:bigint,words:array<int>>>"
    schema = T.StructType([*rows.select("row", "id").schema.fields, T.StructField("n_words", T.LongType()), T.StructField("blocks", T._parse_datatype_string(block))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(words, pa.large_string())
        for part in byte_slices(plain(batches), "text"):
            starts, split = split_words(part.column("text"))
            number = pc.fill_null(pc.index_in(split, known), -1).to_numpy()
            text, found = owners(starts), [[] for _ in range(part.num_rows)]
            for size, chosen in rare.items():
                at = np.flatnonzero(np.isin(number, chosen))
                half = (at - starts[text[at]]) // (size // 2)
                for i, k in sorted({(i, k) for i, h in zip(text[at].tolist(), half.tolist()) for k in (h - 1, h) if k >= 0}):
                    start = k * (size // 2)
                    held = number[starts[i] + start : min(starts[i] + start + size, starts[i + 1])]
                    found[i].append({"size": size, "start": start, "words": held.tolist()})
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("id"), pa.array(np.diff(starts)), pa.array(found, pa.list_(pa.struct(
                [("size", pa.int32()), ("start", pa.int64()), ("words", pa.list_(pa.int32()))])))], schema.names)

    return rows.mapInArrow(cut, schema)


def find_licenses(documents: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_words, matches)`` of each document.

    A match is a block of ``size`` words from word ``start`` on that holds the share ``containment`` of the
    distinct words of template number ``template``. ``places`` are the starts of the template itself, word by word, in the
    block's first half; a template whose words must be consecutive only matches with a place, so each place is in one match.
    NULL and empty texts have no words and matches. Rows that share an id are results each.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    ordered = words_by_frequency(rows, sorted({w for t in templates for w in template_words(t.text)}))
    number = {w: i for i, w in enumerate(ordered)}

    listed, rare = [], {}
    for i, t in enumerate(templates):
        phrase = [number[w] for w in template_words(t.text)]
        held, size = sorted(set(phrase)), block_size(t)
        need = least_shared(t, len(held))
        listed.append((i, size, phrase, held, need, t.consecutive))
        rare.setdefault(size, set()).update(held[: len(held) - need + 1])
    index = spark.createDataFrame(listed, "template int, size int, phrase array<int>, held array<int>, need int, consecutive boolean")
    index = index.select("*", F.posexplode(F.expr("slice(held, 1, size(held) - need + 1)")).alias("at", "word"))

    cut = staged(cut_blocks(rows.select(F.monotonically_increasing_id().alias("row"), "*"), ordered, {s: sorted(w) for s, w in rare.items()}), "license-blocks")
    blocks = cut.select("row", F.explode("blocks").alias("b")).select("row", "b.*").withColumn("own", F.expr("array_sort(array_distinct(filter(words, w -> w >= 0)))"))
    pairs = blocks.select("*", F.posexplode("own").alias("own_at", "word")).join(broadcast_if_bounded(index), ["size", "word"])
    pairs = pairs.where("size(own) >= need and least(size(own) - own_at, size(held) - at) >= need")
    # The rarest shared word stands for the pair, so each is compared once.
    shared = pairs.withColumn("common", F.array_intersect("own", "held")).where("size(common) >= need and common[0] = word")
    places = F.expr("transform(filter(sequence(0, size div 2 - 1), i -> slice(words, i + 1, size(phrase)) = phrase), i -> start + i)")
    matches = shared.withColumn("places", places).where("not consecutive or size(places) > 0")
    match = F.struct("start", "size", "template", (F.size("common") / F.size("held")).alias("containment"), "places")
    found = matches.groupBy("row").agg(F.array_sort(F.collect_list(match)).alias("matches"))
    none = F.array().cast(found.schema["matches"].dataType)
    return cut.select("row", F.col("id").alias(id_column), "n_words").join(found, "row", "left").select(id_column, "n_words", F.coalesce("matches", none).alias("matches"))
