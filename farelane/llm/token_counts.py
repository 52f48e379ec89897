"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.llm.encoding import encoder
from farelane.llm.words import byte_slices


def count_tokens(
    documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 2048
) -> DataFrame:
    """Bytes and tokens of each text, and whether it exceeds ``limit`` tokens.

    ``tokenizer`` is a vocabulary file present on every worker. Texts are
    encoded in Arrow slices of even bytes and split where no token can reach
    across; only lengths leave the task. NULL and empty texts have 0 tokens;
    repeated rows are counted each; an empty table gives an empty result.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text"):
            texts = part.column("text")
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), n_bytes, pa.array(encoder(tokenizer).lengths(texts), pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    return rows.mapInArrow(count, schema).select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
