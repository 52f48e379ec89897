"""Table sinks on Parquet folders.

Spark's own overwrite semantics do all replacing: a whole table with
``mode('overwrite')``, chosen partitions with dynamic partition overwrite.
Writes are staged and committed by Spark, so a failed job leaves the old
data in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.session import run_folder, session_setting

# Partitions that one task writes side by side; 16 years of months.
OPEN_PARTITIONS = 192


def overwrite_table(df: DataFrame, path: str) -> None:
    """Create the table if absent, else replace its whole content."""
    df.write.mode("overwrite").parquet(path)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared checkpoint folder and read back.

    For results that several steps read: the work behind them is done once,
    and the files outlast a lost executor.
    """
    path = run_folder(df.sparkSession, name)
    overwrite_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched."""
    write_partitioned(df, path, partition_by, partitionOverwriteMode="dynamic")


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], **options: str) -> None:
    """Write ``df`` over ``path`` with a folder per value of ``partition_by``.

    A task keeps the files of its partitions open side by side, so it holds encoded
    columns only. Otherwise Spark sorts all rows of the task by partition first, in
    memory that grows with the input. Rows beyond ``OPEN_PARTITIONS`` are still sorted.
    """
    with session_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_PARTITIONS):
        df.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(path)


def clear_partition(spark: SparkSession, path: str, schema: T.StructType, spec: dict[str, object]) -> None:
    """Replace one partition by an empty one (a valid source with no rows).

    Dynamic overwrite leaves a partition alone when no row targets it, so an
    empty file month is written as an explicit empty overwrite of its folder.
    """
    folder = "/".join([path.rstrip("/")] + [f"{k}={v}" for k, v in spec.items()])
    data = T.StructType([f for f in schema.fields if f.name not in spec])
    spark.createDataFrame([], data).write.mode("overwrite").parquet(folder)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with the declared (possibly wider) schema:
    columns older files lack read as NULL, so adding a column to the
    declared schema evolves the table without rewriting it."""
    return spark.read.schema(schema).parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header row and no index column."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV with a header; with a schema no inference pass is made."""
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def add_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add each column of ``schema`` that ``df`` lacks, as typed NULL."""
    have = set(df.columns)
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in have]
    return df.select("*", *extra) if extra else df
