"""Reading warehouse tables stored as Parquet under a folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of a folder: ``name.parquet``, or ``name`` where
    that does not exist. Column pruning and filters reach the Parquet scan."""
    try:
        return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.read.parquet(os.path.join(folder, name))


class Tables:
    """The raw inputs of one warehouse folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
