"""Partitioned tables. All rows are made up for the test."""

from pyspark.sql.readwriter import DataFrameWriter

from farelane.sources import sinks

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_partitions_are_written_side_by_side_and_others_stay(spark, tmp_path, monkeypatch):
    seen, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (seen.append(spark.conf.get(SETTING)), write(self, *a, **k))[1])
    monkeypatch.setattr(sinks, "OPEN_PARTITIONS", 3)  # fewer than there are, so some rows take the sorted way
    before, path = spark.conf.get(SETTING), f"{tmp_path}/t"
    sinks.replace_partitions(spark.range(70).selectExpr("id", "id % 7 k").coalesce(1), path, ["k"])
    sinks.replace_partitions(spark.range(100, 110).selectExpr("id", "id % 2 k").coalesce(1), path, ["k"])
    assert seen == ["3", "3"] and spark.conf.get(SETTING) == before
    rows = sorted((r["k"], r["id"]) for r in spark.read.parquet(path).collect())
    assert rows == sorted([(i % 7, i) for i in range(70) if i % 7 > 1] + [(i % 2, i) for i in range(100, 110)])
