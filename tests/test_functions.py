import datetime as dt

from pyspark.sql import functions as F
from farelane.functions.timestamps import minute_boundaries, parse_iso_utc


def test_parse_iso_utc(spark):
    texts = ["2025-10-01 02:00:00", "2025-10-01 05:05:33Z", "2025-10-01T09:12:57.412000+00:00",
             "2025-10-01T09:12:57+02:30", "2025-10-01 09:12:57-0500", "", "n/a", None,
             "2025-13-01 00:00:00", "2025-10-01", " 2025-10-01 02:00:00 "]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "s string")
           .select(parse_iso_utc("s")).collect()]
    assert got == [
        dt.datetime(2025, 10, 1, 2, 0, 0), dt.datetime(2025, 10, 1, 5, 5, 33),
        dt.datetime(2025, 10, 1, 9, 12, 57, 412000), dt.datetime(2025, 10, 1, 6, 42, 57),
        dt.datetime(2025, 10, 1, 14, 12, 57), None, None, None, None, None, dt.datetime(2025, 10, 1, 2, 0, 0)]


def test_minute_boundaries_ignore_session_zone(spark):
    df = spark.createDataFrame([("2019-01-06 10:00:59", "2019-01-06 10:01:00"),
                                ("2019-03-10 01:50:30", "2019-03-10 02:10:10"),
                                ("2019-12-31 00:00:00", "2019-12-30 23:58:30")], "a string, b string")
    df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert [r[0] for r in df.select(minute_boundaries("a", "b")).collect()] == [1, 20, -2]
