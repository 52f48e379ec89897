"""Sources written in unusual but valid ways. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F


@pytest.mark.parametrize(("flagged", "trips", "share"), [(23, 160, 14.38), (1, 8, 12.5), (1, 3, 33.33)])
def test_half_a_cent_rounds_up(spark, flagged, trips, share):
    row = spark.range(1).select(F.round(100 * F.lit(flagged) / F.lit(trips), 2)).first()
    assert row[0] == share
