import random

import pytest
from farelane.operators.impute import impute_median, upper_medians


def test_impute_upper_median(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, None, None), (3, 3.0, None), (4, 4.0, None), (None, 2.0, None)],
                               "a int, b double, c double")
    for approximate in (False, True):
        out = impute_median(df, approximate=approximate)
        assert dict(out.dtypes)["a"] == "int"
        assert [r["a"] for r in out.collect()] == [1, 2, 3, 4, 3]
        assert [r["b"] for r in out.collect()] == [1.0, 3.0, 3.0, 4.0, 2.0]
        assert all(r["c"] is None for r in out.collect())


@pytest.mark.parametrize("n", [1, 2, 7, 3000])
def test_exact_medians(spark, n):
    pick = random.Random(n)
    columns = {"skewed": [pick.choice([0.0, 0.0, 1.5, pick.random()]) for _ in range(n)], "spread": [pick.gauss(0, 1e9) for _ in range(n)],
               "gaps": [pick.choice([None, -3.0, 8.0]) for _ in range(n)], "one": [None] * (n - 1) + [4.0], "none": [None] * n,
               "odd": [pick.choice([float("nan"), float("-inf"), 2.0]) for _ in range(n)]}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(5)
    got = upper_medians(df, list(columns))
    for c, values in columns.items():
        held = sorted((v for v in values if v is not None), key=lambda v: (v != v, v))
        assert str(got[c]) == str(held[len(held) // 2] if held else None), c
