import numpy as np
import pytest

from tidewater.operators import quantile
from tidewater.operators.quantile import equal_mass_splits, exact_medians


@pytest.mark.parametrize("limit", [50_000, 3])
def test_exact_median_matches_numpy(spark, monkeypatch, limit):
    monkeypatch.setattr(quantile, "FINAL_BUCKET_LIMIT", limit)
    rng = np.random.default_rng(1)
    a = rng.normal(size=2001).tolist()
    b = [5.0] * 700 + rng.uniform(0, 10, size=1300).tolist()   # one value on a third of rows
    rows = [(x, y) for x, y in zip(a, b + [None])]
    rows += [(float("nan"), None), (None, float("nan"))]
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE")
    got = exact_medians(df, ["a", "b"])
    assert got["a"] == pytest.approx(float(np.median(a)), abs=0)
    assert got["b"] == pytest.approx(float(np.median(b)), abs=0)


def test_even_count_averages_middle_pair_and_empty_column(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None)], "x DOUBLE, y DOUBLE")
    assert exact_medians(df, ["x", "y"]) == {"x": 2.5, "y": None}


def test_infinite_and_huge_values(spark, monkeypatch):
    from tidewater.operators import quantile

    monkeypatch.setattr(quantile, "FINAL_BUCKET_LIMIT", 50)
    inf = float("inf")
    rows = [(float(i), -inf if i < 2 else inf if i > 150 else float(i), 1.7e308 if i % 2 else -1.7e308 + i) for i in range(201)]
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE, c DOUBLE")
    assert quantile.exact_medians(df, ["a", "b", "c"]) == {"a": 100.0, "b": 100.0, "c": sorted(r[2] for r in rows)[100]}
    assert quantile.exact_medians(spark.createDataFrame([(inf,), (inf,), (1.0,)], "a DOUBLE"), ["a"]) == {"a": inf}


def test_bins_hold_equal_shares_whatever_the_outliers(spark):
    values = [float(i) for i in range(10_000)] + [-1e12, 1e15]
    rows = spark.createDataFrame([(v, float(i % 7)) for i, v in enumerate(values)], "x DOUBLE, few DOUBLE")
    splits, few = equal_mass_splits(rows, ["x", "few"], 20)
    assert few == [float("-inf"), 0.5, 1.5, 2.5, 3.5, 4.5, 5.5, float("inf")]
    counts = [sum(a <= v < b for v in values) for a, b in zip(splits, splits[1:])]
    assert len(counts) <= 20 and max(counts) <= 1_000
    assert equal_mass_splits(rows.repartition(5), ["x", "few"], 20) == [splits, few]
