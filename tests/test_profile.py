import numpy as np
import pytest

from tidewater.operators import profile


def brute_histogram(values, bins=15):
    vals = [v for v in values if v is not None and not np.isnan(v)]
    if not vals:
        return []
    lo, hi = min(vals), max(vals)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    out = []
    for b in range(bins):
        lower, upper = lo + b * w, lo + (b + 1) * w
        n = sum(1 for v in vals if v >= lower and (v < upper or b == bins - 1))
        out.append((b, lower, upper, n))
    return out


@pytest.mark.parametrize("values", [
    [0.5, 20.0, 40.0, 30.0, None, 60.5, 10.0, float("nan")],
    [3.0, 3.0, 3.0],
    [None, float("nan")],
    [0.0, 1.5, 3.0, 4.5, 6.0, 7.5, 9.0, 10.5, 12.0, 13.5, 15.0],
])
def test_histogram_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    got = [tuple(r) for r in profile.histogram(df, "x").orderBy("bin").collect()]
    assert got == brute_histogram(values)


def test_edge_profiles(edge):
    missing = dict((r.column_name, r.n_missing) for r in profile.missing_profile(edge).collect())
    assert missing == {"passenger_id": 0, "survived": 1, "pclass": 0, "name": 1, "sex": 0, "age": 2, "sibsp": 0,
                       "parch": 0, "ticket": 1, "fare": 1, "cabin": 5, "embarked": 1}
    counts = {r.pclass: r.n_rows for r in profile.category_counts(edge, "pclass").collect()}
    assert counts == {1: 2, 2: 2, 3: 4}
    rates = {r.pclass: r.survival_rate for r in profile.group_mean(edge, "pclass", "survived").collect()}
    assert rates == {1: 1.0, 2: 0.0, 3: 0.25}
    hist = profile.histogram(edge, "age").orderBy("bin").collect()
    assert [r.bin for r in hist if r.n_rows] == [0, 2, 4, 7, 9, 14]
    summary = {r.column_name: (r.position, r.data_type, r.is_numeric, r.non_missing)
               for r in profile.schema_summary(edge).collect()}
    assert summary["age"] == (6, "double", True, 6) and summary["name"] == (4, "string", False, 7)


def test_part_count_distribution(edge):
    got = {(r.column_name, r.n_parts): r.n_rows for r in
           profile.part_count_distribution(edge, [("name", ","), ("ticket", "/")]).collect()}
    assert got == {("name", 2): 5, ("name", 3): 1, ("name", 1): 1, ("name", None): 1,
                   ("ticket", 2): 2, ("ticket", 1): 4, ("ticket", 3): 1, ("ticket", None): 1}


def test_approx_distinct_is_exact_when_small(spark):
    df = spark.createDataFrame([(f"v{i % 57}", f"w{i}") for i in range(20_000)], "a STRING, b STRING")
    got = {r.column_name: r.approx_distinct for r in profile.approx_distinct_counts(df, ["a", "b"]).collect()}
    assert got["a"] == 57
    assert abs(got["b"] - 20_000) <= 0.05 * 20_000
