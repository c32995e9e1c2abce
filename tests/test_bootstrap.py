import math

from tidewater.operators.bootstrap import group_mean_ci


def _rows(spark, groups):
    data = [(g, v) for g, (n, ones) in groups.items() for v in [1] * ones + [0] * (n - ones)]
    return spark.createDataFrame(data, "g STRING, y INT")


def test_intervals_cover_and_have_binomial_width(spark):
    df = _rows(spark, {"a": (2000, 800), "b": (500, 0), "c": (300, 300), "d": (3000, 1500)})
    got = {r.g: r for r in group_mean_ci(df, "g", "y", n_boot=1000, seed=42).collect()}
    for g in ("a", "d"):
        r = got[g]
        s = math.sqrt(r.survival_rate * (1 - r.survival_rate) / r.n_labelled)
        assert r.ci_low <= r.survival_rate <= r.ci_high
        assert abs((r.ci_high - r.ci_low) - 3.92 * s) <= 0.15 * 3.92 * s
        assert abs((r.ci_low + r.ci_high) / 2 - r.survival_rate) <= 0.25 * s
    assert got["b"].ci_low == got["b"].ci_high == 0.0
    assert got["c"].ci_low == got["c"].ci_high == 1.0


def test_seeded_and_independent_of_partitioning(spark):
    df = _rows(spark, {"a": (400, 100), "b": (50, 20)})
    one = sorted(tuple(r) for r in group_mean_ci(df, "g", "y").collect())
    two = sorted(tuple(r) for r in group_mean_ci(df.repartition(7), "g", "y").collect())
    assert one == two


def test_many_distinct_values_use_poisson_resamples(spark):
    data = [("x", float(i % 997)) for i in range(4000)]
    df = spark.createDataFrame(data, "g STRING, y DOUBLE")
    r = group_mean_ci(df, "g", "y", n_boot=400, mean_col="m").collect()[0]
    vals = [v for _, v in data]
    mean = sum(vals) / len(vals)
    sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals) / len(vals))
    assert r.ci_low <= r.m <= r.ci_high
    assert abs((r.ci_high - r.ci_low) - 3.92 * sd) <= 0.2 * 3.92 * sd


def test_groups_with_thousands_of_distinct_values(spark):
    df = spark.range(0, 40_000, numPartitions=3).selectExpr("if(id % 50 = 0, NULL, id % 5) AS g", "CAST(id AS DOUBLE) AS y")
    plain = {r.g: r for r in group_mean_ci(df, "g", "y", n_boot=50, keep_null_keys=True).collect()}
    assert set(plain) == {None, 0, 1, 2, 3, 4}
    assert all(r.ci_low < r.survival_rate < r.ci_high for r in plain.values())
    assert sum(r.n_labelled for r in plain.values()) == 40_000


def test_keys_that_differ_only_in_which_is_null_stay_apart(spark):
    rows = [("a", None, 0)] * 40 + [(None, "a", 1)] * 60
    got = group_mean_ci(spark.createDataFrame(rows, "a STRING, b STRING, y INT"), ["a", "b"], "y", n_boot=20, keep_null_keys=True).collect()
    assert {(r.a, r.b, r.n_labelled, r.ci_high) for r in got} == {("a", None, 40, 0.0), (None, "a", 60, 1.0)}
