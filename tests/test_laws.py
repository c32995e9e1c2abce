"""Tolerance laws on the middle scale: the approximate median stays inside
its rank band, and bootstrap intervals have the width and centre of the
binomial spread."""

import math

from pyspark.sql import functions as F

from tidewater.plans import common, preparation, profiles


def test_approx_median_fill_is_within_rank_band(spark, data_root):
    folder = f"{data_root}/sf0.01"
    filled = preparation.approx_median_impute(spark, folder)
    train = common.train_of(common.labelled_sides(spark, folder, ["passenger_id", "age", "fare"]))
    for col in ("age", "fare"):
        vals = [r[0] for r in train.select(col).collect() if r[0] is not None and not math.isnan(r[0])]
        missing_ids = common.labelled_sides(spark, folder, ["passenger_id", col]).where(
            F.col(col).isNull() | F.isnan(col)).select("passenger_id")
        fills = {r[0] for r in filled.join(missing_ids, "passenger_id").select(col).collect()}
        assert len(fills) == 1
        c = fills.pop()
        m = len(vals)
        assert c in set(vals)
        below, at_most = sum(v < c for v in vals), sum(v <= c for v in vals)
        assert abs(below - m / 2) <= 0.01 * m or abs(at_most - m / 2) <= 0.01 * m


def test_class_intervals_follow_binomial_spread(spark, data_root):
    for r in profiles.survival_rate_ci_by_class(spark, f"{data_root}/sf0.01").collect():
        s = math.sqrt(r.survival_rate * (1 - r.survival_rate) / r.n_labelled)
        assert r.ci_low <= r.survival_rate <= r.ci_high
        assert abs((r.ci_high - r.ci_low) - 3.92 * s) <= 0.15 * 3.92 * s
        assert abs((r.ci_low + r.ci_high) / 2 - r.survival_rate) <= 0.25 * s


def test_title_intervals_are_ordered_and_bounded(spark, data_root):
    for r in profiles.survival_rate_ci_by_title(spark, f"{data_root}/sf0.01").collect():
        assert 0 <= r.ci_low <= r.survival_rate <= r.ci_high <= 1
        if r.survival_rate in (0.0, 1.0):
            assert r.ci_low == r.ci_high == r.survival_rate
