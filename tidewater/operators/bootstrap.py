"""Percentile-bootstrap confidence intervals of a group mean.

A resample of a group draws its ``n`` rows with replacement, so it only
depends on how often each distinct value occurs. The rows are therefore first
pre-aggregated to ``(group, value, count)`` on the map side; the resampling
then works on those counts and never on the rows.

Each ``(group, value, count)`` row draws ``n_boot`` Poisson(count) weights (the
Poisson bootstrap). A task adds them up in one vector of ``n_boot`` totals per
group, and only these vectors leave it, however many distinct values it saw. The
work is spread over all tasks, and a group holding a third of all rows costs no
more than its distinct values.

Seeds derive from the seed and a hash of the group (and value), so a fixed
seed gives the same bounds on every run and every partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.missing import missing

#: Groups whose totals a task keeps at a time; more are passed on in turns.
GROUPS_HELD = 2_000


def group_mean_ci(df: DataFrame, by: str | Sequence[str], value: str, *, n_boot: int = 1000,
                  seed: int = 42, level: float = 0.95, keep_null_keys: bool = False,
                  count_col: str = "n_labelled", mean_col: str = "survival_rate") -> DataFrame:
    """Per group: count, mean of ``value`` and the bootstrap interval ``ci_low``, ``ci_high``."""
    keys = [by] if isinstance(by, str) else list(by)
    cond = ~missing(df, value)
    if not keep_null_keys:
        for k in keys:
            cond = cond & F.col(k).isNotNull()
    counts = (df.where(cond)
              .groupBy(*keys, F.col(value).cast("double").alias("_value"))
              .agg(F.count(F.lit(1)).alias("_count")))
    ghash = F.xxhash64(*[F.col(k) for k in keys]) if keys else F.lit(0)
    # Hashes skip NULLs, so a group is told apart by which of its keys are NULL, too.
    group = F.xxhash64(*[F.col(k) for k in keys], *[F.col(k).isNull() for k in keys]) if keys else F.lit(0).cast("long")
    counts = counts.withColumns({"_group_hash": ghash, "_group": group})
    low_q, high_q = (1 - level) / 2, 1 - (1 - level) / 2

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, np.ndarray] = {}

        def vectors() -> pd.DataFrame:
            return pd.DataFrame({"group": list(held), "weights": [t[0] for t in held.values()], "sums": [t[1] for t in held.values()]})

        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                own, group_hash, value_hash, count, x = row
                rng = np.random.default_rng([seed, group_hash & 0x7FFFFFFFFFFFFFFF, value_hash & 0x7FFFFFFFFFFFFFFF])
                weights = rng.poisson(float(count), size=n_boot)
                if own not in held:
                    if len(held) == GROUPS_HELD:
                        yield vectors()
                        held.clear()
                    held[own] = np.zeros((2, n_boot))
                held[own] += weights, weights * x
        yield vectors()

    resampled = counts.select("_group", "_group_hash", F.xxhash64("_value"), "_count", "_value").mapInPandas(
        totals, "group long, weights array<double>, sums array<double>")
    per_rep = (resampled.select("group", F.posexplode(F.arrays_zip("weights", "sums")).alias("_rep", "_total"))
               .groupBy("group", "_rep")
               .agg(F.try_divide(F.sum("_total.sums"), F.sum("_total.weights")).alias("_mean")))
    bounds = per_rep.where(F.col("_mean").isNotNull()).groupBy("group").agg(
        F.percentile("_mean", F.array(F.lit(low_q), F.lit(high_q))).alias("_q"))
    points = counts.groupBy("_group", *keys).agg(
        F.sum("_count").alias(count_col), (F.sum(F.col("_count") * F.col("_value")) / F.sum("_count")).alias(mean_col))
    return points.join(bounds, F.col("_group") == F.col("group")).select(
        *keys, F.col(count_col).cast("bigint").alias(count_col), mean_col,
        F.col("_q")[0].alias("ci_low"), F.col("_q")[1].alias("ci_high"))
