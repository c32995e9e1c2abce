"""Exact, reproducible hold-out split by key hash.

The test side is the ``ceil(test_fraction * n)`` distinct keys with the
smallest ``md5('<seed>:' || key)`` (lower-case hex, compared as text), where
``n`` is the number of distinct keys. The side of a row depends only on its
key and one global cut-off hash, so it does not change with file order or
partitioning, and copies of a key always share a side.

Finding the cut-off needs no global sort and no single-task window: distinct
hashes are counted per hash prefix (at most 4,096 groups, pre-aggregated on
the map side), the prefix holding the cut-off is refined the same way until
it holds few keys, and only that small bucket is brought to the driver.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_STEP = 3            # hex digits added per refinement level: 4,096 buckets
FINAL_BUCKET_LIMIT = 50_000


def key_hash(key: str | Column, seed: int = 42) -> Column:
    col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))


def test_size(n: int, test_fraction: float) -> int:
    """``ceil(test_fraction * n)`` in exact rational arithmetic."""
    frac = Fraction(str(test_fraction))
    return -((-n * frac.numerator) // frac.denominator)


def hashes_at(df: DataFrame, key: str, ranks: Callable[[int], Sequence[int]], seed: int = 42,
              per_row: bool = False) -> list[str]:
    """Hashes of the distinct keys at some ranks, all found together.

    ``ranks`` gets the number of distinct keys and returns ranks from 0, in
    ascending order. With ``per_row`` every row counts, so a key takes as many
    ranks as it has rows. Each pass counts the next digits below every prefix
    that still holds a wanted rank among many other keys.
    """
    # Ids are made distinct before hashing: they are shorter than their hashes.
    keys = df.select(F.col(key).alias("k")).where(F.col("k").isNotNull())
    keys = keys.groupBy("k").agg(F.count(F.lit(1)).alias("w")) if per_row else keys.distinct().withColumn("w", F.lit(1))
    base = keys.withColumn("h", key_hash("k", seed))
    wanted: list[tuple[str, int]] | None = None     # per rank, a prefix and the rank among its hashes
    open_, small, width = {""}, set(), 0
    while open_:
        scope = base.where(F.substring("h", 1, width).isin(sorted(open_))) if width else base
        width += PREFIX_STEP
        per_prefix = scope.groupBy(F.substring("h", 1, width).alias("p")).agg(F.sum("w").alias("n"), F.count("w").alias("n_keys"))
        counts = sorted(tuple(r) for r in per_prefix.collect())
        if wanted is None:
            wanted = [("", rank) for rank in ranks(sum(n for _, n, _ in counts))]
        for i, (prefix, rank) in enumerate(wanted):
            if prefix not in open_:
                continue
            for p, n, n_keys in counts:
                if p.startswith(prefix):
                    if rank < n:
                        break
                    rank -= n
            wanted[i] = p, rank
            if n_keys <= FINAL_BUCKET_LIMIT // len(wanted) or width >= 32:
                small.add(p)
        open_ = {p for p, _ in wanted} - small
    inside = [F.col("h").startswith(p) for p in sorted(small)]
    found = sorted((r["h"], r["w"]) for r in base.where(reduce(or_, inside)).select("h", "w").collect()) if inside else []

    def at(prefix: str, rank: int) -> str:
        below = [(h, w) for h, w in found if h.startswith(prefix)]
        return below[bisect_right(list(accumulate(w for _, w in below)), rank)][0]

    return [at(p, rank) for p, rank in wanted]


def cutoff_hash(df: DataFrame, key: str, test_fraction: float = 0.1, seed: int = 42, per_row: bool = False) -> str | None:
    """The largest hash on the test side, or None when the test side is empty."""
    def last(n: int) -> list[int]:
        size = test_size(n, test_fraction)
        return [size - 1] if size else []

    return next(iter(hashes_at(df, key, last, seed, per_row)), None)


def with_fold(df: DataFrame, key: str, folds: int = 10, seed: int = 42, fold_col: str = "fold",
              keys_from: DataFrame | None = None) -> DataFrame:
    """``df`` plus the number of its fold, from 0, computed per row.

    The r-th of n distinct keys in hash order is in fold ``floor(folds * r /
    n)``, so the folds differ by one key at most, and fold 0 is the test side
    of a split that holds out one part in ``folds``.
    """
    lasts = hashes_at(keys_from if keys_from is not None else df, key,
                      lambda n: [-(-fold * n // folds) - 1 for fold in range(1, folds)] if n else [], seed)
    own = key_hash(key, seed)
    fold = sum(((own > F.lit(last)).cast("int") for last in lasts), F.lit(0))
    return df.withColumn(fold_col, fold)


def with_side(df: DataFrame, key: str, test_fraction: float = 0.1, seed: int = 42,
              side_col: str = "side", keys_from: DataFrame | None = None, per_row: bool = False) -> DataFrame:
    """``df`` plus a ``side`` column, 'test' or 'train', computed per row.

    ``keys_from`` names the table whose distinct keys define the split when it
    is not ``df`` itself (for example the raw table behind a deduplicated one).
    With ``per_row`` the fraction is one of rows: the test side takes whole
    keys in hash order until it holds that many rows.
    """
    cut = cutoff_hash(keys_from if keys_from is not None else df, key, test_fraction, seed, per_row)
    if cut is None:
        side = F.lit("train")
    else:
        side = F.when(key_hash(key, seed) <= F.lit(cut), F.lit("test")).otherwise(F.lit("train"))
    return df.withColumn(side_col, side)
