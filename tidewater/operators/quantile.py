"""Exact order statistics and medians without gathering a column in one task.

``F.median`` keeps every distinct value of the column in the final aggregation
task, which does not hold for a high-cardinality column at scale. Here each
pass counts values per equal-width bucket (a bounded number of groups, with a
map-side partial count), keeps only the bucket that holds the wanted rank and
repeats inside it. A bucket holding a single distinct value answers at once,
so a value repeated on a third of the rows costs nothing extra; a bucket with
few rows is brought to the driver and sorted.

All wanted ranks of all columns advance together: one scan per level serves
every (column, rank) target, so the medians of several columns cost a
statistics pass, usually one bucket pass and one small collect.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_BUCKETS = 4096
FINAL_BUCKET_LIMIT = 50_000


@dataclass
class _Target:
    col: str
    k: int            # 1-based rank within the current range
    lo: float
    hi: float
    value: float | None = None
    collect: bool = False


def order_statistics(df: DataFrame, wanted: Sequence[tuple[str, int, float, float]]) -> list[float]:
    """Exact values of ranks: each item is (column, 1-based rank, least, greatest).

    Columns are read as double with NaN, infinities and NULL ignored; least and greatest
    are the column's non-missing extremes.
    """
    targets = [_Target(c, k, float(lo), float(hi)) for c, k, lo, hi in wanted]
    for t in targets:
        if t.lo == t.hi:
            t.value = t.lo
    while True:
        active = [i for i, t in enumerate(targets) if t.value is None and not t.collect]
        if not active:
            break
        entries = []
        for i in active:
            t = targets[i]
            x = _value(t.col)
            # Halves, so that the width of a range never overflows.
            share = (x / 2 - F.lit(t.lo / 2)) / F.lit(t.hi / 2 - t.lo / 2)
            b = F.least(F.floor(share * N_BUCKETS), F.lit(N_BUCKETS - 1))
            inside = (x >= F.lit(t.lo)) & (x <= F.lit(t.hi))
            entries.append(F.when(inside, F.struct(F.lit(i).alias("t"), b.cast("int").alias("b"),
                                                   x.alias("x"))))
        long = df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()).select("e.*")
        rows = (long.groupBy("t", "b").agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"),
                                          F.max("x").alias("hi")).collect())
        by_target: dict[int, list] = {}
        for r in rows:
            by_target.setdefault(r["t"], []).append(r)
        for i in active:
            t = targets[i]
            seen = 0
            for r in sorted(by_target.get(i, []), key=lambda r: r["b"]):
                if seen + r["n"] >= t.k:
                    break
                seen += r["n"]
            t.k -= seen
            t.lo, t.hi = float(r["lo"]), float(r["hi"])
            if t.lo == t.hi:
                t.value = t.lo
            elif r["n"] <= FINAL_BUCKET_LIMIT:
                t.collect = True
    pending = [i for i, t in enumerate(targets) if t.value is None]
    if pending:
        entries = []
        for i in pending:
            t = targets[i]
            x = _value(t.col)
            entries.append(F.when((x >= F.lit(t.lo)) & (x <= F.lit(t.hi)),
                                  F.struct(F.lit(i).alias("t"), x.alias("x"))))
        got = (df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull())
               .select("e.*").collect())
        values: dict[int, list[float]] = {}
        for r in got:
            values.setdefault(r["t"], []).append(r["x"])
        for i in pending:
            t = targets[i]
            t.value = sorted(values[i])[t.k - 1]
    return [t.value for t in targets]


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column over its non-missing values.

    NULL and NaN are ignored; an even count averages the middle pair. A
    column without values gets None. Infinities are counted apart, since no
    bucket can split a range that holds one; a middle pair of both gives NaN.
    """
    stats = df.agg(*[
        expr for i, c in enumerate(columns) for expr in (
            F.count(_value(c)).alias(f"n{i}"),
            F.min(_value(c)).alias(f"lo{i}"),
            F.max(_value(c)).alias(f"hi{i}"),
            F.count_if(F.col(c).cast("double") == float("-inf")).alias(f"low{i}"),
            F.count_if(F.col(c).cast("double") == float("inf")).alias(f"high{i}"),
        )
    ]).first()
    wanted, places = [], []
    found: dict[str, list[float]] = {c: [] for c in columns}
    for i, c in enumerate(columns):
        n, low, high = stats[f"n{i}"], stats[f"low{i}"], stats[f"high{i}"]
        m = n + low + high
        for r in sorted({(m + 1) // 2, m // 2 + 1}) if m else []:
            if low < r <= low + n:
                wanted.append((c, r - low, stats[f"lo{i}"], stats[f"hi{i}"]))
                places.append((c, len(found[c])))
            found[c].append(float("-inf") if r <= low else float("inf"))
    for (c, at), value in zip(places, order_statistics(df, wanted) if wanted else []):
        found[c][at] = value
    return {c: sum(v) / len(v) if v else None for c, v in found.items()}


def _value(c: str):
    """The column as double, without NaN and infinities."""
    col = F.col(c).cast("double")
    return F.when(F.abs(col) < float("inf"), col)


def equal_mass_splits(df: DataFrame, columns: Sequence[str], n_bins: int, parts: int = 64) -> list[list[float]]:
    """Per column, bounds of at most ``n_bins`` bins with about as many rows each, as ``Bucketizer`` takes them.

    A column of no more than ``n_bins`` values gets a bin for each, unless
    some lie closer than a 4,096th of its range. All rows are counted in equal-width buckets, and
    a bucket with too many rows and more than one value is cut into ``parts``
    in the next pass, so neither outliers nor the order of rows matter.
    """
    inf = float("inf")
    row = df.agg(*[f(_value(c)) for c in columns for f in (F.min, F.max)]).first()
    edges = {c: _cuts(row[2 * i], row[2 * i + 1], N_BUCKETS) for i, c in enumerate(columns)}
    buckets: dict[str, dict[int, tuple]] = {}
    open_ = list(columns)
    while open_:
        named = [f"_bucket{i}" for i in range(len(open_))]
        values = df.select(*[_value(c).alias(f"_value{i}") for i, c in enumerate(open_)])
        placed = Bucketizer(splitsArray=[[-inf, *edges[c], inf] for c in open_], inputCols=[f"_value{i}" for i in range(len(open_))],
                            outputCols=named, handleInvalid="keep").transform(values)
        long = placed.select(F.inline(F.array(*[F.struct(F.lit(i).alias("c"), F.col(b).cast("int").alias("b"), F.col(f"_value{i}").alias("x"))
                                                for i, b in enumerate(named)]))).where(F.col("x").isNotNull())
        found = long.groupBy("c", "b").agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).collect()
        for i, c in enumerate(open_):
            buckets[c] = {r["b"]: (r["n"], r["lo"], r["hi"]) for r in found if r["c"] == i}
        still = []
        for c in open_:
            most = sum(n for n, _, _ in buckets[c].values()) / (2 * n_bins)
            more = {x for n, lo, hi in buckets[c].values() if n > most and lo < hi for x in _cuts(lo, hi, parts)}
            if more - set(edges[c]):
                edges[c] = sorted(more | set(edges[c]))
                still.append(c)
        open_ = still
    return [_splits([b for _, b in sorted(buckets[c].items())], n_bins) for c in columns]


def _cuts(lo: float, hi: float, parts: int) -> list[float]:
    """Bounds that cut a range into equal parts; the last one keeps its greatest value apart."""
    return sorted({lo + (hi / parts - lo / parts) * i for i in range(1, parts)} | {hi}) if lo < hi else [lo]


def _splits(buckets: list[tuple[int, float, float]], n_bins: int) -> list[float]:
    """Bounds halfway between neighbouring buckets, where a new bin begins."""
    total, seen, last, bounds = sum(n for n, _, _ in buckets), 0, 0, []
    for at, (n, lo, _) in enumerate(buckets):
        own = at if len(buckets) <= n_bins else seen * n_bins // total
        if at and own > last:
            below = buckets[at - 1][2]
            middle = lo / 2 + below / 2
            bounds.append(middle if middle > below else lo)
        last, seen = own, seen + n
    return [float("-inf"), *(bounds or [buckets[0][1]]), float("inf")]
