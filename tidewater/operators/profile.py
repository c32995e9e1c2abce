"""Column profiles: missing values, schema summary, category counts, group
means, equal-width histograms, part-count distributions, distinct counts.

Each profile is one or two lazy aggregates; per-column statistics of a table
are computed in a single scan and unpivoted afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.missing import is_float_type, missing
from tidewater.functions.text import part_count

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def missing_counts_expr(df: DataFrame, names: Sequence[str], prefix: str = "m") -> list[Column]:
    return [F.count_if(missing(df, n)).alias(f"{prefix}{i}") for i, n in enumerate(names)]


def missing_profile(df: DataFrame) -> DataFrame:
    """(column_name, n_missing) for every column, in one scan.

    The wide one-row aggregate is unpivoted with ``stack`` so the result stays
    a DataFrame; NULL and NaN (float columns) count as missing.
    """
    names = df.columns
    wide = df.agg(*missing_counts_expr(df, names))
    return _stack(wide, names, "m", "column_name", "n_missing")


def schema_summary(df: DataFrame) -> DataFrame:
    """(column_name, position, data_type, is_numeric, non_missing) per column."""
    names = df.columns
    wide = df.agg(*[F.count_if(~missing(df, n)).alias(f"p{i}") for i, n in enumerate(names)])
    counts = _stack(wide, names, "p", "column_name", "non_missing")
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString(), isinstance(f.dataType, NUMERIC_TYPES))
         for i, f in enumerate(df.schema.fields)],
        "column_name STRING, position INT, data_type STRING, is_numeric BOOLEAN",
    )
    return meta.join(F.broadcast(counts), "column_name").select(
        "column_name", "position", "data_type", "is_numeric", "non_missing")


def category_counts(df: DataFrame, by: str | Sequence[str], count_col: str = "n_rows") -> DataFrame:
    """Rows per category; rows with a NULL key are left out."""
    keys = [by] if isinstance(by, str) else list(by)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def group_mean(df: DataFrame, by: str | Sequence[str], value: str, *, keep_null_keys: bool = False,
               count_col: str = "n_labelled", mean_col: str = "survival_rate") -> DataFrame:
    """Count and mean of ``value`` per group, over rows where ``value`` is present.

    Groups with no present value do not appear. NULL keys form their own group
    only when ``keep_null_keys`` is set.
    """
    keys = [by] if isinstance(by, str) else list(by)
    cond = ~missing(df, value)
    if not keep_null_keys:
        for k in keys:
            cond = cond & F.col(k).isNotNull()
    return (df.where(cond).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(count_col), F.avg(F.col(value).cast("double")).alias(mean_col)))


def histogram(df: DataFrame, value: str, bins: int = 15) -> DataFrame:
    """Equal-width histogram from the least to the greatest present value.

    Bin ``b`` covers ``[lo + b*w, lo + (b+1)*w)`` with ``w = (hi - lo) / bins``;
    the last bin also holds ``hi``. Equal bounds are widened by 0.5 each side.
    Empty bins are kept with 0; no present value gives no rows. Two passes:
    the bounds, then one grouped count of at most ``bins`` groups.
    """
    x = F.col(value).cast("double")
    x = F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    bounds = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = df.sparkSession
    schema = "bin INT, lower DOUBLE, upper DOUBLE, n_rows BIGINT"
    if bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    edges = [(b, lo + b * w, lo + (b + 1) * w) for b in range(bins)]
    col = F.col("x")
    guess = F.floor((col - F.lit(lo)) / F.lit(w)).cast("int")
    # The bin is fixed by comparing with the stated edges lo + b*w, so a value
    # on an edge never lands in a neighbour through rounding of the division.
    lower_of = lambda b: F.lit(lo) + b.cast("double") * F.lit(w)
    b1 = F.when(col < lower_of(guess), guess - 1).when(col >= lower_of(guess + 1), guess + 1).otherwise(guess)
    bin_expr = F.greatest(F.least(b1, F.lit(bins - 1)), F.lit(0))
    counts = vals.groupBy(bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame(edges, "bin INT, lower DOUBLE, upper DOUBLE")
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows")))


def part_count_distribution(df: DataFrame, splits: Sequence[tuple[str, str]]) -> DataFrame:
    """(column_name, n_parts, n_rows): rows per number of literal-split parts.

    ``splits`` pairs a column with its delimiter. A NULL value gives a NULL
    part count, kept as its own group.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), part_count(c, sep).alias("n_parts"))
        for c, sep in splits
    ])
    return (df.select(F.inline(pairs)).groupBy("column_name", "n_parts")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], lg_k: int = 14,
                           exact_below: int = 1000) -> DataFrame:
    """(column_name, approx_distinct) from HyperLogLog sketches in one scan.

    ``hll_sketch_agg`` with ``lg_k`` 14 has a relative standard error of about
    0.8%; sketches merge on the map side, so each task sends one small sketch
    per column. Columns whose estimate is under ``exact_below`` are recounted
    exactly (cheap: few distinct values survive the partial aggregate), so
    small cardinalities are exact.
    """
    row = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).alias(f"a{i}")
                   for i, c in enumerate(columns)]).first()
    estimates = {c: int(row[f"a{i}"] or 0) for i, c in enumerate(columns)}
    small = [c for c in columns if estimates[c] < exact_below]
    if small:
        exact = df.agg(*[F.count_distinct(c).alias(f"e{i}") for i, c in enumerate(small)]).first()
        for i, c in enumerate(small):
            estimates[c] = int(exact[f"e{i}"])
    return df.sparkSession.createDataFrame(
        [(c, estimates[c]) for c in columns], "column_name STRING, approx_distinct BIGINT")


def _stack(wide: DataFrame, names: Sequence[str], prefix: str, name_col: str, value_col: str) -> DataFrame:
    args = ", ".join(f"'{_sql_str(n)}', `{prefix}{i}`" for i, n in enumerate(names))
    return wide.selectExpr(f"stack({len(names)}, {args}) AS (`{name_col}`, `{value_col}`)").select(
        F.col(name_col), F.col(value_col).cast("bigint").alias(value_col))


def _sql_str(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


__all__ = [
    "missing_profile", "schema_summary", "category_counts", "group_mean", "histogram",
    "part_count_distribution", "approx_distinct_counts", "is_float_type",
]
