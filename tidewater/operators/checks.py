"""Data-quality checks that report instead of raising.

Every check yields rows ``(check_name, column_name, n_violations, passed)``.
Row-level checks of one table share a single scan: each is a ``count_if``
inside one aggregate. Set-level checks compare distinct value sets of two
tables with an anti join after a map-side deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.missing import missing
from tidewater.functions.text import part_count
from tidewater.operators.table import distinct_values

RESULT_SCHEMA = "check_name STRING, column_name STRING, n_violations BIGINT, passed BOOLEAN"


@dataclass(frozen=True)
class RowCheck:
    """A named predicate that is true on a violating row."""

    check_name: str
    column_name: str
    violation: Column


def part_count_check(column: str, sep: str = ",", parts: int = 2,
                     check_name: str = "name_two_parts") -> RowCheck:
    """Non-NULL values that do not split at the literal ``sep`` into ``parts`` pieces."""
    n = part_count(column, sep)
    return RowCheck(check_name, column, n.isNotNull() & (n != parts))


def missing_check(df: DataFrame, column: str, check_name: str = "missing") -> RowCheck:
    return RowCheck(check_name, column, missing(df, column))


def run_row_checks(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """All row checks over ``df`` in one aggregate, one result row per check."""
    spark = df.sparkSession
    if not checks:
        return spark.createDataFrame([], RESULT_SCHEMA)
    wide = df.agg(*[F.count_if(c.violation).alias(f"v{i}") for i, c in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(c.check_name).alias("check_name"), F.lit(c.column_name).alias("column_name"),
                 F.col(f"v{i}").cast("bigint").alias("n_violations"))
        for i, c in enumerate(checks)
    ])
    return wide.select(F.inline(rows)).withColumn("passed", F.col("n_violations") == 0)


def values_missing_from(scope: DataFrame, reference: DataFrame, columns: Sequence[str],
                        check_name: str) -> DataFrame:
    """Per column, how many distinct non-NULL values of ``scope`` never occur in ``reference``.

    Every column gets a row, with 0 when all values are covered.
    """
    spark = scope.sparkSession
    extra = distinct_values(scope, columns).join(
        distinct_values(reference, columns), ["column_name", "value"], "left_anti")
    counts = extra.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(c,) for c in columns], "column_name STRING")
    return (names.join(F.broadcast(counts), "column_name", "left")
            .select(F.lit(check_name).alias("check_name"), "column_name",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n_violations"))
            .withColumn("passed", F.col("n_violations") == 0))


def value_presence(df: DataFrame, tag_col: str, columns: Sequence[str], tags: Sequence[str]) -> DataFrame:
    """(column_name, value, in_<tag>...) per distinct non-NULL value of each column.

    One scan and one grouped aggregate over all tagged rows: the flags say in
    which tags (for example sides of a split) a value occurs. Partial
    aggregation leaves one row per value and tag in each task before the
    shuffle, so a value held by a third of the rows moves as one row per task.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    long = df.select(F.col(tag_col).alias("_tag"), F.inline(pairs)).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(
        *[F.max((F.col("_tag") == t).cast("int")).alias(f"in_{t}") for t in tags])


def count_uncovered(presence: DataFrame, columns: Sequence[str], scope: str, reference: str,
                    check_name: str) -> DataFrame:
    """Per column, distinct values present in ``scope`` and absent from ``reference``."""
    spark = presence.sparkSession
    counts = (presence.where((F.col(f"in_{scope}") == 1) & (F.col(f"in_{reference}") == 0))
              .groupBy("column_name").agg(F.count(F.lit(1)).alias("n")))
    names = spark.createDataFrame([(c,) for c in columns], "column_name STRING")
    return (names.join(F.broadcast(counts), "column_name", "left")
            .select(F.lit(check_name).alias("check_name"), "column_name",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n_violations"))
            .withColumn("passed", F.col("n_violations") == 0))


def split_coverage(sided: DataFrame, columns: Sequence[str], side_col: str = "side") -> DataFrame:
    """Train values never seen on the test side, from one aggregate over both sides."""
    presence = value_presence(sided, side_col, columns, ["train", "test"])
    return count_uncovered(presence, columns, "train", "test", "train_values_in_test")


def category_coverage(train: DataFrame, test: DataFrame, columns: Sequence[str],
                      direction: str = "train_in_test") -> DataFrame:
    """Coverage of categories between the two sides of a split.

    ``train_in_test`` flags train values absent from test; ``test_in_train``
    flags the reverse, the case that breaks a one-hot encoding fitted on train.
    """
    if direction == "train_in_test":
        return values_missing_from(train, test, columns, "train_values_in_test")
    if direction == "test_in_train":
        return values_missing_from(test, train, columns, "test_values_in_train")
    raise ValueError(f"unknown direction: {direction}")
