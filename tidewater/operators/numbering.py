"""Consecutive numbers for the rows of a table of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import fresh_dir


def numbered(rows: DataFrame, group: str, order: Sequence[str], place_col: str = "place", size_col: str = "size") -> DataFrame:
    """Rows with their number from 0 within their group, in the given order, and the group's size.

    Rows are dealt by range and written once, so that a large group spreads
    over many tasks; each task's rows are then numbered from the counts of the
    tasks before it. NULLs come first, and rows equal in all of ``order`` are
    numbered in any order.
    """
    at = _laid_in_order(rows, group, order)
    tasks = at.groupBy(F.col(group).alias("_group"), _task().alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_group")
    before = F.sum("_rows").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select("_group", "_task", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias(size_col))
    met = at.join(tasks, F.col(group).eqNullSafe(F.col("_group")) & (_task() == F.col("_task")))
    return met.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(place_col), size_col)


def running_totals(rows: DataFrame, group: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows with each of ``columns`` replaced by its total over the group up to and including the row.

    A large group spreads over many tasks, as in ``numbered``: each task adds
    up its own rows, starting from the totals of the tasks before it.
    """
    at = _laid_in_order(rows, group, order).withColumn("_task", _task())
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    tasks = at.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_of")).agg(*[F.sum(c).alias(f"_sum_{c}") for c in columns])
    tasks = tasks.select("_group", "_of", *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in columns])
    met = at.join(tasks, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_of")))
    own = Window.partitionBy(group, "_task").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return met.select(*[(F.sum(c).over(own) + F.col(f"_before_{c}")).alias(c) if c in columns else F.col(c) for c in rows.columns])


def _task() -> Column:
    """The number that monotonically_increasing_id gives to a task."""
    return F.shiftright("_at", 33)


def _laid_in_order(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Rows dealt by range, sorted and written, with ``_at`` ascending in that order."""
    keys = [F.col(group).asc_nulls_first(), *(F.col(c).asc_nulls_first() for c in order)]
    dealt = rows.withColumn("_copy", F.monotonically_increasing_id()).repartitionByRange(*keys, "_copy")
    laid = dealt.sortWithinPartitions(*keys, "_copy").drop("_copy").withColumn("_at", F.monotonically_increasing_id())
    path = fresh_dir(rows.sparkSession, "numbered")
    laid.write.parquet(path)
    return rows.sparkSession.read.schema(laid.schema).parquet(path)
