"""Histories: from what arrived when to stretches of time in which a state holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import fresh_dir


def state_periods(moments: DataFrame, key: str, at: str, replaced: Sequence[str], kept: Sequence[str] = ()) -> DataFrame:
    """(key, valid_from, valid_to, state) per longest stretch in which a key's state stays the same.

    ``moments`` has one row per key and moment ``at``. Its ``replaced`` columns
    are the new state, NULLs included; a NULL in a ``kept`` column leaves the
    earlier value. The last stretch of a key has no ``valid_to``.

    Windows cover one key and day, and carry over from day to day through one
    row per key and day, so a key that changes all the time is shared by many
    tasks.
    """
    rows = moments.select(key, at, *replaced, *kept).withColumn("_day", F.to_date(at))
    in_day = Window.partitionBy(key, "_day").orderBy(at)
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = Window.partitionBy(key).orderBy("_day")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)

    last_of_day = rows.groupBy(key, "_day").agg(
        F.max_by(F.struct(*replaced), at).alias("_last"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(at))).alias(f"_last_{c}") for c in kept])
    before = last_of_day.select(key, "_day", F.lag("_last").over(days).alias("_before"),
                                *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_before_{c}") for c in kept])
    known = rows.join(before, [key, "_day"]).withColumns(
        {c: F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.col(f"_before_{c}")) for c in kept})
    state = F.struct(*replaced, *kept)
    carried = F.struct(*[F.col(f"_before.{c}").alias(c) for c in replaced], *[F.col(f"_before_{c}").alias(c) for c in kept])
    previous = F.coalesce(F.lag(state).over(in_day), F.when(F.col("_before").isNotNull(), carried))
    changes = known.withColumn("_previous", previous).where(~state.eqNullSafe(F.col("_previous")))

    path = fresh_dir(rows.sparkSession, "state-changes")
    changes.select(key, at, "_day", *replaced, *kept).write.parquet(path)
    starts = rows.sparkSession.read.parquet(path)
    next_day = starts.groupBy(key, "_day").agg(F.min(at).alias("_first")).select(key, "_day", F.lead("_first").over(days).alias("_next"))
    until = F.coalesce(F.lead(at).over(in_day), F.col("_next"))
    return starts.join(next_day, [key, "_day"]).select(
        key, F.col(at).alias("valid_from"), until.alias("valid_to"), *replaced, *kept)
