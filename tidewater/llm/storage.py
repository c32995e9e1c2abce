"""Intermediate tables in the cluster's shared folder, samples of a fixed size, and memory of Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import fresh_dir


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table once to the shared checkpoint folder and read it back.

    Later steps then read files that every executor sees, so nothing is
    computed twice and a lost executor costs only its running tasks.
    """
    path = fresh_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids as (id, label), always the same ones, spread evenly over the ids.

    Rows without an id or label are left out. The result is small enough to be
    sent to every executor: its size is fixed by ``rows``, not by the table.
    """
    known = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("label")).where(
        F.col(id_col).isNotNull() & F.col("label").isNotNull()
    )
    return known.groupBy(id_col).agg(F.max("label").alias("label")).orderBy(F.xxhash64(id_col), id_col).limit(rows)


def give_back() -> None:
    """Hand memory that is free in this process back to the system.

    Python workers live on from task to task and from job to job, and would
    keep what the largest task needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU systems have it
    if trim:
        trim(0)


def frugal(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A task over batches that gives its memory back when it ends."""

    @wraps(task)
    def run(batches):
        yield from task(batches)
        give_back()

    return run
