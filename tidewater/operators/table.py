"""Projection, filter, preview and set operators on any DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.missing import missing


def one_per_key(df: DataFrame, key: str | Sequence[str], identical_copies: bool = True) -> DataFrame:
    """One row per key, for tables whose rows equal in the key are copies.

    When copies are identical in every column (the default) this is a
    ``distinct``: a key-only hash aggregate with a map-side partial step, so
    copies are dropped before the shuffle. Otherwise the first row per key is
    kept (``dropDuplicates``), which needs a sort-based aggregate for text
    columns.
    """
    if identical_copies:
        return df.distinct()
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """All columns but ``name``; an unknown name raises instead of passing silently."""
    if name not in df.columns:
        raise ValueError(f"unknown column: {name}")
    return df.drop(name)


def filter_missing(df: DataFrame, name: str) -> DataFrame:
    """Rows where ``name`` is missing (NULL, or NaN in a float column)."""
    return df.where(missing(df, name))


def missing_mask(df: DataFrame, key: str, suffix: str = "_missing") -> DataFrame:
    """Per row, the key and one never-NULL boolean flag per other column."""
    others = [c for c in df.columns if c != key]
    return df.select(F.col(key), *[missing(df, c).alias(c + suffix) for c in others])


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest keys, all columns.

    Planned as a take-ordered (top-n per partition, then a merge of at most
    n rows per partition), never a full sort.
    """
    return df.orderBy(F.col(key).asc()).limit(n)


def smallest_keys(df: DataFrame, key: str, n: int) -> list:
    """The ``n`` smallest distinct non-NULL keys, exactly, without a shuffle of the table.

    Each key is the least one above the last found, so every task sends one
    value, and the filter lets the scan skip files by their key statistics.
    """
    found: list = []
    while len(found) < n:
        rest = df.where(F.col(key) > F.lit(found[-1])) if found else df
        least = rest.agg(F.min(key)).first()[0]
        if least is None:
            break
        found.append(least)
    return found


def preview_once(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The rows of the ``n`` smallest distinct keys, one row per key, for
    tables whose rows equal in the key are identical copies. Only the rows of
    those keys are deduplicated; the table itself is never shuffled."""
    keys = smallest_keys(df, key, n)
    if not keys:
        return df.limit(0)
    return df.where(F.col(key) <= F.lit(keys[-1])).distinct().orderBy(key)


def stack_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows of both inputs, columns matched by name, missing ones padded with NULL."""
    return first.unionByName(second, allowMissingColumns=True)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long format (column_name, value): distinct non-NULL values per column.

    Values are compared exactly and cast to text. The columns are unpivoted in
    one scan and deduplicated in one aggregate.
    """
    long = _long_values(df, columns)
    return long.where(F.col("value").isNotNull()).distinct()


def values_only_in(first: DataFrame, second: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) pairs present in ``first`` and absent from ``second``.

    The set difference (EXCEPT DISTINCT) of the two long-format value sets;
    NULLs are ignored on both sides.
    """
    return distinct_values(first, columns).subtract(distinct_values(second, columns))


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])
    return df.select(F.inline(pairs))
