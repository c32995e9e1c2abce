"""One notion of "missing": NULL anywhere, and NaN in floating-point columns.

Spark keeps NaN as a value distinct from NULL (``count``, ``max`` and
``median`` all include it), so every operator goes through these helpers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.DoubleType, T.FloatType)


def is_float_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOAT_TYPES)


def missing(df: DataFrame, name: str) -> Column:
    """True when ``name`` is NULL, or NaN for a float column; never NULL."""
    col = F.col(name)
    if is_float_type(df.schema[name].dataType):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def nan_to_null(df: DataFrame, name: str) -> Column:
    """The column with NaN replaced by NULL (unchanged for non-float types)."""
    col = F.col(name)
    if is_float_type(df.schema[name].dataType):
        return F.when(F.isnan(col), F.lit(None).cast(df.schema[name].dataType)).otherwise(col)
    return col


def normalise_missing(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the given (default: all) float columns."""
    names = names or [f.name for f in df.schema.fields if is_float_type(f.dataType)]
    exprs = [
        nan_to_null(df, f.name).alias(f.name) if f.name in names else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*exprs)
