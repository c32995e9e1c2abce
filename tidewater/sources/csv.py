"""CSV folders: whole-row export and typed reading with missing-value tokens.

Quoting follows the usual rule in both directions: a field holding the
separator, a quote or a line break is wrapped in double quotes and an inner
quote is doubled (``escape='"'``; Spark's default would keep a backslash
escape). Missing values are written as empty fields.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.csvfields import INTEGER_PATTERN
from tidewater.functions.missing import normalise_missing

# Decimal numbers as Spark writes them, with an exponent for very large or small ones.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "nullValue": "", "emptyValue": '""',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv_folder(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV folder with a header, NaN and NULL as empty fields.

    The default mode refuses to write over an existing folder, so a job can
    never overwrite its own input.
    """
    normalise_missing(df).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_single_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write exactly one CSV file (inside the folder ``path``) with a header.

    The rows are computed in parallel and moved to one writer task by a
    shuffle; a single file cannot be written by more than one task.
    """
    normalise_missing(df).repartition(1).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                    na_values: Sequence[str] = (), multi_line: bool = False,
                    text_columns: Sequence[str] = (), bad_values_col: str | None = None) -> DataFrame:
    """Read a CSV folder with a header, its columns found by their header names, in whatever order each file has them.

    Fields are read as text; the tokens ``na_values`` (besides the empty field)
    become NULL, then each column is cast to its type. Without a ``schema``
    every column of the header is read, as bigint or double if all its values
    are such numbers and as text otherwise or if named in ``text_columns``. A
    value that doesn't parse becomes NULL; ``bad_values_col`` names an extra
    column listing the columns where that happened. ``multi_line`` allows line
    breaks inside quotes, at the price of one task per file.
    """
    # No field equals the null marker, so a text always comes back as text.
    options = {"header": "true", "escape": '"', "quote": '"', "nullValue": uuid.uuid4().hex, "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": str(multi_line).lower()}
    parts = [spark.read.options(**options).csv(files) for files in _files_by_header(spark, path)]
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    tokens = list(na_values)
    if tokens:
        raw = raw.select(*[F.when(~F.coalesce(F.col(c).isin(tokens), F.lit(False)), F.col(c)).alias(c) for c in raw.columns])
    if schema is None:
        schema = _inferred(raw, text_columns)
    elif isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    typed = {f.name: F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType)
             for f in schema.fields}
    out = [c.alias(name) for name, c in typed.items()]
    if bad_values_col:
        failed = [F.when(F.col(n).isNotNull() & c.isNull(), F.lit(n)) for n, c in typed.items()]
        out.append(F.array_compact(F.array(*failed)).alias(bad_values_col))
    return raw.select(*out)


def _files_by_header(spark: SparkSession, path: str) -> list[str | list[str]]:
    """The folder itself if its files agree on their header line, else the files of each header.

    Spark takes the columns of all files it reads together from one of them.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"))
    headers = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()
    return [path] if len(groups) < 2 else [[unquote(f) for f in r["files"]] for r in groups]


def _inferred(raw: DataFrame, text_columns: Sequence[str]) -> T.StructType:
    """Column types from one pass over all values."""
    free = [c for c in raw.columns if c not in set(text_columns)]
    counts = raw.agg(F.lit(0).alias("_"), *[
        F.count_if(F.col(c).isNotNull() & ~F.coalesce(F.col(c).rlike(pattern), F.lit(False))).alias(f"{kind}{i}")
        for i, c in enumerate(free) for kind, pattern in (("int", INTEGER_PATTERN), ("dec", NUMBER_PATTERN))]).first()
    kinds = {c: T.LongType() if not counts[f"int{i}"] else T.DoubleType() if not counts[f"dec{i}"] else T.StringType()
             for i, c in enumerate(free)}
    return T.StructType([T.StructField(c, kinds.get(c, T.StringType())) for c in raw.columns])
