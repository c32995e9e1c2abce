"""The manifest feed: raw CSV lines of delivered files, parsed by each file's
own header into typed passenger rows, with malformed records quarantined.

Input rows are ``(file_name, line_no, line, landed_at)``, one per physical
line of one delivery. A file can be delivered again later with identical
lines. Parsing is all built-in column expressions (regular-expression field
split, unquoting, token and number checks), so it runs in whole-stage code
generation on every executor.

Plan: one shuffle on ``(file_name, line_no)`` collapses repeat deliveries
(partial aggregation drops copies before the shuffle); the header line of
each file is joined back to its records on ``file_name``. A file with very
many lines is a skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.csvfields import (fields, has_unterminated_quote, is_decimal_text,
                                           is_integer_text, missing_token, numeric_text, raw_fields,
                                           strip_cr, unquote)

# Header names of the feed and the typed columns they fill.
INTEGER_FIELDS = {"PassengerId": ("passenger_id", "bigint"), "Survived": ("survived", "int"),
                  "Pclass": ("pclass", "int"), "SibSp": ("sibsp", "int"), "Parch": ("parch", "int")}
DECIMAL_FIELDS = {"Age": ("age", "double"), "Fare": ("fare", "double")}
TEXT_FIELDS = {"Name": "name", "Sex": "sex", "Ticket": "ticket", "Cabin": "cabin", "Embarked": "embarked"}
TYPED_ORDER = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket",
               "fare", "cabin", "embarked"]
TYPED_SCHEMA = ("file_name STRING, line_no BIGINT, passenger_id BIGINT, survived INT, pclass INT, "
                "name STRING, sex STRING, age DOUBLE, sibsp INT, parch INT, ticket STRING, fare DOUBLE, "
                "cabin STRING, embarked STRING")
QUARANTINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, reason STRING, first_landed_at TIMESTAMP"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): the line and its earliest landing.

    Repeat deliveries carry identical lines, so the line is part of the
    grouping key; that keeps the aggregate hash-based (a text ``min`` would
    need a sort-based one).
    """
    return (lines.groupBy("file_name", "line_no", "line")
            .agg(F.min("landed_at").alias("first_landed_at")))


def headers(once: DataFrame) -> DataFrame:
    """Each file's column names, from its first line."""
    return once.where(F.col("line_no") == 1).select("file_name", fields(strip_cr(F.col("line"))).alias("header"))


def parsed_records(once: DataFrame, header_table: DataFrame | None = None) -> DataFrame:
    """Every record line (non-empty, after the header) with its header, its
    field values, the typed columns and ``reason`` (NULL for a good record).

    ``header_table`` (file_name, header) supplies the headers when they are
    not all among ``once``. Lines that come with a ``header`` of their own, as
    in a stream where it may have landed earlier, need no join.

    All per-field text work (split, unquote, trim, missing tokens, number
    shapes) runs once per record on the record side of the header join;
    above the join only positions are looked up. Filters on ``reason`` are
    pushed down by the optimizer as inlined expressions, so keeping the
    inlined part to cheap lookups keeps them from repeating the text work.
    """
    text = strip_cr(F.col("line"))
    own_header = ["header"] if "header" in once.columns else []
    records = (once.where((F.col("line_no") > 1) & (text != ""))
               .select("file_name", "line_no", "line", "first_landed_at", *own_header, raw_fields(text).alias("raw"))
               .select("*", F.transform("raw", unquote).alias("vals"),
                       has_unterminated_quote(strip_cr(F.col("line"))).alias("_unterminated"))
               .select("*", F.transform("vals", numeric_text).alias("_num"),
                       F.transform("vals", missing_token).alias("_txt"))
               .select("*", F.transform("_num", is_integer_text).alias("_int"),
                       F.transform("_num", is_decimal_text).alias("_dec")))
    if own_header:
        return _typed(records)
    hdr = header_table if header_table is not None else headers(once)
    return _typed(records.join(hdr, "file_name", "left"))


def _typed(df: DataFrame) -> DataFrame:
    """Typed columns and the first failing reason, in small staged projections.

    Header positions are looked up once per record, then each field's text
    and shape, then its typed value; every stage reads the columns of the one
    before, so no lookup is repeated inside one large expression.
    """
    base = ["file_name", "line_no", "line", "first_landed_at", "header", "vals", "raw", "_unterminated"]
    numeric = {**INTEGER_FIELDS, **DECIMAL_FIELDS}
    names = [*numeric, *TEXT_FIELDS]
    located = df.select(*base, "_num", "_txt", "_int", "_dec", *[
        F.array_position(F.col("header"), F.lit(h)).cast("int").alias(f"_p_{h}") for h in names])

    def at(array_col: str, h: str) -> Column:
        pos = F.col(f"_p_{h}")
        return F.when(pos > 0, F.try_element_at(F.col(array_col), pos))

    picked = located.select(*base, *[
        c for h in numeric for c in (
            at("_num", h).alias(f"_t_{h}"),
            at("_int" if h in INTEGER_FIELDS else "_dec", h).alias(f"_ok_{h}"))
    ], *[at("_txt", h).alias(col) for h, col in TEXT_FIELDS.items()])
    valued = picked.select("*", *[
        F.when(F.col(f"_ok_{h}"), F.col(f"_t_{h}").try_cast(dtype)).alias(col)
        for h, (col, dtype) in numeric.items()])
    bad_number = F.lit(False)
    for h, (col, _) in numeric.items():
        bad_number = bad_number | (F.col(f"_t_{h}").isNotNull() & (~F.col(f"_ok_{h}") | F.col(col).isNull()))
    miscount = F.col("header").isNull() | (F.array_size("raw") != F.array_size("header"))
    reason = (F.when(F.col("_unterminated"), F.lit("unterminated_quote"))
              .when(miscount, F.lit("field_count"))
              .when(bad_number, F.lit("bad_number")))
    shape_ok = ~F.col("_unterminated") & ~miscount
    return valued.select(*base[:-1], reason.alias("reason"), shape_ok.alias("shape_ok"), *TYPED_ORDER)


LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP"


def good_records(parsed: DataFrame) -> DataFrame:
    """Typed passenger rows of the records that parse."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *TYPED_ORDER)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Malformed records with the first reason that applies and the raw line."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason", "first_landed_at")


def file_kind(file_name: Column) -> Column:
    """The word before '.csv' in the name: labelled or unlabelled."""
    return F.regexp_extract(file_name, r"-([A-Za-z]+)\.csv$", 1)


def batch_day(file_name: Column) -> Column:
    """The YYYY-MM-DD batch day in the name."""
    return F.to_date(F.regexp_extract(file_name, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def file_report(lines: DataFrame) -> DataFrame:
    """Per file: kind, batch day, deliveries, first landing, days late, and
    the counts of lines, records, good and bad records."""
    once = distinct_lines(lines)
    deliveries = lines.groupBy("file_name").agg(
        F.count_distinct("landed_at").alias("deliveries"), F.min("landed_at").alias("first_landed_at"))
    parsed = parsed_records(once)
    per_file_lines = once.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    per_file_records = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("reason").isNotNull()).alias("n_bad"))
    name = F.col("file_name")
    return (deliveries.join(per_file_lines, "file_name").join(per_file_records, "file_name", "left")
            .select("file_name", file_kind(name).alias("kind"), batch_day(name).alias("batch_day"),
                    F.col("deliveries").cast("bigint").alias("deliveries"), "first_landed_at",
                    F.datediff(F.to_date("first_landed_at"), batch_day(name)).alias("days_late"),
                    F.col("n_lines").cast("bigint").alias("n_lines"),
                    F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
                    (F.coalesce("n_records", F.lit(0)) - F.coalesce("n_bad", F.lit(0))).cast("bigint").alias("n_good"),
                    F.coalesce("n_bad", F.lit(0)).cast("bigint").alias("n_bad")))


def inferred_types(parsed: DataFrame, header_table: DataFrame) -> DataFrame:
    """(column_name, inferred_type) per name in a header, as a CSV reader infers it.

    Only records whose quotes close and whose field count matches the header
    count; every non-missing value of a column must be an integer for
    'bigint', or a decimal number for 'double'; a column with no value at
    all is 'double'; anything else is 'string'.
    """
    shaped = parsed.where(F.col("shape_ok"))
    pairs = shaped.select(F.inline(F.arrays_zip(F.col("header").alias("name"), F.col("vals").alias("value"))))
    t = numeric_text(F.col("value"))
    stats = pairs.groupBy("name").agg(
        F.count(t).alias("n"), F.count_if(t.isNotNull() & ~is_integer_text(t)).alias("non_int"),
        F.count_if(t.isNotNull() & ~is_decimal_text(t)).alias("non_dec"))
    kind = (F.when(F.col("n") == 0, F.lit("double")).when(F.col("non_int") == 0, F.lit("bigint"))
            .when(F.col("non_dec") == 0, F.lit("double")).otherwise(F.lit("string")))
    names = header_table.select(F.explode("header").alias("name")).distinct()
    return names.join(stats.select("name", kind.alias("kind")), "name", "left").select(
        F.col("name").alias("column_name"), F.coalesce("kind", F.lit("double")).alias("inferred_type"))
