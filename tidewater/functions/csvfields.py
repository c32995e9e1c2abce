"""CSV record tokenising as JVM-side column expressions.

A record is one physical line. Fields are separated by commas outside double
quotes; a quoted field loses its quotes and a doubled quote inside it becomes
one quote. Everything here is a built-in Spark expression, so parsing stays in
whole-stage code generation and runs on every executor in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens read as a missing value, besides the empty field.
MISSING_TOKENS = ["NA", "N/A", "NaN", "nan", "NULL", "null", "None", "n/a", "<NA>", "#N/A"]

# One field behind its separating comma (the first gets one put in front):
# a closed quoted field (a quote, then non-quotes or doubled quotes, then a
# closing quote right before a comma or the end), an unterminated quoted field
# running to the end of the line, or an unquoted run without commas.
# Possessive repeats keep a long quoted field from filling the matcher's stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
# The end is written \\z, since $ also matches before a last line break of any kind.
_FIELD = rf',({_QUOTED}"(?=,|\z)|{_QUOTED}\z|[^,]*+)'
_CLOSED = rf'^{_QUOTED}"\z'

# Numbers as text, surrounding white space already removed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def raw_fields(line: Column) -> Column:
    """The fields of a record, still quoted as delivered (ARRAY<STRING>)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def has_unterminated_quote(line: Column) -> Column:
    """True when a quote opens that never closes before the end of the line.

    Every quote character opens or closes a quoted stretch, and a doubled
    quote inside one stands for a literal quote (it closes and reopens), so
    the line ends inside quotes exactly when it holds an odd number of quote
    characters.
    """
    return ((F.length(line) - F.length(F.regexp_replace(line, '"', ""))) % 2) == 1


def unquote(field: Column) -> Column:
    """Remove enclosing quotes of a closed quoted field and undouble inner quotes."""
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(field.rlike(_CLOSED), F.regexp_replace(inner, '""', '"')).otherwise(field)


def fields(line: Column) -> Column:
    """The unquoted field values of a record (ARRAY<STRING>)."""
    return F.transform(raw_fields(line), unquote)


def missing_token(value: Column) -> Column:
    """NULL for the empty field and the missing tokens, else the value."""
    return F.when(value.isNull() | (value == "") | value.isin(MISSING_TOKENS),
                  F.lit(None).cast("string")).otherwise(value)


def trim_space(value: Column) -> Column:
    """Strip white space of every kind from both ends."""
    return F.btrim(value, F.lit(" \t\n\x0b\f\r"))


def numeric_text(value: Column) -> Column:
    """A numeric field as text: white space removed, missing tokens NULL."""
    return missing_token(trim_space(value))


def is_integer_text(text: Column) -> Column:
    return text.rlike(INTEGER_PATTERN)


def is_decimal_text(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)
