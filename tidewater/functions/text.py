"""String functions: literal splits, part counts and name titles."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_literal(col: Column | str, sep: str) -> Column:
    """Split at every occurrence of the literal ``sep``; empty pieces are kept.

    ``F.split`` takes a regular expression, so the separator is escaped: a
    plain ``'.'`` would otherwise match every character. NULL stays NULL.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.split(col, re.escape(sep), -1)


def part_count(col: Column | str, sep: str) -> Column:
    """Number of pieces of a literal split: 1 plus the separator count.

    ``array_size`` is NULL for a NULL input in every ANSI mode, where ``size``
    would give -1.
    """
    return F.array_size(split_literal(col, sep)).cast("int")


# A title follows a comma and optional white space: one or more characters that
# are neither comma nor period, and then a period.
TITLE_PATTERN = r",\s*([^,.]+)\."


def extract_title(col: Column | str) -> Column:
    """Title of a "Surname, Title. Given names" string, trimmed; NULL if none.

    The first comma that qualifies counts: 'Lee, Ann, Dr. X' skips the comma before 'Ann' (no period follows) and gives 'Dr'.
    """
    col = F.col(col) if isinstance(col, str) else col
    raw = F.regexp_extract(col, TITLE_PATTERN, 1)
    title = F.regexp_replace(raw, r"^\s+|\s+$", "")
    return F.when(col.isNull() | (title == ""), F.lit(None).cast("string")).otherwise(title)
