import math

from pyspark.sql import functions as F

from tidewater.functions.missing import missing, normalise_missing
from tidewater.functions.text import extract_title, part_count, split_literal


def test_literal_split_keeps_empty_pieces_and_escapes_separator(spark):
    df = spark.createDataFrame([("a.b",), ("X/",), ("",), (None,), ("a..b",)], "s STRING")
    got = [r[0] for r in df.select(split_literal("s", ".")).collect()]
    assert got == [["a", "b"], ["X/"], [""], None, ["a", "", "b"]]
    got = [r[0] for r in df.select(split_literal("s", "/")).collect()]
    assert got[1] == ["X", ""]


def test_part_count_is_null_for_null(spark):
    df = spark.createDataFrame([("a,b",), ("a",), (None,), ("a,",), (",,",)], "s STRING")
    assert [r[0] for r in df.select(part_count("s", ",")).collect()] == [2, 1, None, 2, 3]


def test_titles(spark):
    rows = [("Dunn, Mrs. Ivy, Sr.",), ("Eve Dunn",), ("Lee, Ann, Dr. X",), (None,), ("Frost,",),
            ("Kay,  mr. Bo",), ("Ray, . Z",), ("Oh, Lady . Q",), ("Nash, Rev.Tim",)]
    df = spark.createDataFrame(rows, "n STRING")
    got = [r[0] for r in df.select(extract_title("n")).collect()]
    assert got == ["Mrs", None, "Dr", None, None, "mr", None, "Lady", "Rev"]


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "")], "x DOUBLE, s STRING")
    got = df.select(missing(df, "x"), missing(df, "s")).collect()
    assert [tuple(r) for r in got] == [(False, False), (True, True), (True, False)]
    clean = normalise_missing(df).collect()
    assert clean[1]["x"] is None and not math.isnan(clean[0]["x"])


def test_csv_fields_with_empty_first_and_very_long_quoted_fields(spark):
    from tidewater.functions.csvfields import fields

    long = "x" * 50_000
    lines = {",a,b": ["", "a", "b"], ",,a": ["", "", "a"], "": [""], f'1,"{long}",2': ["1", long, "2"],
             f'1,"{long},2': ["1", f'"{long},2'], '"a ""b""",c': ['a "b"', "c"]}
    df = spark.createDataFrame([(k,) for k in lines], "line STRING")
    assert {r.line: r.f for r in df.select("line", fields(df.line).alias("f")).collect()} == lines


def test_a_name_with_very_many_commas_gives_its_title(spark):
    df = spark.createDataFrame([("x, " * 50_000 + "Dr. Y",), ("x," * 50_000,)], "n STRING")
    assert [r[0] for r in df.select(extract_title("n")).collect()] == ["Dr", None]


def test_only_one_carriage_return_is_dropped_and_line_breaks_stay(spark):
    from tidewater.functions.csvfields import fields, strip_cr

    df = spark.createDataFrame([("a\r\r",), ("a\r",), ("a\r\u2028",)], "s STRING")
    assert [r[0] for r in df.select(strip_cr(df.s)).collect()] == ["a\r", "a", "a\r\u2028"]
    df = spark.createDataFrame([('"a"\u0085',)], "s STRING")
    assert [r[0] for r in df.select(fields(df.s)).collect()] == [['"a"\u0085']]
