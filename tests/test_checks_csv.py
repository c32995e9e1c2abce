import math

import pytest
from pyspark.sql import functions as F

from tidewater.operators.checks import category_coverage, missing_check, part_count_check, run_row_checks
from tidewater.operators.table import drop_column, preview, values_only_in
from tidewater.sources.csv import read_csv_folder, write_csv_folder


def test_row_checks_share_one_pass(edge):
    checks = [part_count_check("name"), missing_check(edge, "survived"), missing_check(edge, "age")]
    got = {(r.check_name, r.column_name): (r.n_violations, r.passed) for r in run_row_checks(edge, checks).collect()}
    assert got == {("name_two_parts", "name"): (2, False), ("missing", "survived"): (1, False),
                   ("missing", "age"): (2, False)}


def test_coverage_and_value_difference(edge):
    test = edge.where(F.col("passenger_id").isin(8, 5))
    train = edge.where(~F.col("passenger_id").isin(8, 5))
    only = {(r.column_name, r.value) for r in values_only_in(train, test, ["embarked", "sex"]).collect()}
    assert only == {("embarked", "Q"), ("embarked", "S"), ("sex", "female")}
    cov = {r.column_name: r.n_violations for r in category_coverage(train, test, ["embarked", "sex"]).collect()}
    assert cov == {"embarked": 2, "sex": 1}


def test_preview_takes_smallest_keys(edge):
    assert [r.passenger_id for r in preview(edge.repartition(3), "passenger_id", 5).collect()] == [1, 2, 3, 4, 5]


def test_csv_round_trip_keeps_quotes_nulls_and_empty_strings(spark, scratch):
    rows = [(1, 'Brill, Mrs. "Addie"', 1.5, "x"), (2, None, float("nan"), ""), (3, "line\nbreak", None, None)]
    df = spark.createDataFrame(rows, "id BIGINT, name STRING, fare DOUBLE, cabin STRING")
    write_csv_folder(df, f"{scratch}/out")
    back = {r.id: r for r in read_csv_folder(spark, f"{scratch}/out", df.schema, multi_line=True).collect()}
    assert back[1].name == 'Brill, Mrs. "Addie"' and back[1].fare == 1.5
    assert back[2].name is None and back[2].fare is None and back[2].cabin == ""
    assert back[3].name == "line\nbreak" and back[3].cabin is None
    header = open([p for p in __import__("glob").glob(f"{scratch}/out/part-*.csv") if open(p).read()][0]).readline()
    assert header.strip() == "id,name,fare,cabin"


def test_preview_once_with_a_hot_smallest_key(spark):
    from tidewater.operators.table import preview_once, smallest_keys
    # a third of the rows are copies of the smallest key
    rows = [(1, "a")] * 300 + [(i, f"r{i}") for i in range(2, 602)] + [(5, "r5")] * 3
    df = spark.createDataFrame(rows, "k BIGINT, v STRING").repartition(7)
    assert smallest_keys(df, "k", 5) == [1, 2, 3, 4, 5]
    assert [tuple(r) for r in preview_once(df, "k", 5).collect()] == \
        [(1, "a"), (2, "r2"), (3, "r3"), (4, "r4"), (5, "r5")]
    assert preview_once(df.where("k > 600"), "k", 5).count() == 1
    assert preview_once(df.where("k < 0"), "k", 5).count() == 0


def test_smallest_keys_are_exact_beyond_double_precision(spark):
    from tidewater.operators.table import smallest_keys

    df = spark.createDataFrame([(2**53 + 1,), (None,), (2**53 + 2,), (2**53 + 1,)], "k long")
    assert smallest_keys(df, "k", 5) == [2**53 + 1, 2**53 + 2]


def test_files_may_order_their_columns_differently(spark, tmp_path):
    (tmp_path / "a 1.csv").write_text("a,b\n1,x\n2,y\n")
    (tmp_path / "b.csv").write_text("b,a\nz,3\n")
    (tmp_path / "c.csv").write_text("b,a,c\nw,4,new\n")
    got = sorted(tuple(r) for r in read_csv_folder(spark, str(tmp_path)).select("a", "b", "c").collect())
    assert got == [(1, "x", None), (2, "y", None), (3, "z", None), (4, "w", "new")]


def test_a_text_of_one_nul_character_stays_text(spark, scratch):
    df = spark.createDataFrame([(1, "\u0000"), (2, None)], "id BIGINT, s STRING")
    write_csv_folder(df, f"{scratch}/nul")
    assert {r.id: r.s for r in read_csv_folder(spark, f"{scratch}/nul", df.schema).collect()} == {1: "\u0000", 2: None}


def test_dropping_an_unknown_column_raises(edge):
    assert "cabin" not in drop_column(edge, "cabin").columns
    with pytest.raises(ValueError, match="no_such"):
        drop_column(edge, "no_such")
