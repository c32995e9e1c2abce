import hashlib
import math

import pytest
from pyspark.sql import functions as F

from tidewater.operators import split
from tidewater.operators.split import with_side


def brute_force_test_ids(ids, fraction=0.1, seed=42):
    distinct = sorted(set(ids), key=lambda i: hashlib.md5(f"{seed}:{i}".encode()).hexdigest())
    return set(distinct[:math.ceil(fraction * len(distinct))]) if distinct else set()


@pytest.mark.parametrize("n", [1, 7, 10, 11, 999, 5000])
def test_split_is_exact(spark, n):
    ids = list(range(10_000, 10_000 + n))
    df = spark.createDataFrame([(i,) for i in ids], "k BIGINT")
    got = {r.k for r in with_side(df, "k").where("side = 'test'").collect()}
    assert got == brute_force_test_ids(ids)
    assert len(got) == split.test_size(n, 0.1)


def test_split_with_copies_and_hot_key_ignores_partitioning(spark, monkeypatch):
    # a third of all rows are copies of one key; other keys repeat too
    ids = [7] * 3000 + list(range(3000)) + list(range(0, 3000, 3))
    df = spark.createDataFrame([(i,) for i in ids], "k BIGINT")
    monkeypatch.setattr(split, "FINAL_BUCKET_LIMIT", 2)
    want = brute_force_test_ids(ids)
    for parts in (1, 5, 13):
        got = with_side(df.repartition(parts), "k").where("side = 'test'").select("k").distinct().collect()
        assert {r.k for r in got} == want
    sides = with_side(df, "k").groupBy("k").agg(F.count_distinct("side").alias("n")).where("n > 1").count()
    assert sides == 0


def test_empty_input_has_no_test_side(spark):
    df = spark.createDataFrame([], "k BIGINT")
    assert with_side(df, "k").count() == 0


@pytest.mark.parametrize(("n", "limit"), [(0, 50_000), (1, 50_000), (7, 50_000), (11, 2), (999, 20), (5000, 50_000)])
def test_folds_follow_hash_order(spark, monkeypatch, n, limit):
    monkeypatch.setattr(split, "FINAL_BUCKET_LIMIT", limit)
    ids = list(range(10_000, 10_000 + n))
    df = spark.createDataFrame([(i,) for i in [*ids, *ids[:3]]], "k BIGINT")
    ordered = sorted(ids, key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
    got = {r.k: r.fold for r in split.with_fold(df, "k", 10).collect()}
    assert got == {k: 10 * r // n for r, k in enumerate(ordered)}
    assert {k for k, fold in got.items() if fold == 0} == brute_force_test_ids(ids)
