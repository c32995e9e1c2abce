"""Loaders shared by the passenger jobs: the labelled table, one row per
passenger, and its exact 10% hold-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tidewater.operators.split import with_side
from tidewater.operators.table import one_per_key
from tidewater.sources.tables import read_table

KEY = "passenger_id"
LABEL = "survived"
SEED = 42
TEST_FRACTION = 0.1
NUMERIC = ["age", "fare"]
CATEGORICAL = ["embarked", "sex"]


def passengers(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled passenger table as stored, repeats included."""
    return read_table(spark, folder, "passengers")


def unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """The unlabelled passengers to score, repeats included."""
    return read_table(spark, folder, "passengers_test")


def labelled_once(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """One row per labelled passenger (repeated rows are identical copies).

    Naming the needed ``columns`` projects before deduplicating, so only
    those columns are read and shuffled.
    """
    raw = passengers(spark, folder)
    return one_per_key(raw.select(*columns) if columns else raw, KEY)


def unlabelled_once(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    raw = unlabelled(spark, folder)
    return one_per_key(raw.select(*columns) if columns else raw, KEY)


def labelled_sides(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """One row per labelled passenger with its ``side``: 'test' for the exact
    10% of ids with the smallest seeded MD5, 'train' for the rest."""
    raw = passengers(spark, folder)
    once = one_per_key(raw.select(*columns) if columns else raw, KEY)
    return with_side(once, KEY, TEST_FRACTION, SEED, keys_from=raw)


def persisted(df: DataFrame) -> DataFrame:
    """Keep a frame that several passes read (memory first, spilling to disk)."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def train_of(df: DataFrame) -> DataFrame:
    return df.where(F.col("side") == "train")


def test_of(df: DataFrame) -> DataFrame:
    return df.where(F.col("side") == "test")
