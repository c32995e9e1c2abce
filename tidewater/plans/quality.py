"""Data-quality jobs over the labelled passengers: the name-structure check,
completeness checks, category coverage between the split sides and unseen
categories, alone or as one report.

Row-level checks share one scan; coverage checks compare distinct value sets
with anti joins. Results are rows ``(check_name, column_name, n_violations,
passed)``; nothing raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.checks import (RowCheck, count_uncovered, missing_check, part_count_check,
                                        run_row_checks, split_coverage, value_presence)
from tidewater.plans.common import CATEGORICAL, labelled_sides, passengers, unlabelled_once
from tidewater.plans.profiles import MISSING_PROFILE_SQL, SPLIT_CTE

COUNT_CHECKS_VIEW = "passengers"

# The three counts, as SQL text over the table registered under the view name.
COUNT_CHECKS_SPARK_SQL = """
SELECT
  count_if(name IS NOT NULL AND array_size(split(name, ',', -1)) <> 2) AS n_bad_names,
  count_if(survived IS NULL) AS n_missing_survived,
  count_if(age IS NULL OR isnan(age)) AS n_missing_age
FROM passengers
"""

SQL_COUNT_CHECKS_SQL = """
SELECT CAST(count(*) FILTER (WHERE name IS NOT NULL AND len(string_split(name, ',')) <> 2) AS BIGINT)
         AS n_bad_names,
       CAST(count(*) FILTER (WHERE survived IS NULL) AS BIGINT) AS n_missing_survived,
       CAST(count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS BIGINT) AS n_missing_age
FROM passengers
"""


def sql_count_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed names, missing labels and missing ages, counted by SQL text
    over the passenger table registered as a temporary view."""
    passengers(spark, folder).createOrReplaceTempView(COUNT_CHECKS_VIEW)
    return spark.sql(COUNT_CHECKS_SPARK_SQL).select(
        *[F.col(c).cast("bigint").alias(c) for c in ("n_bad_names", "n_missing_survived", "n_missing_age")])


def check_name_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose non-NULL name does not split at commas into two pieces."""
    return run_row_checks(passengers(spark, folder), [part_count_check("name", ",", 2)])


CHECK_NAME_STRUCTURE_SQL = """
SELECT 'name_two_parts' AS check_name, 'name' AS column_name, n AS n_violations, n = 0 AS passed
FROM (SELECT CAST(count(*) FILTER (WHERE name IS NOT NULL AND len(string_split(name, ',')) <> 2) AS BIGINT)
      AS n FROM passengers)
"""


def check_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of every column in one pass: NULL, or NaN for age and fare."""
    df = passengers(spark, folder)
    return run_row_checks(df, [missing_check(df, c) for c in df.columns])


CHECK_MISSING_VALUES_SQL = f"""
SELECT 'missing' AS check_name, column_name, n_missing AS n_violations, n_missing = 0 AS passed
FROM ({MISSING_PROFILE_SQL})
"""


def check_category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Train-side values of embarked and sex that never occur on the test side."""
    sided = labelled_sides(spark, folder, ["passenger_id", *CATEGORICAL])
    return split_coverage(sided, CATEGORICAL)


def _coverage_sql(col: str, check: str, scope: str, reference: str) -> str:
    return f"""
SELECT '{check}' AS check_name, '{col}' AS column_name, CAST(count(*) AS BIGINT) AS n_violations,
       count(*) = 0 AS passed
FROM (SELECT DISTINCT {col} FROM {scope} WHERE {col} IS NOT NULL
      EXCEPT SELECT DISTINCT {col} FROM {reference} WHERE {col} IS NOT NULL)"""


CHECK_CATEGORY_COVERAGE_SQL = "WITH " + SPLIT_CTE + "\n" + "\nUNION ALL".join(
    _coverage_sql(c, "train_values_in_test", "(SELECT * FROM sided WHERE side = 'train')",
                  "(SELECT * FROM sided WHERE side = 'test')") for c in CATEGORICAL)


def check_unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categories of embarked and sex on the test side or among unlabelled
    passengers that training never saw: the values a one-hot encoding fitted on
    training would reject. One aggregate over the labelled and unlabelled rows
    flags where each value occurs."""
    sided = labelled_sides(spark, folder, ["passenger_id", *CATEGORICAL])
    unlabelled_rows = unlabelled_once(spark, folder, ["passenger_id", *CATEGORICAL]).withColumn(
        "side", F.lit("unlabelled"))
    presence = value_presence(sided.unionByName(unlabelled_rows), "side", CATEGORICAL,
                              ["train", "test", "unlabelled"])
    out = [count_uncovered(presence, CATEGORICAL, scope, "train", "unseen").select(
        F.lit(scope).alias("scope"), "column_name", F.col("n_violations").alias("n_unseen"), "passed")
        for scope in ("test", "unlabelled")]
    return out[0].unionByName(out[1])


CHECK_UNSEEN_CATEGORIES_SQL = "WITH " + SPLIT_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{scope}' AS scope, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_unseen,
       count(*) = 0 AS passed
FROM (SELECT DISTINCT {c} FROM {src} WHERE {c} IS NOT NULL
      EXCEPT SELECT DISTINCT {c} FROM sided WHERE side = 'train' AND {c} IS NOT NULL)"""
    for scope, src in (("test", "(SELECT * FROM sided WHERE side = 'test')"), ("unlabelled", "test_once"))
    for c in CATEGORICAL)


def data_quality_checks(df: DataFrame) -> list[RowCheck]:
    """The row checks of the labelled job: name structure, missing label and age."""
    return [part_count_check("name", ",", 2), missing_check(df, "survived"), missing_check(df, "age")]


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The name-structure, label and age checks in one scan of the stored rows,
    plus the train-versus-test coverage of embarked and sex."""
    raw = passengers(spark, folder)
    rows = run_row_checks(raw, data_quality_checks(raw))
    sided = labelled_sides(spark, folder, ["passenger_id", *CATEGORICAL])
    return rows.unionByName(split_coverage(sided, CATEGORICAL))


DATA_QUALITY_REPORT_SQL = f"""
WITH {SPLIT_CTE}
SELECT 'name_two_parts' AS check_name, 'name' AS column_name,
       CAST(count(*) FILTER (WHERE name IS NOT NULL AND len(string_split(name, ',')) <> 2) AS BIGINT) AS n_violations,
       count(*) FILTER (WHERE name IS NOT NULL AND len(string_split(name, ',')) <> 2) = 0 AS passed
FROM passengers
UNION ALL
SELECT 'missing', 'survived', CAST(count(*) FILTER (WHERE survived IS NULL) AS BIGINT),
       count(*) FILTER (WHERE survived IS NULL) = 0 FROM passengers
UNION ALL
SELECT 'missing', 'age', CAST(count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS BIGINT),
       count(*) FILTER (WHERE age IS NULL OR isnan(age)) = 0 FROM passengers
UNION ALL
""" + "\nUNION ALL".join(
    _coverage_sql(c, "train_values_in_test", "(SELECT * FROM sided WHERE side = 'train')",
                  "(SELECT * FROM sided WHERE side = 'test')") for c in CATEGORICAL)


def train_only_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values of embarked, sex and cabin on the train side that never occur on
    the test side: the set difference behind the coverage check."""
    cols = [*CATEGORICAL, "cabin"]
    presence = value_presence(labelled_sides(spark, folder, ["passenger_id", *cols]), "side", cols,
                              ["train", "test"])
    return presence.where((F.col("in_train") == 1) & (F.col("in_test") == 0)).select("column_name", "value")


TRAIN_ONLY_VALUES_SQL = "WITH " + SPLIT_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, value FROM (
  SELECT DISTINCT {c} AS value FROM sided WHERE side = 'train' AND {c} IS NOT NULL
  EXCEPT SELECT DISTINCT {c} FROM sided WHERE side = 'test' AND {c} IS NOT NULL)"""
    for c in [*CATEGORICAL, "cabin"])
