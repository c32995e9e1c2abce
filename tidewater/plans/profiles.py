"""Exploration jobs over the labelled passengers: preview, schema, missing
values, class and group rates, histograms, literal splits and titles.

Counting jobs read the table as stored (repeated rows count each time);
per-passenger jobs take one row per passenger id. Each ``*_SQL`` constant
states the same result in DuckDB SQL over tables registered under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.missing import missing
from tidewater.functions.text import extract_title as title_of
from tidewater.functions.text import part_count, split_literal
from tidewater.operators import profile, table
from tidewater.operators.bootstrap import group_mean_ci
from tidewater.plans.common import (KEY, LABEL, labelled_once, labelled_sides, passengers,
                                    unlabelled_once)

PASSENGER_COLUMNS = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch",
                     "ticket", "fare", "cabin", "embarked"]
N_BOOT = 1000


# ------------------------------------------------------------------ preview

def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five passengers with the smallest ids, all columns, each once."""
    return table.preview_once(passengers(spark, folder), KEY, 5)


PREVIEW_ROWS_SQL = """
SELECT DISTINCT * FROM passengers
WHERE passenger_id IN (SELECT DISTINCT passenger_id FROM passengers ORDER BY 1 LIMIT 5)
"""


def schema_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Position, type, numeric flag and present-value count of every column."""
    return profile.schema_summary(passengers(spark, folder))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (NULL, or NaN for age and fare) per column, stored rows."""
    return profile.missing_profile(passengers(spark, folder))


def _missing_sql(table_name: str, side: str | None, with_rows: bool) -> str:
    cols = PASSENGER_COLUMNS if side != "unlabelled" else [c for c in PASSENGER_COLUMNS if c != "survived"]
    parts = []
    for c in cols:
        cond = f"{c} IS NULL OR isnan({c})" if c in ("age", "fare") else f"{c} IS NULL"
        side_sel = f"'{side}' AS side, " if side else ""
        rows = ", CAST(count(*) AS BIGINT) AS n_rows" if with_rows else ""
        parts.append(f"SELECT {side_sel}'{c}' AS column_name, "
                     f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS n_missing{rows} FROM {table_name}")
    return "\nUNION ALL\n".join(parts)


MISSING_PROFILE_SQL = _missing_sql("passengers", None, False)

SCHEMA_SUMMARY_SQL = """
WITH m AS (""" + MISSING_PROFILE_SQL + """)
SELECT m.column_name, t.position, t.data_type, t.data_type IN ('bigint', 'int', 'double') AS is_numeric,
       CAST((SELECT count(*) FROM passengers) - m.n_missing AS BIGINT) AS non_missing
FROM m JOIN (VALUES ('passenger_id', 1, 'bigint'), ('survived', 2, 'int'), ('pclass', 3, 'int'),
                    ('name', 4, 'string'), ('sex', 5, 'string'), ('age', 6, 'double'),
                    ('sibsp', 7, 'int'), ('parch', 8, 'int'), ('ticket', 9, 'string'),
                    ('fare', 10, 'double'), ('cabin', 11, 'string'), ('embarked', 12, 'string'))
     AS t(column_name, position, data_type) USING (column_name)
"""


def missing_profile_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column on the train side, the test side and the
    unlabelled passengers, one row per passenger, with each side's size."""
    sided = labelled_sides(spark, folder)
    labelled = _side_missing(sided, PASSENGER_COLUMNS, by_side=True)
    rest = unlabelled_once(spark, folder).withColumn("side", F.lit("unlabelled"))
    others = _side_missing(rest, [c for c in PASSENGER_COLUMNS if c != "survived"], by_side=True)
    return labelled.unionByName(others)


def _side_missing(df: DataFrame, cols: list[str], by_side: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count_if(missing(df, c)).alias(f"m{i}")
                                                   for i, c in enumerate(cols)]
    wide = df.groupBy("side").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").cast("bigint").alias("n_missing"))
                      for i, c in enumerate(cols)])
    return wide.select("side", F.inline(pairs), F.col("n_rows").cast("bigint").alias("n_rows"))


SPLIT_CTE = """
ids AS (SELECT DISTINCT passenger_id FROM passengers),
ranked AS (
  SELECT passenger_id,
         row_number() OVER (ORDER BY md5('42:' || CAST(passenger_id AS VARCHAR))) AS rn,
         count(*) OVER () AS n
  FROM ids),
sides AS (
  SELECT passenger_id, CASE WHEN rn <= ceil(0.1 * n) THEN 'test' ELSE 'train' END AS side FROM ranked),
once AS (SELECT DISTINCT * FROM passengers),
sided AS (SELECT once.*, sides.side FROM once JOIN sides USING (passenger_id)),
test_once AS (SELECT DISTINCT * FROM passengers_test)
"""


def _by_side_sql() -> str:
    train = _missing_sql("(SELECT * FROM sided WHERE side = 'train')", "train", True)
    test = _missing_sql("(SELECT * FROM sided WHERE side = 'test')", "test", True)
    unl = _missing_sql("test_once", "unlabelled", True)
    return "WITH " + SPLIT_CTE + "\n" + train + "\nUNION ALL\n" + test + "\nUNION ALL\n" + unl


MISSING_PROFILE_BY_SIDE_SQL = _by_side_sql()


def missing_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Per passenger, one never-NULL flag per column telling if it is missing."""
    # Copies collapse as flags, which are far smaller than the rows they stand for.
    return table.missing_mask(passengers(spark, folder), KEY).distinct()


MISSING_MASK_SQL = "SELECT DISTINCT passenger_id, " + ", ".join(
    (f"({c} IS NULL OR isnan({c})) AS {c}_missing" if c in ("age", "fare") else f"({c} IS NULL) AS {c}_missing")
    for c in PASSENGER_COLUMNS[1:]) + " FROM passengers"


# ------------------------------------------------------------------ counts and rates

def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per social class."""
    return profile.category_counts(passengers(spark, folder), "pclass")


CLASS_COUNTS_SQL = """
SELECT pclass, CAST(count(*) AS BIGINT) AS n_rows FROM passengers WHERE pclass IS NOT NULL GROUP BY pclass
"""


def _rate_sql(key_expr: str, key_name: str, keep_null: bool = False, source: str = "passengers") -> str:
    where = "survived IS NOT NULL" + ("" if keep_null else f" AND {key_name} IS NOT NULL")
    return (f"SELECT {key_name}, CAST(count(*) AS BIGINT) AS n_labelled, avg(survived) AS survival_rate "
            f"FROM (SELECT {key_expr} AS {key_name}, survived FROM {source}) WHERE {where} GROUP BY {key_name}")


def survival_rate_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Share of labelled stored rows that survived, per social class."""
    return profile.group_mean(passengers(spark, folder), "pclass", LABEL)


SURVIVAL_RATE_BY_CLASS_SQL = _rate_sql("pclass", "pclass")


def survival_rate_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    return profile.group_mean(passengers(spark, folder), "sex", LABEL)


SURVIVAL_RATE_BY_SEX_SQL = _rate_sql("sex", "sex")


def survival_rate_by_embarked(spark: SparkSession, folder: str) -> DataFrame:
    return profile.group_mean(passengers(spark, folder), "embarked", LABEL)


SURVIVAL_RATE_BY_EMBARKED_SQL = _rate_sql("embarked", "embarked")


def survival_rate_by_class_and_sex(spark: SparkSession, folder: str) -> DataFrame:
    return profile.group_mean(passengers(spark, folder), ["pclass", "sex"], LABEL)


SURVIVAL_RATE_BY_CLASS_AND_SEX_SQL = """
SELECT pclass, sex, CAST(count(*) AS BIGINT) AS n_labelled, avg(survived) AS survival_rate
FROM passengers WHERE survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL GROUP BY pclass, sex
"""


def survival_rate_by_cabin_presence(spark: SparkSession, folder: str) -> DataFrame:
    df = passengers(spark, folder).withColumn("has_cabin", F.col("cabin").isNotNull().cast("int"))
    return profile.group_mean(df, "has_cabin", LABEL)


SURVIVAL_RATE_BY_CABIN_PRESENCE_SQL = _rate_sql("CAST(cabin IS NOT NULL AS INTEGER)", "has_cabin")


# Title as in the DuckDB oracle: the same pattern as the Spark expression.
TITLE_SQL_EXPR = (r"nullif(regexp_replace(regexp_extract(name, '^[^,]*?,(?:[^,]*,)*?\s*([^,.]+)\.', 1), "
                  r"'^\s+|\s+$', '', 'g'), '')")


def survival_rate_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Share of labelled stored rows that survived, per name title (NULL included)."""
    df = passengers(spark, folder).withColumn("title", title_of("name"))
    return profile.group_mean(df, "title", LABEL, keep_null_keys=True)


SURVIVAL_RATE_BY_TITLE_SQL = _rate_sql(TITLE_SQL_EXPR, "title", keep_null=True)


def survival_rate_ci_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate per class with a 95% percentile-bootstrap interval of 1,000 resamples."""
    return group_mean_ci(passengers(spark, folder), "pclass", LABEL, n_boot=N_BOOT, seed=42)


def survival_rate_ci_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate per title with a 95% percentile-bootstrap interval of 1,000 resamples."""
    df = passengers(spark, folder).withColumn("title", title_of("name"))
    return group_mean_ci(df, "title", LABEL, n_boot=N_BOOT, seed=42, keep_null_keys=True)


# ------------------------------------------------------------------ histograms

def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """15 equal-width bins of age over stored rows, empty bins kept."""
    return profile.histogram(passengers(spark, folder), "age", 15)


def fare_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """15 equal-width bins of fare over stored rows, zero fares included."""
    return profile.histogram(passengers(spark, folder), "fare", 15)


def histogram_sql(table_name: str, column: str, bins: int = 15) -> str:
    """Equal-width histogram stated as a range join of values with the bins."""
    return f"""
WITH v AS (SELECT CAST({column} AS DOUBLE) AS x FROM {table_name}
           WHERE {column} IS NOT NULL AND NOT isnan(CAST({column} AS DOUBLE))),
b0 AS (SELECT min(x) AS lo, max(x) AS hi FROM v HAVING count(*) > 0),
b AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b0),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / {bins}) AS lower,
             lo + (i + 1) * ((hi - lo) / {bins}) AS upper FROM b, range({bins}) t(i))
SELECT bin, lower, upper,
       CAST((SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR bin = {bins - 1})) AS BIGINT) AS n_rows
FROM g
"""


AGE_HISTOGRAM_SQL = histogram_sql("passengers", "age")
FARE_HISTOGRAM_SQL = histogram_sql("passengers", "fare")


# ------------------------------------------------------------------ filters and sets

def filter_missing_age(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers whose age is NULL or NaN, all columns, age returned as NULL."""
    once = labelled_once(spark, folder)
    return table.filter_missing(once, "age").withColumn("age", F.lit(None).cast("double")).select(
        *PASSENGER_COLUMNS)


FILTER_MISSING_AGE_SQL = """
SELECT DISTINCT passenger_id, survived, pclass, name, sex, CAST(NULL AS DOUBLE) AS age, sibsp, parch,
       ticket, fare, cabin, embarked
FROM passengers WHERE age IS NULL OR isnan(age)
"""


def filter_malformed_names(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers whose name does not split at literal commas into exactly two pieces."""
    once = labelled_once(spark, folder, [KEY, "name"])
    n = part_count("name", ",")
    return once.select(KEY, "name", n.alias("n_parts")).where(F.col("n_parts").isNotNull() & (F.col("n_parts") != 2))


FILTER_MALFORMED_NAMES_SQL = """
SELECT DISTINCT passenger_id, name, CAST(len(string_split(name, ',')) AS INTEGER) AS n_parts
FROM passengers WHERE name IS NOT NULL AND len(string_split(name, ',')) <> 2
"""


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-NULL values of sex, embarked and cabin, compared exactly."""
    return table.distinct_values(passengers(spark, folder), ["sex", "embarked", "cabin"])


DISTINCT_VALUES_SQL = """
SELECT DISTINCT 'sex' AS column_name, sex AS value FROM passengers WHERE sex IS NOT NULL
UNION ALL SELECT DISTINCT 'embarked', embarked FROM passengers WHERE embarked IS NOT NULL
UNION ALL SELECT DISTINCT 'cabin', cabin FROM passengers WHERE cabin IS NOT NULL
"""


def stack_labelled_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled and unlabelled passengers in one table, columns matched by
    name, the label NULL where the table has none."""
    lab = labelled_once(spark, folder).withColumn("source", F.lit("labelled"))
    unl = unlabelled_once(spark, folder).withColumn("source", F.lit("unlabelled"))
    cols = ["passenger_id", "source"] + PASSENGER_COLUMNS[1:]
    return table.stack_by_name(lab, unl).select(*cols)


STACK_LABELLED_UNLABELLED_SQL = """
SELECT DISTINCT passenger_id, 'labelled' AS source, survived, pclass, name, sex, age, sibsp, parch, ticket,
       fare, cabin, embarked FROM passengers
UNION ALL
SELECT DISTINCT passenger_id, 'unlabelled', CAST(NULL AS INTEGER), pclass, name, sex, age, sibsp, parch,
       ticket, fare, cabin, embarked FROM passengers_test
"""


# ------------------------------------------------------------------ splits and titles

def name_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Each name cut at every literal comma, empty pieces kept."""
    return labelled_once(spark, folder, [KEY, "name"]).select(KEY, split_literal("name", ",").alias("name_parts"))


def ticket_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticket cut at every literal slash, empty pieces kept."""
    return labelled_once(spark, folder, [KEY, "ticket"]).select(
        KEY, split_literal("ticket", "/").alias("ticket_parts"))


def part_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Comma-separated parts of the name and slash-separated parts of the ticket."""
    return labelled_once(spark, folder, [KEY, "name", "ticket"]).select(
        KEY, part_count("name", ",").alias("name_part_count"), part_count("ticket", "/").alias("ticket_part_count"))


PART_COUNTS_SQL = """
SELECT DISTINCT passenger_id, CAST(len(string_split(name, ',')) AS INTEGER) AS name_part_count,
       CAST(len(string_split(ticket, '/')) AS INTEGER) AS ticket_part_count
FROM passengers
"""


def part_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per number of name parts (comma) and ticket parts (slash)."""
    return profile.part_count_distribution(passengers(spark, folder), [("name", ","), ("ticket", "/")])


PART_COUNT_DISTRIBUTION_SQL = """
SELECT 'name' AS column_name, CAST(len(string_split(name, ',')) AS INTEGER) AS n_parts,
       CAST(count(*) AS BIGINT) AS n_rows FROM passengers GROUP BY 2
UNION ALL
SELECT 'ticket', CAST(len(string_split(ticket, '/')) AS INTEGER), CAST(count(*) AS BIGINT)
FROM passengers GROUP BY 2
"""


def extract_title(spark: SparkSession, folder: str) -> DataFrame:
    """The title (Mr, Mrs, Miss, ...) of each passenger's name, case kept."""
    return labelled_once(spark, folder, [KEY, "name"]).select(KEY, title_of("name").alias("title"))


EXTRACT_TITLE_SQL = f"SELECT DISTINCT passenger_id, {TITLE_SQL_EXPR} AS title FROM passengers"


def title_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per title, NULL title included."""
    df = passengers(spark, folder).select(title_of("name").alias("title"))
    return df.groupBy("title").agg(F.count(F.lit(1)).alias("n_rows"))


TITLE_COUNTS_SQL = f"""
SELECT title, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT {TITLE_SQL_EXPR} AS title FROM passengers)
GROUP BY title
"""


def cabin_presence_flag(spark: SparkSession, folder: str) -> DataFrame:
    """has_cabin: 1 when a cabin is recorded (any string), else 0."""
    return labelled_once(spark, folder, [KEY, "cabin"]).select(
        KEY, F.col("cabin").isNotNull().cast("int").alias("has_cabin"))


CABIN_PRESENCE_FLAG_SQL = """
SELECT DISTINCT passenger_id, CAST(cabin IS NOT NULL AS INTEGER) AS has_cabin FROM passengers
"""


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct names, tickets and cabins from HyperLogLog sketches (about 0.8%
    standard error), exact when small."""
    return profile.approx_distinct_counts(passengers(spark, folder), ["name", "ticket", "cabin"])


# ------------------------------------------------------------------ family and travel groups

def survival_rate_by_family_size(spark: SparkSession, folder: str) -> DataFrame:
    """Share of labelled passengers (one row per passenger) who survived, per
    family size aboard: siblings or spouses plus parents or children plus one."""
    once = labelled_once(spark, folder, [KEY, LABEL, "sibsp", "parch"]).withColumn(
        "family_size", (F.col("sibsp") + F.col("parch") + F.lit(1)).cast("int"))
    return profile.group_mean(once, "family_size", LABEL)


SURVIVAL_RATE_BY_FAMILY_SIZE_SQL = """
SELECT family_size, CAST(count(*) AS BIGINT) AS n_labelled, avg(survived) AS survival_rate
FROM (SELECT DISTINCT passenger_id, survived, CAST(sibsp + parch + 1 AS INTEGER) AS family_size FROM passengers)
WHERE survived IS NOT NULL AND family_size IS NOT NULL GROUP BY family_size
"""


def survival_rate_by_ticket_group_size(spark: SparkSession, folder: str) -> DataFrame:
    """Travel groups: passengers sharing a ticket travel together. Per group
    size (distinct passengers on the ticket), the number of groups, of
    labelled passengers and their survival rate. Passengers without a ticket
    are left out.

    Planned as two aggregations and no join: per ticket first (a ticket
    holding a tenth of all rows is pre-aggregated on the map side), then per
    group size over the small per-ticket rows.
    """
    once = labelled_once(spark, folder, [KEY, LABEL, "ticket"]).where(F.col("ticket").isNotNull())
    per_ticket = once.groupBy("ticket").agg(
        F.count(F.lit(1)).alias("group_size"), F.count(LABEL).alias("labelled"),
        F.sum(F.col(LABEL).cast("long")).alias("survivors"))
    return per_ticket.groupBy(F.col("group_size").cast("int").alias("group_size")).agg(
        F.count(F.lit(1)).alias("n_groups"), F.sum("labelled").cast("bigint").alias("n_labelled"),
        F.try_divide(F.sum("survivors").cast("double"), F.sum("labelled")).alias("survival_rate"))


SURVIVAL_RATE_BY_TICKET_GROUP_SIZE_SQL = """
WITH once AS (SELECT DISTINCT passenger_id, survived, ticket FROM passengers WHERE ticket IS NOT NULL),
t AS (SELECT ticket, count(*) AS group_size, count(survived) AS labelled, sum(survived) AS survivors
      FROM once GROUP BY ticket)
SELECT CAST(group_size AS INTEGER) AS group_size, CAST(count(*) AS BIGINT) AS n_groups,
       CAST(sum(labelled) AS BIGINT) AS n_labelled,
       CASE WHEN sum(labelled) = 0 THEN NULL ELSE CAST(sum(survivors) AS DOUBLE) / sum(labelled) END
         AS survival_rate
FROM t GROUP BY group_size
"""
