"""Split and feature-preparation jobs: the exact hold-out, its balance, and
each preparation step fitted on the train side and applied to both sides.

Every statistic comes from the train side only; test rows are transformed
with the fitted values and never change them. During a fit the train rows
(only the columns the fit reads) are kept in memory or on disk, because the
exact median and the category scan read them several times.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.features import (IndicatorEncoder, MostFrequentImputer, NumericImputer,
                                          RangeScaler)
from tidewater.operators.forest import FeatureSpec, preparation_pipeline
from tidewater.plans.common import (CATEGORICAL, KEY, LABEL, NUMERIC, labelled_sides, persisted,
                                    train_of)
from tidewater.plans.profiles import SPLIT_CTE


def fit_on_train(pipeline: Pipeline, sided: DataFrame, columns: list[str]) -> PipelineModel:
    """Fit ``pipeline`` on the train side, keeping those rows while it reads them."""
    train = persisted(train_of(sided).select(*columns))
    try:
        return pipeline.fit(train)
    finally:
        train.unpersist()


# ------------------------------------------------------------------ split

def exact_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each passenger's side: 'test' for the exact ceil(10%) of ids with the
    smallest MD5 of '42:' plus the id, 'train' for the rest."""
    return labelled_sides(spark, folder, [KEY]).select(KEY, "side")


EXACT_TRAIN_TEST_SPLIT_SQL = "WITH " + SPLIT_CTE + "\nSELECT passenger_id, side FROM sides"


def split_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers, labelled passengers and survival rate on each side."""
    sided = labelled_sides(spark, folder, [KEY, LABEL])
    return sided.groupBy("side").agg(
        F.count(F.lit(1)).alias("n_passengers"), F.count(LABEL).alias("n_labelled"),
        F.avg(F.col(LABEL).cast("double")).alias("survival_rate"))


SPLIT_BALANCE_REPORT_SQL = "WITH " + SPLIT_CTE + """
SELECT side, CAST(count(*) AS BIGINT) AS n_passengers, CAST(count(survived) AS BIGINT) AS n_labelled,
       avg(survived) AS survival_rate
FROM sided GROUP BY side
"""


# ------------------------------------------------------------------ numeric fills

def _impute_numeric(spark: SparkSession, folder: str, strategy: str) -> DataFrame:
    sided = labelled_sides(spark, folder, [KEY, *NUMERIC])
    model = fit_on_train(Pipeline(stages=[NumericImputer(inputCols=NUMERIC, strategy=strategy)]),
                         sided, NUMERIC)
    return model.transform(sided).select(KEY, "side", *NUMERIC)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Missing age and fare filled with the exact train-side median."""
    return _impute_numeric(spark, folder, "median")


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Missing age and fare filled with the train-side mean."""
    return _impute_numeric(spark, folder, "mean")


def approx_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Missing age and fare filled with an approximate train-side median
    (``percentile_approx``, rank error 0.1%), for inputs too large for the
    exact one."""
    return _impute_numeric(spark, folder, "approx_median")


def _train_stat_sql(col: str, stat: str) -> str:
    return (f"(SELECT {stat} FROM sided WHERE side = 'train' AND {col} IS NOT NULL "
            f"AND NOT isnan({col}))")


def _fill_sql(stat: str) -> str:
    fills = ", ".join(
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN {_train_stat_sql(c, stat.format(c=c))} ELSE {c} END AS {c}"
        for c in NUMERIC)
    return "WITH " + SPLIT_CTE + f"\nSELECT passenger_id, side, {fills} FROM sided"


IMPUTE_MEDIAN_SQL = _fill_sql("median({c})")
IMPUTE_MEAN_SQL = _fill_sql("avg({c})")


# ------------------------------------------------------------------ category fills

def impute_most_frequent(spark: SparkSession, folder: str) -> DataFrame:
    """Missing embarked and sex filled with the most frequent train-side value
    (ties go to the smallest by code point)."""
    sided = labelled_sides(spark, folder, [KEY, *CATEGORICAL])
    model = fit_on_train(Pipeline(stages=[MostFrequentImputer(inputCols=CATEGORICAL)]), sided, CATEGORICAL)
    return model.transform(sided).select(KEY, "side", *CATEGORICAL)


def _mode_sql(col: str) -> str:
    return (f"(SELECT {col} FROM sided WHERE side = 'train' AND {col} IS NOT NULL "
            f"GROUP BY {col} ORDER BY count(*) DESC, {col} LIMIT 1)")


IMPUTE_MOST_FREQUENT_SQL = "WITH " + SPLIT_CTE + "\nSELECT passenger_id, side, " + ", ".join(
    f"coalesce({c}, {_mode_sql(c)}) AS {c}" for c in CATEGORICAL) + " FROM sided"


# ------------------------------------------------------------------ scaling and encoding

def scale_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Median-filled age and fare rescaled to the train side's range."""
    filled = [f"{c}_filled" for c in NUMERIC]
    scaled = [f"{c}_scaled" for c in NUMERIC]
    sided = labelled_sides(spark, folder, [KEY, *NUMERIC])
    pipe = Pipeline(stages=[NumericImputer(inputCols=NUMERIC, outputCols=filled, strategy="median"),
                            RangeScaler(inputCols=filled, outputCols=scaled)])
    return fit_on_train(pipe, sided, NUMERIC).transform(sided).select(KEY, "side", *scaled)


SCALE_MIN_MAX_SQL = "WITH " + SPLIT_CTE + """,
filled AS (
  SELECT passenger_id, side,
    CASE WHEN age IS NULL OR isnan(age) THEN (SELECT median(age) FROM sided
         WHERE side = 'train' AND age IS NOT NULL AND NOT isnan(age)) ELSE age END AS age,
    CASE WHEN fare IS NULL OR isnan(fare) THEN (SELECT median(fare) FROM sided
         WHERE side = 'train' AND fare IS NOT NULL AND NOT isnan(fare)) ELSE fare END AS fare
  FROM sided),
r AS (SELECT min(age) AS alo, max(age) AS ahi, min(fare) AS flo, max(fare) AS fhi FROM filled WHERE side = 'train')
SELECT passenger_id, side,
  (age - alo) / CASE WHEN ahi = alo THEN 1 ELSE ahi - alo END AS age_scaled,
  (fare - flo) / CASE WHEN fhi = flo THEN 1 ELSE fhi - flo END AS fare_scaled
FROM filled, r
"""


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Mode-filled embarked and sex as 0/1 lists over the sorted train categories.
    A category never seen in training fails the job, naming the column."""
    filled = [f"{c}_filled" for c in CATEGORICAL]
    onehot = [f"{c}_onehot" for c in CATEGORICAL]
    sided = labelled_sides(spark, folder, [KEY, *CATEGORICAL])
    pipe = Pipeline(stages=[MostFrequentImputer(inputCols=CATEGORICAL, outputCols=filled),
                            IndicatorEncoder(inputCols=filled, outputCols=onehot)])
    return fit_on_train(pipe, sided, CATEGORICAL).transform(sided).select(KEY, "side", *onehot)


PASSENGER_FEATURES = FeatureSpec(NUMERIC, CATEGORICAL)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each passenger's model features: scaled age and fare, then embarked
    and sex indicators, all fitted on the train side."""
    sided = labelled_sides(spark, folder, [KEY, *NUMERIC, *CATEGORICAL])
    pipe = preparation_pipeline(PASSENGER_FEATURES, array_col="feature_values")
    model = fit_on_train(pipe, sided, [*NUMERIC, *CATEGORICAL])
    return model.transform(sided).select(KEY, "side", F.col("feature_values").alias("features"))


def described_feature_set(spark: SparkSession, folder: str) -> DataFrame:
    """A simpler feature set: mean-filled age and fare,
    mode-filled embarked and a cabin-presence flag, fitted on the train side."""
    sided = labelled_sides(spark, folder, [KEY, *NUMERIC, "embarked", "cabin"])
    pipe = Pipeline(stages=[NumericImputer(inputCols=NUMERIC, strategy="mean"),
                            MostFrequentImputer(inputCols=["embarked"])])
    model = fit_on_train(pipe, sided, [*NUMERIC, "embarked"])
    return model.transform(sided).select(
        KEY, "side", *NUMERIC, "embarked", F.col("cabin").isNotNull().cast("int").alias("has_cabin"))


DESCRIBED_FEATURE_SET_SQL = "WITH " + SPLIT_CTE + "\nSELECT passenger_id, side, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan({c}) THEN {_train_stat_sql(c, f'avg({c})')} ELSE {c} END AS {c}"
    for c in NUMERIC) + f", coalesce(embarked, {_mode_sql('embarked')}) AS embarked, " \
    "CAST(cabin IS NOT NULL AS INTEGER) AS has_cabin FROM sided"


def fitted_preprocessing_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics the preparation learns from the train side: medians and
    filled ranges of age and fare, modes and sorted categories of embarked
    and sex with their feature-vector slots."""
    sided = labelled_sides(spark, folder, [KEY, *NUMERIC, *CATEGORICAL])
    model = fit_on_train(preparation_pipeline(PASSENGER_FEATURES), sided, [*NUMERIC, *CATEGORICAL])
    return stats_frame(spark, model, PASSENGER_FEATURES)


def stats_frame(spark: SparkSession, model: PipelineModel, spec: FeatureSpec) -> DataFrame:
    """The fitted statistics of a preparation model as rows."""
    by_type = {type(s).__name__: s for s in model.stages}
    imp, rng = by_type["NumericImputerModel"], by_type.get("RangeScalerModel")
    mode, enc = by_type["MostFrequentImputerModel"], by_type["IndicatorEncoderModel"]
    rows = []
    for i, c in enumerate(spec.numeric):
        rows.append((c, "median", None, imp.getOrDefault(imp.fillValues)[i], None))
        if rng is not None:
            rows.append((c, "min", None, rng.getOrDefault(rng.mins)[i], None))
            rows.append((c, "max", None, rng.getOrDefault(rng.maxs)[i], None))
    slot = len(spec.numeric)
    for i, c in enumerate(spec.categorical):
        rows.append((c, "mode", None, None, mode.getOrDefault(mode.fillValues)[i]))
        for cat in enc.getOrDefault(enc.categories)[i]:
            rows.append((c, "category", slot, None, cat))
            slot += 1
    return spark.createDataFrame(
        rows, "column_name STRING, statistic STRING, slot INT, num_value DOUBLE, text_value STRING")


FITTED_PREPROCESSING_STATS_SQL = "WITH " + SPLIT_CTE + """,
train AS (SELECT * FROM sided WHERE side = 'train'),
med AS (SELECT median(age) FILTER (WHERE age IS NOT NULL AND NOT isnan(age)) AS ma,
               median(fare) FILTER (WHERE fare IS NOT NULL AND NOT isnan(fare)) AS mf FROM train),
filled AS (SELECT CASE WHEN age IS NULL OR isnan(age) THEN ma ELSE age END AS age,
                  CASE WHEN fare IS NULL OR isnan(fare) THEN mf ELSE fare END AS fare FROM train, med),
emb_mode AS (SELECT embarked AS v FROM train WHERE embarked IS NOT NULL
             GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1),
sex_mode AS (SELECT sex AS v FROM train WHERE sex IS NOT NULL GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1),
emb_cats AS (SELECT DISTINCT coalesce(embarked, (SELECT v FROM emb_mode)) AS v FROM train),
sex_cats AS (SELECT DISTINCT coalesce(sex, (SELECT v FROM sex_mode)) AS v FROM train)
SELECT 'age' AS column_name, 'median' AS statistic, CAST(NULL AS INTEGER) AS slot, ma AS num_value,
       CAST(NULL AS VARCHAR) AS text_value FROM med
UNION ALL SELECT 'age', 'min', NULL, min(age), NULL FROM filled
UNION ALL SELECT 'age', 'max', NULL, max(age), NULL FROM filled
UNION ALL SELECT 'fare', 'median', NULL, mf, NULL FROM med
UNION ALL SELECT 'fare', 'min', NULL, min(fare), NULL FROM filled
UNION ALL SELECT 'fare', 'max', NULL, max(fare), NULL FROM filled
UNION ALL SELECT 'embarked', 'mode', NULL, NULL, v FROM emb_mode
UNION ALL SELECT 'embarked', 'category', CAST(1 + row_number() OVER (ORDER BY v) AS INTEGER), NULL, v FROM emb_cats
UNION ALL SELECT 'sex', 'mode', NULL, NULL, v FROM sex_mode
UNION ALL SELECT 'sex', 'category',
       CAST(1 + (SELECT count(*) FROM emb_cats) + row_number() OVER (ORDER BY v) AS INTEGER), NULL, v FROM sex_cats
"""
