"""Survival-model jobs: fit the 20-tree forest with train-only preparation,
predict, evaluate, save and reload, score unlabelled passengers, export
predictions, and the two end-to-end runs (validate-train-evaluate, and
explore-export-train-evaluate).

The forest is MLlib's random forest (Gini, bootstrap, MLlib's deepest
allowed trees, floor(sqrt(features)) features per split). Scoring is one
``transform`` of the fitted ``PipelineModel``: a projection on each partition,
no shuffle; the metrics are small grouped aggregates.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.drift import feature_drift
from tidewater.operators.forest import (MAX_DEPTH, FeatureSpec, compare_settings, cross_validate, fit_forest_model,
                                        permutation_importance, score, tree_summary)
from tidewater.operators.metrics import accuracy, confusion_matrix, metric_rows
from tidewater.operators.split import with_fold, with_side
from tidewater.plans.common import (CATEGORICAL, KEY, LABEL, NUMERIC, TEST_FRACTION, labelled_once, labelled_sides,
                                    passengers, persisted, test_of, train_of, unlabelled_once)
from tidewater.plans.manifest import manifest_current_passengers
from tidewater.plans.preparation import PASSENGER_FEATURES
from tidewater.session import checkpoint_root, fresh_dir
from tidewater.sources.csv import write_single_csv
from tidewater.sources.manifest import batch_day

MODEL_COLUMNS = [KEY, LABEL, *NUMERIC, *CATEGORICAL]
N_TREES = 20
SEED = 42


def sided_model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per labelled passenger, the model's columns and the side."""
    return labelled_sides(spark, folder, MODEL_COLUMNS)


def fit_survival_model(sided: DataFrame) -> PipelineModel:
    """Preparation fitted on every train row, forest on the labelled ones."""
    return fit_forest_model(train_of(sided), KEY, LABEL, PASSENGER_FEATURES, n_trees=N_TREES, seed=SEED)


def save_model(model: PipelineModel, path: str) -> str:
    model.write().save(path)
    return path


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the survival forest, save it with its preparation, and describe
    each tree by node count and depth."""
    model = fit_survival_model(sided_model_rows(spark, folder))
    save_model(model, fresh_dir(spark, "survival-model"))
    return spark.createDataFrame(tree_summary(model), "tree_index INT, n_nodes BIGINT, depth INT")


def forest_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Survival probability and predicted label of every test-side passenger."""
    sided = sided_model_rows(spark, folder)
    model = fit_survival_model(sided)
    return score(model, test_of(sided), [KEY])


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    sided = sided_model_rows(spark, folder)
    model = fit_survival_model(sided)
    return score(model, sided, [KEY, LABEL, "side"])


def forest_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the forest on the test side and on the train side."""
    return accuracy(_scored(spark, folder), LABEL, "prediction", by=["side"])


def forest_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Actual by predicted label on the labelled test side, zero cells kept."""
    return confusion_matrix(test_of(_scored(spark, folder)), LABEL, "prediction")


def forest_model_save_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted model, load it back in a fresh session, and count test
    passengers whose probability or prediction differs in any bit.

    The fresh session recomputes the test side from the table and writes its
    scores to the shared folder; the comparison is a join on the key.
    """
    sided = sided_model_rows(spark, folder)
    model = fit_survival_model(sided)
    path = save_model(model, fresh_dir(spark, "survival-model"))
    fresh = spark.newSession()
    loaded = PipelineModel.read().session(fresh).load(path)
    reloaded_scores = fresh_dir(spark, "reloaded-scores")
    score(loaded, test_of(sided_model_rows(fresh, folder)), [KEY]).write.parquet(reloaded_scores)
    before = score(model, test_of(sided), [KEY])
    after = spark.read.parquet(reloaded_scores)
    joined = before.alias("a").join(after.alias("b"), KEY, "full")
    differs = (~F.col("a.probability").eqNullSafe(F.col("b.probability"))
               | ~F.col("a.prediction").eqNullSafe(F.col("b.prediction")))
    return joined.agg(F.count(F.lit(1)).alias("n_compared"), F.count_if(differs).alias("n_different"))


def rule_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of 'predict survived when sex is female' on each side."""
    sided = labelled_sides(spark, folder, [KEY, LABEL, "sex"])
    return accuracy(_with_rule(sided), LABEL, "prediction", by=["side"])


RULE_ACCURACY_SQL = """
WITH ids AS (SELECT DISTINCT passenger_id FROM passengers),
ranked AS (SELECT passenger_id, row_number() OVER (ORDER BY md5('42:' || CAST(passenger_id AS VARCHAR))) AS rn,
                  count(*) OVER () AS n FROM ids),
sides AS (SELECT passenger_id, CASE WHEN rn <= ceil(0.1 * n) THEN 'test' ELSE 'train' END AS side FROM ranked),
once AS (SELECT DISTINCT passenger_id, survived, sex FROM passengers)
SELECT side, CAST(count(*) AS BIGINT) AS n_labelled,
       avg(CASE WHEN (CASE WHEN sex = 'female' THEN 1 ELSE 0 END) = survived THEN 1.0 ELSE 0.0 END) AS accuracy
FROM once JOIN sides USING (passenger_id) WHERE survived IS NOT NULL GROUP BY side
"""


def rule_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Actual by rule-predicted label on the labelled test side, zero cells kept."""
    sided = labelled_sides(spark, folder, [KEY, LABEL, "sex"])
    return confusion_matrix(_with_rule(test_of(sided)), LABEL, "prediction")


RULE_CONFUSION_MATRIX_SQL = """
WITH ids AS (SELECT DISTINCT passenger_id FROM passengers),
ranked AS (SELECT passenger_id, row_number() OVER (ORDER BY md5('42:' || CAST(passenger_id AS VARCHAR))) AS rn,
                  count(*) OVER () AS n FROM ids),
sides AS (SELECT passenger_id, CASE WHEN rn <= ceil(0.1 * n) THEN 'test' ELSE 'train' END AS side FROM ranked),
once AS (SELECT DISTINCT passenger_id, survived, sex FROM passengers),
t AS (SELECT survived AS actual, CASE WHEN sex = 'female' THEN 1 ELSE 0 END AS predicted
      FROM once JOIN sides USING (passenger_id) WHERE side = 'test' AND survived IS NOT NULL),
grid AS (SELECT a.actual, p.predicted FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT grid.actual, grid.predicted,
       CAST((SELECT count(*) FROM t WHERE t.actual = grid.actual AND t.predicted = grid.predicted) AS BIGINT)
         AS n_rows
FROM grid
"""


def _with_rule(df: DataFrame) -> DataFrame:
    return df.withColumn("prediction", F.coalesce((F.col("sex") == "female").cast("int"), F.lit(0)))


def score_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """Survival probability and label of every unlabelled passenger, with the
    model fitted on the train side of the labelled passengers."""
    model = fit_survival_model(sided_model_rows(spark, folder))
    return score(model, unlabelled_once(spark, folder, [KEY, *NUMERIC, *CATEGORICAL]), [KEY])


def prediction_file_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the predicted label of every unlabelled passenger as one CSV file
    with header PassengerId,Survived; return the rows of the written file."""
    scored = score_unlabelled(spark, folder)
    out = fresh_dir(spark, "predictions")
    write_single_csv(scored.select(F.col(KEY).alias("PassengerId"), F.col("prediction").alias("Survived")), out)
    back = spark.read.options(header="true").schema("PassengerId BIGINT, Survived INT").csv(out)
    return back.select(F.col("PassengerId").alias(KEY), F.col("Survived").alias(LABEL))


def evaluate(model: PipelineModel, sided: DataFrame, key: str = KEY,
             label: str = LABEL) -> list[tuple[str, float | None]]:
    """Both accuracies and the test confusion cells from one scoring pass."""
    scored = persisted(score(model, sided, [key, label, "side"]))
    try:
        acc = {r["side"]: r["accuracy"] for r in accuracy(scored, label, "prediction", by=["side"]).collect()}
        cells = sorted((r["actual"], r["predicted"], r["n_rows"])
                       for r in confusion_matrix(test_of(scored), label, "prediction").collect())
    finally:
        scored.unpersist()
    return metric_rows(acc.get("test"), acc.get("train"), cells)


def metrics_frame(spark: SparkSession, rows: list[tuple[str, float | None]]) -> DataFrame:
    return spark.createDataFrame(rows, "metric STRING, value DOUBLE")


def _accuracy_by_features(spark: SparkSession, folder: str, columns: list[str], name: str, spec: FeatureSpec, add) -> DataFrame:
    """Both accuracies of the base model and of one with other features, on the same split."""
    sided = persisted(add(labelled_sides(spark, folder, columns)))
    rows = None
    for feature_set, features in (("base", PASSENGER_FEATURES), (name, spec)):
        model = fit_forest_model(train_of(sided), KEY, LABEL, features, n_trees=N_TREES, seed=SEED)
        scored = score(model, sided, [KEY, LABEL, "side"]).where(F.col(LABEL).isNotNull())
        hit = (F.col(LABEL) == F.col("prediction")).cast("double")
        found = scored.groupBy("side").agg(F.count(F.lit(1)).alias("n_labelled"), F.avg(hit).alias("accuracy"))
        found = found.select(F.lit(feature_set).alias("feature_set"), "side", "n_labelled", "accuracy")
        rows = found if rows is None else rows.unionByName(found)
    return rows


def described_features_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracies with mean-filled numbers and a cabin flag, next to the base model's."""
    spec = FeatureSpec([*NUMERIC, "has_cabin"], CATEGORICAL, numeric_fill="mean")
    return _accuracy_by_features(spark, folder, [*MODEL_COLUMNS, "cabin"], "described", spec,
                                 lambda rows: rows.withColumn("has_cabin", F.col("cabin").isNotNull().cast("double")))


def family_size_feature_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracies with family size and ticket group size added, next to the base model's."""
    def with_groups(rows: DataFrame) -> DataFrame:
        groups = rows.where(F.col("ticket").isNotNull()).groupBy("ticket").agg(F.count(F.lit(1)).cast("double").alias("ticket_group"))
        return rows.join(groups, "ticket", "left").fillna({"ticket_group": 1.0}).withColumn(
            "family_size", (F.col("sibsp") + F.col("parch") + 1).cast("double"))

    spec = FeatureSpec([*NUMERIC, "family_size", "ticket_group"], CATEGORICAL)
    return _accuracy_by_features(spark, folder, [*MODEL_COLUMNS, "ticket", "sibsp", "parch"], "family", spec, with_groups)


def cross_validate_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the survival model on each tenth of the passengers, learnt from the other nine."""
    raw = passengers(spark, folder)
    rows = persisted(with_fold(labelled_once(spark, folder, MODEL_COLUMNS), KEY, 10, SEED, keys_from=raw))
    try:
        found = cross_validate(rows, KEY, LABEL, PASSENGER_FEATURES, n_trees=N_TREES, seed=SEED)
    finally:
        rows.unpersist()
    return spark.createDataFrame(found, "fold INT, n_train BIGINT, n_test BIGINT, accuracy DOUBLE")


TUNED = [("5", "sqrt"), ("5", "all"), ("10", "sqrt"), ("10", "all"), ("none", "sqrt"), ("none", "all")]   # simplest first


def tune_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Choose the forest's depth and features per split on the train side, then judge the choice once on the test side.

    The train side is held out in three parts. Among equally good settings the
    simplest is chosen; its forest is fitted again on the whole train side and
    saved with its preparation.
    """
    raw = passengers(spark, folder)
    rows = persisted(with_fold(labelled_once(spark, folder, MODEL_COLUMNS), KEY, 10, SEED, keys_from=raw))
    checkpoint_root(spark)      # where the deepest forests keep the node of each row
    settings = [{"max_depth": MAX_DEPTH if depth == "none" else int(depth), "max_features": None if features == "sqrt" else features,
                 "cache_node_ids": (depth, features) == ("none", "all")} for depth, features in TUNED]
    try:
        found = compare_settings(rows, KEY, LABEL, PASSENGER_FEATURES, settings, [(1, 2, 3), (4, 5, 6), (7, 8, 9)],
                                 n_trees=N_TREES, seed=SEED)
        best = max(range(len(found)), key=lambda i: found[i][1] or 0.0)
        model = fit_forest_model(rows.where("fold > 0"), KEY, LABEL, PASSENGER_FEATURES, n_trees=N_TREES, seed=SEED, **settings[best])
        save_model(model, fresh_dir(spark, "tuned-model"))
        judged = accuracy(score(model, rows.where("fold = 0"), [LABEL]), LABEL, "prediction").first()["accuracy"]
    finally:
        rows.unpersist()
    out = [(*TUNED[i], n, share, i == best, judged if i == best else None) for i, (n, share) in enumerate(found)]
    return spark.createDataFrame(out, "max_depth STRING, max_features STRING, n_validation BIGINT, "
                                      "validation_accuracy DOUBLE, chosen BOOLEAN, test_accuracy DOUBLE")


def side_counts(sided: DataFrame, group: str) -> DataFrame:
    """Labelled rows on each side, and those on the test side whose group has any row on the train side."""
    labelled, test = F.col(LABEL).isNotNull(), F.col("side") == "test"
    groups = sided.groupBy(group).agg(F.count_if(labelled & ~test).alias("n_train"), F.count_if(labelled & test).alias("n_test"),
                                      F.max(~test).alias("in_train"))
    return groups.agg(F.sum("n_train").alias("n_train"), F.sum("n_test").alias("n_test"),
                      F.sum(F.when(F.col("in_train"), F.col("n_test")).otherwise(0)).alias("n_shared"))


def travel_group_sides(rows: DataFrame) -> DataFrame:
    """``rows`` with a side that keeps passengers of one ``travel_group`` together."""
    return with_side(rows, "travel_group", TEST_FRACTION, SEED, per_row=True)


def travel_group_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """The forest's accuracy on passengers held out one by one, and held out with everyone on their ticket.

    A passenger without a ticket travels alone.
    """
    sided = persisted(labelled_sides(spark, folder, [*MODEL_COLUMNS, "ticket"]).withColumn(
        "travel_group", F.coalesce("ticket", F.col(KEY).cast("string"))))
    out = []
    try:
        for split, rows in (("passenger", sided), ("group", travel_group_sides(sided.drop("side")))):
            counts = side_counts(rows, "travel_group").first()
            found = accuracy(score(fit_survival_model(rows), test_of(rows), [LABEL]), LABEL, "prediction").first()
            out.append((split, *counts, found["accuracy"]))
    finally:
        sided.unpersist()
    return spark.createDataFrame(out, "split STRING, n_train BIGINT, n_test BIGINT, n_shared BIGINT, accuracy DOUBLE")


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy that the survival model loses on unseen passengers when one input column is shuffled."""
    sided = sided_model_rows(spark, folder)
    test = test_of(sided).where(F.col(LABEL).isNotNull()).drop("side")
    return permutation_importance(fit_survival_model(sided), test, KEY, LABEL, [*NUMERIC, *CATEGORICAL], seed=SEED)


def with_delivered(train: DataFrame, known: DataFrame, delivered: DataFrame) -> DataFrame:
    """Training rows plus the labelled rows of ``delivered`` whose key is not among ``known`` passengers."""
    new = delivered.where(F.col(LABEL).isNotNull()).join(known.select(KEY).distinct(), KEY, "left_anti")
    return train.select(*MODEL_COLUMNS).unionByName(new.select(*MODEL_COLUMNS))


def retrain_with_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the current model with one that also learns from delivered passengers, on the same hold-out.

    Each model's training rows are written as a table and each fitted model is
    saved, so that either can be put to use or traced back to its data.
    """
    sided = sided_model_rows(spark, folder)
    train, test = train_of(sided).select(*MODEL_COLUMNS), test_of(sided)
    merged = with_delivered(train, passengers(spark, folder), manifest_current_passengers(spark, folder))
    run_dir, out = fresh_dir(spark, "retraining"), []
    for name, rows in (("current", train), ("retrained", merged)):
        rows.write.parquet(f"{run_dir}/{name}-rows")
        learnt = spark.read.schema(rows.schema).parquet(f"{run_dir}/{name}-rows")
        model = fit_forest_model(learnt, KEY, LABEL, PASSENGER_FEATURES, n_trees=N_TREES, seed=SEED)
        save_model(model, f"{run_dir}/{name}-model")
        found = accuracy(score(model, test, [LABEL]), LABEL, "prediction").first()
        out.append((name, learnt.where(F.col(LABEL).isNotNull()).count(), found["n_labelled"], found["accuracy"]))
    return spark.createDataFrame(out, "model STRING, n_train BIGINT, n_test BIGINT, accuracy DOUBLE")


def accuracy_by_month(model: PipelineModel, delivered: DataFrame, known: DataFrame) -> DataFrame:
    """How a fitted model does on labelled passengers it does not know, per month of the file that brought them."""
    new = delivered.where(F.col(LABEL).isNotNull()).join(known.select(KEY).distinct(), KEY, "left_anti")
    month = F.trunc(batch_day(F.col("file_name")), "month").alias("batch_month")
    scored = score(model, new, [LABEL, month])
    return scored.groupBy("batch_month").agg(
        F.count(F.lit(1)).alias("n_labelled"), F.avg(F.col(LABEL).cast("double")).alias("survival_rate"),
        F.avg("probability").alias("mean_probability"),
        F.avg((F.col(LABEL) == F.col("prediction")).cast("double")).alias("accuracy"))


def feed_model_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    """Month by month, whether the survival model still holds for passengers delivered after it was fitted."""
    model = fit_survival_model(sided_model_rows(spark, folder))
    return accuracy_by_month(model, manifest_current_passengers(spark, folder), passengers(spark, folder))


def feed_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's delivered passengers differ from the training data in the model's input columns."""
    columns = [*NUMERIC, *CATEGORICAL]
    train = train_of(labelled_sides(spark, folder, [KEY, *columns]))
    month = F.trunc(batch_day(F.col("file_name")), "month").alias("batch_month")
    delivered = manifest_current_passengers(spark, folder).select(month, *columns)
    found = feature_drift(delivered, "batch_month", train, NUMERIC, CATEGORICAL)
    return found.withColumnsRenamed({"n_rows": "n_passengers", "reference_missing_share": "train_missing_share"})
