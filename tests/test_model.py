"""Laws of the survival model at the middle scale: tree count and shape,
probabilities, accuracy above the majority share, determinism across input
partitioning, and identical scores after saving and loading."""

import hashlib

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tidewater.operators import counted_forest, forest
from tidewater.operators.forest import compare_settings, cross_validate, fit_forest_model, permutation_importance, score, training_partitions, tree_summary
from tidewater.plans import common
from tidewater.plans.model import (accuracy_by_month, evaluate, fit_survival_model, side_counts, sided_model_rows,
                                   travel_group_sides, with_delivered)
from tidewater.plans.preparation import PASSENGER_FEATURES


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    sided = sided_model_rows(spark, f"{data_root}/sf0.01").cache()
    return sided, fit_survival_model(sided)


def test_forest_shape(fitted):
    trees = tree_summary(fitted[1])
    assert len(trees) == 20 and all(n % 2 == 1 and n >= 1 for _, n, _ in trees)


def test_large_tables_train_on_few_large_partitions():
    assert [training_partitions(n) for n in (0, 1, 25_001, 180_000)] == [1, 1, 2, 8]
    assert training_partitions(2_000_000) == 16 and training_partitions(100_000_000) == 200


def test_accuracy_beats_majority(fitted):
    sided, model = fitted
    metrics = dict(evaluate(model, sided))
    test = common.test_of(sided).where("survived is not null")
    share = test.agg(F.avg("survived")).first()[0]
    assert metrics["test_accuracy"] >= max(share, 1 - share) + 0.05
    cells = sum(v for k, v in metrics.items() if k.startswith("cm_"))
    assert cells == test.count()


def test_scores_are_probabilities_and_ignore_partitioning(fitted):
    sided, model = fitted
    a = score(model, common.test_of(sided), ["passenger_id"])
    assert a.where("probability < 0 or probability > 1").count() == 0
    b = score(model, common.test_of(sided).repartition(5), ["passenger_id"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_same_forest_from_reordered_input(fitted):
    sided, model = fitted
    again = fit_survival_model(sided.repartition(3).orderBy(F.rand(7)))
    assert tree_summary(again) == tree_summary(model)


def test_save_and_load_scores_identically(fitted, scratch):
    sided, model = fitted
    model.write().save(f"{scratch}/m")
    loaded = PipelineModel.load(f"{scratch}/m")
    test = common.test_of(sided)
    assert sorted(map(tuple, score(model, test, ["passenger_id"]).collect())) == \
        sorted(map(tuple, score(loaded, test, ["passenger_id"]).collect()))


def test_unseen_category_in_scored_rows_names_the_column(spark, fitted):
    sided, model = fitted
    # an invented port code that training never saw
    odd = common.test_of(sided).limit(3).withColumn("embarked", F.lit("X"))
    with pytest.raises(Exception, match="column embarked"):
        score(model, odd, ["passenger_id"]).collect()


def test_cross_validation_holds_out_every_label_once(spark, fitted):
    rows = fitted[0].limit(600).withColumn("fold", F.col("passenger_id") % 3).cache()
    empty = rows.withColumn("survived", F.when(F.col("fold") != 2, F.col("survived")))
    got = cross_validate(empty, "passenger_id", "survived", PASSENGER_FEATURES, n_trees=3)
    labelled = {r.fold: r.n for r in empty.groupBy("fold").agg(F.count("survived").alias("n")).collect()}
    assert [(f, n_train, n_test) for f, n_train, n_test, _ in got] == [(f, sum(labelled.values()) - labelled[f], labelled[f]) for f in range(3)]
    assert got[2][3] is None and all(a > 0.5 for *_, a in got[:2])


def test_importance_ignores_the_layout_and_constant_columns(fitted):
    sided, model = fitted
    test = common.test_of(sided).where("survived IS NOT NULL").drop("side").withColumn("embarked", F.lit("S"))
    columns = ["sex", "age", "embarked"]
    got = {r.column_name: r for r in permutation_importance(model, test, "passenger_id", "survived", columns, shuffles=3).collect()}
    again = permutation_importance(model, test.repartition(5), "passenger_id", "survived", columns, shuffles=3)
    assert got == {r.column_name: r for r in again.collect()}
    assert got["embarked"].importance == 0 and got["sex"].importance > max(0.1, got["age"].importance)
    hits = score(model, test, ["survived"]).agg(F.avg((F.col("survived") == F.col("prediction")).cast("double"))).first()[0]
    assert {r.accuracy for r in got.values()} == {hits}


def test_delivered_rows_of_held_out_passengers_never_enter_training(spark, fitted):
    sided = fitted[0]
    known = sided.select("passenger_id")
    # invented deliveries: every known passenger again, one new one with a label and one without
    new = sided.limit(1).withColumns({"passenger_id": F.lit(-1).cast("long"), "survived": F.lit(1)})
    delivered = sided.unionByName(new).unionByName(new.withColumns({"passenger_id": F.lit(-2).cast("long"), "survived": F.lit(None).cast("int")}))
    train = common.train_of(sided)
    merged = with_delivered(train, known, delivered)
    assert merged.join(common.test_of(sided), "passenger_id", "left_semi").count() == 0
    assert merged.count() == train.count() + 1 and merged.where("passenger_id = -1").count() == 1


def test_monitoring_counts_only_unknown_labelled_passengers_by_month(fitted):
    sided, model = fitted
    # invented deliveries: the same passengers under new keys in two months, some of them known
    day = F.when(F.col("passenger_id") % 2 == 0, "2026-03-31").otherwise("2026-04-01")
    rows = common.test_of(sided).drop("side").withColumn("file_name", F.concat(F.lit("inbox/"), day, F.lit("/m-1-labelled.csv")))
    known = rows.where("passenger_id % 5 = 0")
    got = {str(r.batch_month): r for r in accuracy_by_month(model, rows, known).collect()}
    new = rows.where("passenger_id % 5 != 0 AND survived IS NOT NULL")
    assert {m: r.n_labelled for m, r in got.items()} == {
        "2026-03-01": new.where("passenger_id % 2 = 0").count(), "2026-04-01": new.where("passenger_id % 2 != 0").count()}
    assert all(0 <= r.mean_probability <= 1 and r.accuracy > 0.6 for r in got.values())


def test_compared_settings_are_judged_on_held_out_parts_only(fitted):
    rows = fitted[0].limit(900).withColumn("fold", F.col("passenger_id") % 4).cache()
    # An invented port in the fold that belongs to no part: preparing or scoring it would fail.
    rows = rows.withColumn("embarked", F.when(F.col("fold") == 0, "X").otherwise(F.col("embarked")))
    settings = [{"max_depth": 0}, {"max_depth": 5, "max_features": "all"}]
    got = compare_settings(rows, "passenger_id", "survived", PASSENGER_FEATURES, settings, [(1,), (2, 3)], n_trees=3)
    right, seen = 0, rows.where("fold > 0 AND survived IS NOT NULL").count()
    for held, learnt in (("fold = 1", "fold IN (2, 3)"), ("fold IN (2, 3)", "fold = 1")):
        model = fit_forest_model(rows.where(learnt), "passenger_id", "survived", PASSENGER_FEATURES, n_trees=3, max_depth=0)
        right += score(model, rows.where(held), ["survived"]).where("survived = prediction").count()
    assert got[0] == (seen, right / seen)
    assert got[1][0] == seen and got[1][1] > got[0][1] + 0.05


def test_travel_groups_stay_on_one_side(spark):
    # made-up groups: one holds a third of the passengers
    groups = [f"T{i % 40}" if i % 3 else "GROUP" for i in range(600)]
    rows = spark.createDataFrame([(i, g, None if i % 50 == 0 else i % 2) for i, g in enumerate(groups)], "passenger_id LONG, travel_group STRING, survived INT")
    sided = travel_group_sides(rows)
    sides = {r.travel_group: r.side for r in sided.select("travel_group", "side").distinct().collect()}
    want, held = {g: "train" for g in groups}, 0
    for g in sorted(set(groups), key=lambda g: hashlib.md5(f"42:{g}".encode()).hexdigest()):
        if held >= 60:
            break
        want[g], held = "test", held + groups.count(g)
    assert sides == want and sided.count() == 600
    counts = side_counts(sided, "travel_group").first()
    assert counts.n_shared == 0 and counts.n_train + counts.n_test == 588
    split = rows.withColumn("side", F.when(F.col("passenger_id") < 3, "test").otherwise("train"))
    assert tuple(side_counts(split, "travel_group").first()) == (586, 2, 2)


def test_counted_rows_give_as_good_a_forest(spark, fitted, scratch, monkeypatch):
    monkeypatch.setattr(forest, "ROWS_TRAINED_ONE_BY_ONE", 100)
    sided = fitted[0].where("passenger_id % 4 = 0").cache()
    train = common.train_of(sided)
    settings = {"n_trees": 5}
    model = fit_forest_model(train, "passenger_id", "survived", PASSENGER_FEATURES, **settings)
    again = fit_forest_model(train.repartition(5), "passenger_id", "survived", PASSENGER_FEATURES, **settings)
    trees = tree_summary(model)
    assert trees == tree_summary(again) and len(trees) == 5
    model.write().save(f"{scratch}/m")
    test = common.test_of(sided).where("survived IS NOT NULL")
    got = sorted(map(tuple, score(model, test, ["passenger_id", "survived"]).collect()))
    assert got == sorted(map(tuple, score(PipelineModel.load(f"{scratch}/m"), test, ["passenger_id", "survived"]).collect()))
    assert all(0 <= p <= 1 for _, _, p, _ in got)
    share = sum(s for _, s, _, _ in got) / len(got)
    assert sum(s == p for _, s, _, p in got) / len(got) >= max(share, 1 - share) + 0.05


def test_alike_rows_are_drawn_as_often_as_their_copies(spark):
    rows = spark.range(40_000).selectExpr("id % 2 AS label", "array(double(id % 4)) AS f").select("label", array_to_vector("f").alias("features"))
    got = forest.alike_rows(rows, ["label"], 200, 1).collect()
    assert [r.copies for r in got] == [10_000] * 4
    for r in got:
        assert abs(np.mean(r.draws) - 10_000) < 50 and 70 < np.std(r.draws) < 130      # Poisson: the deviation is 100


def test_cross_validation_on_counted_rows(fitted, monkeypatch):
    monkeypatch.setattr(forest, "ROWS_TRAINED_ONE_BY_ONE", 100)
    monkeypatch.setattr(counted_forest, "ROWS_PER_TASK", 200)
    rows = fitted[0].limit(1200).withColumn("fold", F.col("passenger_id") % 2).cache()
    got = cross_validate(rows, "passenger_id", "survived", PASSENGER_FEATURES, n_trees=3)
    labelled = {r.fold: r.n for r in rows.groupBy("fold").agg(F.count("survived").alias("n")).collect()}
    assert [g[:3] for g in got] == [(f, labelled[1 - f], labelled[f]) for f in range(2)] and all(a > 0.6 for *_, a in got)


def test_settings_compared_on_counted_rows(fitted, monkeypatch):
    monkeypatch.setattr(forest, "ROWS_TRAINED_ONE_BY_ONE", 100)
    monkeypatch.setattr(counted_forest, "ROWS_PER_TASK", 200)
    rows = fitted[0].limit(1200).withColumn("fold", F.col("passenger_id") % 2).cache()
    settings = [{"max_depth": 0}, {"max_depth": 5, "max_features": "all"}]
    (seen, alone), (also_seen, tuned) = compare_settings(rows, "passenger_id", "survived", PASSENGER_FEATURES, settings, [(0,), (1,)], n_trees=3)
    assert seen == also_seen == rows.where("survived IS NOT NULL").count() and tuned > alone + 0.05
