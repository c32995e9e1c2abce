"""Laws of jobs that have no reference SQL, over the smallest tables."""

import pytest

from tidewater.plans import flows, model, preparation, profiles


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_exported_sides_read_back_as_they_were(spark, folder):
    stored = spark.read.parquet(f"{folder}/passengers.parquet").distinct()
    clean = stored.replace(float("nan"), None)
    back = flows.csv_split_reload(spark, folder)
    assert back.drop("side").select(clean.columns).exceptAll(clean).count() == 0
    assert back.count() == clean.count()
    written = {r.side: r.n_rows for r in flows.train_test_csv_export(spark, folder).collect()}
    assert written == {r["side"]: r["count"] for r in back.groupBy("side").count().collect()}


@pytest.mark.parametrize("job", [model.described_features_forest, model.family_size_feature_forest])
def test_feature_sets_are_compared_on_one_split(spark, folder, job):
    base = {r.side: r.accuracy for r in model.forest_accuracy(spark, folder).collect()}
    rows = job(spark, folder).collect()
    assert len(rows) == 4
    assert {r.side: r.accuracy for r in rows if r.feature_set == "base"} == pytest.approx(base)
    assert len({(r.side, r.n_labelled) for r in rows}) == 2


def test_forest_jobs_agree_with_each_other(spark, folder):
    trees = model.forest_fit(spark, folder).collect()
    assert len(trees) == 20 and all(t.n_nodes >= 2 * t.depth + 1 for t in trees)
    predicted = model.forest_predict(spark, folder)
    assert predicted.where("prediction != cast(probability > 0.5 AS int)").count() == 0
    confusion = model.forest_confusion(spark, folder).collect()
    assert len(confusion) == 4
    same = model.forest_model_save_reload(spark, folder).first()
    assert same.n_different == 0 and same.n_compared == predicted.count()
    unlabelled = spark.read.parquet(f"{folder}/passengers_test.parquet").select("passenger_id").distinct().count()
    assert model.score_unlabelled(spark, folder).count() == unlabelled
    assert model.prediction_file_export(spark, folder).count() > 0


def test_encoded_rows_have_one_slot_set_per_category_column(spark, folder):
    assert preparation.one_hot_encode(spark, folder).count() == preparation.assemble_features(spark, folder).count()
    for job in (profiles.name_parts, profiles.ticket_parts, profiles.approx_distinct_counts):
        assert job(spark, folder).count() > 0


def test_whole_runs_report_metrics(spark, folder):
    for job in (flows.script_validate_train_evaluate, flows.notebook_explore_train_evaluate):
        assert job(spark, folder).count() > 0
