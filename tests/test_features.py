import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tidewater.operators.features import (FeatureAssembler, IndicatorEncoder, MostFrequentImputer,
                                          NumericImputer, RangeScaler)
from tidewater.operators.forest import FeatureSpec, preparation_pipeline


def test_fitted_statistics_on_edge_rows(edge):
    model = preparation_pipeline(FeatureSpec(["age", "fare"], ["embarked", "sex"])).fit(edge)
    imp, rng, mode, enc = model.stages[:4]
    assert imp.getOrDefault(imp.fillValues) == [25.0, 30.0]
    assert rng.getOrDefault(rng.mins) == [0.5, 0.0] and rng.getOrDefault(rng.maxs) == [60.5, 90.0]
    assert mode.getOrDefault(mode.fillValues) == ["C", "male"]
    assert enc.getOrDefault(enc.categories) == [["C", "Q", "S"], ["female", "male"]]


def test_assembled_vectors(edge):
    pipe = preparation_pipeline(FeatureSpec(["age", "fare"], ["embarked", "sex"]), array_col="arr")
    rows = {r.passenger_id: r.arr for r in pipe.fit(edge).transform(edge).collect()}
    assert rows[3] == pytest.approx([24.5 / 60, 20 / 90, 0, 0, 1, 1, 0])
    assert rows[5] == pytest.approx([0, 0, 1, 0, 0, 0, 1])


def test_mean_fill_and_constant_range(spark, edge):
    model = NumericImputer(inputCols=["age", "fare"], strategy="mean").fit(edge)
    assert model.getOrDefault(model.fillValues) == pytest.approx([161 / 6, 240 / 7])
    const = spark.createDataFrame([(4.0,), (4.0,)], "x DOUBLE")
    scaled = RangeScaler(inputCols=["x"], outputCols=["y"]).fit(const)
    test = spark.createDataFrame([(4.0,), (9.0,)], "x DOUBLE")
    assert [r.y for r in scaled.transform(test).collect()] == [0.0, 5.0]


def test_unseen_category_fails_and_names_column(spark):
    train = spark.createDataFrame([("a",), ("b",)], "c STRING")
    enc = IndicatorEncoder(inputCols=["c"], outputCols=["o"]).fit(train)
    ok = spark.createDataFrame([("b",)], "c STRING")
    assert enc.transform(ok).collect()[0].o == [0, 1]
    bad = spark.createDataFrame([("z",)], "c STRING")
    with pytest.raises(Exception, match="column c"):
        enc.transform(bad).collect()


def test_test_rows_never_change_fitted_statistics(spark):
    from tidewater.plans.common import test_of, train_of
    from tidewater.operators.split import with_side

    rows = spark.range(200).selectExpr("id AS passenger_id", "id % 90 + 0.5 AS age", "id * 1.0 AS fare",
                                       "substring('CQS', cast(id % 3 AS int) + 1, 1) AS embarked", "'male' AS sex")
    sided = with_side(rows, "passenger_id")
    changed = train_of(sided).unionByName(test_of(sided).selectExpr(
        "passenger_id", "age + 500 AS age", "-fare AS fare", "'X' AS embarked", "'other' AS sex", "side"))
    assert test_of(changed).count() == 20
    spec = FeatureSpec(["age", "fare"], ["embarked", "sex"])
    values = lambda df: [{p.name: v for p, v in s.extractParamMap().items()}
                         for s in preparation_pipeline(spec).fit(train_of(df)).stages[:4]]
    assert values(sided) == values(changed)


def test_columns_of_any_number_of_categories(spark):
    df = spark.range(12_000).selectExpr("'k' || id AS c").union(spark.sql("SELECT 'k7' AS c"))
    model = MostFrequentImputer(inputCols=["c"]).fit(df)
    assert model.getOrDefault(model.fillValues) == ["k7"]


def test_sparse_indicators_equal_the_lists(spark, edge, tmp_path):
    filled = edge.where("embarked IS NOT NULL AND sex IS NOT NULL AND fare IS NOT NULL")
    cols = {"inputCols": ["embarked", "sex"], "outputCols": ["e", "s"]}
    parts = FeatureAssembler(inputCols=["fare", "e", "s"], outputCol="features", arrayCol="arr")
    found = []
    for sparse in (False, True):
        path = f"{tmp_path}/{sparse}"
        Pipeline(stages=[IndicatorEncoder(sparse=sparse, **cols), parts]).fit(filled).save(path)
        out = PipelineModel.load(path).transform(filled)
        found.append((out.columns, {r.passenger_id: (r.arr, r.features.toArray().tolist()) for r in out.collect()}))
    assert found[0] == found[1] and len(found[0][1]) > 3


def test_very_many_categories_take_one_slot_per_row(spark):
    rows = spark.range(100_000).selectExpr("format_string('k%06d', id) AS c", "id")
    model = IndicatorEncoder(inputCols=["c"], outputCols=["o"], sparse=True).fit(rows)
    found = model.transform(rows.where("id % 9973 = 0")).collect()
    assert len(found) == 11
    assert all((r.o.size, r.o.indices.tolist(), r.o.values.tolist()) == (100_000, [r.id], [1.0]) for r in found)
    for bad in ("'z'", "CAST(NULL AS STRING)"):
        with pytest.raises(Exception, match="column c"):
            model.transform(spark.sql(f"SELECT {bad} AS c")).collect()
