"""Random-forest survival model: train-only preparation plus an MLlib forest.

The preparation (median fill and range scaling of numeric columns, mode fill
and sorted indicators of categorical columns) is fitted on every training
row; the forest learns from the training rows that carry a label. Both are
packed into one ``PipelineModel`` that saves and loads as a unit.

MLlib grows each tree with distributed split statistics; only node
statistics travel to the driver. A seed reproduces a forest only on the same
partition layout, so training rows are hash-partitioned by key into a count
fixed by the data size and sorted by key inside each partition first.

Split search sees a number only by its bin, one of ``MAX_BINS``, so most rows of
a large table are alike to it. Beyond ``ROWS_TRAINED_ONE_BY_ONE``, numbers are
binned first and alike rows are counted. A tree's bootstrap sample then holds
each of them Poisson(count) times, which is what drawing its rows one by one
gives, and ``counted_forest`` grows the trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tidewater.operators.counted_forest import CountedForestModel, grow_forest
from tidewater.operators.features import (FeatureAssembler, IndicatorEncoder, MostFrequentImputer,
                                          NumericImputer, RangeScaler, ValueBins)
from tidewater.operators.metrics import accuracy
from tidewater.operators.numbering import numbered

ROWS_PER_TRAINING_PARTITION = 25_000
SPREAD_PARTITIONS = 16              # beyond these, partitions grow before there are more of them
MOST_ROWS_PER_PARTITION = 500_000
MAX_DEPTH = 30          # the deepest tree MLlib allows: growth is limited by purity only
MAX_BINS = 256
ROWS_TRAINED_ONE_BY_ONE = 500_000   # in larger tables, alike rows are counted


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns feed the model, and how numeric columns are filled."""

    numeric: Sequence[str]
    categorical: Sequence[str]
    numeric_fill: str = "median"
    scale: bool = True

    def slot_names(self, model: PipelineModel) -> list[str]:
        names = list(self.numeric)
        enc = [s for s in model.stages if hasattr(s, "categories")]
        if enc:
            for c, cats in zip(self.categorical, enc[0].getOrDefault(enc[0].categories)):
                names += [f"{c}={k}" for k in cats]
        return names


def preparation_pipeline(spec: FeatureSpec, features_col: str = "features",
                         array_col: str = "", bins: int = 0) -> Pipeline:
    """The preparation; with ``bins``, numeric features are the numbers of at most so many bins."""
    num = list(spec.numeric)
    cat = list(spec.categorical)
    filled = [f"{c}__filled" for c in num]
    scaled = [f"{c}__scaled" for c in num] if spec.scale else filled
    cat_filled = cat          # filled in place, so an unseen category names its own column
    onehot = [f"{c}__onehot" for c in cat]
    stages = [NumericImputer(inputCols=num, outputCols=filled, strategy=spec.numeric_fill)]
    if spec.scale:
        stages.append(RangeScaler(inputCols=filled, outputCols=scaled))
    if bins:
        binned = [f"{c}__bin" for c in num]
        stages.append(ValueBins(inputCols=scaled, outputCols=binned, bins=bins))
        scaled = binned
    stages += [
        MostFrequentImputer(inputCols=cat, outputCols=cat_filled),
        IndicatorEncoder(inputCols=cat_filled, outputCols=onehot),
        FeatureAssembler(inputCols=scaled + onehot, outputCol=features_col, arrayCol=array_col),
    ]
    return Pipeline(stages=stages)


def training_partitions(n_rows: int) -> int:
    """Partitions for so many training rows.

    At every level of the trees, each partition sends statistics of all open
    nodes, however few rows it has, so a large table gets large partitions.
    """
    spread = min(SPREAD_PARTITIONS, math.ceil(n_rows / ROWS_PER_TRAINING_PARTITION))
    return max(1, spread, math.ceil(n_rows / MOST_ROWS_PER_PARTITION))


def training_layout(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Deterministic layout: hash partitions by key, count set by the row count."""
    n_parts = training_partitions(n_rows)
    return df.repartition(n_parts, key).sortWithinPartitions(key)


def features_per_split(n_features: int) -> str:
    """``floor(sqrt(n))`` features tried per split, written as MLlib's integer form."""
    return str(max(1, math.isqrt(n_features)))


def fit_laid_out(laid: DataFrame, label: str, spec: FeatureSpec, *, n_trees: int = 20,
                 max_depth: int = MAX_DEPTH, max_features: str | None = None, max_bins: int = MAX_BINS,
                 seed: int = 42, cache_node_ids: bool = False, counted: bool = False) -> PipelineModel:
    """Fit preparation on all rows of a training layout and the forest on its labelled ones.

    ``counted`` bins the numbers and counts alike rows, for large tables.

    ``cache_node_ids`` keeps each row's tree node between iterations (with
    checkpoints to the shared checkpoint folder) instead of sending the trees
    to the executors; it pays off only for very deep trees.
    """
    prep = preparation_pipeline(spec, bins=max_bins if counted else 0).fit(laid)
    prepared = prep.transform(laid).where(F.col(label).isNotNull())
    if counted:
        prepared = alike_rows(prepared, [label], n_trees, seed).persist(StorageLevel.MEMORY_AND_DISK)
    forest = fit_forest(prepared, label, len(spec.slot_names(prep)), n_trees=n_trees, max_depth=max_depth,
                        max_features=max_features, max_bins=max_bins, seed=seed, cache_node_ids=cache_node_ids)
    if counted:
        prepared.unpersist()
    return PipelineModel(stages=[*prep.stages, forest])


def alike_rows(prepared: DataFrame, by: Sequence[str], n_trees: int, seed: int) -> DataFrame:
    """Distinct ``by`` and ``features`` with the number of ``copies`` and how often each tree draws them (``draws``)."""
    found = prepared.groupBy(*by, "features").agg(F.count(F.lit(1)).alias("copies"))
    found = found.withColumn("place", F.xxhash64(F.lit(seed), *by, vector_to_array("features")))

    @F.pandas_udf("array<int>")
    def draws(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for places, copies in batches:
            yield pd.Series([np.random.default_rng([seed, place & 0x7FFFFFFFFFFFFFFF]).poisson(n, n_trees)
                             for place, n in zip(places, copies)])

    return found.withColumn("draws", draws("place", "copies"))


def fit_counted_forest(rows: DataFrame, label: str, n_features: int, n_trees: int, tries: int, max_depth: int, seed: int) -> CountedForestModel:
    """A forest from rows of ``alike_rows``: each tree learns from its own draws."""
    n_rows, greatest = rows.agg(F.count(F.lit(1)), F.max(label)).first()
    laid = rows.select(F.col(label).cast("int").alias("label"), vector_to_array("features").cast("array<smallint>").alias("values"), "draws")
    return CountedForestModel(grow_forest(laid, n_rows, n_features, max(2, int(greatest or 0) + 1), n_trees, tries, max_depth, seed))


def fit_forest(prepared: DataFrame, label: str, n_features: int, *, n_trees: int = 20, max_depth: int = MAX_DEPTH,
               max_features: str | None = None, max_bins: int = MAX_BINS, seed: int = 42,
               cache_node_ids: bool = False) -> RandomForestClassificationModel | CountedForestModel:
    """The forest alone, on rows whose feature vectors are prepared, or on those of ``alike_rows``."""
    tried = max_features or features_per_split(n_features)
    if "draws" in prepared.columns:
        return fit_counted_forest(prepared, label, n_features, n_trees, n_features if tried == "all" else int(tried), max_depth, seed)
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=n_trees, maxDepth=max_depth, maxBins=max_bins, impurity="gini", bootstrap=True,
        subsamplingRate=1.0, featureSubsetStrategy=tried, minInstancesPerNode=1, minInfoGain=0.0, seed=seed, cacheNodeIds=cache_node_ids, checkpointInterval=10)
    return rf.fit(prepared.where(F.col(label).isNotNull()).withColumn("label", F.col(label).cast("double")))


def fit_forest_model(train: DataFrame, key: str, label: str, spec: FeatureSpec, **settings) -> PipelineModel:
    """Lay out the rows of ``train`` and fit preparation and forest on them; see ``fit_laid_out``."""
    rows = train.select(key, label, *spec.numeric, *spec.categorical).persist(StorageLevel.MEMORY_AND_DISK)
    laid = None
    try:
        n_rows = rows.count()
        if n_rows > ROWS_TRAINED_ONE_BY_ONE:
            return fit_laid_out(rows, label, spec, counted=True, **settings)
        laid = training_layout(rows, key, n_rows).persist(StorageLevel.MEMORY_AND_DISK)
        return fit_laid_out(laid, label, spec, **settings)
    finally:
        if laid:
            laid.unpersist()
        rows.unpersist()


def cross_validate(rows: DataFrame, key: str, label: str, spec: FeatureSpec, fold_col: str = "fold",
                   at_once: int = 4, **settings) -> list[tuple[int, int, int, float | None]]:
    """Hold out each fold once: (fold, labelled rows in the others, labelled rows in it, accuracy on it).

    All models learn from one stored layout, which each reads without its own
    fold; ``at_once`` of them are fitted at the same time. The accuracy is None
    for a fold without a label.
    """
    laid, n_rows = rows.select(key, label, fold_col, *spec.numeric, *spec.categorical), rows.count()
    counted = n_rows > ROWS_TRAINED_ONE_BY_ONE
    laid = (laid if counted else training_layout(laid, key, n_rows)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labelled = {r[fold_col]: r["n"] for r in laid.groupBy(fold_col).agg(F.count(label).alias("n")).collect()}

        def hold_out(fold: int) -> tuple[int, int, int, float | None]:
            rest = sum(labelled.values()) - labelled[fold]
            if not labelled[fold]:
                return fold, rest, 0, None
            model = fit_laid_out(laid.where(F.col(fold_col) != fold), label, spec, counted=counted, **settings)
            found = accuracy(score(model, laid.where(F.col(fold_col) == fold), [label]), label, "prediction").first()
            return fold, rest, found["n_labelled"], found["accuracy"]

        with ThreadPool(at_once) as pool:
            return pool.map(inheritable_thread_target(rows.sparkSession)(hold_out), sorted(labelled))
    finally:
        laid.unpersist()


def compare_settings(rows: DataFrame, key: str, label: str, spec: FeatureSpec, settings: Sequence[dict],
                     parts: Sequence[Sequence[int]], fold_col: str = "fold", at_once: int = 6,
                     **common) -> list[tuple[int, float | None]]:
    """Per forest setting, the labelled rows held out and the share of them predicted correctly.

    Each of ``parts`` names folds that are held out together while the forests
    learn from the other parts; rows in no part are left alone. The
    preparation of a part does not depend on the setting, so it is fitted
    once and its vectors are kept for all forests. ``at_once`` forests are
    fitted at the same time, those of the last settings first: list the
    cheapest setting first, so that no long fit is left for the end.
    """
    used = rows.where(F.col(fold_col).isin([fold for part in parts for fold in part]))
    used = used.select(key, label, fold_col, *spec.numeric, *spec.categorical)
    n_rows = used.count()
    counted = n_rows > ROWS_TRAINED_ONE_BY_ONE
    laid = (used if counted else training_layout(used, key, n_rows)).persist(StorageLevel.MEMORY_AND_DISK)
    kept = [laid]
    try:
        prepared = []
        for part in parts:
            held = F.col(fold_col).isin(list(part))
            prep = preparation_pipeline(spec, bins=MAX_BINS if counted else 0).fit(laid.where(~held))
            vectors = prep.transform(laid).where(F.col(label).isNotNull()).select(label, held.alias("held"), "features")
            if counted:
                vectors = alike_rows(vectors, [label, "held"], common.get("n_trees", 20), common.get("seed", 42))
            else:
                vectors = vectors.withColumn("copies", F.lit(1))
            kept.append(vectors.persist(StorageLevel.MEMORY_AND_DISK))
            prepared.append((kept[-1], len(spec.slot_names(prep)), kept[-1].where("held").agg(F.sum("copies")).first()[0] or 0))

        def hits(task: tuple[int, int]) -> int:
            vectors, n_features, _ = prepared[task[1]]
            forest = fit_forest(vectors.where("NOT held"), label, n_features, **common, **settings[task[0]])
            right = score(forest, vectors.where("held"), [label, "copies"]).where(F.col(label) == F.col("prediction"))
            return right.agg(F.sum("copies")).first()[0] or 0

        tasks = [(i, k) for i in reversed(range(len(settings))) for k in range(len(parts))]
        with ThreadPool(at_once) as pool:
            found = dict(zip(tasks, pool.map(inheritable_thread_target(rows.sparkSession)(hits), tasks, chunksize=1)))
    finally:
        for frame in kept:
            frame.unpersist()
    seen = sum(n for _, _, n in prepared)
    right = [sum(found[i, k] for k in range(len(parts))) for i in range(len(settings))]
    return [(seen, n / seen if seen else None) for n in right]


def permutation_importance(model: PipelineModel, rows: DataFrame, key: str, label: str, columns: Sequence[str],
                           shuffles: int = 10, seed: int = 42) -> DataFrame:
    """How much accuracy a model loses when one column's values are dealt anew, as (column_name, accuracy, importance).

    ``rows`` are labelled and hold each key once. In each shuffle, the row at
    place i in key order gets the values of the row at place i in an order
    drawn from the seed and the keys, so the result does not depend on how the
    rows are laid out. All shuffles are drawn, joined and scored as one table.
    """
    turns = rows.withColumn("shuffle", F.explode(F.sequence(F.lit(0), F.lit(shuffles))))
    draw = F.when(F.col("shuffle") > 0, F.xxhash64(F.lit(seed), "shuffle", key)).otherwise(0)
    placed = numbered(turns.withColumn("draw", draw), "shuffle", ["draw", key])
    own = placed.where("shuffle = 0").drop("shuffle", "draw", "size")
    dealt = placed.where("shuffle > 0").select("place", *[F.col(c).alias(f"dealt_{c}") for c in columns])
    met = own.join(dealt, "place")
    hit = (F.col("prediction") == F.col(label)).cast("double")
    whole = F.lit(score(model, own, [label]).agg(F.avg(hit)).first()[0]).cast("double")
    shares = None
    for c in columns:
        share = score(model, met.withColumn(c, F.col(f"dealt_{c}")), [label]).agg(F.avg(hit).alias("share")).withColumn("column_name", F.lit(c))
        shares = share if shares is None else shares.unionByName(share)
    return shares.select("column_name", whole.alias("accuracy"), (whole - F.col("share")).alias("importance"))


def tree_summary(model: PipelineModel) -> list[tuple[int, int, int]]:
    """(tree_index, n_nodes, depth) per tree; a single leaf has depth 0."""
    return [(i, int(t.numNodes), int(t.depth)) for i, t in enumerate(model.stages[-1].trees)]


def score(model: PipelineModel | RandomForestClassificationModel | CountedForestModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``probability`` of class 1 and ``prediction``.

    The probability is the mean of the trees' class-1 probabilities; the
    prediction is 1 only when it exceeds 0.5, so a tie gives 0.
    """
    out = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    return out.select(*keep, p.alias("probability"),
                      (p > F.lit(0.5)).cast("int").alias("prediction"))
