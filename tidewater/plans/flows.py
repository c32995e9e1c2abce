"""End-to-end jobs over the labelled passengers.

- ``script_validate_train_evaluate``: checks, exact hold-out, train-only
  preparation and forest, both accuracies and the confusion matrix.
- ``notebook_explore_train_evaluate``: the exploration run: profiles, the CSV
  export of both sides, then the same model and metrics.
- ``train_test_csv_export``: both sides as CSV folders of whole rows.

Reports produced on the way (check results, profiles) are written as Parquet
tables into the run's own folder under the shared checkpoint root, so every
step runs on the cluster and its result is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import profile, table
from tidewater.operators.bootstrap import group_mean_ci
from tidewater.operators.checks import run_row_checks, split_coverage
from tidewater.functions.text import part_count
from tidewater.plans.common import CATEGORICAL, KEY, LABEL, labelled_sides, passengers, persisted
from tidewater.plans.model import evaluate, fit_survival_model, metrics_frame, MODEL_COLUMNS
from tidewater.plans.profiles import N_BOOT, PASSENGER_COLUMNS
from tidewater.plans.quality import data_quality_checks
from tidewater.session import fresh_dir
from tidewater.sources.csv import read_csv_folder, write_csv_folder


def _save_report(df: DataFrame, run_dir: str, name: str) -> None:
    df.write.parquet(f"{run_dir}/{name}")


def script_validate_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, hold out 10%, fit preparation and a 20-tree forest on the
    rest, and report both accuracies and the test confusion cells."""
    run_dir = fresh_dir(spark, "validate-train-evaluate")
    raw = passengers(spark, folder)
    sided = persisted(labelled_sides(spark, folder, MODEL_COLUMNS))
    try:
        checks = run_row_checks(raw, data_quality_checks(raw)).unionByName(
            split_coverage(sided, CATEGORICAL))
        _save_report(checks, run_dir, "checks")
        model = fit_survival_model(sided)
        rows = evaluate(model, sided)
    finally:
        sided.unpersist()
    return metrics_frame(spark, rows)


def export_sides(sided: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the train and test sides, all table columns, as two CSV folders."""
    paths = {}
    for side in ("train", "test"):
        paths[side] = f"{out_dir}/{side}"
        write_csv_folder(sided.where(F.col("side") == side).select(*PASSENGER_COLUMNS), paths[side])
    return paths


def train_test_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the exact 90/10 split as two CSV folders of whole rows (header,
    NULL and NaN as empty fields) and report the rows written per side."""
    out_dir = fresh_dir(spark, "train-test-csv")
    sided = persisted(labelled_sides(spark, folder))
    try:
        export_sides(sided, out_dir)
        counts = {r["side"]: r["n"] for r in sided.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    finally:
        sided.unpersist()
    return spark.createDataFrame([(s, int(counts.get(s, 0))) for s in ("train", "test")],
                                 "side STRING, n_rows BIGINT")


def csv_split_reload(spark: SparkSession, folder: str) -> DataFrame:
    """The exported CSV folders read back by their headers, number types inferred, as one table."""
    out_dir = fresh_dir(spark, "train-test-csv")
    text = ["name", "sex", "ticket", "cabin", "embarked"]
    paths = export_sides(labelled_sides(spark, folder), out_dir)
    types = {f.name: f.dataType for f in passengers(spark, folder).schema}
    back = [read_csv_folder(spark, path, text_columns=text, multi_line=True).withColumn("side", F.lit(side)) for side, path in paths.items()]
    rows = back[0].unionByName(back[1])
    return rows.select(KEY, "side", *[F.col(c).cast(types[c]).alias(c) for c in PASSENGER_COLUMNS if c != KEY])


def notebook_explore_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the labelled passengers, export the split as CSV, fit the forest
    on train and score both sides."""
    run_dir = fresh_dir(spark, "explore-train-evaluate")
    raw = passengers(spark, folder)
    sided = persisted(labelled_sides(spark, folder))
    try:
        _save_report(table.preview(table.drop_column(sided, "side"), KEY, 5), run_dir, "preview")
        _save_report(sided.select(KEY, part_count("name", ",").alias("name_part_count"),
                                  part_count("ticket", "/").alias("ticket_part_count")), run_dir, "part_counts")
        _save_report(profile.missing_profile(raw), run_dir, "missing_profile")
        _save_report(profile.category_counts(raw, "pclass"), run_dir, "class_counts")
        _save_report(group_mean_ci(raw, "pclass", LABEL, n_boot=N_BOOT, seed=42), run_dir, "class_survival")
        _save_report(profile.histogram(raw, "age", 15), run_dir, "age_histogram")
        export_sides(sided, f"{run_dir}/csv")
        model = fit_survival_model(sided.select(*MODEL_COLUMNS, "side"))
        rows = evaluate(model, sided.select(*MODEL_COLUMNS, "side"))
    finally:
        sided.unpersist()
    return metrics_frame(spark, rows)
