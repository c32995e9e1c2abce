"""Streaming jobs over the manifest feed, each stated by its final result
after the whole feed has been read.

Each job starts a Structured Streaming query over the folder that holds the
feed table, with its own checkpoint and
output under the shared checkpoint root, runs it until the feed is drained,
and returns the result read from the durable output.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tidewater.plans.model import fit_survival_model, save_model, sided_model_rows
from tidewater.session import fresh_dir
from tidewater.streaming import manifest_stream as ms

# A pattern, so that the table may be one file or a folder of part files.
FEED_TABLE = "manifest_lines.parque[t]"


def _run(spark: SparkSession, folder: str, running=(), model: PipelineModel | None = None) -> str:
    run_dir = fresh_dir(spark, "manifest-stream")
    out = f"{run_dir}/out"
    ms.run_ingest(ms.feed_stream(spark, f"{folder.rstrip('/')}/{FEED_TABLE}"), out, f"{run_dir}/checkpoint",
                  running=running, model=model)
    return out


def manifest_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed passenger rows appended by the stream, one per good record line."""
    return ms.typed_rows(spark, _run(spark, folder))


def stream_class_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Running record count and survival rate per class."""
    return ms.class_survival(spark, _run(spark, folder, ["class_survival"]))


def stream_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of missing values per typed column."""
    return ms.missing_profile(spark, _run(spark, folder, ["missing_profile"]))


def stream_file_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per arriving file: malformed names, missing labels and missing ages."""
    return ms.file_checks(spark, _run(spark, folder, ["file_checks"]))


def stream_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch day and kind: files, late files, good records, late records."""
    return ms.arrivals(spark, _run(spark, folder, ["arrivals"]))


def stream_late_file_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day, how many days late the files landing that day were."""
    return ms.late_file_lag(spark, _run(spark, folder))


def stream_score_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Survival scores of unlabelled records as their files land, with the
    model fitted on the labelled table's train side and loaded once before the
    stream starts."""
    path = save_model(fit_survival_model(sided_model_rows(spark, folder)), fresh_dir(spark, "survival-model"))
    return ms.scores(spark, _run(spark, folder, model=PipelineModel.load(path)))
