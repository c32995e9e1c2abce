"""Incremental, restart-safe ingest of the manifest feed with Structured
Streaming.

The feed is a folder where delivered line files land (Parquet files of
``(file_name, line_no, line, landed_at)``). A streaming query reads them in
arrival order. For every file name, the checkpoint folder remembers its header
line, which of its lines have been taken (as runs of line numbers), and lines
that came before the header. A micro-batch is joined to these few rows per file,
never to earlier output, and so learns what is new:

- lines that an earlier delivery already brought add nothing;
- records whose file's header is known, now or from earlier, go on to be parsed;
- the others wait, and go on in the batch that brings their header.

:class:`IngestBatch` then writes typed rows, quarantined and waiting records,
arrivals of files and any requested running aggregates (as per-batch deltas) to
folders keyed by the batch id, and last a mark that the batch is complete.

Nothing depends on the order in which lines arrive: a file's first landing is
the least over all its deliveries, taken when results are read. Every write
replaces exactly its batch's folder, and a batch reads only what the batches
before it remembered. A batch that is re-run after a crash or a stop therefore
starts from the same knowledge and replaces its own earlier output, and results
leave out batches without a mark: nothing is lost or counted twice, whatever the
batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from pyspark.storagelevel import StorageLevel

from tidewater.functions.csvfields import fields, strip_cr
from tidewater.functions.text import part_count
from tidewater.operators.forest import score
from tidewater.sources import manifest

TYPED = "passengers"
QUARANTINE = "quarantine"
FILES = "files"
SCORES = "scores"
WAITING = "waiting"
DONE = "done"
TAKEN = "taken"
LINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, first_landed_at TIMESTAMP"
FILES_SCHEMA = "file_name STRING, first_landed_at TIMESTAMP, header ARRAY<STRING>"
# Per file and batch: its header line, if known, and the first and last numbers of the runs of lines taken.
TAKEN_SCHEMA = "file_name STRING, header_line STRING, starts ARRAY<BIGINT>, ends ARRAY<BIGINT>"
MISSING_COLUMNS = list(manifest.TYPED_ORDER)
BYTES_PER_BATCH = 64 << 20


def feed_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                files_per_batch: int | None = None, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """The landed line files of ``folder`` (and its subfolders) as a stream, oldest files first.

    A micro-batch takes files of ``bytes_per_batch`` in all (at least one
    file), so that a backlog of many small files costs no more batches than
    one of few large files; ``files_per_batch`` sets a number of files instead.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (spark.readStream.schema(manifest.LINES_SCHEMA)
            .option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
            .option(*limit).option("latestFirst", "false").parquet(folder))


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root}/{table}/batch_id={batch_id}"


def _write(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(root, table, batch_id))


# ---------------------------------------------------------------- what is new

def merged_runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same numbers in as few runs (start to end, both included) as possible, in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.append(True, starts[1:] > reach[:-1] + 1)[: len(starts)]
    return starts[first], reach[np.append(first[1:], True)[: len(starts)]]


@F.pandas_udf(StructType([StructField("starts", ArrayType(LongType())), StructField("ends", ArrayType(LongType()))]))
def runs_of(numbers: pd.Series) -> pd.DataFrame:
    """Each list of line numbers as runs."""
    return pd.DataFrame([merged_runs(n, n) for n in numbers], columns=["starts", "ends"])


def _remembered(spark: SparkSession, memory: str, table: str, schema: str, batch_id: int) -> DataFrame:
    """What the batches before ``batch_id`` remembered."""
    return spark.read.schema(schema + ", batch_id INT").parquet(f"{memory}/{table}").where(F.col("batch_id") < batch_id)


def landed_lines(batch: DataFrame, batch_id: int, memory: str) -> DataFrame:
    """The lines of a micro-batch and those that wait for a header, one row per file and line number.

    ``arrived`` tells whether this batch brings the line, and ``news`` whether
    it does so first or brings the header that the line waited for.
    ``header_line`` is the header of the line's file, if known by now.
    """
    spark = batch.sparkSession
    waiting = _remembered(spark, memory, WAITING, LINE_SCHEMA, batch_id).withColumnRenamed("first_landed_at", "landed_at")
    known = _remembered(spark, memory, TAKEN, TAKEN_SCHEMA, batch_id).groupBy("file_name").agg(
        F.flatten(F.collect_list(F.arrays_zip("starts", "ends"))).alias("runs"), F.max("header_line").alias("known_header"))
    columns = ["file_name", "line_no", "line", "landed_at"]
    lines = batch.select(*columns, F.lit(False).alias("waited")).unionByName(waiting.select(*columns, F.lit(True).alias("waited")))
    # Dealt by file once: the grouping, the join and the window all work within a file.
    once = lines.repartition("file_name").groupBy("file_name", "line_no").agg(
        F.min(F.struct("landed_at", "line")).alias("first"), F.bool_or("waited").alias("waited"), (~F.bool_and("waited")).alias("arrived"))
    number = F.col("line_no")
    taken = F.coalesce(F.exists("runs", lambda run: number.between(run["starts"], run["ends"])), F.lit(False))
    header = F.max(F.when(number == 1, F.col("first.line"))).over(Window.partitionBy("file_name"))
    # A merge join, since a broadcast would take the rows of all files through the driver.
    return (once.join(known.hint("merge"), "file_name", "left").withColumn("header_line", F.coalesce("known_header", header))
            .select("file_name", "line_no", "first.line", F.col("first.landed_at").alias("first_landed_at"), "header_line", "arrived",
                    F.when(F.col("waited"), F.col("known_header").isNull() & F.col("header_line").isNotNull()).otherwise(~taken).alias("news")))


def remember(landed: DataFrame, batch_id: int, memory: str) -> None:
    """Keep what later batches need to know of the lines of this one."""
    news = landed.where("news")
    files = news.groupBy("file_name").agg(F.max("header_line").alias("header_line"), runs_of(F.collect_list("line_no")).alias("runs"))
    _write(files.select("file_name", "header_line", "runs.*"), memory, TAKEN, batch_id)
    _write(_waiting(news), memory, WAITING, batch_id)


def _waiting(news: DataFrame) -> DataFrame:
    return news.where("header_line IS NULL").select("file_name", "line_no", "line", "first_landed_at")


# ---------------------------------------------------------------- running aggregates

def _class_survival_delta(good: DataFrame, files: DataFrame) -> DataFrame:
    return (good.where(F.col("pclass").isNotNull()).groupBy("pclass")
            .agg(F.count(F.lit(1)).alias("n_records"), F.count("survived").alias("n_labelled"),
                 F.sum(F.col("survived").cast("long")).alias("n_survived")))


def _missing_profile_delta(good: DataFrame, files: DataFrame) -> DataFrame:
    wide = good.agg(F.count(F.lit(1)).alias("n"),
                    *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(MISSING_COLUMNS)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("n_missing"))
                     for i, c in enumerate(MISSING_COLUMNS)])
    return wide.select(F.inline(rows), F.col("n").alias("n_records"))


def _file_checks_delta(good: DataFrame, files: DataFrame) -> DataFrame:
    n_parts = part_count("name", ",")
    return good.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("name").isNotNull() & (n_parts != 2)).alias("n_bad_names"),
        F.count_if(F.col("survived").isNull()).alias("n_missing_survived"),
        F.count_if(F.col("age").isNull()).alias("n_missing_age"))


def _arrivals_delta(good: DataFrame, files: DataFrame) -> DataFrame:
    return good.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_good"))


RUNNING = {
    "class_survival": _class_survival_delta,
    "missing_profile": _missing_profile_delta,
    "file_checks": _file_checks_delta,
    "arrivals": _arrivals_delta,
}


# ---------------------------------------------------------------- the batch handler

class IngestBatch:
    """Parse what is new among the ``landed_lines`` of a batch and write it by batch id."""

    def __init__(self, out_dir: str, running: Sequence[str] = (), model: PipelineModel | None = None):
        self.out_dir = out_dir
        self.running = list(running)
        self.model = model

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, out = batch.sparkSession, self.out_dir
        header = fields(strip_cr(F.col("header_line"))).alias("header")
        files = batch.where("arrived").groupBy("file_name").agg(
            F.min("first_landed_at").alias("first_landed_at"), F.max("header_line").alias("header_line")).select("file_name", "first_landed_at", header)
        news = batch.where("news")
        ready = news.where("header_line IS NOT NULL").select("file_name", "line_no", "line", "first_landed_at", header)
        parsed = manifest.parsed_records(ready).select(
            "file_name", "line_no", "line", "first_landed_at", "reason", *manifest.TYPED_ORDER).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write(manifest.good_records(parsed), out, TYPED, batch_id)
            _write(manifest.quarantine(parsed), out, QUARANTINE, batch_id)
            _write(_waiting(news), out, WAITING, batch_id)
            _write(files, out, FILES, batch_id)
            typed = spark.read.schema(manifest.TYPED_SCHEMA).parquet(_batch_path(out, TYPED, batch_id))
            for name in self.running:
                _write(RUNNING[name](typed, files), out, name, batch_id)
            if self.model is not None:
                unlabelled = typed.where(F.col("file_name").endswith("-unlabelled.csv"))
                _write(score(self.model, unlabelled, ["file_name", "line_no", "passenger_id"]),
                       out, SCORES, batch_id)
            _write(spark.range(1), out, DONE, batch_id)
        finally:
            parsed.unpersist()


def _table(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """A written table, from all complete batches."""
    rows = spark.read.schema(schema + ", batch_id INT").parquet(f"{out_dir}/{table}")
    done = spark.read.schema("id BIGINT, batch_id INT").parquet(f"{out_dir}/{DONE}").select("batch_id").distinct()
    return rows.join(done, "batch_id", "left_semi")


def _files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every file that arrived, with its earliest landing and its header if that arrived."""
    return _table(spark, out_dir, FILES, FILES_SCHEMA).groupBy("file_name").agg(
        F.min("first_landed_at").alias("first_landed_at"), F.max("header").alias("header"))


def _create(spark: SparkSession, root: str, tables: dict[str, str]) -> None:
    for table, schema in tables.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(_batch_path(root, table, -1))


def prepare_output(spark: SparkSession, out_dir: str) -> None:
    """Create the tables that results are read from, without rows."""
    _create(spark, out_dir, {FILES: FILES_SCHEMA, TYPED: manifest.TYPED_SCHEMA, WAITING: LINE_SCHEMA,
                             QUARANTINE: manifest.QUARANTINE_SCHEMA, DONE: "id BIGINT"})


def run_ingest(stream: DataFrame, out_dir: str, checkpoint_dir: str,
               handler: Callable[[DataFrame, int], None] | None = None,
               running: Sequence[str] = (), model: PipelineModel | None = None) -> None:
    """Process everything available in the feed, then stop.

    Progress is kept in ``checkpoint_dir``; running it again with the same
    folders resumes after the last committed batch. ``handler`` gets the
    ``landed_lines`` of every batch and the batch id.
    """
    prepare_output(stream.sparkSession, out_dir)
    handler = handler or IngestBatch(out_dir, running, model)
    memory = f"{checkpoint_dir}/lines"
    _create(stream.sparkSession, memory, {TAKEN: TAKEN_SCHEMA, WAITING: LINE_SCHEMA})

    def take(batch: DataFrame, batch_id: int) -> None:
        landed = landed_lines(batch, batch_id, memory).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            remember(landed, batch_id, memory)
            handler(landed, batch_id)
        finally:
            landed.unpersist()

    query = (stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- results

def typed_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed table appended by the stream, in the batch-ingest columns."""
    cols = ["file_name", "line_no", *manifest.TYPED_ORDER]
    return _table(spark, out_dir, TYPED, manifest.TYPED_SCHEMA).select(*cols)


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Malformed records, among them those whose file never brought a header."""
    files = _files(spark, out_dir)
    waiting = _table(spark, out_dir, WAITING, LINE_SCHEMA).drop("batch_id").join(
        files.where("header IS NOT NULL"), "file_name", "left_anti")
    headless = manifest.quarantine(manifest.parsed_records(waiting, files.select("file_name", "header")))
    rows = _table(spark, out_dir, QUARANTINE, manifest.QUARANTINE_SCHEMA).drop("batch_id").unionByName(headless)
    return rows.drop("first_landed_at").join(files, "file_name").select(
        "file_name", "line_no", "line", "reason", "first_landed_at")


def class_survival(spark: SparkSession, out_dir: str) -> DataFrame:
    d = _table(spark, out_dir, "class_survival", "pclass INT, n_records BIGINT, n_labelled BIGINT, n_survived BIGINT")
    s = d.groupBy("pclass").agg(F.sum("n_records").alias("n_records"), F.sum("n_labelled").alias("n_labelled"),
                                F.sum("n_survived").alias("n_survived"))
    return s.select("pclass", "n_records", "n_labelled",
                    F.try_divide(F.col("n_survived").cast("double"), F.col("n_labelled")).alias("survival_rate"))


def missing_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    d = _table(spark, out_dir, "missing_profile", "column_name STRING, n_missing BIGINT, n_records BIGINT")
    return d.groupBy("column_name").agg(F.sum("n_records").alias("n_records"), F.sum("n_missing").alias("n_missing"))


def file_checks(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = ("n_records", "n_bad_names", "n_missing_survived", "n_missing_age")
    d = _table(spark, out_dir, "file_checks", "file_name STRING, " + ", ".join(f"{c} BIGINT" for c in counts))
    s = d.groupBy("file_name").agg(*[F.sum(c).alias(c) for c in counts])
    labelled = manifest.file_kind(F.col("file_name")) != "unlabelled"
    return s.select("file_name", "n_records", "n_bad_names",
                    F.when(labelled, F.col("n_missing_survived")).alias("n_missing_survived"), "n_missing_age")


def arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Files and good records per batch day and kind; a file's lateness follows from its earliest landing."""
    good = _table(spark, out_dir, "arrivals", "file_name STRING, n_good BIGINT").groupBy("file_name").agg(F.sum("n_good").alias("n_good"))
    name = F.col("file_name")
    rows = _files(spark, out_dir).join(good, "file_name", "left").select(
        manifest.batch_day(name).alias("batch_day"), manifest.file_kind(name).alias("kind"),
        (F.to_date("first_landed_at") > manifest.batch_day(name)).alias("late"), F.coalesce("n_good", F.lit(0)).alias("n_good"))
    return rows.groupBy("batch_day", "kind").agg(
        F.count(F.lit(1)).alias("n_files"), F.count_if("late").alias("n_late_files"), F.sum("n_good").alias("n_good_records"),
        F.sum(F.when(F.col("late"), F.col("n_good")).otherwise(0)).alias("n_late_records"))


def late_file_lag(spark: SparkSession, out_dir: str) -> DataFrame:
    """Files per landing day and days between their batch day and that day."""
    day = F.to_date("first_landed_at")
    rows = _files(spark, out_dir).select(day.alias("landing_day"), F.datediff(day, manifest.batch_day(F.col("file_name"))).alias("days_late"))
    return rows.groupBy("landing_day", "days_late").agg(F.count(F.lit(1)).alias("n_files"))


def scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return _table(spark, out_dir, SCORES, "file_name STRING, line_no BIGINT, passenger_id BIGINT, probability DOUBLE, prediction INT").drop("batch_id")
