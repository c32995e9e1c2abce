"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, documents, folder) and returns the documents that go
on, with their columns; the last one returns the pieces of every document and
their places in training sequences. ``run`` writes what each stage returns to
the cluster's shared folder and reads it back for the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.mixing import mix_sources, repeat_documents
from tidewater.llm.near_duplicates import near_duplicate_groups
from tidewater.llm.packing import pack_documents
from tidewater.llm.queries import SEQUENCE_TOKENS, word_tokenizer
from tidewater.llm.repeated_phrases import remove_repeated_phrases
from tidewater.llm.storage import stored
from tidewater.llm.toxicity import example_index, toxicity_of
from tidewater.sources.tables import read_table

#: Bytes of text that a Python worker gets at a time. It holds several copies of them.
BATCH_BYTES = 8 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """A stage whose texts reach Python workers ``BATCH_BYTES`` at a time.

    The session keeps the setting, since the stage's result is computed later.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, documents, folder)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, judged by all labelled examples.

    Unless there are examples of both labels, nothing tells documents apart, and all stay.
    """
    index = example_index(documents, read_table(spark, folder, "labels"))
    if not index.both_labels:
        return documents
    return documents.where(toxicity_of(documents, index)["score"] < 0.5)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word shingles."""
    dropped = near_duplicate_groups(documents).where(~F.col("kept")).select("doc_id", F.col("text_hash").alias("_text")).distinct()
    kept = documents.withColumn("_text", F.xxhash64("text")).join(dropped.hint("merge"), ["doc_id", "_text"], "left_anti")
    return kept.dropDuplicates(["doc_id", "_text"]).select(documents.columns)


@in_small_batches
def cut_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut 50-word passages that an earlier document holds; documents left without a word go."""
    cut = remove_repeated_phrases(documents)
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept"))
    left = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    changed = {"text": text, "n_chars": F.length(text).cast(documents.schema["n_chars"].dataType)}
    return left.select(*(changed.get(c, F.col(f"row.{c}")).alias(c) for c in documents.columns))


@in_small_batches
def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of under-represented sources, up to twice, until the mix meets its targets; none is lost."""
    return repeat_documents(documents, mix_sources(documents, least=1.0))


@in_small_batches
def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_documents(documents, word_tokenizer(), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, documents, folder)
