"""The operators applied to whole tables of a folder; each takes (spark, folder).

The folder holds ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id,
quality, toxic), ``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id,
text) as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.language_model import score_texts
from tidewater.llm.mixing import mix_sources
from tidewater.llm.near_duplicates import near_duplicate_groups
from tidewater.llm.packing import pack_documents
from tidewater.llm.quality_model import score_quality
from tidewater.llm.quality_rules import judge_documents
from tidewater.llm.ranked_search import rank_documents
from tidewater.llm.repeated_bytes import remove_repeated_bytes
from tidewater.llm.repeated_phrases import remove_repeated_phrases
from tidewater.llm.tokens import count_tokens
from tidewater.llm.toxicity import example_index, score_toxicity
from tidewater.llm.vector_duplicates import link_vectors
from tidewater.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def held_out() -> Column:
    """Whether a document is kept from every fit, so that scores can be judged on it: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, with the labelled examples that speak for it."""
    documents = read_table(spark, folder, "documents")
    index = example_index(documents, read_table(spark, folder, "labels").where(~held_out()))
    scored = score_toxicity(documents, index)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence", "similarity")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is of good quality."""
    scored = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def word_tokenizer() -> str:
    """Path of the word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document, and whether it is fit for training."""
    judged = judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness"]
    return judged.select(columns)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings whose cosine is at least 0.95."""
    return link_vectors(read_table(spark, folder, "embeddings"), least=0.95)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles, one of each kept."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), percent=85, shingle_words=3).drop("text_hash")


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    cut = remove_repeated_bytes(read_table(spark, folder, "documents"), width=200, keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-word passages that an earlier one holds."""
    cut = remove_repeated_phrases(read_table(spark, folder, "documents"), width=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"), "n_spans")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    counted = count_tokens(read_table(spark, folder, "documents"), word_tokenizer())
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return pack_documents(read_table(spark, folder, "documents"), word_tokenizer(), SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document when sources are mixed to target weights."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=10)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a model of six sevenths of all documents."""
    part = F.crc32(F.col("doc_id").cast("string")) % 7
    scored = score_texts(read_table(spark, folder, "documents"), part != 2)
    columns = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select(columns).withColumn("held_out", F.coalesce(part == 2, F.lit(False)))
