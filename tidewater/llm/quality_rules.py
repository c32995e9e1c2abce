"""Quality rules: counts of symbols and repetition, and likeness to trusted text.

Likeness is the log-likelihood ratio of a document's hashed grams (words, pairs
of words and word endings) between a multinomial over trusted documents and one
over the whole corpus, divided by the number of grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import labelled_sample
from tidewater.llm.text import covered, gram_hashes, mixed, utf8, word_hashes

SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\x0c"
#: Cells that grams are hashed into.
CELLS = 10_000
#: Trusted documents that the target multinomial is estimated from.
TRUSTED_ROWS = 50_000
#: Documents under this ratio per gram are rejected: they are far likelier in the raw corpus than in trusted text.
LEAST_RATIO = -0.5
_FOLD = bytes(range(256)).lower()


def gram_cells(text: str | bytes | None) -> np.ndarray:
    """Cells of a text's words, its pairs of words, and the last two bytes of each word, ASCII case folded."""
    data = utf8(text).translate(_FOLD)
    codes, raw = word_hashes(data)[0], np.frombuffer(b" " + data + b" ", np.uint8).astype(np.uint64)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    last = np.flatnonzero(space[1:] & ~space[:-1])
    endings = mixed(raw[last] * np.uint64(256) + raw[last - 1] + np.uint64(1 << 20))
    return (np.concatenate((gram_hashes(codes, 1), gram_hashes(codes, 2), endings)) % np.uint64(CELLS)).astype(np.int64)


def rule_counts(text: str | bytes | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines equal to an earlier one, words in repeated 5-word windows."""
    data = utf8(text)
    codes, visible = word_hashes(data)[0], data.translate(None, _SPACE)
    lines = [x for x in data.split(b"\n") if x.strip(_SPACE)]
    grams = gram_hashes(codes, 5)
    _, first, times = np.unique(grams, return_inverse=True, return_counts=True)
    repeated = int(covered(np.flatnonzero(times[first] > 1), 5, len(codes)).sum()) if len(times) < len(grams) else 0
    return len(codes), len(visible.decode()), len(visible) - len(visible.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated


def likeness_weights(documents: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Log ratio of every cell's share among trusted documents and among all documents.

    ``trusted`` holds at most ``TRUSTED_ROWS`` ids. All texts are counted whole;
    every task sends one count per cell, which are added up on the cluster.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw, target = np.zeros(CELLS, np.int64), np.zeros(CELLS, np.int64)
        for batch in batches:
            for text, known in zip(batch["text"], batch["label"]):
                cells = np.bincount(gram_cells(text), minlength=CELLS)
                raw += cells
                if known == 1:
                    target += cells
        yield pd.DataFrame({"cell": np.arange(CELLS), "raw": raw, "target": target})

    texts = documents.select(F.col(id_col), F.col(text_col).cast("binary").alias("text")).join(F.broadcast(trusted), id_col, "left").select("text", "label")
    counts = texts.mapInPandas(count, "cell int, raw long, target long").groupBy("cell").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    raw, target = np.zeros(CELLS), np.zeros(CELLS)
    for row in counts.collect():
        raw[row["cell"]], target[row["cell"]] = row["raw"], row["target"]
    if not target.sum():
        return np.zeros(CELLS)
    share = (raw + 1) / (raw + 1).sum()
    # One count per cell on average, spread at the corpus rate, steadies cells that trusted text seldom has.
    return np.log((target + CELLS * share) / (target.sum() + CELLS)) - np.log(share)


def judge_documents(
    documents: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Counts, likeness and verdict for every document, one row each.

    Returns (id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, likeness). A document fails at once with fewer than ten
    words or more than a fifth of them in repeated windows; the others are kept
    if their likeness reaches ``LEAST_RATIO``. Labels of 1 mark trusted
    documents; without any, likeness is 0. A null text counts as empty. Rows
    stay as they are, repeated ids included.
    """
    trusted = labelled_sample(labels.where(F.col(label_col) == 1), id_col, label_col, TRUSTED_ROWS)
    weights = likeness_weights(documents, trusted, id_col, text_col)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([rule_counts(x) for x in batch["text"]], columns=names[1:])
            cells = (gram_cells(x) for x in batch["text"])
            out["likeness"] = [float(weights[c].mean()) if len(c) else 0.0 for c in cells]
            out.insert(0, id_col, batch[id_col].to_numpy())
            yield out

    names = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = documents.select(F.col(id_col), F.col(text_col).cast("binary").alias("text"))
    schema = rows.drop("text").schema
    for name in names[1:]:
        schema = schema.add(name, "long")
    judged = rows.mapInPandas(judge, schema.add("likeness", "double"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("likeness") >= LEAST_RATIO))
