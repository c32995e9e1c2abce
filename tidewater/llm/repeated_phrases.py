"""Removal of passages that an earlier document holds.

Copies of whole runs are known by their hashes; Aho-Corasick automata locate
passages in runs that are partly alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.repeats import cut_documents, keyed, repeated_stretches, stretch_mask
from tidewater.llm.text import gram_hashes, runs, word_hashes

GRAM_WORDS = 8


def _mark(frame: pd.DataFrame, group: np.ndarray, pieces: list[np.ndarray], width: int) -> list[np.ndarray]:
    """Windows of each piece that a document with a smaller id also holds.

    Windows that recur are confirmed by their hashes. The first and last one of
    every stretch of them, which cover it, become phrases of one automaton per
    shard; streaming all pieces through it locates every occurrence word by word.
    """
    import ahocorasick

    docs = frame["doc"].fillna(-(2**63)).to_numpy(np.int64)
    counts = np.array([len(p) - width + 1 for p in pieces])
    piece = np.repeat(np.arange(len(pieces)), counts)
    hashes = np.concatenate([gram_hashes(p, width) for p in pieces])
    _, same = np.unique(hashes, return_inverse=True)
    first = np.full(same.max(initial=0) + 1, 2**63 - 1)
    np.minimum.at(first, same, docs[piece])
    recurring = np.split(first[same] < docs[piece], np.cumsum(counts)[:-1])
    marked = [np.zeros(n, bool) for n in counts]
    if not any(r.any() for r in recurring):
        return marked
    _, numbers = np.unique(np.concatenate(pieces), return_inverse=True)
    words = [tuple(x) for x in map(np.ndarray.tolist, np.split(numbers, np.cumsum([len(p) for p in pieces])[:-1]))]
    earliest = np.split(first[same], np.cumsum(counts)[:-1])
    phrases = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for text, found, low in zip(words, recurring, earliest):
        starts, ends = runs(found)
        for at in {*starts.tolist(), *(ends - 1).tolist()}:
            phrases.add_word(text[at : at + width], int(low[at]))
    phrases.make_automaton()
    for i, text in enumerate(words):
        for last, low in phrases.iter(text):
            if low < docs[i]:
                marked[i][last - width + 1] = True
    return marked


def remove_repeated_phrases(documents: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the words of any ``width``-word passage that also starts in a document with a smaller id.

    Ids are integers; a null id counts as the smallest. Returns (id, row,
    n_words, n_removed, n_spans, kept): ``row`` is the document as given, ``kept`` holds the remaining words with one space
    between them. Passages are judged on the input, within documents; one that
    a single document repeats stays. Null texts have no words.
    """
    texts = keyed(documents, id_col, text_col)
    late = F.coalesce(F.col("id") > F.col("first_id"), F.col("first_id").isNull() & F.col("id").isNotNull())
    stretches = repeated_stretches(texts, _words, width, GRAM_WORDS, _mark, late)

    def cut(text: bytes, removed: np.ndarray) -> tuple:
        words = text.split()
        if not len(removed):
            return len(words), 0, 0, b" ".join(words).decode()
        mask = stretch_mask(removed, len(words))
        kept = b" ".join([w for w, gone in zip(words, mask.tolist()) if not gone])
        return len(words), int(mask.sum()), len(runs(mask)[0]), kept.decode()

    return cut_documents(texts, stretches, cut, "n_words long, n_removed long, n_spans long, kept string").withColumnRenamed("id", id_col)


def _words(text: bytes) -> np.ndarray:
    return word_hashes(text)[0]
