"""Removal of long byte strings that occur more than once.

Copies of whole runs are known by their hashes; runs that are partly alike are
compared in suffix order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.repeats import cut_documents, keyed, repeated_stretches, stretch_mask
from tidewater.llm.text import runs

GRAM_BYTES = 24


def suffix_ranks(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Rank of the suffixes at ``starts`` in suffix order, compared over ``depth`` bytes.

    Each of them has ``depth`` bytes. Ranks over 8 bytes, read as one number,
    are doubled until two of them span the depth.
    """
    ranks, length = text.astype(np.int64), 1
    if depth >= 8:
        padded, packed = np.append(text, np.zeros(7, np.uint8)), np.zeros(len(text), np.uint64)
        for i in range(8):
            packed = packed << np.uint64(8) | padded[i : i + len(text)]
        ranks, length = np.unique(packed, return_inverse=True)[1], 8
    while 2 * length <= depth:
        after = np.zeros_like(ranks)
        after[:-length or None] = ranks[length:] + 1
        ranks = np.unique(ranks * (int(ranks.max(initial=0)) + 2) + after, return_inverse=True)[1]
        length *= 2
    pair = ranks[starts] * (int(ranks.max(initial=0)) + 1) + ranks[starts + depth - length]
    return np.unique(pair, return_inverse=True)[1]


def previous_factors(ranks: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each suffix, the one at the closest smaller place with an equal start, or -1.

    Suffixes are in suffix order, equal starts by place; the previous smaller
    place is then the neighbour above, and an equal rank means that the longest
    previous factor reaches the compared depth.
    """
    order = np.lexsort((place, ranks))
    same = ranks[order[1:]] == ranks[order[:-1]]
    previous = np.full(len(ranks), -1)
    previous[order[1:][same]] = order[:-1][same]
    return previous


def _marker(keep_first: bool):
    def mark(frame: pd.DataFrame, group: np.ndarray, pieces: list[np.ndarray], width: int) -> list[np.ndarray]:
        # Pieces in corpus order, so that a smaller place is an earlier occurrence.
        corpus = np.lexsort((frame["start"].to_numpy(), frame["doc"].fillna(-(2**63)).to_numpy(np.int64)))
        lengths = np.array([len(pieces[i]) for i in corpus])
        begins = np.cumsum(lengths) - lengths
        counts = lengths - width + 1
        piece = np.repeat(np.arange(len(corpus)), counts)
        starts = begins[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        ranks = suffix_ranks(np.concatenate([pieces[i] for i in corpus]), starts, width)
        # Only pieces of one group are compared; equal windows always share it.
        ranks = ranks * (int(group[-1]) + 1) + group[corpus][piece]
        previous = previous_factors(ranks, starts)
        marked = previous >= 0
        if not keep_first:
            marked[previous[marked]] = True
        out: list = [None] * len(corpus)
        for i, part in zip(corpus, np.split(marked, np.cumsum(counts)[:-1])):
            out[i] = part
        return out

    return mark


def remove_repeated_bytes(
    documents: DataFrame, width: int = 200, keep_first: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Texts without the byte strings of ``width`` or more that occur elsewhere, same document included.

    The first occurrence, by integer id and place, stays; with ``keep_first``
    false, every occurrence goes. Returns (id, row, n_bytes, n_removed, n_spans,
    kept): ``row`` is the document as given, ``kept`` is binary, since a cut may fall within a character. Matches
    never cross documents, and are judged on the input. Null texts are empty.
    Rows that repeat an id and text are occurrences of each other, with one
    common place.
    """
    texts = keyed(documents, id_col, text_col)
    later = ~F.struct("id", "part", "start").eqNullSafe(F.struct("first_id", "first_part", "first_start"))
    late = later if keep_first else F.col("copies") > 1
    stretches = repeated_stretches(texts, _bytes, width, GRAM_BYTES, _marker(keep_first), late)

    def cut(text: bytes, removed: np.ndarray) -> tuple:
        if not len(removed):
            return len(text), 0, 0, text
        mask = stretch_mask(removed, len(text))
        return len(text), int(mask.sum()), len(runs(mask)[0]), np.frombuffer(text, np.uint8)[~mask].tobytes()

    return cut_documents(texts, stretches, cut, "n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def _bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)
