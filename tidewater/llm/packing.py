"""Packing documents into token sequences of a fixed capacity with little room left.

Only the number of pieces of each length matters to the plan, so the plan is
made from a histogram of at most ``capacity`` counts, whatever the corpus size,
and the pieces are then assigned by their rank within their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.storage import frugal, stored
from tidewater.llm.text import utf8
from tidewater.llm.tokens import read_tokenizer, shared_pretokens

END_ID = 0


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return np.array(ids, "<u4").tobytes()


def dominating_set(left: np.ndarray, size: int, capacity: int) -> tuple[int, ...] | None:
    """Contents of a sequence that no other way to place a piece of ``size`` can beat, or None if unproven.

    A set dominates another if the other's pieces, put in groups, fit into the
    places of its own. ``left`` counts the free pieces of each length.
    """
    room, free = capacity - size, left.copy()
    free[size] -= 1
    fits = np.flatnonzero(free[: room + 1])
    if not len(fits):
        return (size,)
    largest = int(fits[-1])
    if largest == room:
        return size, largest
    smallest = np.repeat(fits[:3], np.minimum(free[fits[:3]], 3))
    if len(smallest) < 2 or smallest[:2].sum() > room:
        return size, largest
    if len(smallest) >= 3 and smallest[:3].sum() <= room:
        return None
    # At most two more pieces fit: compare with the fullest pair.
    partner = fits[np.searchsorted(fits, room - fits, side="right") - 1]
    alone = (partner == fits) & (free[fits] < 2)
    pairs = np.where((fits + partner <= room) & ~alone, fits + partner, 0)
    if largest >= pairs.max():
        return size, largest
    free[largest] -= 1
    second = np.flatnonzero(free[: room - largest + 1])
    free[largest] += 1
    if not len(second):
        return None
    above = np.flatnonzero(free[int(second[-1]) + 1 : room + 1])[:2] + int(second[-1]) + 1
    above = np.repeat(above, np.minimum(free[above], 2))
    return (size, largest, int(second[-1])) if len(above) < 2 or above[:2].sum() > room else None


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Kinds of sequences as (how many, ((length, pieces of it in each), ...)).

    First, sets that provably dominate every alternative are fixed for good
    (Martello and Toth's reduction), largest piece first, until none is left.
    The rest goes, in falling length, where it leaves the least room.
    """
    left = np.zeros(capacity + 1, np.int64)
    for size, n in counts.items():
        left[size] = n
    plan: list[tuple[int, tuple]] = []
    reduced = True
    while reduced:
        reduced = False
        for size in np.flatnonzero(left)[::-1].tolist():
            while left[size] and (chosen := dominating_set(left, size, capacity)):
                need = Counter(chosen)
                times = min(int(left[s]) // n for s, n in need.items())
                for s, n in need.items():
                    left[s] -= times * n
                plan.append((times, tuple(need.items())))
                reduced = True
    open_: dict[int, list[tuple[int, tuple]]] = {}
    for size in np.flatnonzero(left)[::-1].tolist():
        n = int(left[size])
        while n:
            room = min((r for r in open_ if r >= size), default=capacity)
            kinds = open_.get(room)
            times, held = kinds.pop() if kinds else (n, ())
            if kinds is not None and not kinds:
                del open_[room]
            each = min(room // size, n)
            filled = min(times, n // each)
            n -= filled * each
            if held and times > filled:
                open_.setdefault(room, []).append((times - filled, held))
            open_.setdefault(room - each * size, []).append((filled, (*held, (size, each))))
    return plan + [kind for kinds in open_.values() for kind in kinds]


def _places(plan: list, capacity: int) -> dict[int, np.ndarray]:
    """By length: rows (first rank, pieces in each sequence, first sequence, offset), in order of rank."""
    used, places, sequence = Counter(), {}, 0
    for times, contents in plan:
        offset = 0
        for size, each in contents:
            places.setdefault(size, []).append((used[size], each, sequence, offset))
            used[size] += times * each
            offset += size * each
        sequence += times
    return {size: np.array(rows, np.int64) for size, rows in places.items()}


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Pieces of every document, numbered by length within the task that made them (``block``, ``rank``)."""
    definition = read_tokenizer(tokenizer_path)
    end = id_bytes([END_ID])

    @frugal
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = shared_pretokens(definition, id_bytes)
        block, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for i, text in enumerate(batch["text"]):
                ids = b"".join(map(ids_of.__getitem__, ids_of.of(utf8(text)))) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    size = len(part) // 4
                    rows.append((i, piece, at // 4, size, zlib.crc32(part), seen[size]))
                    seen[size] += 1
            out = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids_crc32", "rank"])
            out.insert(0, "id", batch["id"].iloc[out.pop("row")].to_numpy())
            yield out.assign(block=block)

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    fields = [("id", rows.schema["id"].dataType), ("piece", T.IntegerType()), *((c, T.LongType()) for c in ("start", "length", "ids_crc32", "rank", "block"))]
    return rows.mapInPandas(cut, T.StructType([T.StructField(*f) for f in fields]))


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place of every piece of every document in sequences of at most ``capacity`` tokens.

    A document is its token ids followed by id 0; a null or empty text is that
    one id. Only documents longer than a sequence are cut. Returns (id, piece,
    start, length, ids_crc32, sequence_id, offset); the pieces of a sequence
    lie without gaps from offset 0. Rows that repeat an id are documents of
    their own; columns other than the id and text are not read. An empty table
    gives no pieces.
    """
    pieces = stored(token_pieces(documents, tokenizer_path, capacity, id_col, text_col), "pieces")
    blocks = stored(pieces.groupBy("length", "block").count(), "piece-counts")
    counts = {r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = _places(packing_plan(counts, capacity), capacity)

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for size, rows in length.groupby(length).indices.items():
            table, ranks = places[size], rank.to_numpy()[rows]
            first, each, sequence, offset = table[np.searchsorted(table[:, 0], ranks, side="right") - 1].T
            out[rows, 0] = sequence + (ranks - first) // each
            out[rows, 1] = offset + (ranks - first) % each * size
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    placed = pieces.join(bases, ["length", "block"]).withColumn("place", place("length", F.col("rank") + F.col("base")))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
