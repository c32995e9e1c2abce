"""Windows of a fixed width that occur more than once in a corpus, found without comparing documents.

A text is a row of units (bytes, or hashes of words). Every window of ``width``
units holds a gram with the smallest hash, its anchor; equal windows have equal
anchors at equal places. Neighbouring windows with the same anchor form a run.
Runs with equal content are one class, so a passage copied any number of times
is looked at once; only classes that share an anchor but differ must be
compared unit by unit, and only their stretches of text are moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.groups import dealt, whole_groups
from tidewater.llm.storage import frugal, give_back, stored
from tidewater.llm.text import BLOCK_BYTES, run_hashes, runs, stretch_sums, utf8

Units = Callable[[bytes], np.ndarray]
Marker = Callable[[pd.DataFrame, np.ndarray, list[np.ndarray], int], list[np.ndarray]]


def anchored_runs(units: np.ndarray, width: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of a text as arrays (start, windows, anchor hash, content hash), block by block."""
    span = width - gram + 1
    for at in range(0, len(units) - width + 1, BLOCK_BYTES):
        part = units[at : at + BLOCK_BYTES + width - 1]
        sums, n = stretch_sums(part), len(part) - width + 1
        first = np.arange(len(part) - gram + 1)
        hashes = run_hashes(sums, first, first + gram)
        # The place in the low bits breaks ties to the left; the minimum over a
        # span is that of a suffix and a prefix of neighbouring spans.
        low = np.uint64((1 << 21) - 1)
        ranked = np.full(-(-len(first) // span) * span, ~np.uint64(0))
        ranked[: len(first)] = (hashes & ~low) | first.astype(np.uint64)
        table = ranked.reshape(-1, span)
        prefix = np.minimum.accumulate(table, 1).ravel()
        suffix = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
        anchor = (np.minimum(suffix[:n], prefix[span - 1 : span - 1 + n]) & low).astype(np.int64)
        starts = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1))
        ends = np.append(starts[1:], n)
        yield starts + at, ends - starts, hashes[anchor[starts]], run_hashes(sums, starts, ends + width - 1)


def _document_runs(documents: DataFrame, units: Units, width: int, gram: int) -> DataFrame:
    @frugal
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(row, *part) for row, text in enumerate(batch["text"]) for part in anchored_runs(units(utf8(text)), width, gram)]
            if found:
                rows = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                start, windows, key, content = (np.concatenate([f[i] for f in found]) for i in range(1, 5))
                yield pd.DataFrame({"id": batch["id"].to_numpy()[rows], "part": batch["part"].to_numpy()[rows], "start": start, "windows": windows, "key": key.view(np.int64), "content": content.view(np.int64)})

    return documents.select("id", "part", "text").mapInPandas(find, "id long, part int, start long, windows int, key long, content long")


def repeated_stretches(documents: DataFrame, units: Units, width: int, gram: int, mark: Marker, late: Column) -> DataFrame:
    """Stretches of units to remove, as (id, part, stretches: array of (first, last + 1)).

    ``documents`` holds (id long, part int, text binary); ``part`` tells texts
    with one id apart. An occurrence of a class for which ``late`` holds goes as
    a whole; ``late`` may use ``id``, ``start``, ``copies`` and the ``first_id``,
    ``first_part`` and ``first_start`` of the class. In the others go the
    windows that ``mark`` finds when it compares classes that share an anchor.
    """
    found = stored(_document_runs(documents, units, width, gram), "runs")
    # Neither side has a bounded size, so none is broadcast. Both are read from
    # tables, so that adaptive execution can split an anchor that very many runs share.
    again = stored(found.groupBy("key").count().where("count > 1").select("key"), "repeated-keys")
    repeated = stored(found.join(again.hint("merge"), "key"), "repeated-runs")
    classes = repeated.groupBy("key", "content").agg(F.count("*").alias("copies"), F.min(F.struct("id", "part", "start")).alias("first"), F.min("windows").alias("windows"))
    classes = stored(classes, "run-classes")
    contested = stored(classes.groupBy("key").count().where("count > 1"), "contested-keys")

    needed = classes.join(contested, "key")
    wanted = needed.groupBy("first.id", "first.part").agg(F.collect_list(F.struct("key", "content", "count", "first.start", "windows", "copies")).alias("runs"))

    @frugal
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, own in zip(batch["id"], batch["text"], batch["runs"]):
                all_units = units(utf8(text))
                for r in own:
                    piece = all_units[r["start"] : r["start"] + r["windows"] + width - 1]
                    rows.append((f"{r['key']}:{r['content']}", r["key"], r["content"], r["count"], doc, r["start"], r["copies"], piece.tobytes()))
            yield pd.DataFrame(rows, columns=["id", "key", "content", "count", "doc", "start", "copies", "units"])

    texts = documents.hint("merge").join(wanted, (documents["id"].eqNullSafe(wanted["id"])) & (documents["part"] == wanted["part"]))
    texts = texts.select(documents["id"], "text", "runs")
    pieces = stored(texts.mapInPandas(cut, "id string, key long, content long, count long, doc long, start long, copies long, units binary").dropDuplicates(["id"]), "run-texts")

    @frugal
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, group in whole_groups(batches):
            kind = np.uint8 if units(b"").dtype == np.uint8 else np.uint64
            marked = mark(frame, group, [np.frombuffer(x, kind) for x in frame["units"]], width)
            rows = [(k, c, a, b) for k, c, m in zip(frame["key"], frame["content"], marked) for a, b in zip(*runs(m))]
            yield pd.DataFrame(rows, columns=["key", "content", "from", "to"])

    met = dealt(pieces.select("id", "key", "count"), pieces.drop("key", "count"))
    marks = met.mapInPandas(compare, "key long, content long, from int, to int")
    marks = marks.groupBy("key", "content").agg(F.collect_set(F.struct("from", "to")).alias("marks"))

    named = classes.select("key", "content", "copies", F.col("first.id").alias("first_id"), F.col("first.part").alias("first_part"), F.col("first.start").alias("first_start"))
    verdicts = stored(named.join(marks, ["key", "content"], "left"), "run-verdicts")
    judged = repeated.join(verdicts, ["key", "content"])
    whole = F.array(F.struct(F.lit(0).alias("from"), F.col("windows").alias("to")))
    stretch = F.explode(F.when(late, whole).otherwise(F.col("marks")))
    removed = judged.select("id", "part", "start", stretch.alias("at"))
    ends = F.struct((F.col("start") + F.col("at.from")).alias("first"), (F.col("start") + F.col("at.to") + width - 1).alias("end"))
    return removed.groupBy("id", "part").agg(F.collect_list(ends).alias("stretches"))


def cut_documents(documents: DataFrame, stretches: DataFrame, cut: Callable[[bytes, np.ndarray], tuple], schema: str) -> DataFrame:
    """Documents with the columns of ``schema``, which ``cut(text, stretches)`` gives for every one."""
    names = [x.split()[0] for x in schema.split(",")]

    @F.pandas_udf(f"struct<{schema}>")
    @frugal
    def apply(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, removed in batches:
            ends = (np.array([(r["first"], r["end"]) for r in own] if own is not None else [], np.int64).reshape(-1, 2) for own in removed)
            rows = [cut(utf8(text), own) for text, own in zip(texts, ends)]
            del texts, removed  # a batch holds thousands of whole texts; keep no copy longer than needed
            yield pd.DataFrame(rows, columns=names)
            del rows
            give_back()

    # Else a filter on what is left would be moved below the cut, and every text cut twice.
    apply = apply.asNondeterministic()
    same = documents["id"].eqNullSafe(stretches["id"]) & (documents["part"] == stretches["part"])
    joined = documents.hint("merge").join(stretches.withColumnRenamed("stretches", "removed"), same, "left")
    cuts = joined.select(*(documents[c] for c in documents.columns if c not in ("part", "text")), apply(documents["text"], "removed").alias("cut"))
    return cuts.select("*", "cut.*").drop("cut")


def stretch_mask(stretches: np.ndarray, size: int) -> np.ndarray:
    """True for each of ``size`` units that a stretch covers."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, stretches[:, 0], 1)
    np.add.at(steps, stretches[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0


def keyed(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, part, text) of every document, and all its columns as ``row``; ``part`` is a hash of the text."""
    return documents.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.coalesce(F.hash(text_col), F.lit(0)).alias("part"), F.col(text_col).cast("binary").alias("text"))
