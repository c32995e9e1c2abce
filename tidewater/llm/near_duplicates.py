"""Near-duplicate documents by word shingles, found through HyperMinHash sketches.

A sketch holds, for each of its buckets, the smallest hash of the shingle set
under that bucket's own hash function, cut to the count of leading zeros and
ten mantissa bits. Every bucket sees every shingle, so short texts fill them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.groups import connected, dealt, pairs_within, shared_buckets, whole_groups
from tidewater.llm.storage import frugal, stored
from tidewater.llm.text import mixed, shingle_set, utf8, word_hashes

BANDS, BAND_ROWS = 16, 5
MANTISSA_BITS = 10
#: Chance that two unequal minima leave the same register, whatever the size of the sets.
COLLISIONS = np.log2(9 / 8) / 2**MANTISSA_BITS
#: Cells in which a set's shingles are counted; the counts bound the overlap from above.
CELLS = 256
#: How far below the threshold an estimate may lie, in standard errors of the sketch.
MARGIN = 4.5

_FACTORS = np.random.default_rng(9).integers(0, 2**63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash sketch of a non-empty shingle set, 16 bits per bucket."""
    lowest = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1 << 14):
        np.minimum(lowest, np.multiply.outer(_FACTORS, shingles[at : at + (1 << 14)]).min(1), out=lowest)
    part, power = np.frexp(lowest.astype(float))
    return ((64 - power) * 2**MANTISSA_BITS + ((part - 0.5) * 2 ** (MANTISSA_BITS + 1)).astype(np.int64)).astype(np.uint16)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from sketches, corrected for registers that agree by chance."""
    return ((a == b).mean(1) - COLLISIONS) / (1 - COLLISIONS)


def _texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text"))


def sketches(documents: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: hash of its text, size and key of its shingle set, band keys, registers, shingle counts per cell."""

    @frugal
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(word_hashes(utf8(text).lower())[0], shingle_words)
                if not len(shingles):
                    rows.append((0, None, None, None, None))
                    continue
                own = registers(shingles)
                bands = np.zeros(BANDS, np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for column in own.reshape(BANDS, BAND_ROWS).T:
                    bands = mixed(bands * np.uint64(65537) + column)
                cells = np.minimum(np.bincount((shingles % np.uint64(CELLS)).astype(np.int64), minlength=CELLS), 255)
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), bands.astype(np.int64), own.tobytes(), cells.astype(np.uint8).tobytes()))
            frame = pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands", "registers", "cells"])
            frame.insert(0, "id", batch["id"].to_numpy())
            frame.insert(1, "text_hash", batch["text_hash"].to_numpy())
            yield frame

    rows = _texts(documents, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(sketch, f"id {kind}, text_hash long, n_shingles long, set_key binary, bands array<long>, registers binary, cells binary")


def _candidates(members: DataFrame, percent: int, all_pairs: bool) -> DataFrame:
    """Pairs (a, b) of different components that may reach the threshold.

    A pair stays if sizes, cell counts and estimate allow it. Of those, either
    all, or for each member the likeliest partner before it.
    """
    least = percent / 100
    floor = least - MARGIN * np.sqrt(least * (1 - least) / len(_FACTORS))

    @frugal
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, group in whole_groups(batches):
            ids, size, component = (frame[c].to_numpy() for c in ("id", "n_shingles", "component"))
            own = np.frombuffer(b"".join(frame["registers"]), np.uint16).reshape(len(frame), -1)
            cells = np.frombuffer(b"".join(frame["cells"]), np.uint8).reshape(len(frame), -1)
            partner, best = np.full(len(frame), -1), np.zeros(len(frame))
            for a, b in pairs_within(frame, group):
                low, high = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
                near = (component[a] != component[b]) & (100 * low >= percent * high)
                a, b = a[near], b[near]
                likely = estimated_similarity(own[a], own[b])
                a, b, likely = a[likely >= floor], b[likely >= floor], likely[likely >= floor]
                apart = (np.maximum(cells[a], cells[b]) - np.minimum(cells[a], cells[b])).sum(1, dtype=np.int64)
                total = size[a] + size[b]
                # |A xor B| >= apart, so the similarity is at most (total - apart) / (total + apart).
                fits = 100 * (total - apart) >= percent * (total + apart)
                a, b, likely = a[fits], b[fits], likely[fits]
                if all_pairs:
                    if len(a):
                        yield pd.DataFrame({"a": ids[a], "b": ids[b]})
                else:
                    better = likely > best[b]
                    partner[b[better]], best[b[better]] = a[better], likely[better]
            if not all_pairs:
                b = np.flatnonzero(partner >= 0)
                yield pd.DataFrame({"a": ids[partner[b]], "b": ids[b]})

    kind = members.schema["id"].dataType.simpleString()
    return members.mapInPandas(compare, f"a {kind}, b {kind}").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose full shingle sets reach the threshold."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    met = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("sa", "sb")))
    return met.where(100 * F.col("common") >= percent * (F.size("sa") + F.size("sb") - F.col("common"))).select("a", "b")


def near_duplicate_groups(
    documents: DataFrame, percent: int = 80, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` of 100.

    Sets are the distinct ``shingle_words``-word shingles of the whole text, A-Z
    in lower case; a shorter text is one shingle. Returns (id, text_hash,
    n_shingles, component_id, kept): the ``xxhash64`` of the text, the smallest id
    reachable over links, and whether the document is the one to keep of its
    group. Texts without words link with nothing. Equal sets are compared once
    for all their documents. Rows stay as they are; rows with the same id and
    text count as one document, different texts under one id as several, and a
    null id is never grouped.
    """
    found = stored(sketches(documents, shingle_words, id_col, text_col), "sketches")
    linkable = found.where("set_key IS NOT NULL AND id IS NOT NULL")
    document = F.struct("id", "text_hash")
    classes = stored(linkable.groupBy("set_key").agg(F.min(document).alias("first")).select("set_key", "first.*"), "classes")
    # Unequal sets are at most (n - 1) / n alike, so small ones have no other partner.
    smallest = percent // (100 - percent)
    chosen = linkable.where(F.col("n_shingles") >= smallest).join(classes, ["set_key", "id", "text_hash"]).dropDuplicates(["set_key"])
    # From here on a set goes by its key: an id may stand for several texts.
    chosen = stored(chosen.select(F.col("set_key").alias("id"), "n_shingles", "registers", "cells", "bands"), "representatives")
    members = stored(shared_buckets(chosen.select("id", F.explode("bands").alias("key"))), "buckets")
    payload = chosen.drop("bands")

    @frugal
    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(word_hashes(utf8(x).lower())[0], shingle_words).astype(np.int64) for x in batch["text"]]
            yield pd.DataFrame({"id": batch["set_key"], "shingles": sets})

    wanted = classes.join(members.select(F.col("id").alias("set_key")).distinct(), "set_key", "left_semi")
    wanted = _texts(documents, id_col, text_col).join(wanted.hint("merge"), ["id", "text_hash"]).select("set_key", "text")
    sets = stored(wanted.mapInPandas(shingle, "id binary, shingles array<long>").dropDuplicates(["id"]), "sets")

    likeliest = _candidates(dealt(members.withColumn("component", F.col("id")), payload), percent, all_pairs=False)
    links = stored(_confirmed(likeliest, sets, percent), "confirmed")
    groups = connected(links).withColumnRenamed("node", "id")
    joined = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_keys = joined.groupBy("key").agg((F.min("component") != F.max("component")).alias("open")).where("open").select("key")
    open_keys = stored(open_keys, "open-buckets")  # read from a table, so that the join can split a large bucket
    rest = _candidates(dealt(joined.join(open_keys, "key"), payload), percent, all_pairs=True)
    groups = connected(links.union(_confirmed(rest, sets, percent))).withColumnRenamed("node", "set_key")

    # Both are read from tables, so that the joins can split a large group and a text with many copies.
    first = stored(groups.join(classes, "set_key").groupBy("component").agg(F.min(document).alias("first")), "group-firsts")
    named = groups.join(first, "component").select("set_key", "first")
    named = stored(classes.join(named, "set_key", "left").select("set_key", F.coalesce("first", document).alias("first")), "named-sets")
    out = found.select("id", "text_hash", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.when(F.col("id").isNull(), None).otherwise(F.coalesce("first.id", "id"))
    kept = F.col("id").isNull() | F.col("first").isNull() | (document == F.col("first"))
    return out.select(F.col("id").alias(id_col), "text_hash", "n_shingles", component.alias("component_id"), kept.alias("kept"))
