"""Groups of linked rows: connected components, and pairs within buckets of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

#: Members of a bucket that one task compares with each other; larger buckets are cut into blocks.
BLOCK_ROWS = 1024


def connected(links: DataFrame) -> DataFrame:
    """Component of every linked node as (node, component), named after its smallest node.

    ``links`` holds (a, b). Every round connects the larger neighbours, then the
    smaller ones, of each node to its smallest neighbour, until only stars
    around the smallest nodes are left; the rounds grow with the logarithm of
    the longest path. A node's neighbours are never gathered in one place.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low).where("a != b").distinct()
        edges = stored(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state


def shared_buckets(keys: DataFrame) -> DataFrame:
    """Rows (id, key) of the buckets with two members or more, with their ``count``.

    Of buckets with the same members, one is left.
    """
    buckets = keys.groupBy("key").agg(F.count("*").alias("count"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members"))
    kept = buckets.where("count > 1").groupBy("count", "members").agg(F.min("key").alias("key")).select("key", "count")
    return keys.join(kept, "key")


def dealt(members: DataFrame, payload: DataFrame, rows: int = BLOCK_ROWS) -> DataFrame:
    """Members (id, key, count, ...) with their payload by id, laid out for ``whole_groups``.

    A bucket of more than ``rows`` members is cut into blocks by id, and every
    two blocks meet in a group (``key``, ``left``, ``right``) of their own, so
    no task holds a large bucket. ``own`` is the member's block.
    """
    blocks = F.ceil(F.col("count") / rows).cast("int")
    own = members.withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    groups = met.select("*", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right")).drop("other", "count")
    return groups.join(payload, "id").repartition("key", "left", "right").sortWithinPartitions("key", "left", "right", "id")


def whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Batches of dealt rows cut between groups, each with the number of every row's group."""
    rest = None

    def numbered(frame: pd.DataFrame) -> np.ndarray:
        marks = frame[["key", "left", "right"]].to_numpy()
        return np.concatenate(([0], np.cumsum((marks[1:] != marks[:-1]).any(1))))

    for batch in batches:
        frame = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(frame):
            continue
        group = numbered(frame)
        cut = np.searchsorted(group, group[-1])
        rest = frame.iloc[cut:].reset_index(drop=True)
        if cut:
            yield frame.iloc[:cut], group[:cut]
    if rest is not None and len(rest):
        yield rest, numbered(rest)


def pairs_within(frame: pd.DataFrame, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows that a group is there to compare, at most one per row at a time."""
    own, crossed = frame["own"].to_numpy(), (frame["left"] != frame["right"]).to_numpy()
    first, step = np.arange(len(group)), 0
    while len(first):
        step += 1
        first = first[first + step < len(group)]
        first = first[group[first] == group[first + step]]
        chosen = first[~crossed[first] | (own[first] != own[first + step])]
        if len(chosen):
            yield chosen, chosen + step


def local_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest row reachable from each of ``size`` rows over the links (a, b)."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, root[a], low)
        np.minimum.at(after, root[b], low)
        after = after[after]
        if (after == root).all():
            return root
        root = after
