"""Near-duplicate embeddings through a pivot-permutation index.

A vector is described by its nearest reference points (pivots) and listed under
every two of them, so vectors meet in a list exactly if they share two pivots
or more. Pairs that meet are verified by their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.groups import connected, dealt, local_roots, pairs_within, shared_buckets, whole_groups
from tidewater.llm.storage import stored

#: Distinct vectors that pivots are drawn from, and how many are drawn at most.
SAMPLE_ROWS, PIVOTS = 4096, 1024
#: Nearest pivots that describe a vector.
NEAREST = 8
#: Share of the pairs at the least cosine that must share two pivots, or fewer pivots are used.
MEETING = 0.999


def unit(vector) -> np.ndarray | None:
    """The vector scaled to length 1; None if it is null, empty, zero or not finite."""
    if vector is None or not len(vector):
        return None
    values = np.array([np.nan if x is None else x for x in vector], float)
    top = np.abs(values).max()
    if not np.isfinite(values).all() or top == 0:
        return None
    values = values / top + 0.0
    return values / np.linalg.norm(values)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the pivots nearest to each vector, in ascending order."""
    near = min(NEAREST, len(pivots))
    return np.sort(np.argpartition(-(vectors @ pivots.T), near - 1, axis=1)[:, :near], axis=1)


def choose_pivots(sample: np.ndarray, least: float) -> np.ndarray:
    """Reference points among distinct vectors, each the farthest from those before it.

    The closer the pivots, the shorter the lists, but the sooner two linked
    vectors miss each other. So their number is halved until pairs at the cosine
    ``least`` meet, tried on sampled vectors moved towards others. Vectors that
    all lie close together end with ``NEAREST`` pivots, where every pair meets.
    """
    chosen, nearest, at = [], np.full(len(sample), -np.inf), 0
    for _ in range(min(PIVOTS, len(sample))):
        chosen.append(at)
        nearest = np.maximum(nearest, sample @ sample[at])
        nearest[at] = np.inf
        at = int(nearest.argmin())
    pivots, others = sample[chosen], np.roll(sample, 1, axis=0)
    cosine = (sample * others).sum(1, keepdims=True)
    aside = others - cosine * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    moved = np.where(cosine >= least, others, least * sample + np.sqrt(1 - least**2) * aside)
    while len(pivots) > NEAREST:
        a, b = nearest_pivots(sample, pivots), nearest_pivots(moved, pivots)
        if ((a[:, :, None] == b[:, None, :]).sum((1, 2)) > 1).mean() >= MEETING:
            break
        pivots = pivots[: max(NEAREST, len(pivots) // 2)]
    return pivots


def _sample(usable: DataFrame, classes: DataFrame) -> np.ndarray:
    """Up to ``SAMPLE_ROWS`` distinct vectors of the commonest length, always the same ones."""
    lengths = classes.groupBy("bytes").count().orderBy(F.desc("count"), "bytes").limit(1).collect()
    if not lengths:
        return np.zeros((0, 0))
    common = F.col("bytes") == lengths[0]["bytes"]
    last = classes.where(common).select("vector_key").orderBy("vector_key").limit(SAMPLE_ROWS).collect()[-1]["vector_key"]
    drawn = usable.where((F.length("unit") == lengths[0]["bytes"]) & (F.col("vector_key") <= F.lit(last)))
    rows = sorted((bytes(r["vector_key"]), bytes(r["unit"])) for r in drawn.select("vector_key", "unit").distinct().collect())
    return np.array([np.frombuffer(u) for _, u in rows])


def link_vectors(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links between all vectors whose cosine is at least ``least``, as one row per vector.

    Returns (id, n_links, component_id, kept): the other vectors linked to it,
    the smallest id reachable over links, and whether it has that id. A vector
    that is null, zero or holds a null or non-finite number links with nothing,
    and one of another length than most only with its equals. Equal vectors are
    compared once for all their rows. Pivots come from a sample of fixed size;
    every vector is listed.
    """
    raw = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    kind = raw.schema["id"].dataType.simpleString()

    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = [None if v is None else v.tobytes() for v in map(unit, batch["vector"])]
            keys = [None if u is None else xxhash.xxh3_128_digest(u) for u in units]
            yield pd.DataFrame({"id": batch["id"], "vector_key": keys, "unit": units})

    found = stored(raw.mapInPandas(scale, f"id {kind}, vector_key binary, unit binary"), "units")
    usable = found.where("vector_key IS NOT NULL AND id IS NOT NULL")
    classes = usable.groupBy("vector_key", F.length("unit").alias("bytes")).agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    classes = stored(classes, "classes")
    pivots = choose_pivots(_sample(usable, classes), least)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = map(np.frombuffer, batch["unit"])
            yield batch.assign(pivots=[nearest_pivots(v[None], pivots)[0] if len(v) == pivots.shape[1] else [] for v in units])

    chosen = usable.join(classes.drop("bytes"), ["vector_key", "id"]).dropDuplicates(["vector_key"])
    chosen = chosen.select(F.col("vector_key").alias("id"), "unit", "weight")
    chosen = stored(chosen.mapInPandas(describe, "id binary, unit binary, weight long, pivots array<int>"), "representatives")
    pairs = combinations(range(min(NEAREST, len(pivots))), 2)
    listed = F.array(*(F.col("pivots")[i].cast("long") * 2**20 + F.col("pivots")[j] for i, j in pairs)).cast("array<long>")
    lists = shared_buckets(chosen.where(F.size("pivots") > 1).select("id", F.explode(listed).alias("key")))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, group in whole_groups(batches):
            units = np.frombuffer(b"".join(frame["unit"]), float).reshape(len(frame), -1)
            near, weight = np.stack(frame["pivots"].to_list()), frame["weight"].to_numpy()
            second = (frame["key"].to_numpy() % 2**20)[:, None, None]
            links, found_a, found_b = np.zeros(len(frame), np.int64), [], []
            for a, b in pairs_within(frame, group):
                linked = np.einsum("ij,ij->i", units[a], units[b]) >= least
                a, b = a[linked], b[linked]
                found_a.append(a)
                found_b.append(b)
                # A pair may meet in several lists; it counts in that of its two smallest shared pivots.
                shared = (near[a][:, :, None] == near[b][:, None, :]) & (near[a][:, :, None] < second[a])
                first = shared.sum((1, 2)) == 1
                np.add.at(links, a[first], weight[b[first]])
                np.add.at(links, b[first], weight[a[first]])
            a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (found_a, found_b))
            keys = frame["id"].to_numpy()
            out = pd.DataFrame({"a": keys, "b": keys[local_roots(a, b, len(frame))], "links": links})
            yield out[(out["links"] > 0) | (out["a"] != out["b"])]

    verified = stored(dealt(lists, chosen).mapInPandas(verify, "a binary, b binary, links long"), "links")
    groups = connected(verified.select("a", "b")).withColumnRenamed("node", "vector_key")
    placed = classes.join(groups, "vector_key", "left").withColumn("component", F.coalesce("component", "vector_key"))
    names = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    counts = verified.groupBy(F.col("a").alias("vector_key")).agg(F.sum("links").alias("links"))
    results = placed.join(names, "component").join(counts, "vector_key", "left")
    results = results.select("vector_key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    results = stored(results, "class-links")  # read from a table, so that the join can split a vector with many copies
    out = found.select("id", "vector_key").join(results, "vector_key", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))
    )
