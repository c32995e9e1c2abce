"""Mixing sources to target weights by balanced sampling with the cube method.

Each document enters the mix a whole number of times whose expectation is the
same for all documents of a source: target words / words of the source.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents balanced together; their undecided rest, two at most, goes to the next level.
GROUP_ROWS = 500
#: Undecided documents of a source that are decided at once, by trying every outcome.
LANDING_ROWS = 12
_SURE = 1e-9


def word_count(text_col: str) -> Column:
    """Words of a text; 0 for a null."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: Mapping, weights: Mapping, total: float, least: float, most: float) -> dict:
    """Share ``total`` by weight, each target between ``least`` and ``most`` times its source's size.

    What a source can't take, or must take beyond its share, is shared anew
    among the others by weight until every target is within its bounds.
    """
    fixed: dict = {}
    while free := [s for s in sizes if s not in fixed]:
        rest, weight = total - sum(fixed.values()), sum(weights[s] for s in free)
        share = {s: rest * weights[s] / weight for s in free}
        low = {s: least * sizes[s] for s in free if share[s] < least * sizes[s]}
        high = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        gap = sum(share[s] - high[s] for s in high) - sum(low[s] - share[s] for s in low)
        out = high if gap >= 0 and high else low
        if not out:
            return fixed | share
        fixed |= out
    return fixed


def cube_flight(chance: np.ndarray, size: np.ndarray, draws: np.ndarray, keep: int = 2) -> np.ndarray:
    """Decide inclusion chances (0 to 1) while keeping the expected rows and their sizes in total.

    Three undecided rows at a time move along the direction that changes
    neither total until one of them reaches 0 or 1. Ends with ``keep`` rows
    undecided at most, the last ones in the given order.
    """
    chance = chance.copy()
    waiting = np.flatnonzero((chance > _SURE) & (chance < 1 - _SURE)).tolist()[::-1]
    active: list[int] = []
    for draw in draws:
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
        if len(active) < 3 or len(active) + len(waiting) <= keep:
            break
        a, b, c = (size[i] for i in active)
        way = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
        now = [chance[i] for i in active]
        ahead = min(((1 - p) / w if w > 0 else -p / w) for p, w in zip(now, way) if w)
        back = min((p / w if w > 0 else (p - 1) / w) for p, w in zip(now, way) if w)
        step = ahead if draw * (ahead + back) < back else -back
        for i, p, w in zip(active, now, way):
            moved = p + step * w
            chance[i] = 0.0 if moved < _SURE else 1.0 if moved > 1 - _SURE else moved
        active = [i for i in active if 0 < chance[i] < 1]
    return chance


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last few rows: the outcome whose size in total is nearest to the expected one."""
    rows = np.flatnonzero((chance > 0) & (chance < 1))
    outcomes = (np.arange(2 ** len(rows))[:, None] >> np.arange(len(rows))) & 1
    off = np.abs(outcomes @ size[rows] - chance[rows] @ size[rows])
    count = np.abs(outcomes.sum(1) - chance[rows].sum())
    chance = chance.copy()
    chance[rows] = outcomes[np.lexsort((count, off))[0]]
    return chance


def _balance(rows: pd.DataFrame, last: bool) -> pd.DataFrame:
    rows = rows[["id", "size", "part", "whole", "chance"]].sort_values(["size", "id"], ascending=[False, True], kind="stable", ignore_index=True)
    size, chance = rows["size"].to_numpy(float), rows["chance"].to_numpy()
    draws = np.random.default_rng([int(rows["part"].iloc[0]), len(rows)]).random(len(rows))
    chance = cube_flight(chance, size, draws, LANDING_ROWS if last else 2)
    return rows.assign(chance=land(chance, size) if last else chance)


def _fly(rows: pd.DataFrame) -> pd.DataFrame:
    return _balance(rows, False)


def _land(rows: pd.DataFrame) -> pd.DataFrame:
    return _balance(rows, True)


def mix_sources(
    documents: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2), least: float = 0.0, most: float = 2.0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How often each document enters a mix whose sources meet target sizes in words.

    Sources take the weights in turn, by code point of their name, a null name
    last, and share ``share`` times the words of all documents; no target is
    under ``least`` or over ``most`` times its source's words. Returns (id,
    size, source, source_size, target, copies), one row per document. A null
    text has size 0. The draw depends on ids and sizes alone, so a rerun takes
    the same documents. Rows that repeat an id are drawn on their own. The
    list of sources, one weight each, is the only thing the driver holds.
    """
    sized = stored(documents.select(F.col(id_col).alias("id"), word_count(text_col).alias("size"), F.col(source_col).cast("string").alias("source")), "sizes")
    found = {r["source"]: (r["words"], r["rows"]) for r in sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    sizes = {s: found[s][0] for s in names}
    targets = share_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(names)}, share * sum(sizes.values()), least, most)
    spark = documents.sparkSession
    # Arrow tables reach Spark without Python workers, which rows would start on the executors.
    sources = spark.createDataFrame(pa.table({
        "part": pa.array(list(range(len(names))), pa.int32()),
        "source": pa.array(names, pa.string()),
        "source_size": pa.array([sizes[s] for s in names], pa.int64()),
        "target": pa.array([targets[s] for s in names], pa.float64()),
        "rows": pa.array([found[s][1] for s in names], pa.int64()),
    }))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sized.join(F.broadcast(sources.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("whole", F.floor(rate + _SURE))
        .withColumn("chance", F.greatest(rate - F.col("whole"), F.lit(0.0)))
        .select("id", "size", "part", "whole", "chance", F.ceil(F.col("rows") / GROUP_ROWS).alias("groups"))
    )
    undecided = (F.col("chance") > _SURE) & (F.col("chance") < 1 - _SURE)
    done, level = rows.where(~undecided), 0
    rows, most_rows = rows.where(undecided), max((n for _, n in found.values()), default=0)
    schema = T.StructType([f for f in rows.schema if f.name != "groups"])
    while True:
        last = most_rows <= GROUP_ROWS
        group = F.lit(0) if last else F.pmod(F.xxhash64("id", "size", F.lit(level)), F.col("groups"))
        balanced = rows.withColumn("group", group).groupBy("part", "group").applyInPandas(_land if last else _fly, schema)
        if last:
            done = done.select(schema.names).unionByName(balanced)
            break
        balanced = stored(balanced, "balanced")
        done = done.select(schema.names).unionByName(balanced.where(~undecided))
        rows, level = balanced.where(undecided), level + 1
        per_part = rows.groupBy("part").count()
        counts = {r["part"]: r["count"] for r in per_part.collect()}
        most_rows = max(counts.values(), default=0)
        groups = spark.createDataFrame(pa.table({"part": pa.array(list(counts), pa.int32()), "groups": pa.array([-(-n // GROUP_ROWS) for n in counts.values()], pa.int64())}))
        rows = rows.join(F.broadcast(groups), "part")
    copies = (F.col("whole") + F.when(F.col("chance") >= 1 - _SURE, 1).otherwise(0)).cast("int")
    return done.join(F.broadcast(sources), "part").select(F.col("id").alias(id_col), "size", F.col("source").alias(source_col), "source_size", "target", copies.alias("copies"))


def repeat_documents(documents: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document as often as the mix takes it, with its own columns.

    Documents that repeat an id are told apart by size, then matched one to one.
    """
    def numbered(rows: DataFrame, order: Column) -> DataFrame:
        return rows.withColumn("_turn", F.row_number().over(Window.partitionBy("_id", "_size").orderBy(order)))

    sized = documents.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), word_count(text_col).alias("_size"))
    taken = mixed.select(F.col(id_col).alias("_id"), F.col("size").alias("_size"), "copies")
    left, right = numbered(sized, F.xxhash64(f"_row.{text_col}")), numbered(taken, F.col("copies").desc())
    same = left["_id"].eqNullSafe(right["_id"]) & (left["_size"] == right["_size"]) & (left["_turn"] == right["_turn"])
    both = left.join(right.where("copies > 0"), same).select("_row", F.explode(F.sequence(F.lit(1), "copies")))
    return both.select("_row.*")
