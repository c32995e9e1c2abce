"""Merkle manifest of a dataset: one root that stands for every row, and a proof that ties each row to it.

Rows are leaves of a tree per partition value, in key order; the trees' roots
are the leaves of one more tree. Blocks of consecutive leaves are hashed where
they lie. Above them, blocks meet in a butterfly: in each round, up to
``FANOUT`` blocks whose subtrees lie side by side swap the roots of these
subtrees, and each of them hashes the parent itself. After the last round every
block knows the root and all siblings on its way up, so nothing is sent back
down.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.operators.numbering import numbered

FANOUT = 8
#: Characters of a digest in lowercase hex.
WIDTH = 64

_STEP = "struct<before: string, after: string>"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: every value with its length in bytes before it, so that no two rows read alike."""
    values = (c.cast("string") for c in columns)
    fields = (F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def _levels(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    return next(d for d in range(64) if FANOUT**d >= leaves)


def _layers(leaves: Iterator[str], levels: int) -> list[bytes]:
    """Digests of the leaves and of every level above them, each level as one string."""
    layers, run = ["".join(leaves).encode()], FANOUT * WIDTH
    for _ in range(levels):
        nodes = layers[-1]
        layers.append(b"".join(sha256(nodes[i : i + run]).hexdigest().encode() for i in range(0, len(nodes), run)))
    return layers


def _block_root(rows: pd.DataFrame, levels: int) -> pd.DataFrame:
    size = int(rows["size"].iloc[0])
    top = _layers(rows.sort_values("place")["leaf"], min(_levels(size), levels))[-1]
    return rows[["tree", "block"]].head(1).assign(size=-(-size // FANOUT**levels), node=top.decode())


def exchange(blocks: DataFrame) -> DataFrame:
    """Let the blocks (tree, place, size, node) of every tree work out its root and their own way up to it.

    ``node`` becomes the root, and ``steps`` lists what stands before and after
    the block's own subtree at every level. ``size`` is the number of the
    tree's blocks. A subtree that is not full gets stand-ins for the blocks it
    lacks, so that in the next round each block still meets all its siblings;
    a block never sends more than ``FANOUT`` rows.
    """
    most = blocks.agg(F.max("size")).first()[0] or 0
    state = blocks.select("tree", "place", "size", "node", F.expr(f"cast(array() AS array<{_STEP}>)").alias("steps"))
    width = 1
    while width < most:
        run, lane = F.expr(f"place div {FANOUT * width}"), F.expr(f"place % {width}")
        member = F.struct(F.expr(f"place div {width}").alias("turn"), "node", "steps")
        met = state.groupBy("tree", "size", run.alias("run"), lane.alias("lane")).agg(F.sort_array(F.collect_list(member)).alias("met"))
        stays, needed = f"size <= {width}", f"if(size > {FANOUT * width}, {FANOUT}, size(met))"
        step = "named_struct('before', array_join(slice(met.node, 1, i), ''), 'after', array_join(slice(met.node, i + 2, size(met)), ''))"
        told = met.select(
            "tree", "size", "run", "lane", F.expr(f"if({stays}, met[0].node, sha2(cast(array_join(met.node, '') AS binary), 256))").alias("node"),
            F.posexplode(F.expr(f"transform(sequence(0, {needed} - 1), i -> if({stays}, met[0].steps, concat(get(met, i).steps, array({step}))))")).alias("i", "steps"),
        )
        state = told.select("tree", F.expr(f"(run * {FANOUT} + i) * {width} + lane").alias("place"), "size", "node", "steps")
        width *= FANOUT
    return state.where("place < size")


def _ways(rows: pd.DataFrame, above: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Prove every leaf of a block, and fold the digest its row has now up to a root."""
    rows = rows.sort_values("place")
    layers = _layers(rows["leaf"], min(_levels(int(rows["size"].iloc[0])), levels))
    upper = [(s["before"].encode(), s["after"].encode()) for s in above["steps"].iloc[0]]
    proofs, folded, run = [], [], FANOUT * WIDTH
    for i, node in enumerate(rows["received"]):
        node, steps = node.encode(), []
        for nodes in layers[:-1]:
            start = i // FANOUT * run
            own = start + i % FANOUT * WIDTH
            steps.append((nodes[start:own], nodes[own + WIDTH : start + run]))
            i //= FANOUT
        steps += upper
        for before, after in steps:
            node = sha256(before + node + after).hexdigest().encode()
        proofs.append(sha256(b"".join(before + after for before, after in steps)).hexdigest())
        folded.append(node.decode())
    return pd.DataFrame({
        "id": rows["id"], "tree": rows["tree"], "place": rows["place"], "leaf": rows["leaf"], "subroot": above["subroot"].iloc[0],
        "root": above["root"].iloc[0], "proof_sha256": proofs, "folded_root": folded,
    })


def prove_rows(
    table: DataFrame, columns: Sequence[str], tree_col: str, id_col: str, received: Mapping[str, Column] | None = None, block_levels: int = 4
) -> DataFrame:
    """Manifest of a table: each row's leaf, its tree's root, the dataset's root, and whether the row still proves them.

    A leaf is the digest of ``columns``. Trees hold the rows of one value of
    ``tree_col``, a null being a value of its own, in order of the id, a null
    id first and rows that share an id in order of their leaves. ``received``
    replaces columns by what a reader got for them; what the row's digest then
    folds up to along the siblings of the original is ``folded_root``, and
    ``verified`` says whether that is the root. Returns (id, tree, place, leaf,
    subroot, root, proof_sha256, folded_root, verified), one row per row of the
    table; ``proof_sha256`` is the digest of the siblings from the leaf up. An
    empty table gives no rows. One task hashes ``block_levels`` levels at a time.
    """
    def block_root(rows: pd.DataFrame) -> pd.DataFrame:
        return _block_root(rows, block_levels)

    def ways(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        return _ways(rows, above, block_levels)

    got = {c: F.col(c) for c in columns} | dict(received or {})
    leaves = table.select(
        F.col(tree_col).cast("string").alias("tree"), F.col(id_col).alias("id"),
        row_digest([F.col(c) for c in columns]).alias("leaf"), row_digest([got[c] for c in columns]).alias("received"),
    )
    leaves = numbered(stored(leaves, "leaves"), "tree", ["id", "leaf"]).withColumn("block", F.expr(f"place div {FANOUT**block_levels}"))
    blocks = leaves.groupBy("tree", "block").applyInPandas(block_root, "tree string, block long, size long, node string")
    blocks = stored(exchange(stored(blocks.withColumnRenamed("block", "place"), "block-roots")), "block-proofs")

    subroots = numbered(blocks.where("place = 0").select(F.lit(0).alias("dataset"), "tree", F.col("node").alias("subroot")), "dataset", ["tree"])
    tops = exchange(subroots.select(F.lit(0).alias("tree"), "place", "size", F.col("subroot").alias("node"))).select("place", F.col("node").alias("root"), F.col("steps").alias("last"))
    tops = stored(subroots.join(tops, "place").select(F.col("tree").alias("name"), "subroot", "root", "last"), "roots")
    above = blocks.join(tops, F.col("tree").eqNullSafe(F.col("name"))).select("tree", F.col("place").alias("block"), "subroot", "root", F.concat("steps", "last").alias("steps"))

    kind = leaves.schema["id"].dataType.simpleString()
    out = leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInPandas(
        ways, f"id {kind}, tree string, place long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    return out.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnsRenamed({"id": id_col, "tree": tree_col})
