"""Random forests from counted rows, for tables whose trees have very many nodes.

MLlib sends a statistic of every bin for every open node, also for those that
hold a handful of rows, and most nodes of a tree grown until pure do. Here the
upper nodes, which many rows reach, are split by statistics added up over all
partitions. As soon as few enough rows are left in a node, they are brought
together in one task, which grows everything below it. The rules are the same:
Gini impurity, features drawn anew for each node, and a leaf where none of them
gives a gain.

Features are small whole numbers: the numbers of bins, or indicators.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 50_000      # a node with no more rows is finished in one task
VALUES = 1 << 16            # more than the greatest value of a feature
LEAST_GAIN = 1e-12          # per row; below it, a gain is a rounding error
TREE_SCHEMA = "tree INT, node INT, feature BINARY, cut BINARY, left BINARY, shares BINARY"


@dataclass
class Tree:
    """Nodes as arrays; the first one is the root."""

    feature: np.ndarray     # the feature that a node asks for, -1 in a leaf
    cut: np.ndarray         # the greatest value that goes left
    left: np.ndarray        # the left child; the right one comes next
    shares: np.ndarray      # share of each class among the node's rows

    @staticmethod
    def unpacked(feature: bytes, cut: bytes, left: bytes, shares: bytes) -> Tree:
        feature = np.frombuffer(feature, np.int16)
        return Tree(feature, np.frombuffer(cut, np.int32), np.frombuffer(left, np.int32), np.frombuffer(shares).reshape(len(feature), -1))

    def packed(self) -> tuple[bytes, ...]:
        kinds = (np.int16, np.int32, np.int32, np.float64)
        return tuple(np.ascontiguousarray(x, kind).tobytes() for x, kind in zip(self._arrays(), kinds))

    def _arrays(self) -> tuple[np.ndarray, ...]:
        return self.feature, self.cut, self.left, self.shares

    @property
    def numNodes(self) -> int:
        return len(self.feature)

    @property
    def depth(self) -> int:
        return int(self.levels().max())

    def levels(self) -> np.ndarray:
        """How far each node is from the root."""
        found, level, nodes = np.zeros(self.numNodes, np.int32), 0, np.zeros(1, np.int32)
        while len(nodes):
            found[nodes] = level
            left = self.left[nodes[self.feature[nodes] >= 0]]
            nodes, level = np.concatenate([left, left + 1]), level + 1
        return found

    def leaves(self, values: np.ndarray) -> np.ndarray:
        """The leaf that each row of ``values`` reaches."""
        node, rows = np.zeros(len(values), np.int32), np.arange(len(values))
        while len(rows):
            rows = rows[self.feature[node[rows]] >= 0]
            at = node[rows]
            node[rows] = self.left[at] + (values[rows, self.feature[at]] > self.cut[at])
        return node

    def grafted(self, below: dict[int, Tree]) -> Tree:
        """The tree with other trees in place of some leaves."""
        parts, size = [[x.copy() for x in self._arrays()]], self.numNodes
        for node, sub in below.items():
            left = sub.left + size - 1
            for whole, own in zip(parts[0], (sub.feature, sub.cut, left, sub.shares)):
                whole[node] = own[0]
            parts.append([sub.feature[1:], sub.cut[1:], left[1:], sub.shares[1:]])
            size += sub.numNodes - 1
        return Tree(*[np.concatenate(x) for x in zip(*parts)])


# ---------------------------------------------------------------- splits

def tallies(group: np.ndarray, value: np.ndarray, label: np.ndarray, weight: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """The places (group and value) that occur, in order, and the weight of each class there."""
    places, at = np.unique(group.astype(np.int64) * VALUES + value, return_inverse=True)
    return places, np.bincount(at * classes + label, weight, len(places) * classes).reshape(-1, classes)


def _purity(counts: np.ndarray) -> np.ndarray:
    return (counts * counts).sum(1) / np.maximum(counts.sum(1), 1)


def best_cuts(places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per group, the gain of its best cut, the greatest value left of it, and the place of that value."""
    group = places // VALUES
    first = np.flatnonzero(np.diff(group, prepend=-1))
    sizes = np.diff(first, append=len(group))
    total = np.repeat(np.add.reduceat(counts, first), sizes, 0)
    below = np.cumsum(counts, 0)
    below -= np.repeat(below[first] - counts[first], sizes, 0)
    gain = _purity(below) + _purity(total - below) - _purity(total) - LEAST_GAIN * total.sum(1)
    best = np.flatnonzero(gain == np.repeat(np.maximum.reduceat(gain, first), sizes))
    best = best[np.diff(group[best], prepend=-1) > 0]
    value = places % VALUES
    return gain[best], (value[best] + value[np.minimum(best + 1, len(value) - 1)]) // 2, best


def drawn_features(rng: np.random.Generator, nodes: int, features: int, tries: int) -> np.ndarray:
    return rng.random((nodes, features)).argsort(1)[:, :tries]


def grow(values: np.ndarray, label: np.ndarray, weight: np.ndarray, classes: int, tries: int, max_depth: int, rng: np.random.Generator) -> Tree:
    """A tree from rows in memory, level by level, all nodes of a level at once."""
    levels, node, n_nodes, size = [], np.zeros(len(label), np.int64), 1, 0
    for depth in range(max_depth + 1):
        counts = np.bincount(node * classes + label, weight, n_nodes * classes).reshape(-1, classes)
        feature, cut, gains = np.full(n_nodes, -1), np.zeros(n_nodes, np.int64), np.zeros(n_nodes)
        drawn = drawn_features(rng, n_nodes, values.shape[1], tries if depth < max_depth else 0)
        for own in drawn.T:
            gain, at, _ = best_cuts(*tallies(node, values[np.arange(len(node)), own[node]], label, weight, classes))
            better = gain > gains
            feature[better], cut[better], gains[better] = own[better], at[better], gain[better]
        split = feature >= 0
        child = 2 * (np.cumsum(split) - 1)
        size += n_nodes
        levels.append((feature, cut, np.where(split, size + child, 0), counts / counts.sum(1, keepdims=True)))
        n_nodes = 2 * int(split.sum())
        if not n_nodes:
            break
        live = split[node]
        values, label, weight, node = values[live], label[live], weight[live], node[live]
        node = child[node] + (values[np.arange(len(node)), feature[node]] > cut[node])
    return Tree(*[np.concatenate(x) for x in zip(*levels)])


# ---------------------------------------------------------------- growing on the cluster

def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _drawn(batches: Iterator[pa.RecordBatch], trees: list[Tree], open_: list[np.ndarray]) -> Iterator[tuple]:
    """Per tree, the rows of a partition that it draws and that reach an open node, with the place of that node in ``open_``."""
    found = list(batches)
    if not sum(len(b) for b in found):
        return
    table = pa.Table.from_batches(found)
    values, draws, label = _matrix(table["values"], len(table)), _matrix(table["draws"], len(table)), table["label"].to_numpy()
    for i, tree in enumerate(trees):
        place = np.full(tree.numNodes, -1)
        place[open_[i]] = np.arange(len(open_[i]))
        node = place[tree.leaves(values)]
        live = (node >= 0) & (draws[:, i] > 0)
        if live.any():
            yield i, node[live], values[live], label[live], draws[live, i]


def _split_open(rows: DataFrame, trees: list[Tree], open_: list[np.ndarray], classes: int, drawn: list[np.ndarray]) -> DataFrame:
    """The best split of each open node, from statistics of all partitions, with the numbers of rows on both sides."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, node, values, label, weight in _drawn(batches, trees, open_):
            tries = drawn[i].shape[1]
            for k in range(tries):
                value = values[np.arange(len(node)), drawn[i][node, k]]
                places, counts = tallies(node * tries + k, value, label, weight, classes)
                _, n = tallies(node * tries + k, value, np.zeros_like(label), np.ones(len(label)), 1)
                yield pa.RecordBatch.from_pydict({"tree": np.full(len(places), i, np.int32), "place": places, "n": n[:, 0],
                                                  **{f"class{c}": counts[:, c] for c in range(classes)}})

    def choose(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        i, places = table["tree"][0].as_py(), table["place"].to_numpy()
        counts = np.stack([table[f"class{c}"].to_numpy() for c in range(classes)], 1)
        gain, cut, at = best_cuts(places, counts)
        tries, out = drawn[i].shape[1], []
        group, reached, n = places // VALUES, np.cumsum(counts, 0), np.cumsum([0, *table["n"].to_numpy()])
        for k, node in enumerate(open_[i]):
            g = k * tries + int(gain[k * tries:(k + 1) * tries].argmax())
            start, end = np.searchsorted(group, [g, g + 1])
            before = reached[start] - counts[start]
            whole, low = reached[end - 1] - before, reached[at[g]] - before
            if gain[g] > 0:
                shares = np.stack([x / x.sum() for x in (whole, low, whole - low)])
                tree = Tree(np.array([drawn[i][k, g % tries], -1, -1]), np.array([cut[g], 0, 0]), np.array([1, 0, 0]), shares)
            else:
                tree = Tree(np.array([-1]), np.array([0]), np.array([0]), (whole / whole.sum())[None])
            out.append((i, int(node), *tree.packed(), int(n[at[g] + 1] - n[start]), int(n[end] - n[at[g] + 1])))
        names = ["tree", "node", "feature", "cut", "left", "shares", "n_left", "n_right"]
        return pa.table({name: pa.array(x, pa.int32() if name in ("tree", "node") else None) for name, x in zip(names, zip(*out))})

    schema = "tree INT, place BIGINT, n DOUBLE, " + ", ".join(f"class{c} DOUBLE" for c in range(classes))
    sums = [F.sum(c).alias(c) for c in ("n", *[f"class{c}" for c in range(classes)])]
    return rows.mapInArrow(count, schema).groupBy("tree", "place").agg(*sums).groupBy("tree").applyInArrow(
        choose, TREE_SCHEMA + ", n_left BIGINT, n_right BIGINT")


def _finish(rows: DataFrame, trees: list[Tree], classes: int, tries: int, max_depth: int, seed: int, open_: list[np.ndarray]) -> DataFrame:
    """What grows below each open node, from its rows in one task."""
    levels = [tree.levels() for tree in trees]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, node, values, label, weight in _drawn(batches, trees, open_):
            lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())
            yield pa.RecordBatch.from_pydict({"tree": np.full(len(node), i, np.int32), "node": open_[i][node].astype(np.int32),
                                              "label": label, "weight": weight, "values": lists})

    def below(table: pa.Table) -> pa.Table:
        i, node = table["tree"][0].as_py(), table["node"][0].as_py()
        tree = grow(_matrix(table["values"], len(table)), table["label"].to_numpy(), table["weight"].to_numpy(), classes, tries,
                    max_depth - int(levels[i][node]), np.random.default_rng([seed, i, node]))
        names = ["feature", "cut", "left", "shares"]
        return pa.table({"tree": pa.array([i], pa.int32()), "node": pa.array([node], pa.int32()), **{n: [x] for n, x in zip(names, tree.packed())}})

    return rows.mapInArrow(spread, "tree INT, node INT, label INT, weight INT, values ARRAY<SMALLINT>").groupBy("tree", "node").applyInArrow(below, TREE_SCHEMA)


def _grafts(found: list, n_trees: int) -> list[dict[int, Tree]]:
    below: list[dict[int, Tree]] = [{} for _ in range(n_trees)]
    for r in sorted(found, key=lambda r: (r["tree"], r["node"])):
        below[r["tree"]][r["node"]] = Tree.unpacked(r["feature"], r["cut"], r["left"], r["shares"])
    return below


def grow_forest(rows: DataFrame, n_rows: int, n_features: int, classes: int, n_trees: int, tries: int, max_depth: int, seed: int) -> list[Tree]:
    """Trees from rows of ``label``, ``values`` and ``draws``, how often each tree draws the row."""
    leaf = Tree(np.array([-1], np.int16), np.zeros(1, np.int32), np.zeros(1, np.int32), np.full((1, classes), 1 / classes))
    trees, level = [leaf] * n_trees, 0
    small: list[list[int]] = [[] for _ in trees]
    large: list[list[int]] = [[] for _ in trees]
    for nodes in large if n_rows > ROWS_PER_TASK else small:
        nodes.append(0)
    while any(large) and level < max_depth:
        rng = np.random.default_rng([seed, level])
        drawn = [drawn_features(rng, len(nodes), n_features, tries) for nodes in large]
        found = _split_open(rows, trees, [np.array(nodes, int) for nodes in large], classes, drawn).collect()
        trees = [tree.grafted(below) for tree, below in zip(trees, _grafts(found, n_trees))]
        large, level = [[] for _ in trees], level + 1
        for r in sorted(found, key=lambda r: (r["tree"], r["node"])):
            tree = trees[r["tree"]]
            if tree.feature[r["node"]] >= 0:
                for child, n in enumerate((r["n_left"], r["n_right"]), int(tree.left[r["node"]])):
                    (large if n > ROWS_PER_TASK else small)[r["tree"]].append(child)
    found = _finish(rows, trees, classes, tries, max_depth, seed, [np.array(nodes, int) for nodes in small]).collect()
    return [tree.grafted(below) for tree, below in zip(trees, _grafts(found, n_trees))]


# ---------------------------------------------------------------- the fitted model

class CountedForestModel(Transformer, HasFeaturesCol, HasProbabilityCol, MLWritable, MLReadable):
    """Adds the mean of the trees' class shares as a vector of probabilities."""

    def __init__(self, trees: list[Tree] | None = None):
        super().__init__()
        self.trees = trees or []

    def _transform(self, df: DataFrame) -> DataFrame:
        trees = self.trees

        @F.arrow_udf("array<double>")
        def probabilities(rows: pa.Array) -> pa.Array:
            values = _matrix(rows, len(rows)).astype(np.int32)
            mean = sum(tree.shares[tree.leaves(values)] for tree in trees) / len(trees)
            return pa.ListArray.from_arrays(np.arange(0, mean.size + 1, mean.shape[1], dtype=np.int32), mean.ravel())

        values = vector_to_array(F.col(self.getFeaturesCol()))
        return df.withColumn(self.getProbabilityCol(), array_to_vector(probabilities(values)))

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, model: CountedForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        rows = [(i, 0, *tree.packed()) for i, tree in enumerate(self.model.trees)]
        self.sparkSession.createDataFrame(rows, TREE_SCHEMA).write.parquet(f"{path}/trees")


class _ForestReader(MLReader):
    def load(self, path: str) -> CountedForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        rows = self.sparkSession.read.schema(TREE_SCHEMA).parquet(f"{path}/trees").orderBy("tree").collect()
        model = CountedForestModel([Tree.unpacked(*r[2:]) for r in rows])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
