"""Trees from counted rows: exact splits, pure leaves, and the same rules above and below the point where a task takes over."""

import numpy as np
import pytest

from tidewater.operators import counted_forest
from tidewater.operators.counted_forest import best_cuts, grow, grow_forest, tallies


def impurity(label, weight):
    shares = np.bincount(label, weight, 2) / weight.sum()
    return weight.sum() * (1 - (shares ** 2).sum())


def test_best_cut_is_the_one_that_trying_all_finds():
    rng = np.random.default_rng(3)
    group, value, label, weight = (rng.integers(0, n, 400) for n in (7, 12, 2, 5))
    group[:7], weight = np.arange(7), weight + 1
    gain, cut, _ = best_cuts(*tallies(group, value, label, weight, 2))
    for g in range(7):
        v, y, w = (x[group == g] for x in (value, label, weight))
        found = {c: impurity(y, w) - sum(impurity(y[side], w[side]) for side in (v <= c, v > c)) for c in range(v.min(), v.max())}
        assert gain[g] == pytest.approx(max(found.values()), abs=1e-6) and found[cut[g]] == pytest.approx(gain[g], abs=1e-6)


def test_trees_grow_until_leaves_are_pure():
    rng = np.random.default_rng(4)
    values = np.unique(rng.integers(0, 40, (3_000, 3)), axis=0)
    label = rng.integers(0, 2, len(values))
    tree = grow(values, label, np.ones(len(values)), 2, 3, 99, rng)
    shares = tree.shares[tree.leaves(values)]
    assert (shares.argmax(1) == label).mean() > 0.98 and tree.numNodes % 2 == 1
    assert grow(values, label, np.ones(len(values)), 2, 3, 4, rng).depth == 4


@pytest.mark.parametrize("rows_per_task", [40, 10_000])
def test_forest_grown_over_partitions_or_in_a_task(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(counted_forest, "ROWS_PER_TASK", rows_per_task)
    # made-up rows: the label says whether two of three values are on the same side of 10
    values = np.unique(np.random.default_rng(5).integers(0, 20, (700, 3)), axis=0)
    label = ((values[:, 0] < 10) == (values[:, 1] < 10)).astype(int)
    rows = spark.createDataFrame([(int(y), v.tolist(), [1, 2, 0 if v[2] == 3 else 1]) for y, v in zip(label, values)],
                                 "label INT, values ARRAY<SMALLINT>, draws ARRAY<INT>").repartition(3)
    trees = grow_forest(rows, len(values), 3, 2, 3, 3, 30, 1)
    for tree, drawn in zip(trees, (values[:, 2] >= 0, values[:, 2] >= 0, values[:, 2] != 3)):
        leaves = tree.leaves(values)
        assert (tree.shares[leaves].argmax(1) == label)[drawn].all()
        assert set(leaves[drawn]) == set(np.flatnonzero(tree.feature < 0))      # every leaf holds a drawn row
    assert max(tree.depth for tree in grow_forest(rows, len(values), 3, 2, 3, 3, 2, 1)) == 2
