"""The manifest against trees hashed one node at a time. All rows are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidewater.llm import manifest_tree

COLUMNS = ["doc_id", "source", "text"]


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[c] for c in COLUMNS)))


def _tree(nodes):
    """Root, and per leaf the siblings before and after its own node at every level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            run = nodes[i // 8 * 8 : i // 8 * 8 + 8]
            way.append((run[: i % 8], run[i % 8 + 1 :]))
        nodes, at = [_hash(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], ways


def _expected(rows, changed):
    trees = {}
    for row in rows:
        trees.setdefault(row["lang"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, _leaf(row), row))
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    own = {x: _tree([leaf for _, _, leaf, _ in sorted(trees[x], key=lambda r: r[:3])]) for x in names}
    root, tops = _tree([own[x][0] for x in names])
    out = []
    for name, top in zip(names, tops):
        for (_, _, leaf, row), way in zip(sorted(trees[name], key=lambda r: r[:3]), own[name][1]):
            node = _leaf(changed(row))
            for before, after in way + top:
                node = _hash(*before, node, *after)
            proof = _hash(*(x for before, after in way + top for x in before + after))
            out.append((row["doc_id"], leaf, own[name][0], root, proof, node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_manifest_equals_trees_hashed_by_hand(spark, levels):
    sizes = {None: 3, "": 1, "de": 8, "en": 700, "é": 65, "fr": 9, **{f"x{i}": 1 + i for i in range(5)}}
    rows = [(i * 7 % 997, lang, f"s{i % 3}" if i % 5 else None, f"Text {i} Ünder" if i % 11 else None, "clash", i)
            for lang, n in sizes.items() for i in range(n)]
    rows += [rows[20], rows[20], (None, "en", None, "", "clash", 0), (rows[20][0], "en", "s", "another text", "clash", 0)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, tree string, place long").repartition(5)
    received = {"text": F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))}
    got = manifest_tree.prove_rows(table, COLUMNS, "lang", "doc_id", received, levels)
    got = got.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()

    def changed(row):
        lower = row["doc_id"] is not None and row["doc_id"] % 3 == 0 and row["text"] is not None
        return row | {"text": row["text"].lower()} if lower else row

    want = _expected([r.asDict() for r in table.collect()], changed)
    assert sorted(map(tuple, got), key=str) == want
    assert {r.verified for r in got} == {True, False}


def test_manifest_of_no_rows_and_of_one(spark):
    table = spark.createDataFrame([(1, None, None, "one")], "doc_id long, lang string, source string, text string")
    one = manifest_tree.prove_rows(table, COLUMNS, "lang", "doc_id").collect()
    assert [(r.leaf, r.subroot, r.folded_root, r.verified, r.proof_sha256) for r in one] == [(r.root, r.root, r.root, True, _hash()) for r in one] and len(one) == 1
    assert manifest_tree.prove_rows(table.where("doc_id > 1"), COLUMNS, "lang", "doc_id").count() == 0
