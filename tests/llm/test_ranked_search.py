"""Ranked search against scoring every document. All texts are made up for the tests."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from tidewater.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda x: x.group().lower(), t) for t in TERM.findall(text or "")]


def _expected(documents, items, k=10):
    counts = [(i, Counter(_terms(t))) for i, t in documents]
    counts = [(i, c) for i, c in counts if c]
    n_all, total = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_all // total
            score = sum(floor(1000 * log((2 * n_all + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(_terms(text)) if c[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("query_bytes", [None, 2000])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, query_bytes):
    if query_bytes:
        monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    draw = random.Random(4)

    def word():
        return f"{draw.choice(['Wort', 'é', 'x-', 'DIE'])}{int(draw.paretovariate(0.6)) % 300}"

    texts = [" ".join(word() for _ in range(draw.choice([1, 5, 40, 300]))) for _ in range(1200)]
    texts += [texts[3]] * 300 + [None, "", " -- ", "ÄÖ ß", "wort1 " * 5000]
    documents = [((i * 7919) % 9973, t) for i, t in enumerate(texts)] + [(None, texts[0]), (5, texts[1]), (5, texts[1])]
    items = [(i, " ".join(word() for _ in range(draw.choice([1, 3, 30])))) for i in range(40)] + [(40, texts[3]), (41, None), (42, "?"), (43, "unheard")]
    rows = spark.createDataFrame([(i, t, 1, 2) for i, t in documents], "doc_id long, text string, score int, item_id int").repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = ranked_search.rank_documents(rows, asked).collect()
    assert sorted(map(tuple, got)) == _expected(documents, items)


def test_nothing_to_search(spark):
    rows = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranked_search.rank_documents(rows.where("doc_id > 1"), asked).count() == 0
    assert ranked_search.rank_documents(rows, asked.where("item_id > 1")).count() == 0
    assert ranked_search.rank_documents(rows, asked).count() == 1
