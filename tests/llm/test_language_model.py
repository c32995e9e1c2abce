"""Scores against a model written out by its formula. All texts are made up for the tests."""

import random
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from tidewater.llm import language_model


def _words(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + [None]


def _expected(documents, prior):
    counts = Counter()
    for i, text in documents:
        if i is not None and i % 3:
            words = _words(text)
            counts.update(tuple(words[a : a + k]) for k in range(1, len(prior) + 2) for a in range(len(words) - k + 1))
    total = sum(n for g, n in counts.items() if len(g) == 1)
    distinct = sum(len(g) == 1 for g in counts)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / (total + distinct + 1)
        weight = prior[len(gram) - 2]
        return (counts[gram] + weight * chance(gram[1:])) / (counts[gram[:-1]] + weight)

    out = []
    for i, text in documents:
        words = _words(text)
        base = sum(log10(chance((w,))) for w in words)
        score = sum(log10(chance(tuple(words[max(0, at - len(prior)) : at + 1]))) for at in range(len(words)))
        out.append((i, len(words), sum(counts[(w,)] > 0 for w in words), total, pytest.approx(base), pytest.approx(score)))
    return out


def _by_id(row):
    return row[0] is None, row[0] or 0


@pytest.mark.parametrize("prior", [(), (500.0,), (7.0, 3.0), (5.0, 2.0, 1.0)])
def test_scores_follow_the_formula(spark, prior):
    draw = random.Random(3)
    texts = [" ".join(f"{draw.choice('AbÉ')}{int(draw.paretovariate(0.7)) % 40}" for _ in range(draw.choice([1, 4, 60]))) for _ in range(150)]
    texts += [texts[1]] * 5 + [None, "", " \n", "one", "a " * 3000]
    documents = [*enumerate(texts), (4, texts[4]), (None, texts[5])]
    table = spark.createDataFrame([(i, t, 1, "b") for i, t in documents], "doc_id long, text string, block int, ids string").repartition(4)
    got = language_model.score_texts(table, F.col("doc_id") % 3 != 0, prior).collect()
    assert sorted(map(tuple, got), key=_by_id) == sorted(_expected(documents, prior), key=_by_id)


def test_texts_without_a_corpus(spark):
    table = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    row = language_model.score_texts(table, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)
    assert language_model.score_texts(table.where("doc_id > 1"), F.lit(True)).count() == 0
