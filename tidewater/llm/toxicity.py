"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

The examples are a labelled sample of bounded size, indexed once and sent to
every task. Documents are compared on the terms whose presence tells the
classes apart, so that a long text is not judged by its topic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.storage import frugal, labelled_sample, stored
from tidewater.llm.text import terms_of

#: Labelled documents that serve as examples.
EXAMPLES = 20_000
#: Terms of the comparison, those that tell most first.
TERMS = 20_000
#: Documents a term must occur in before it can tell anything.
LEAST_DOCUMENTS = 4
NEIGHBOURS = 25
BLOCK = 64
#: Votes at the label's overall rate that are added to every vote.
PRIOR_VOTES = 1.0

def count_known(text: str | bytes | None, known: dict) -> dict[bytes, int]:
    """How often each known term occurs in a text."""
    terms = terms_of(text)
    found = known.keys() & set(terms)
    if not found:
        return {}
    counts = Counter(terms)
    return {t: counts[t] for t in found}


@dataclass
class ExampleIndex:
    """Inverted lists over examples in blocks, with each term's highest weight in every block."""

    idf: dict[bytes, tuple[int, float]]
    postings: list[tuple[np.ndarray, np.ndarray]]
    highest: list[tuple[np.ndarray, np.ndarray]]
    ids: list
    labels: np.ndarray
    rate: float
    silent_rate: float
    #: Whether there are examples of both labels; without, a score says nothing about its text.
    both_labels: bool

    @staticmethod
    def build(examples: list[tuple], idf: dict[bytes, tuple[int, float]]) -> ExampleIndex:
        """``examples`` holds (id, label, {term: count})."""
        labels = np.array([y for _, y, _ in examples], float)
        rate = float(labels.mean()) if len(labels) else 0.5
        silent = np.array([not terms for _, _, terms in examples], bool)
        silent_rate = (labels[silent].sum() + PRIOR_VOTES * rate) / (silent.sum() + PRIOR_VOTES)
        entries: list[list] = [[] for _ in idf]
        kept = sorted((x for x in examples if x[2]), key=lambda x: sorted(x[2]))  # like examples share a block
        for row, (_, _, terms) in enumerate(kept):
            for number, weight in zip(*_unit(terms, idf)):
                entries[number].append((row, weight))
        postings = [(np.array([r for r, _ in e], np.int64), np.array([w for _, w in e])) for e in entries]
        highest = []
        for rows, weights in postings:
            blocks, starts = np.unique(rows // BLOCK, return_index=True)
            highest.append((blocks, np.maximum.reduceat(weights, starts) if len(rows) else weights))
        return ExampleIndex(idf, postings, highest, [x[0] for x in kept], np.array([x[1] for x in kept], float), rate, float(silent_rate), bool(0 in labels and 1 in labels))

    def nearest(self, terms: dict[bytes, int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` examples nearest to a document, exactly; ties go to the lower row.

        Blocks are read in the order of the best cosine they could hold, until
        none left can beat the ``k``-th found.
        """
        numbers, weights = _unit(terms, self.idf)
        bound = np.zeros(len(self.ids) // BLOCK + 1)
        for number, weight in zip(numbers, weights):
            blocks, top = self.highest[number]
            bound[blocks] += weight * top
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > 0]
        rows, cosines, at, step = np.empty(0, np.int64), np.empty(0), 0, 8
        while at < len(order) and (len(rows) < k or bound[order[at]] >= cosines[-1] - 1e-12):
            taken, at, step = order[at : at + step], at + step, step * 2
            score = np.zeros((len(taken), BLOCK))
            for number, weight in zip(numbers, weights):
                own, values = self.postings[number]
                for i, block in enumerate(taken):
                    a, b = np.searchsorted(own, (block * BLOCK, (block + 1) * BLOCK))
                    score[i, own[a:b] - block * BLOCK] += weight * values[a:b]
            found = np.flatnonzero(score)
            rows = np.concatenate((rows, taken[found // BLOCK] * BLOCK + found % BLOCK))
            cosines = np.concatenate((cosines, score.ravel()[found]))
            best = np.lexsort((rows, -cosines))[:k]
            rows, cosines = rows[best], cosines[best]
        return rows, cosines

    def score(self, terms: dict[bytes, int]) -> tuple[float, list, list[float]]:
        """Share of the neighbours' votes for label 1, each weighted by its cosine, and the nearest three."""
        if not terms:
            return self.silent_rate, [], []
        rows, cosines = self.nearest(terms)
        votes = float(cosines @ self.labels[rows]) + PRIOR_VOTES * self.rate
        return votes / (float(cosines.sum()) + PRIOR_VOTES), [self.ids[r] for r in rows[:3]], cosines[:3].tolist()


def _unit(terms: dict[bytes, int], idf: dict[bytes, tuple[int, float]]) -> tuple[list[int], np.ndarray]:
    """Numbers of the terms and their TF-IDF weights, scaled to length 1."""
    ordered = sorted(terms)
    weights = np.array([(1 + np.log(terms[t])) * idf[t][1] for t in ordered])
    return [idf[t][0] for t in ordered], weights / np.linalg.norm(weights)


def _telling_terms(texts: DataFrame) -> dict[bytes, tuple[int, float]]:
    """Terms whose share of documents differs between the labels beyond chance, with their number and IDF."""

    @frugal
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {y: Counter() for y in (0, 1)}
            for text, label in zip(batch["text"], batch["label"]):
                seen[int(label > 0)].update(set(terms_of(text)))
            yield pd.DataFrame([(t, n, y) for y in seen for t, n in seen[y].items()], columns=["term", "n", "label"])

    size = {r["label"]: r["n"] for r in texts.groupBy((F.col("label") > 0).cast("int").alias("label")).agg(F.count("*").alias("n")).collect()}
    total = [float(size.get(y, 0)) for y in (0, 1)]
    odds = [F.log((F.col(f"n{y}") + 0.5) / (F.lit(total[y]) - F.col(f"n{y}") + 0.5)) for y in (0, 1)]
    error = F.sqrt(sum(1 / (F.col(f"n{y}") + 0.5) + 1 / (F.lit(total[y]) - F.col(f"n{y}") + 0.5) for y in (0, 1)))
    counts = texts.mapInPandas(count, "term binary, n long, label int").groupBy("term").agg(
        *(F.sum(F.when(F.col("label") == y, F.col("n")).otherwise(0)).alias(f"n{y}") for y in (0, 1))
    )
    gap = F.abs(odds[1] - odds[0]) - 2.5 * error
    telling = counts.where(F.col("n0") + F.col("n1") >= LEAST_DOCUMENTS).withColumn("gap", gap).where(F.col("gap") > 1)
    rows = telling.orderBy(F.desc("gap"), "term").limit(TERMS).collect()
    return {bytes(r["term"]): (i, float(np.log((1 + sum(total)) / (1 + r["n0"] + r["n1"])) + 1)) for i, r in enumerate(rows)}


def example_index(documents: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> ExampleIndex:
    """Index of at most ``EXAMPLES`` labelled documents; ``labels`` holds (id, label), nulls count as unlabelled.

    Of an id with several texts, the last in order is the example.
    """
    sample = labelled_sample(labels, id_col, label_col, EXAMPLES)
    texts = documents.select(F.col(id_col), F.col(text_col).cast("binary").alias("text")).join(F.broadcast(sample), id_col)
    texts = stored(texts.groupBy(id_col, "label").agg(F.max("text").alias("text")), "examples")
    idf = _telling_terms(texts)

    @frugal
    def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [count_known(x, idf) for x in batch["text"]]
            yield pd.DataFrame({"id": batch[id_col], "label": batch["label"], "terms": [list(f) for f in found], "counts": [list(f.values()) for f in found]})

    schema = T.StructType([T.StructField("id", texts.schema[id_col].dataType), T.StructField("label", T.IntegerType()), T.StructField("terms", T.ArrayType(T.BinaryType())), T.StructField("counts", T.ArrayType(T.LongType()))])
    rows = texts.mapInPandas(shorten, schema).collect()
    examples = sorted(((r["id"], int(r["label"] > 0), dict(zip(map(bytes, r["terms"]), r["counts"]))) for r in rows), key=lambda x: (x[0], x[1]))
    return ExampleIndex.build(examples, idf)


def toxicity_of(documents: DataFrame, index: ExampleIndex, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Column of structs (score, evidence, similarity) for the texts of a table; see ``score_toxicity``."""
    shared = documents.sparkSession.sparkContext.broadcast(index)
    kind = documents.schema[id_col].dataType.simpleString()

    @F.pandas_udf(f"struct<score: double, evidence: array<{kind}>, similarity: array<double>>")
    @frugal
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        examples = shared.value
        for batch in texts:
            known: dict = {}
            rows = []
            for text in batch:
                terms = count_known(text, examples.idf)
                key = frozenset(terms.items())
                if key not in known:
                    known[key] = examples.score(terms)
                rows.append(known[key])
            yield pd.DataFrame(rows, columns=["score", "evidence", "similarity"])

    return score(F.col(text_col).cast("binary"))


def score_toxicity(documents: DataFrame, index: ExampleIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Chance that a text is toxic, as (id, score, evidence, similarity), one row per document.

    ``evidence`` lists the ids of the three nearest examples, ``similarity``
    their cosines. A text without a telling term, null and empty ones
    included, gets the rate among examples without one, and no evidence. Whole
    texts are read; rows stay as they are, repeated ids included.
    """
    scored = documents.select(id_col, toxicity_of(documents, index, id_col, text_col).alias("scored"))
    return scored.select(id_col, "scored.*")
