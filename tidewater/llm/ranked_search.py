"""Ranked search of whole documents for a set of queries, exact to the last document.

Documents are searched in shards that one task holds. In a shard, every term has
a posting list, and a sparse table over its impacts tells the highest impact of
any stretch of documents at once. The sum of these over a query's terms bounds
the score of every document in a stretch. The search takes the stretches of the
highest bound first, splits them at the document of the highest impact, and
leaves those that can't beat the results it has.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.text import terms_of

#: Text of queries that are searched for together; more are taken in blocks, each in a pass of its own.
QUERY_BYTES = 4 << 20
#: Documents and postings of a shard.
SHARD_DOCUMENTS, SHARD_POSTINGS = 8192, 2_000_000
#: Stretches up to this many documents are scored whole.
SHORT = 64


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all documents hold, in thousandths."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every stretch, one stretch after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class Queries:
    """Distinct terms of every query, as numbers, one query after the other."""

    def __init__(self, terms: list[list[int]]) -> None:
        self.counts = np.array([len(t) for t in terms], np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.terms = np.array([x for t in terms for x in t], np.int64)


class Shard:
    """Posting lists of some documents, in order of their ids, with the highest impact of any stretch."""

    def __init__(self, ids: np.ndarray, document: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """``ids`` ascend; posting i says what ``term[i]`` adds to the score of the document at place ``document[i]``."""
        self.ids, self.size = ids, len(ids)
        keys = term * self.size + document
        order = np.argsort(keys, kind="stable")
        self.keys, self.impact = keys[order], impact[order]
        own, width = np.arange(len(keys), dtype=np.int32), 1
        self.highest = [own]
        while width < self.size:
            left, right = own, np.concatenate((own[width:], own[-1:].repeat(min(width, len(own)))))
            own = np.where(self.impact[left] >= self.impact[right], left, right).astype(np.int32)
            self.highest.append(own)
            width *= 2
        self.highest = np.stack(self.highest)

    def _postings(self, queries: Queries, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per stretch and query term, the postings from a to b that lie in the stretch; and the number of the stretch."""
        counts = queries.counts[query]
        row = np.repeat(np.arange(len(query)), counts)
        base = queries.terms[_spread(queries.starts[query], counts)] * self.size
        return row, np.searchsorted(self.keys, base + low[row]), np.searchsorted(self.keys, base + high[row])

    def bounds(self, queries: Queries, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """No document of a stretch scores above its bound; and the place of the highest impact in it."""
        row, a, b = self._postings(queries, query, low, high)
        row, a, b = row[b > a], a[b > a], b[b > a]
        level = np.frexp(b - a)[1] - 1
        left, right = self.highest[level, a], self.highest[level, b - (1 << level)]
        top = np.where(self.impact[left] >= self.impact[right], left, right)
        bound, split = np.zeros(len(query), np.int64), low.copy()
        np.add.at(bound, row, self.impact[top])
        order = np.argsort(self.impact[top], kind="stable")
        split[row[order]] = self.keys[top[order]] % self.size  # the last one written is the highest
        return bound, split

    def scores(self, queries: Queries, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Query, place and score of every document with a score in stretches of up to ``SHORT`` documents."""
        row, a, b = self._postings(queries, query, low, high)
        at, row = _spread(a, b - a), np.repeat(row, b - a)
        score = np.bincount(row * SHORT + self.keys[at] % self.size - low[row], self.impact[at], len(query) * SHORT).astype(np.int64)
        found = np.flatnonzero(score)
        return query[found // SHORT], low[found // SHORT] + found % SHORT, score[found]


class Best:
    """The ``k`` highest-scoring documents of every query so far; equal scores go by ascending id."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.rows = k, tuple(np.empty(0, np.int64) for _ in range(3))
        self.least, self.last = np.zeros(queries, np.int64), np.full(queries, np.iinfo(np.int64).min)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(x) for x in zip(self.rows, (query, ids, score)))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept, full = rank < self.k, rank == self.k - 1
        self.rows = query[kept], ids[kept], score[kept]
        self.least[query[full]], self.last[query[full]] = score[full], ids[full]

    def beaten_by(self, query: np.ndarray, bound: np.ndarray, first_id: np.ndarray) -> np.ndarray:
        """Whether a document from ``first_id`` on that scores up to ``bound`` could still enter."""
        return (bound > self.least[query]) | (bound == self.least[query]) & (first_id < self.last[query])


def search(shard: Shard, queries: Queries, best: Best) -> None:
    """Bring the best documents of every query up to date with those of a shard."""
    query = np.flatnonzero(queries.counts)
    low, high = np.zeros(len(query), np.int64), np.full(len(query), shard.size)
    bound, split = shard.bounds(queries, query, low, high)
    at_once = 1  # stretches taken per query; doubled, so that the steps stay few where nothing can be left out
    while True:
        open_ = best.beaten_by(query, bound, shard.ids[low])
        order = np.flatnonzero(open_)[np.lexsort((-bound[open_], query[open_]))]
        if not len(order):
            return
        query, low, high, bound, split = (x[order] for x in (query, low, high, bound, split))
        now = np.arange(len(query)) - np.searchsorted(query, query) < at_once
        cut = now & (high - low > SHORT)
        first, end = np.where(cut, split, low)[now], np.where(cut, split + 1, high)[now]
        found, place, score = shard.scores(queries, query[now], first, end)
        best.add(found, shard.ids[place], score)
        parts = (np.tile(query[cut], 2), np.concatenate((low[cut], split[cut] + 1)), np.concatenate((split[cut], high[cut])))
        parts = tuple(x[parts[1] < parts[2]] for x in parts)
        parts += shard.bounds(queries, *parts)
        query, low, high, bound, split = (np.concatenate((x[~now], y)) for x, y in zip((query, low, high, bound, split), parts))
        at_once *= 2


def _term_counts(documents: DataFrame, known: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Per document that has terms: how many, and which of the known ones how often."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, text in enumerate(batch["text"]):
                terms = terms_of(text)
                found = Counter(map(known.get, terms))
                found.pop(None, None)
                if terms:
                    rows.append((i, len(terms), list(found), list(found.values())))
            out = pd.DataFrame(rows, columns=["id", "n", "terms", "counts"])
            yield out.assign(id=batch["id"].iloc[out["id"].astype(int)].to_numpy())

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInPandas(count, "id long, n long, terms array<int>, counts array<long>")


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, documents, postings = [], 0, 0
    for batch in batches:
        sizes = batch["terms"].str.len().cumsum().to_numpy()
        at = 0
        while at < len(batch):
            before = sizes[at - 1] if at else 0
            end = min(at + SHARD_DOCUMENTS - documents, max(at + 1, int(np.searchsorted(sizes, before + SHARD_POSTINGS - postings, "right"))))
            held.append(batch.iloc[at:end])
            documents, postings, at = documents + end - at, postings + int(sizes[end - 1] - before), end
            if documents >= SHARD_DOCUMENTS or postings >= SHARD_POSTINGS:
                yield pd.concat(held, ignore_index=True)
                held, documents, postings = [], 0, 0
    if documents:
        yield pd.concat(held, ignore_index=True)


def _search_block(documents: DataFrame, items: dict, k: int, id_col: str, text_col: str) -> DataFrame:
    """The ``k`` best documents that each task finds for every query; ``items`` holds {number: terms}."""
    known = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    names, queries = np.array(list(items), np.int64), Queries([[known[t] for t in sorted(terms)] for terms in items.values()])
    counted = stored(_term_counts(documents, known, id_col, text_col), "term-counts")
    n_documents, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
    holding = {r["term"]: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([term_weight(n_documents, holding.get(i, 0)) for i in range(len(known))], np.int64)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(len(names), k)
        for rows in _shards(batches):
            rows = rows.sort_values("id", ignore_index=True)
            length = np.array([10 + 90 * n * n_documents // n_terms for n in rows["n"].tolist()], np.int64)
            own = np.repeat(np.arange(len(rows)), rows["terms"].str.len())
            term, count = (np.concatenate(rows[c].to_numpy()).astype(np.int64) for c in ("terms", "counts"))
            impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[own]))
            search(Shard(rows["id"].to_numpy(), own, term, impact), queries, best)
        query, ids, score = best.rows
        yield pd.DataFrame({"number": names[query], "id": ids, "score": score})

    return counted.where("id IS NOT NULL AND size(terms) > 0").mapInPandas(find, "number long, id long, score long")


def rank_documents(
    documents: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """The ``k`` documents that score highest for each query, as (query id, rank, id, score).

    Terms are runs of letters, digits and characters beyond ASCII, A-Z in lower
    case. A term adds more to a document's score the fewer documents hold it,
    the more often it occurs there and the shorter the document is; the
    statistics cover all documents with a term. Only scores above 0 count,
    equal ones go by ascending id. Rows that share a query id are one query
    with the terms of all; queries and documents without a term match nothing.
    Rows that repeat a document's id are ranked each on their own; a document
    without an id counts in the statistics, but can't be named in a ranking.
    """
    asked = queries.select(F.col(query_id_col).alias("query"), F.col(query_text_col).cast("binary").alias("text")).distinct()
    asked = stored(asked.withColumn("number", F.xxhash64("query")), "queries")
    blocks = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES)
    found = None
    for block in range(blocks):
        items: dict[int, set] = {}
        for row in asked.where(F.pmod("number", F.lit(blocks)) == block).collect():
            items.setdefault(row["number"], set()).update(terms_of(row["text"]))
        part = _search_block(documents, items, k, id_col, text_col)
        found = part if found is None else found.union(part)
    if found is None:
        found = documents.sparkSession.createDataFrame([], "number long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    names = asked.select("query", "number").distinct()
    return ranked.join(names, "number").select(F.col("query").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
