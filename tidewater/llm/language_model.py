"""Log-probabilities of whole texts under a smoothed n-gram model of the corpus.

The model has as many n-grams as the corpus, so no task ever holds all of it.
Documents are scored in blocks. A block asks for the corpus counts of its own
n-grams, packed by ranges of their hashes; tasks that own a range add up what
all blocks hold and answer. From the answers each block builds the part of the
model that its texts can reach: an automaton whose states are n-grams, whose
arcs are smoothed probabilities of the next word, and whose failure arcs lead
to the next shorter n-gram. One pass over a text from left to right sums up its
score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import frugal, give_back, stored
from tidewater.llm.text import gram_hashes, utf8, word_hashes

#: Words that are scored together; a longer text is a block of its own.
BLOCK_WORDS = 300_000
#: Weight of the shorter n-gram's probability, in occurrences of the context: for pairs, triples, ...
PRIOR = (500.0,)
#: Stands for the hash of the token that ends every text.
END = np.uint64(1)
ASKED = pa.schema({"k": pa.int32(), "part": pa.int64(), "block": pa.int64(), "hashes": pa.binary(), "counts": pa.binary()})


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers by planes of their bytes, lowest first, without the planes that hold only zeros; their number comes first."""
    planes = np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8).T
    kept = max(1, -(-int(values.max()).bit_length() // 8)) if len(values) else 1
    return bytes([kept]) + planes[:kept].tobytes()


def unpack(data: bytes) -> np.ndarray:
    kept = data[0]
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(kept, -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :kept] = planes.T
    return values.view(np.uint64).ravel()


def _gaps(ascending: np.ndarray) -> np.ndarray:
    return np.diff(ascending, prepend=np.uint64(0))


def _blocks(documents: DataFrame, learn: Column, id_col: str, text_col: str) -> DataFrame:
    """Documents as word numbers, with the distinct words, one row per block."""

    @frugal
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, learns, texts, n, block = [], [], [], 0, TaskContext.get().partitionId() << 32

        def row() -> pd.DataFrame:
            words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
            return pd.DataFrame([(block, ids, learns, [len(x) for x in texts], pack(_gaps(words)), pack(tokens))], columns=["block", "ids", "learns", "sizes", "words", "tokens"])

        for batch in batches:
            for id_, learns_from, text in zip(batch["id"], batch["learn"], batch["text"]):
                texts.append(np.append(word_hashes(utf8(text).lower())[0], END))
                ids.append(id_)
                learns.append(bool(learns_from))
                n += len(texts[-1])
                if n >= BLOCK_WORDS:
                    yield row()
                    ids, learns, texts, n, block = [], [], [], 0, block + 1
        if texts:
            yield row()

    rows = documents.select(F.col(id_col).cast("string").alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInPandas(read, "block long, ids array<string>, learns array<boolean>, sizes array<long>, words binary, tokens binary")


class Grams:
    """The distinct n-grams of a block by length, and which of them ends at every position."""

    def __init__(self, row, order: int) -> None:
        words = np.cumsum(unpack(row.words))
        self.sizes, self.tokens = np.asarray(row.sizes), unpack(row.tokens).astype(np.int64)
        self.learned = np.repeat(np.asarray(row.learns, bool), self.sizes)
        place = np.arange(len(self.tokens)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.hashes, self.first, self.at = [words], [np.zeros(0, np.int64)], [self.tokens]
        for k in range(2, order + 1):
            ends = np.flatnonzero(place >= k - 1)
            found, first, number = np.unique(gram_hashes(words[self.tokens], k)[ends - k + 1], return_index=True, return_inverse=True)
            at = np.full(len(self.tokens), -1)
            at[ends] = number
            self.hashes.append(found)
            self.first.append(ends[first])
            self.at.append(at)

    def counts(self, k: int) -> np.ndarray:
        """Occurrences of every ``k``-gram in the texts to learn from."""
        own = self.at[k - 1][self.learned]
        return np.bincount(own[own >= 0], minlength=len(self.hashes[k - 1]))


def _corpus_counts(blocks: DataFrame, order: int) -> DataFrame:
    """For each block, the corpus counts of its n-grams, in order of their hashes, in slices by hash."""
    ranges = max(1, blocks.count() // 2)

    @frugal
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # row by row, since a batch may hold many blocks
                row = next(batch.slice(i, 1).to_pandas().itertuples())
                grams = Grams(row, order)
                for k, hashes in enumerate(grams.hashes, 1):
                    counts = grams.counts(k)
                    part = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                    parts, starts = np.unique(part, return_index=True)
                    slices = zip(starts, np.append(starts[1:], len(part)))
                    asked = [{"k": k, "part": p, "block": row.block, "hashes": pack(_gaps(hashes[a:b])), "counts": pack(counts[a:b])} for p, (a, b) in zip(parts.tolist(), slices)]
                    yield pa.RecordBatch.from_pylist(asked, ASKED)

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        asked = [np.cumsum(unpack(x)) for x in rows["hashes"]]
        found, number = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(number, np.concatenate([unpack(x) for x in rows["counts"]]), len(found)).astype(np.int64)
        answers = np.split(totals[number], np.cumsum([len(x) for x in asked])[:-1])
        out = rows[["k", "part", "block"]].assign(counts=[pack(x) for x in answers], total=0, distinct=0)
        out.loc[out.index[0], ["total", "distinct"]] = totals.sum(), np.count_nonzero(totals)
        return out

    asked = blocks.mapInArrow(ask, "k int, part long, block long, hashes binary, counts binary")
    return asked.groupBy("k", "part").applyInPandas(add_up, "k int, part long, block long, counts binary, total long, distinct long")


class Automaton:
    """Smoothed n-grams as states. State 0 has seen nothing; the others are the n-grams that can go on.

    An arc's weight is the log-probability of its word after the state's
    n-gram. A word without an arc takes the failure arc first, whose weight is
    the share that the state leaves to shorter n-grams.
    """

    def __init__(self, grams: Grams, counts: list[np.ndarray], total: int, distinct: int, prior: Sequence[float]) -> None:
        order, self.words = len(counts), len(counts[0])
        chance = (counts[0] + 1) / (total + distinct + 1)
        self.plain = np.log10(chance)
        states = [np.where(counts[0] > 0, np.arange(1, self.words + 1), 0) if order > 1 else np.zeros(self.words, np.int64)]
        self.failure, self.backoff, self.arcs = [0] * (1 + self.words), [0.0], {}
        self.start = list(zip(states[0].tolist(), self.plain.tolist()))
        for k in range(2, order + 1):
            context, weight = counts[k - 2], prior[k - 2]
            self.backoff += np.log10(weight / (context + weight)).tolist()
            ends, count = grams.first[k - 1], counts[k - 1]
            before, shorter = grams.at[k - 2][ends - 1], grams.at[k - 2][ends]
            chance = (count + weight * chance[shorter]) / (context[before] + weight)
            known = np.flatnonzero(count)
            if k < order:
                states.append(np.where(count > 0, len(self.failure) + np.arange(len(count)), states[-1][shorter]))
                self.failure += states[-2][shorter].tolist()
            else:
                states.append(states[-1][shorter])
            keys = states[k - 2][before[known]] * self.words + grams.tokens[ends[known]]
            self.arcs |= zip(keys.tolist(), zip(states[-1][known].tolist(), np.log10(chance[known]).tolist()))

    def score(self, tokens: list[int]) -> float:
        """Log-probability of a text, carried from state to state."""
        state, score, words, arcs, start, failure, backoff = 0, 0.0, self.words, self.arcs.get, self.start, self.failure, self.backoff
        for word in tokens:
            while state:
                arc = arcs(state * words + word)
                if arc:
                    break
                score += backoff[state]
                state = failure[state]
            else:
                arc = start[word]
            state, weight = arc
            score += weight
        return score


def score_texts(
    documents: DataFrame, learn: Column, prior: Sequence[float] = PRIOR, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Log-probability of every whole text under a model of those documents for which ``learn`` is true.

    Words are runs of characters other than white space, A-Z in lower case; an
    end token closes every text, so a null or empty one is that token alone. A
    word's own probability adds one to its count and keeps one place for all
    unknown words. After a context seen n times, the counts are mixed with the
    next shorter context's probability, which weighs ``prior`` / (n +
    ``prior``); a prior per length sets how long n-grams get. Returns (id,
    n_tokens, n_known, train_tokens, base_score, score) with scores to base 10,
    one row per document, repeated and null ids included; ``base_score`` takes
    every word on its own. Other columns are not read.
    """
    order = len(prior) + 1
    blocks = stored(_blocks(documents, learn, id_col, text_col), "word-blocks")
    counts = stored(_corpus_counts(blocks, order), "corpus-counts")
    total, distinct = (x or 0 for x in counts.where("k = 1").agg(F.sum("total"), F.sum("distinct")).first())

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        give_back()  # what the block before took
        row = next(rows.itertuples())
        grams, own = Grams(row, order), answers.sort_values(["k", "part"])
        counts = [np.concatenate([np.empty(0, np.uint64), *map(unpack, own["counts"][own["k"] == k])]).astype(np.int64) for k in range(1, order + 1)]
        model = Automaton(grams, counts, total, distinct, prior)
        ends = np.cumsum(grams.sizes)
        starts, known = ends - grams.sizes, counts[0][grams.tokens] > 0
        return pd.DataFrame({
            "id": row.ids, "n_tokens": grams.sizes, "n_known": np.add.reduceat(known, starts, dtype=np.int64), "train_tokens": total,
            "base_score": np.add.reduceat(model.plain[grams.tokens], starts), "score": [model.score(grams.tokens[a:b].tolist()) for a, b in zip(starts, ends)],
        })

    scored = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(score, "id string, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumn("id", F.col("id").cast(documents.schema[id_col].dataType)).withColumnRenamed("id", id_col)
