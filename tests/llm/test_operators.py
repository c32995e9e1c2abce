"""Operators on small built tables with odd rows, compared with brute force, exact round trips or held-out labels.

All texts are made up for the tests.
"""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidewater.llm import mixing, packing, queries
from tidewater.llm.near_duplicates import near_duplicate_groups
from tidewater.llm.quality_model import score_quality
from tidewater.llm.quality_rules import judge_documents
from tidewater.llm.repeated_bytes import remove_repeated_bytes
from tidewater.llm.repeated_phrases import remove_repeated_phrases
from tidewater.llm.tokens import count_tokens
from tidewater.llm.toxicity import ExampleIndex, example_index, score_toxicity
from tidewater.llm.vector_duplicates import link_vectors

SCHEMA = "doc_id long, text string, source string, piece string, id int, label string, component string"


def _words(seed, n, vocabulary=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


def _texts():
    """Originals, exact and near copies, shared passages, and odd rows."""
    base = [_words(i, 120 + 10 * i) for i in range(8)]
    passage = _words(99, 70)
    texts = [" ".join(w) for w in base]
    texts += [texts[0], texts[1].upper(), " ".join(base[2][:-3] + ["x", "y", "z"]), " ".join(base[3][:60] + passage + base[3][60:])]
    texts += [" ".join(passage), " ".join(base[4] + passage), "\n".join(["a line of its own"] * 90), "und " * 300]
    return [*texts, None, "", " \n\t", "one", "é中 <|endoftext|> it's x", "q" * 5000, " ".join(_words(7, 30_000, 9000))]


@pytest.fixture(scope="module")
def documents(spark):
    """The texts with clashing extra columns, a null id and a repeated row."""
    rows = [(i, t, ["a", "b", None][i % 3], "p", 1, "l", "c") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[2], (None, "an id that is null", "a", "p", 1, "l", "c")], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _encode():
    tokenizer = Tokenizer.from_file(queries.word_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(documents, empty):
    encode = _encode()
    got = sorted(tuple(r) for r in count_tokens(documents.where("doc_id IS NOT NULL"), queries.word_tokenizer()).collect())
    rows = documents.where("doc_id IS NOT NULL").collect()
    assert got == sorted((r.doc_id, len((r.text or "").encode()), len(encode(r.text))) for r in rows)
    assert count_tokens(empty, queries.word_tokenizer()).count() == 0


def test_packed_sequences_hold_every_token_once(documents, empty):
    encode, capacity = _encode(), 256
    rows = packing.pack_documents(documents, queries.word_tokenizer(), capacity).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= capacity
    sizes = Counter()
    for r in rows:
        sizes[r.doc_id] += r.length
    want = Counter()
    for d in documents.collect():
        want[d.doc_id] += len(encode(d.text)) + 1
    assert sizes == want
    assert len(places) <= -(-sum(sizes.values()) // capacity) + 1
    assert packing.pack_documents(empty, queries.word_tokenizer()).count() == 0


def _fewest(items, capacity):
    best = [len(items)]

    def place(rest, rooms):
        if len(rooms) >= best[0]:
            return
        if not rest:
            best[0] = len(rooms)
            return
        for room in {r for r in rooms if r >= rest[0]}:
            left = list(rooms)
            left.remove(room)
            place(rest[1:], [*left, room - rest[0]])
        place(rest[1:], [*rooms, capacity - rest[0]])

    place(sorted(items, reverse=True), [])
    return best[0]


def test_fixed_sets_keep_the_optimum_reachable():
    draw = random.Random(5)
    for _ in range(300):
        capacity = draw.choice([12, 20, 31])
        items = [draw.randint(1, capacity) for _ in range(draw.randint(1, 8))]
        left = np.bincount(items, minlength=capacity + 1)
        chosen = packing.dominating_set(left, max(items), capacity)
        if chosen:
            rest = list((Counter(items) - Counter(chosen)).elements())
            assert sum(chosen) <= capacity and 1 + (_fewest(rest, capacity) if rest else 0) == _fewest(items, capacity)
        plan = packing.packing_plan(Counter(items), capacity)
        held = Counter()
        for times, contents in plan:
            assert sum(s * n for s, n in contents) <= capacity
            for s, n in contents:
                held[s] += times * n
        assert held == Counter(items) and sum(t for t, _ in plan) <= _fewest(items, capacity) + 1


def test_targets_stay_within_bounds():
    got = mixing.share_targets({"a": 100, "b": 10, None: 0}, {"a": 3, "b": 1, None: 2}, 165, 0, 2)
    assert got == {"a": 145, "b": 20, None: 0}
    assert mixing.share_targets({"a": 100, "b": 100}, {"a": 3, "b": 1}, 300, 1, 2) == {"a": 200, "b": 100}


def test_mix_meets_its_targets_and_repeats_itself(spark, empty):
    draw = random.Random(1)
    rows = [(i, " ".join(["w"] * draw.randint(0, 60)), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(3000)) and {r.copies for r in mixed} <= {0, 1, 2}
    taken, target = Counter(), {}
    for r in mixed:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    again = mixing.mix_sources(table.repartition(5)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in mixed}
    assert mixing.repeat_documents(table, mixing.mix_sources(table)).count() == sum(r.copies for r in mixed)
    assert mixing.mix_sources(empty).count() == 0


def _shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def test_near_duplicates_equal_brute_force(documents, empty):
    rows = [r for r in documents.collect() if r.doc_id is not None]
    sets = {r.doc_id: _shingles(r.text, 3) for r in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicate_groups(documents, 85, 3).where("doc_id IS NOT NULL").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert len(got) == len(rows) and near_duplicate_groups(empty).count() == 0


def test_texts_that_share_an_id_are_told_apart(spark):
    a, b, c = (" ".join(_words(i, 150)) for i in (21, 22, 23))
    rows = [(3, a), (5, a), (5, b), (6, b + " more"), (7, c), (7, c + " more"), (8, c.upper())]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    groups = near_duplicate_groups(table).join(table.withColumn("text_hash", F.xxhash64("text")), ["doc_id", "text_hash"])
    assert {(r.doc_id, r.text): r.component_id for r in groups.collect()} == dict(zip(rows, (3, 3, 5, 5, 7, 7, 7)))
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, table, "").collect()]
    assert len(kept) == 3 and {(3, a), (5, b)} < set(kept) and sum(i == 7 for i, _ in kept) == 1


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(300, 32))
    vectors = np.concatenate([centres, centres[:150] + draw.normal(size=(150, 32)) * 0.12, np.repeat(centres[:1], 20, 0)])
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] * 32]
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*vectors.tolist(), *odd])], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    got = {r.vec_id: r for r in link_vectors(table).collect()}
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(vectors), len(vectors) + len(odd)))
    assert got[450].component_id == 0 and link_vectors(table.limit(0)).count() == 0


def _links(spark, vectors):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    return [r.n_links for r in link_vectors(table).orderBy("vec_id").collect()]


@pytest.mark.parametrize("spread", [0.5, 0.2])
def test_vectors_in_a_narrow_cone_keep_their_links(spark, spread):
    draw = np.random.default_rng(4)
    vectors = 1 + draw.normal(size=(300, 32)) * spread
    vectors = np.concatenate([vectors, vectors[:100] + draw.normal(size=(100, 32)) * 0.05])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    assert links.sum() >= 200 and _links(spark, [[1.0, 2.0, 3.0], *vectors.tolist()]) == [0, *links.tolist()]


@pytest.mark.parametrize("distinct", [1, 2, 3, 7])
def test_few_distinct_vectors_keep_their_links(spark, distinct):
    vectors = [[1.0, 0.01 * i, 0.0] for i in range(distinct)]
    assert _links(spark, [*vectors, vectors[0]]) == [distinct] * (distinct + 1)


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_bytes_equal_brute_force(documents, empty, keep_first):
    rows = sorted((r.doc_id, (r.text or "").encode()) for r in documents.where("doc_id IS NOT NULL").distinct().collect())
    table = documents.where("doc_id IS NOT NULL").distinct()
    places = defaultdict(list)
    for i, t in rows:
        for p in range(len(t) - 199):
            places[t[p : p + 200]].append((i, p))
    kept = {}
    for i, t in rows:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 199):
            own = places[t[p : p + 200]]
            if len(own) > 1 and not (keep_first and own[0] == (i, p)):
                gone[p : p + 200] = True
        kept[i] = np.frombuffer(t, np.uint8)[~gone].tobytes()
    assert {r.doc_id: bytes(r.kept) for r in remove_repeated_bytes(table, 200, keep_first).collect()} == kept
    assert remove_repeated_bytes(empty).count() == 0


def test_repeated_phrases_equal_brute_force(documents, empty):
    rows = sorted((r.doc_id, (r.text or "").encode().split()) for r in documents.where("doc_id IS NOT NULL").distinct().collect())
    first, kept = {}, {}
    for i, w in rows:
        starts = [p for p in range(len(w) - 49) if first.setdefault(tuple(w[p : p + 50]), i) < i]
        gone = {q for p in starts for q in range(p, p + 50)}
        kept[i] = b" ".join(x for q, x in enumerate(w) if q not in gone).decode()
    got = remove_repeated_phrases(documents.where("doc_id IS NOT NULL")).collect()
    assert {r.doc_id: r.kept for r in got} == kept and len(got) == len(rows) + 1
    assert remove_repeated_phrases(empty).count() == 0


def test_nearest_examples_are_exact():
    draw = random.Random(2)
    terms = [b"t%d" % i for i in range(12)]
    idf = {t: (i, 1 + i / 5) for i, t in enumerate(terms)}
    examples = [(i, i % 2, {t: draw.randint(1, 4) for t in draw.sample(terms, draw.randint(0, 4))}) for i in range(900)]
    index = ExampleIndex.build(examples, idf)

    def unit(found):
        vector = np.zeros(len(terms))
        for t, n in found.items():
            vector[idf[t][0]] = (1 + np.log(n)) * idf[t][1]
        return vector / (np.linalg.norm(vector) or 1)

    for _ in range(30):
        query = {t: draw.randint(1, 4) for t in draw.sample(terms, 3)}
        best = sorted((float(unit(query) @ unit(x[2])) for x in examples), reverse=True)[:25]
        assert index.nearest(query)[1] == pytest.approx(best)


def test_scores_tell_held_out_labels_apart(spark, documents, empty):
    """Insults and junk are made up for the test."""
    rows, labels = [], []
    for i in range(600):
        words = _words(i, 60)
        toxic, good = int(i % 5 == 0), int(i % 4 != 0)
        words[10:10] = ["Moron,", "scum"] if toxic else []
        rows.append((i, " ".join(words) if good else " ".join(w.upper() + "!!" for w in words[:9] * 9)))
        labels.append((i, toxic if good else 0, good))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([(*x, 1) for x in labels if x[0] < 450], "doc_id long, toxic int, quality int, text int")
    index = example_index(table, known)
    toxic = {r.doc_id: r.score for r in score_toxicity(table, index).collect()}
    good = {r.doc_id: r.score for r in score_quality(table, known).collect()}
    assert all((toxic[i] >= 0.5) == bool(t) for i, t, q in labels[450:] if q)
    assert all((good[i] >= 0.3) == bool(q) for i, _, q in labels[450:])
    kept = {r.doc_id: r.kept for r in judge_documents(table, known).collect()}
    assert all(kept[i] == bool(q) for i, _, q in labels[450:])
    nobody = known.limit(0)
    for scored in (score_toxicity(documents, index), score_quality(documents, known), score_quality(documents, nobody), judge_documents(documents, nobody)):
        assert scored.count() == documents.count()
    assert score_toxicity(documents, example_index(documents, nobody)).count() == documents.count()
    assert score_toxicity(empty, index).count() == score_quality(empty, nobody).count() == judge_documents(empty, nobody).count() == 0


def test_a_repeated_labelled_document_counts_once(spark):
    rows = [(i, " ".join(_words(i, 40 + i, 60) + ["scum"] * (i % 2))) for i in range(40)]
    once, often = (spark.createDataFrame(r, "doc_id long, text string") for r in (rows, rows + rows[1:2] * 60))
    labels = spark.createDataFrame([(i, i % 2, i % 3 % 2) for i in range(40)], "doc_id long, toxic int, quality int")
    a, b = (example_index(t, labels) for t in (once, often))
    assert a.idf == b.idf and a.ids == b.ids and len(set(b.ids)) == len(b.ids) > 0
    a, b = ({r.doc_id: r.score for r in score_quality(t, labels).collect()} for t in (once, often))
    assert a == pytest.approx(b)


def test_rule_counts():
    from tidewater.llm.quality_rules import rule_counts

    assert rule_counts(None) == rule_counts("") == (0, 0, 0, 0, 0)
    assert rule_counts("a b c d é#\na b c d é#\n\nx") == (11, 13, 2, 1, 10)
    assert rule_counts("a b\r\na b\n a b") == (6, 6, 0, 0, 0)


@pytest.mark.parametrize("labels", [[], [(0, None)], [(10_000, 1), (10_001, 0)], [(0, 1), (1, 1)]])
def test_no_document_is_dropped_as_toxic_without_examples_of_both_labels(spark, documents, scratch, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, documents, scratch).count() == documents.count()


def test_pipeline_stages_keep_clean_documents(spark, documents, scratch):
    table = documents.select("doc_id", "text", F.lit("en").alias("lang"), "source", F.length("text").cast("long").alias("n_chars"))
    os.makedirs(f"{scratch}/t")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/t/labels.parquet")
    table.write.parquet(f"{scratch}/t/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, f"{scratch}/t")
    assert kept.columns == table.columns
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert {8, 9}.isdisjoint(ids) and len(ids) == len(set(ids)) and {0, 1, 2, 4, 5, 6, 7} <= set(ids)
    packed = corpus_pipeline.run(spark, f"{scratch}/t")
    assert {0, 1, 4, 5, 6, 7} <= {r.doc_id for r in packed.select("doc_id").distinct().collect()}
