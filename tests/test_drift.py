import random

import pytest

from tidewater.operators.drift import feature_drift
from tidewater.operators.numbering import running_totals

SCHEMA = "month STRING, fare DOUBLE, port STRING"


def drift_by_hand(ours, theirs, numeric):
    ours, theirs = ([v for v in side if v is not None and v == v] for side in (ours, theirs))
    if not ours or not theirs:
        return None
    share = (lambda side, x: sum(v <= x for v in side) / len(side)) if numeric else (lambda side, x: side.count(x) / len(side))
    gaps = [abs(share(ours, x) - share(theirs, x)) for x in {*ours, *theirs}]
    return max(gaps) if numeric else sum(gaps) / 2


def test_drift_matches_plain_counting(spark):
    draw = random.Random(3)
    # made-up batches: one like the reference, one shifted, one without any fare, one with unknown month
    def rows(month, n, shift):
        return [(month, draw.choice([None, float("nan"), *(float(v + shift) for v in range(12))]), draw.choice(["S", "s", "C ", None])) for _ in range(n)]

    reference = rows("-", 300, 0)
    batches = {"a": rows("a", 200, 0), "b": rows("b", 90, 5), "c": [("c", None, "Q")], None: rows(None, 20, -3)}
    table = spark.createDataFrame([r for b in batches.values() for r in b], SCHEMA).repartition(4)
    found = feature_drift(table, "month", spark.createDataFrame(reference, SCHEMA), ["fare"], ["port"]).collect()
    got = {(r.month, r.column_name): r for r in found}
    assert len(found) == len(got) == 2 * len(batches)
    for month, batch in batches.items():
        for at, name in ((1, "fare"), (2, "port")):
            values, known, r = [x[at] for x in batch], [x[at] for x in reference], got[month, name]
            assert r.drift == pytest.approx(drift_by_hand(values, known, name == "fare"))
            assert r.n_rows == len(batch)
            assert r.missing_share == pytest.approx(sum(v is None or v != v for v in values) / len(values))
            assert r.reference_missing_share == pytest.approx(sum(v is None or v != v for v in known) / len(known))


def test_no_batches_and_no_reference(spark):
    some, none = spark.createDataFrame([("a", 1.0, "S")], SCHEMA), spark.createDataFrame([], SCHEMA)
    assert feature_drift(none, "month", some, ["fare"], ["port"]).count() == 0
    rows = feature_drift(some, "month", none, ["fare"], ["port"]).collect()
    assert len(rows) == 2 and all(r.drift is None and r.reference_missing_share is None for r in rows)


def test_running_totals_cross_tasks(spark):
    rows = [(g, i, i % 7) for g, n in (("hot", 500), ("small", 3), (None, 4)) for i in range(n)]
    got = running_totals(spark.createDataFrame(rows, "g STRING, i INT, n INT").repartition(6), "g", ["i"], ["n"]).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((g, i, sum(k % 7 for k in range(i + 1))) for g, i, _ in rows), key=repr)
