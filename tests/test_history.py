import datetime as dt
import random

from tidewater.operators.history import state_periods

SCHEMA = "id BIGINT, at TIMESTAMP, port STRING, age DOUBLE, label INT"


def periods_by_hand(rows):
    """The same stretches from a plain walk over each key's moments."""
    out = []
    for key in {r[0] for r in rows}:
        label, spans = None, []
        for _, at, port, age, new in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            label = label if new is None else new
            if not spans or spans[-1][1:] != (port, age, label):
                spans.append((at, port, age, label))
        ends = [s[0] for s in spans[1:]] + [None]
        out += [(key, s[0], end, *s[1:]) for s, end in zip(spans, ends)]
    return out


def test_periods_match_a_plain_walk(spark):
    draw = random.Random(5)
    start = dt.datetime(2026, 3, 1)
    # made-up moments: key 1 changes several times a day, the others rarely
    moments = {(1 if i % 2 else draw.randrange(2, 9), start + dt.timedelta(hours=draw.randrange(480))) for i in range(400)}
    rows = [(key, at, draw.choice(["S", "C", None]), draw.choice([None, 0.0, -0.0]), draw.choice([None, None, 0, 1])) for key, at in sorted(moments)]
    got = state_periods(spark.createDataFrame(rows, SCHEMA).repartition(5), "id", "at", ["port", "age"], kept=["label"])
    assert got.columns == ["id", "valid_from", "valid_to", "port", "age", "label"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(periods_by_hand(rows), key=repr)


def test_no_moments_give_no_periods(spark):
    assert state_periods(spark.createDataFrame([], SCHEMA), "id", "at", ["port", "age"], ["label"]).count() == 0
