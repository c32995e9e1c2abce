import random

from tidewater.operators.numbering import numbered


def test_rows_are_numbered_within_their_group(spark):
    draw = random.Random(2)
    # one group holds most rows, and many of its rows are equal
    rows = [(draw.choice(["hot"] * 8 + ["b", None]), draw.choice([None, 1, 1, 1, *range(50)]), 5) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g STRING, v INT, place INT").repartition(7)
    got = numbered(df.drop("place"), "g", ["v"]).collect()
    for group in ("hot", "b", None):
        own = sorted((r for r in got if r.g == group), key=lambda r: r.place)
        assert [r.place for r in own] == list(range(len(own))) and {r["size"] for r in own} == {len(own)}
        assert [r.v for r in own] == sorted((v for g, v, _ in rows if g == group), key=lambda v: (v is not None, v or 0))
    assert numbered(df.where("v > 99"), "g", ["v"]).count() == 0
