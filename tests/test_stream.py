from pathlib import Path

import numpy as np
import pytest

from test_manifest import _feed_rows
from tidewater.sources import manifest
from tidewater.streaming import manifest_stream as ms


class Crash(Exception):
    pass


class CrashAfter(ms.IngestBatch):
    """Writes a batch fully and then fails before the batch is committed."""

    def __init__(self, out_dir, crash_at, running):
        super().__init__(out_dir, running)
        self.crash_at = crash_at

    def __call__(self, batch, batch_id):
        super().__call__(batch, batch_id)
        if batch_id == self.crash_at:
            raise Crash(f"stopped after batch {batch_id}")


def _land(spark, folder, rows):
    """Deliver the feed as three files in landing order: two halves of the
    first landing (the header of one file in the first part), then the repeat."""
    first = [r for r in rows if r[3] == min(x[3] for x in rows)]
    later = [r for r in rows if r not in first]
    parts = [first[: len(first) // 2 + 3], first[len(first) // 2 + 3:], later]
    for i, part in enumerate(parts):
        spark.createDataFrame(part, manifest.LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/chunk={i}")
    return folder


def test_stream_survives_a_crash_and_matches_batch(spark, scratch):
    rows = _feed_rows()
    landing = _land(spark, f"{scratch}/landing", rows)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    running = ["class_survival", "missing_profile", "file_checks", "arrivals"]
    stream = lambda: ms.feed_stream(spark, landing, "*.parquet", files_per_batch=1)
    with pytest.raises(Exception, match="stopped after batch 1"):
        ms.run_ingest(stream(), out, ckpt, handler=CrashAfter(out, 1, running))
    ms.run_ingest(stream(), out, ckpt, running=running)

    batch = manifest.parsed_records(manifest.distinct_lines(spark.createDataFrame(rows, manifest.LINES_SCHEMA)))
    want = sorted(tuple(r) for r in manifest.good_records(batch).collect())
    got = sorted(tuple(r) for r in ms.typed_rows(spark, out).collect())
    assert got == want
    assert ms.quarantined(spark, out).count() == manifest.quarantine(batch).count()

    classes = {r.pclass: (r.n_records, r.n_labelled) for r in ms.class_survival(spark, out).collect()}
    good = manifest.good_records(batch)
    assert classes == {r.pclass: (r.n, r.lab) for r in good.where("pclass is not null").groupBy("pclass")
                       .agg({"*": "count", "survived": "count"}).withColumnRenamed("count(1)", "n")
                       .withColumnRenamed("count(survived)", "lab").collect()}
    missing = {r.column_name: (r.n_records, r.n_missing) for r in ms.missing_profile(spark, out).collect()}
    assert missing["survived"] == (good.count(), good.where("survived is null").count())
    checks = {r.file_name: r for r in ms.file_checks(spark, out).collect()}
    unl = checks["inbox/2026-03-01/manifest-00000002-unlabelled.csv"]
    assert unl.n_records == 2 and unl.n_missing_survived is None
    days = [tuple(r) for r in ms.arrivals(spark, out).orderBy("kind").collect()]
    assert [(d[1], d[2], d[3], d[4]) for d in days] == [("labelled", 1, 1, 3), ("unlabelled", 1, 1, 2)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_arrival_order_does_not_matter(spark, scratch, order):
    rows = _feed_rows()
    by_line = sorted(rows, key=lambda r: r[1])
    parts = [by_line[len(rows) * i // 3: len(rows) * (i + 1) // 3] for i in range(3)]
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for turn, part in enumerate(order):
        spark.createDataFrame(parts[part], manifest.LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/chunk={turn}")
        ms.run_ingest(ms.feed_stream(spark, landing), out, ckpt, running=["arrivals"])
    batch = manifest.parsed_records(manifest.distinct_lines(spark.createDataFrame(rows, manifest.LINES_SCHEMA)))
    key = lambda r: tuple(map(str, r))
    assert sorted(map(key, ms.typed_rows(spark, out).collect())) == sorted(map(key, manifest.good_records(batch).collect()))
    assert ms.quarantined(spark, out).count() == manifest.quarantine(batch).count()
    assert ms.arrivals(spark, out).agg({"n_files": "sum"}).first()[0] == len({r[0] for r in rows})


def test_many_small_files_share_a_batch(spark, scratch):
    rows = _feed_rows()
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for turn in range(5):
        spark.createDataFrame(rows[turn::5], manifest.LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/chunk={turn}")
    ms.run_ingest(ms.feed_stream(spark, landing), out, f"{scratch}/ckpt")
    assert [d.name for d in Path(out, ms.TYPED).glob("batch_id=[0-9]*")] == ["batch_id=0"]
    batch = manifest.parsed_records(manifest.distinct_lines(spark.createDataFrame(rows, manifest.LINES_SCHEMA)))
    assert sorted(map(str, ms.typed_rows(spark, out).collect())) == sorted(map(str, manifest.good_records(batch).collect()))


def test_a_batch_needs_no_earlier_output(spark, scratch):
    rows = _feed_rows()
    late = max(r[0] for r in rows)
    parts = [[r for r in rows if r[0] != late or r[1] > 1],     # the header of one file is missing
             [r for r in rows if r[0] == late and r[1] == 1] + rows]
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    for turn, part in enumerate(parts):
        spark.createDataFrame(part, manifest.LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/chunk={turn}")
        ms.run_ingest(ms.feed_stream(spark, landing), f"{scratch}/out{turn}", ckpt)
    batch = manifest.parsed_records(manifest.distinct_lines(spark.createDataFrame(rows, manifest.LINES_SCHEMA)))
    want = {(r.file_name, r.line_no) for r in manifest.good_records(batch).collect()}
    got = [{(r.file_name, r.line_no) for r in ms.typed_rows(spark, f"{scratch}/out{turn}").collect()} for turn in (0, 1)]
    assert got[0] == {r for r in want if r[0] != late} and got[1] == {r for r in want if r[0] == late}


def test_a_batch_remembers_one_row_per_file(spark, scratch):
    rows = _feed_rows()
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    for turn in range(2):     # the second delivery repeats every line
        spark.createDataFrame(rows, manifest.LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/chunk={turn}")
        ms.run_ingest(ms.feed_stream(spark, landing), f"{scratch}/out", ckpt)
    taken = spark.read.parquet(f"{ckpt}/lines/{ms.TAKEN}").where("batch_id >= 0").collect()
    got = {r.file_name: {n for a, b in zip(r.starts, r.ends) for n in range(a, b + 1)} for r in taken}
    assert len(taken) == len(got) and got == {name: {r[1] for r in rows if r[0] == name} for name in {r[0] for r in rows}}
    assert not Path(ckpt, "state").exists()


def test_line_numbers_are_kept_as_runs():
    draw = np.random.default_rng(1)
    for _ in range(200):
        numbers = draw.integers(1, 60, draw.integers(0, 50))
        starts, ends = ms.merged_runs(numbers, numbers)
        assert [n for a, b in zip(starts, ends) for n in range(a, b + 1)] == sorted(set(numbers.tolist()))
        assert (starts[1:] > ends[:-1] + 1).all()
