import datetime as dt

import pyarrow.parquet as pq
import pytest

from manifest_scan import parse
from tidewater.sources import manifest

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)
T1 = dt.datetime(2026, 3, 9, 9, 30, 0)

# Invented feed lines, made up for the tests: a reordered header, CR endings,
# an empty line, missing tokens, an unterminated quote, a short record, text in
# a number, a decimal comma, a space before the id and a repeat delivery.
FEED = {
    "inbox/2026-03-01/manifest-00000001-labelled.csv": [
        "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked",
        '1,0,3,"Arden, Mr. Tom",male,22,1,0,A/5 100,7.25,,S',
        '2,1,1,"Brill, Mrs. Ada (""Addie"")",female,NA,1,0,PC 200,71.2833,C85,C',
        '3,NaN,3,"Corwin, Miss. Eve,female,26,0,0,300,7.925,,S',
        "4,1,1,Dunn,female,35",
        '5,0,3,"Ellery, Mr. Al",male,abt 30,0,0,500,"12,5",,S',
        "",
        ' 6,0,3,"Frost, Mr. Jo",male,0.42,0,0,600/,N/A,None,<NA>',
    ],
    "inbox/2026-03-01/manifest-00000002-unlabelled.csv": [
        "PassengerId,Embarked,Name,Pclass,Cabin,SibSp,Age,Sex,Ticket,Parch,Fare\r",
        '7,Q,"Gale, Miss. Ivy",2,,0,19,female,700,0,10.5\r',
        "8,S,Hale,3,#N/A,1,null,male,800,2,8\r",
        "\r",
        '99999999999999999999,C,"Ives, Mr. Bo",1,B5,0,40,male,900,0,99999999999999999999\r',
    ],
}


def _feed_rows():
    rows = []
    for landed in (T0, T1):
        for name, lines in FEED.items():
            if landed == T1 and "unlabelled" in name:
                continue
            rows += [(name, i + 1, line, landed) for i, line in enumerate(lines)]
    return rows


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(_feed_rows(), manifest.LINES_SCHEMA)


def _spark_parse(lines):
    parsed = manifest.parsed_records(manifest.distinct_lines(lines))
    good = {(r.file_name, r.line_no): {c: r[c] for c in manifest.TYPED_ORDER}
            for r in manifest.good_records(parsed).collect()}
    bad = {(r.file_name, r.line_no): r.reason for r in manifest.quarantine(parsed).collect()}
    return good, bad


def test_built_feed_matches_brute_force(feed):
    good, bad = _spark_parse(feed)
    want_good, want_bad = parse(_feed_rows())
    assert good == want_good
    assert bad == {k: v[0] for k, v in want_bad.items()}
    assert bad == {("inbox/2026-03-01/manifest-00000001-labelled.csv", 4): "unterminated_quote",
                   ("inbox/2026-03-01/manifest-00000001-labelled.csv", 5): "field_count",
                   ("inbox/2026-03-01/manifest-00000001-labelled.csv", 6): "bad_number",
                   ("inbox/2026-03-01/manifest-00000002-unlabelled.csv", 5): "bad_number"}
    name = "inbox/2026-03-01/manifest-00000002-unlabelled.csv"
    assert good[(name, 2)]["fare"] == 10.5 and good[(name, 2)]["survived"] is None
    assert good[(name, 3)]["cabin"] is None and good[(name, 3)]["age"] is None


def test_file_report(feed):
    got = {r.file_name: r for r in manifest.file_report(feed).collect()}
    lab = got["inbox/2026-03-01/manifest-00000001-labelled.csv"]
    assert (lab.kind, str(lab.batch_day), lab.deliveries, lab.days_late) == ("labelled", "2026-03-01", 2, 1)
    assert (lab.n_lines, lab.n_records, lab.n_good, lab.n_bad) == (8, 6, 3, 3)
    unl = got["inbox/2026-03-01/manifest-00000002-unlabelled.csv"]
    assert (unl.kind, unl.deliveries, unl.n_lines, unl.n_records, unl.n_good, unl.n_bad) == \
        ("unlabelled", 1, 5, 3, 2, 1)


def test_inferred_types(feed):
    once = manifest.distinct_lines(feed)
    only_header = once.where("line_no = 1").limit(1).selectExpr("'new.csv' AS file_name", "line_no", "'Deck' AS line", "first_landed_at")
    names = manifest.headers(once.unionByName(only_header))
    got = {r.column_name: r.inferred_type for r in manifest.inferred_types(manifest.parsed_records(once), names).collect()}
    assert got["Deck"] == "double"
    assert got["PassengerId"] == "bigint" and got["Survived"] == "bigint" and got["Age"] == "string"
    assert got["Fare"] == "string" and got["Name"] == "string" and got["Cabin"] == "string"


def test_odd_tables_match_brute_force(spark, data_root):
    path = f"{data_root}/odd/manifest_lines.parquet"
    rows = [(r["file_name"], r["line_no"], r["line"], r["landed_at"]) for r in pq.read_table(path).to_pylist()]
    good, bad = _spark_parse(spark.read.parquet(path))
    want_good, want_bad = parse(rows)
    assert good == want_good
    assert bad == {k: v[0] for k, v in want_bad.items()}
