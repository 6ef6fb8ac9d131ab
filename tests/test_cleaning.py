import datetime as dt

import pytest
from pyspark.sql import functions as F

from postledger.operators import cleaning as C
from postledger.schema import HISTORY_SCHEMA, RAW_COLUMNS
from postledger.sources.csv_dumps import DumpHeaderError, read_dump_csv, write_dump_csv
from postledger.sources.tables import read_dumps

from helpers import raw_frame, raw_row

D = dt.date(2021, 1, 20)


def test_accepted_plus_rejected_is_input(spark, data_dir):
    raw = read_dumps(spark, f"{data_dir}/odd")
    parsed = C.parse_dumps(raw)
    n_in, n_ok, n_bad = raw.count(), C.accepted_rows(parsed).count(), C.rejected_rows(parsed).count()
    assert n_ok + n_bad == n_in and n_bad > 0
    assert C.rejected_rows(parsed).where(F.size("reasons") == 0).count() == 0
    assert C.accepted_rows(parsed).schema == HISTORY_SCHEMA


def test_rejection_reasons(spark):
    long_id = "x" * 17
    rows = [
        raw_row(D, id="ok"),
        raw_row(D, id="p1", created_utc=None, score="12x"),
        raw_row(D, id="p2", over_18="maybe", is_self="maybe", edited="soon"),
        raw_row(D, id=long_id),
        raw_row(D, id="abcdefghijklmnop  ", domain="d" * 128 + "   "),
        raw_row(D, id="p3", ups="2147483648", downs="-2147483648", num_comments="NA"),
    ]
    parsed = C.parse_dumps(raw_frame(spark, rows))
    reasons = {r.id: r.reasons for r in C.rejected_rows(parsed).collect()}
    assert reasons == {
        "p1": ["created_utc:missing", "score:unparsable"],
        "p2": ["edited:unparsable", "is_self:unparsable", "over_18:unparsable"],
        long_id: ["id:too_long"],
        "p3": ["downs:unparsable", "num_comments:missing", "ups:unparsable"],
    }
    kept = {r.id: r for r in C.accepted_rows(parsed).collect()}
    assert set(kept) == {"ok", "abcdefghijklmnop"}
    assert kept["abcdefghijklmnop"].domain == "d" * 128
    assert kept["ok"].title == "" and kept["ok"].is_self is None and kept["ok"].edited is False


def test_width_check_actions(spark):
    rows = [raw_row(D, id="abcdefghijklmnop  "), raw_row(D, id="abcdefghijklmnop\t"), raw_row(D, id="NA")]
    out = C.width_violations(raw_frame(spark, rows)).orderBy("value").collect()
    assert [(r.col, r.length, r.limit, r.action) for r in out] == [("id", 17, 16, "reject"), ("id", 18, 16, "cut")]


def test_csv_round_trip_by_header_name(spark, workdir):
    # Made-up text with the characters CSV gets wrong: newlines, quotes, commas, backslashes, spaces.
    texts = ['said "hi",\nthen left', "trailing backslash \\", "  padded  ", "emoji 😀 ünïcode", None, "a\r\nb"]
    rows = [raw_row(D, id=f"p{i}", selftext=t, title=t) for i, t in enumerate(texts)]
    src = raw_frame(spark, rows)
    cols = list(reversed(RAW_COLUMNS))
    write_dump_csv(src.where("id IN ('p0', 'p1', 'p2')").coalesce(1), f"{workdir}/dump_date=2021-01-20", cols)
    write_dump_csv(src.where("id NOT IN ('p0', 'p1', 'p2')").coalesce(1), f"{workdir}/dump_date=2021-01-21", list(RAW_COLUMNS))
    back = read_dump_csv(spark, workdir)
    got = {r.id: (r.selftext, r.title, str(r.dump_date)) for r in back.collect()}
    assert got == {f"p{i}": (t, t, "2021-01-20" if i < 3 else "2021-01-21") for i, t in enumerate(texts)}


def test_csv_missing_column_fails(spark, workdir):
    src = raw_frame(spark, [raw_row(D, id="p")])
    write_dump_csv(src.coalesce(1), f"{workdir}/dump_date=2021-01-20", list(RAW_COLUMNS[:-1]))
    with pytest.raises(DumpHeaderError):
        read_dump_csv(spark, workdir).collect()


def test_csv_headers_never_come_back_as_rows(spark, workdir):
    """Made-up files of two column orders, read while tasks take one file each and then many."""
    rows = raw_frame(spark, [raw_row(dt.date(2021, 1, 18), id=f"c{i}", title='line\n"two", three') for i in range(24)])
    write_dump_csv(rows.repartition(6), f"{workdir}/dumps/a")
    write_dump_csv(rows.repartition(6), f"{workdir}/dumps/b", RAW_COLUMNS[::-1])
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "1g")
        read = read_dump_csv(spark, f"{workdir}/dumps/*")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        found = read.collect()
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
    assert sorted(r.id for r in found) == sorted(f"c{i}" for i in range(24) for _ in "ab")
    assert {r.title for r in found} == {'line\n"two", three'}
