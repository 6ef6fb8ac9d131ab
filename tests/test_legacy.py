"""Compatibility ingest: losses of the original chunked loader, checked against a brute-force replay.

The rows are made up for the test. Two Parquet files hold three interleaved
days, so a day's read order spans files and blocks; small chunk and block
sizes make every kind of loss occur.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from postledger.operators import legacy as L
from postledger.plans import cleaning
from postledger.schema import RAW_COLUMNS

A, B, C = dt.date(2021, 1, 18), dt.date(2021, 1, 19), dt.date(2021, 1, 20)
JAN, FEB, MAR = "1357000000", "1359700000", "1362100000"

# (day, id, kind, overrides); kind is what the original loader would hit:
# 'ok', 'refused' (the store rejects the insert) or 'fatal' (the reader fails).
FILE_0 = [
    (A, "a1", "ok", {"created_utc": JAN}),
    (B, "b1", "ok", {"created_utc": JAN}),
    (A, "a2", "ok", {"created_utc": JAN, "ups": "70000"}),
    (A, "a3", "ok", {"created_utc": FEB}),
    (B, "b2", "ok", {"created_utc": FEB, "ups": "40000", "num_comments": "200"}),
    (A, "a4", "refused", {"created_utc": FEB, "name": "n" * 40}),
    (C, "c1", "fatal", {"created_utc": "NA"}),
]
FILE_1 = [
    (A, "a5", "ok", {"created_utc": JAN}),
    (B, "b3", "refused", {"created_utc": JAN, "is_self": "maybe"}),
    (A, "a6", "ok", {"created_utc": MAR, "title": "NA"}),
    (C, "c2", "ok", {"created_utc": JAN}),
    (A, "a7", "fatal", {"created_utc": MAR, "score": ""}),
    (A, "a8", "ok", {"created_utc": MAR}),
    (B, "b4", "ok", {"created_utc": MAR, "name": "n" * 32 + "   "}),
    (A, "a9", "ok", {"created_utc": JAN}),
    (A, "a5", "ok", {"created_utc": JAN}),
]
CHUNK = 3


def _table(rows) -> pa.Table:
    cols = {"dump_date": [r[0] for r in rows]}
    for c in RAW_COLUMNS:
        base = {"score": "1", "ups": "1", "downs": "1", "num_comments": "0", "over_18": "false",
                "is_self": "true", "edited": "false", "subreddit_id": "t5_x", "permalink": "/p"}
        cols[c] = [{**base, "id": r[1], **r[3]}.get(c) for r in rows]
    return pa.table(cols, schema=pa.schema([("dump_date", pa.date32())] + [(c, pa.string()) for c in RAW_COLUMNS]))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("legacy")
    os.makedirs(root / "post_dumps.parquet")
    pq.write_table(_table(FILE_0), root / "post_dumps.parquet" / "part-0.parquet", row_group_size=2)
    pq.write_table(_table(FILE_1), root / "post_dumps.parquet" / "part-1.parquet", row_group_size=2)
    return str(root)


def brute_force(chunk: int = CHUNK):
    """Replay the loader row by row: per day, chunks in read order, batches by month."""
    kept = []
    for day in (A, B, C):
        rows = [r for r in FILE_0 + FILE_1 if r[0] == day]
        for start in range(0, len(rows), chunk):
            part = rows[start:start + chunk]
            if any(r[2] == "fatal" for r in part):
                break
            for month in {r[3]["created_utc"] for r in part}:
                batch = [r for r in part if r[3]["created_utc"] == month]
                if all(r[2] == "ok" for r in batch):
                    kept += [(day, r[1]) for r in batch]
    return sorted(kept)


@pytest.mark.parametrize("block_rows", [2, L.BLOCK_ROWS])
def test_rows_match_brute_force(spark, folder, block_rows):
    from postledger.sources.tables import read_dumps_in_file_order

    parsed = L.legacy_parse(L.read_positions(read_dumps_in_file_order(spark, folder), block_rows), CHUNK)
    got = sorted((r.load_date, r.id) for r in L.legacy_rows(parsed).collect())
    assert got == brute_force()
    assert got == [(A, "a1"), (A, "a2"), (A, "a3"), (A, "a5"), (A, "a6"), (B, "b2"), (B, "b4")]


def test_positions_follow_storage_order(spark, folder):
    from postledger.sources.tables import read_dumps_in_file_order

    pos = L.read_positions(read_dumps_in_file_order(spark, folder), block_rows=2)
    got = {(r["dump_date"], r["__pos"]): r["id"] for r in pos.select("dump_date", "__pos", "id").collect()}
    for day in (A, B, C):
        expected = [r[1] for r in FILE_0 + FILE_1 if r[0] == day]
        assert [got[(day, i)] for i in range(len(expected))] == expected


def test_counters_wrap_and_text_fills(spark, folder):
    rows = {r.id: r for r in cleaning.legacy_compatible_ingest(spark, folder, chunk_rows=CHUNK).collect()}
    assert rows["b2"].ups == 25536 and rows["b2"].num_comments == -56
    assert rows["a2"].ups == 4464
    assert rows["a6"].title == ""
    assert rows["b4"].name == "n" * 32


def test_batch_fates(spark, folder):
    got = {
        (r.dump_date, r.chunk, r.created_month): (r.status, r.n_rows)
        for r in cleaning.legacy_ingest_batches(spark, folder, chunk_rows=CHUNK).collect()
    }
    assert got[(A, 1, "2013-02")] == ("insert_failed", 1)
    assert got[(A, 2, None)] == ("run_stopped", 3)
    assert got[(A, 3, None)] == ("run_stopped", 1)
    assert got[(B, 0, "2013-01")] == ("insert_failed", 2)
    assert got[(C, 0, None)] == ("run_stopped", 2)
    assert sum(n for _, n in got.values()) == len(FILE_0) + len(FILE_1)


def test_large_chunk_keeps_whole_clean_days(spark, folder):
    """With one chunk per day, an untypable value loses its whole day; a refused one only its month."""
    got = sorted((r.load_date, r.id) for r in cleaning.legacy_compatible_ingest(spark, folder).collect())
    assert got == brute_force(L.CHUNK_ROWS) == [(B, "b2"), (B, "b4")]


def test_real_dumps_match_brute_force(spark, sf001):
    """On the sf0.01 dumps with 50-row chunks, the job keeps exactly the rows a Python replay keeps.

    The replay orders rows by the scan's own (file, row index) and classifies
    each by its validation reasons; positions, chunks and batches are its own.
    """
    from collections import defaultdict

    from pyspark.sql import functions as F

    from postledger.operators.cleaning import parse_dumps
    from postledger.sources.tables import read_dumps_in_file_order

    chunk = 50
    raw = read_dumps_in_file_order(spark, sf001)
    parsed = parse_dumps(raw, narrow_counters=True, carry=("__file", "__row")).select(
        "dump_date", "__file", "__row", F.col("__t_id").alias("id"), "reasons",
        F.date_format("__t_created_utc", "yyyy-MM").alias("month"),
    )
    by_day = defaultdict(list)
    for r in parsed.collect():
        by_day[r["dump_date"]].append(r)
    expected = []
    for day, rows in by_day.items():
        rows.sort(key=lambda r: (r["__file"], r["__row"]))
        for start in range(0, len(rows), chunk):
            part = rows[start:start + chunk]
            stops = any(
                any(not (x in L.INSERT_FAILURES or x.endswith(L.INSERT_FAILURE_SUFFIX)) for x in r["reasons"])
                for r in part
            )
            if stops:
                break
            months = defaultdict(list)
            for r in part:
                months[r["month"]].append(r)
            for batch in months.values():
                if all(not r["reasons"] for r in batch):
                    expected += [(day, r["id"]) for r in batch]
    got = [(r.load_date, r.id) for r in cleaning.legacy_compatible_ingest(spark, sf001, chunk_rows=chunk).collect()]
    assert sorted(got) == sorted(expected)
    assert 0 < len(got) < sum(len(v) for v in by_day.values())
