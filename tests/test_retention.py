"""Rows and files that are no longer wanted go, and nothing else does. All posts are made up for the tests."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from helpers import raw_frame, raw_row
from postledger.plans import maintenance as M
from postledger.plans.erasure import erase_posts
from postledger.plans.jobs import Warehouse, ingest_all, run_day
from postledger.schema import YEAR_SCHEMA
from postledger.sources import commit_log

DAYS = [dt.date(2021, 1, d) for d in (1, 2, 3, 4)]
YEARS = [2013]
SEED = [(dt.datetime(2013, 5, 5), 0, 1, 1, "/r/x/comments/s1/t/", "s1", "t5_s"), (dt.datetime(2013, 5, 5), 7, 1, 1, "/r/x/comments/s1/t/", "broken", "t5_s")]


def post(day, id, score, link=None, **values):
    return raw_row(day, id=id, score=str(score), created_utc="1370000000.0", permalink=f"/r/x/comments/{link or id}/t/", **values)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def state(wh):
    return rows_of(wh.years.read_all(YEARS)), rows_of(wh.history.read()), rows_of(wh.read_quarantine())


def warehouse(spark, path):
    return Warehouse(spark, path).create_tables(spark.createDataFrame(SEED, YEAR_SCHEMA), YEARS)


def stored_text(root):
    """All data files of a warehouse."""
    return [p for p in Path(root).rglob("*.parquet") if "/log/" not in str(p)]


def test_old_loads_keep_only_the_latest_rows_of_each_post(spark, workdir):
    rows = [post(DAYS[0], "a", 1), post(DAYS[0], "once", 2), post(DAYS[0], "once", 2), post(DAYS[1], "a", 3), post(DAYS[1], "a ", 4), post(DAYS[2], "a", 5), post(DAYS[3], "a", 6)]
    wh, dumps = warehouse(spark, workdir), raw_frame(spark, rows)
    for day in DAYS:
        run_day(wh, dumps, day, YEARS)
    tables, files = rows_of(wh.years.read_all(YEARS)), len(stored_text(workdir))
    assert M.keep_recent(wh, 2) == []
    left = [(r.load_date, r.id, r.score) for r in wh.history.read().orderBy("load_date", "id", "score").collect()]
    assert left == [(DAYS[0], "once", 2), (DAYS[0], "once", 2), (DAYS[1], "a ", 4), (DAYS[2], "a", 5), (DAYS[3], "a", 6)]
    assert rows_of(wh.years.read_all(YEARS)) == tables and len(stored_text(workdir)) < files
    after = state(wh)
    assert wh.history.drop_outdated(DAYS[2]) == [] and M.keep_recent(wh, 2) == [] and state(wh) == after
    # Dropped loads aren't ingested again; days that were kept can still be corrected, older ones can't.
    assert ingest_all(wh, dumps) == []
    M.reload_day(wh, dumps, DAYS[2], YEARS)
    assert state(wh) == after
    with pytest.raises(ValueError, match="no longer kept"):
        M.reload_day(wh, dumps, DAYS[0], YEARS)
    assert state(wh) == after


def test_files_of_other_processes_are_named_and_stay(spark, workdir, monkeypatch):
    wh = warehouse(spark, workdir)
    for score in (1, 2):
        run_day(wh, raw_frame(spark, [post(DAYS[0], "a", score)]), DAYS[0], YEARS)
    monkeypatch.setattr(commit_log, "_written_here", set())
    named = wh.remove_unused()
    assert len(named) == 2 and all(Path(p.removeprefix("file:")).exists() for p in named)
    assert [r.score for r in wh.history.read().collect()] == [2]


@pytest.mark.parametrize("loaded_first", [True, False])
def test_erased_posts_leave_no_trace_and_stay_away(spark, workdir, loaded_first):
    rows = [
        post(DAYS[0], " gone", 1), post(DAYS[0], "", 2, link="gone"), post(DAYS[0], "GONE", 3), post(DAYS[0], "gone", "many"),
        post(DAYS[1], "stays", 4, url="/r/x/comments/gone/t/"), post(DAYS[1], None, 5, link="other"), post(DAYS[1], "gone", 6),
    ]
    requests = spark.createDataFrame([("gone ",), ("s1",), ("unknown",), ("",), (None,)], "id string")
    wh, dumps = warehouse(spark, workdir), raw_frame(spark, rows)
    if loaded_first:
        for day in DAYS[:2]:
            run_day(wh, dumps, day, YEARS)
    report = erase_posts(wh, requests, DAYS[3])
    counts = {(r.id, r.source): r.n_rows for r in report.collect()}
    assert counts == {("s1", "years"): 2} | ({("gone", "history"): 3, ("gone", "quarantine"): 1, ("gone", "years"): 3} if loaded_first else {})
    for day in DAYS[:2]:
        run_day(wh, dumps, day, YEARS)
    once = state(wh)
    assert sorted((r.id, r.score) for r in wh.history.read().collect()) == [("", 5), ("GONE", 3), ("stays", 4)]
    assert sorted(r.id for r in wh.years.read_all(YEARS).collect()) == ["", "GONE", "stays"] and once[2] == []
    assert {(r.id, r.source): r.n_rows for r in erase_posts(wh, requests, DAYS[3]).collect()} == counts and state(wh) == once
    stored = [p for p in stored_text(workdir) if "/years/" in str(p) or "/history/" in str(p)]
    links = {link for p in stored for link in pq.read_table(p, partitioning=None)["permalink"].to_pylist()}
    assert links == {"/r/x/comments/GONE/t/", "/r/x/comments/stays/t/", "/r/x/comments/other/t/"}


def test_posts_take_the_id_in_their_own_link(spark, workdir):
    rows = [post(DAYS[0], "", 1, link="p1"), post(DAYS[0], "", 2, link="p2"), post(DAYS[0], "far too long for an id", 3, link="p3"), raw_row(DAYS[0], id="own", permalink="/r/x/comments//", created_utc="1370000000.0"), post(DAYS[1], "p1", 9)]
    wh = Warehouse(spark, workdir)
    replaced = M.load_with_link_ids(wh, raw_frame(spark, rows), spark.createDataFrame(SEED, YEAR_SCHEMA), YEARS)
    assert rows_of(replaced.select("source", "old_id", "new_id", "n_rows")) == [
        ("dumps", "", "p1", 1), ("dumps", "", "p2", 1), ("dumps", "far too long for an id", "p3", 1), ("years", "broken", "s1", 1),
    ]
    assert sorted((r.id, r.score) for r in wh.years.read_all(YEARS).collect()) == [("own", 0), ("p1", 9), ("p2", 2), ("p3", 3), ("s1", 7)]
    assert wh.history.read().count() == 5
