"""Days that arrive as CSV files build on each other in one lasting warehouse."""

import csv
import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import raw_frame, raw_row
from postledger.plans.jobs import Warehouse, run_csv_day
from postledger.schema import RAW_COLUMNS
from postledger.sources import large_csv
from postledger.sources.csv_dumps import read_dump_csv, write_dump_csv

FIRST, SECOND = dt.date(2021, 1, 1), dt.date(2021, 1, 2)


def post(day, id, community, score, **values):
    """A made-up contested post of 2013."""
    return raw_row(day, id=id, subreddit_id=community, score=str(score), ups="6000", downs="5500", created_utc="1370000000.0", **values)


def test_second_day_builds_on_the_first(spark, workdir):
    exports = f"{workdir}/exports"
    days = {
        FIRST: [post(FIRST, "a", "t5_x", 10, title='two\nlines, "quoted"'), post(FIRST, "b", "t5_y", 20), post(FIRST, "c", "t5_y", "none")],
        SECOND: [post(SECOND, "a", "t5_x", 30), post(SECOND, "d", "t5_z", 5)],
    }
    for day, rows in days.items():
        write_dump_csv(raw_frame(spark, rows), f"{exports}/dump_date={day}")

    first = run_csv_day(Warehouse(spark, f"{workdir}/tables"), exports, FIRST, [2013]).collect()
    assert [tuple(r) for r in first] == [(2013, "t5_y", 20), (2013, "t5_x", 10)]
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(workdir, "tables", "history").glob(f"*/load_date={FIRST}/*/*.parquet")}
    before = files()

    wh = Warehouse(spark, f"{workdir}/tables")
    second = run_csv_day(wh, exports, SECOND, [2013]).collect()
    assert [tuple(r) for r in second] == [(2013, "t5_x", 30), (2013, "t5_y", 20), (2013, "t5_z", 5)]
    assert before and files() == before
    assert sorted((str(r.load_date), r.id) for r in wh.history.read().collect()) == [
        ("2021-01-01", "a"), ("2021-01-01", "b"), ("2021-01-02", "a"), ("2021-01-02", "d"),
    ]
    assert [r.title for r in wh.history.load(FIRST).where("id = 'a'").collect()] == ['two\nlines, "quoted"']
    assert [r.id for r in wh.read_quarantine().collect()] == ["c"]


def test_rows_of_one_file_are_dealt_to_all_tasks(spark, workdir):
    write_dump_csv(raw_frame(spark, [post(FIRST, str(i), "t5_x", i) for i in range(200)]).coalesce(1), f"{workdir}/day")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        dealt = read_dump_csv(spark, f"{workdir}/day").select("id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(dealt) == 200 and len({r.task for r in dealt}) > 4


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_days_rows_do_not_depend_on_the_size_of_its_file(spark, workdir, monkeypatch, end):
    """Made-up rows with line breaks and quotes."""
    with open(f"{workdir}/day.csv", "w", newline="") as f:
        out = csv.writer(f, lineterminator=end)
        out.writerow(RAW_COLUMNS)
        out.writerows([str(i), 'two\nlines, "x"', *["y"] * (len(RAW_COLUMNS) - 2)] for i in range(20))
    small = sorted(large_csv.read_day_csv(spark, f"{workdir}/day.csv").collect())
    monkeypatch.setattr(large_csv, "LARGE_FILE", 10)
    assert len(small) == 20 and sorted(large_csv.read_day_csv(spark, f"{workdir}/day.csv").collect()) == small
