"""Stored tables change as a whole or not at all, and in any order of arrival end the same."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import raw_frame, raw_row
from postledger.operators import cleaning as C
from postledger.operators import upsert as U
from postledger.plans import maintenance as M
from postledger.plans.jobs import Warehouse, ingest_all, run_csv_days, run_day, upsert_day
from postledger.schema import YEAR_COLUMNS, YEAR_SCHEMA
from postledger.sources.csv_dumps import write_dump_csv
from postledger.sources.history_store import HistoryStore
from postledger.streaming.late_dates import PostStates, stream_late_dates

DAYS = [dt.date(2021, 1, d) for d in (18, 19, 20)]
YEARS = [2013, 2014]
IN_2013, IN_2014 = "1370000000.0", "1400000000.0"


def post(day, id, score, created=IN_2013, **values):
    """A made-up valid post; its permalink tells which day brought it."""
    return raw_row(day, id=id, score=str(score), ups="6000", downs="5500", created_utc=created, subreddit_id="t5_a", permalink=f"/{day.day}", **values)


ROWS = [
    post(DAYS[0], "a", 1), post(DAYS[0], "b", 2), post(DAYS[0], "", 3),
    post(DAYS[1], "a", 10), post(DAYS[1], "c", 11), post(DAYS[1], "c", 12, IN_2014), post(DAYS[1], "x", "many"),
    post(DAYS[2], "b", 20, IN_2014), post(DAYS[2], "c", 21), post(DAYS[2], "seed", 22), post(DAYS[2], "A ", 23),
]
SEED = [(dt.datetime(2013, 5, 5), 0, 1, 1, "/seed", "seed", "t5_s"), (dt.datetime(2014, 5, 5), 0, 1, 1, "/s2", "still", "t5_s")]
#: year, id, score, permalink and the latest date that holds the id, worked out by hand.
EXPECTED = [
    (2013, "", 3, "/18", DAYS[0]), (2013, "A ", 23, "/20", DAYS[2]), (2013, "a", 10, "/18", DAYS[1]), (2013, "b", 20, "/18", DAYS[2]),
    (2013, "c", 21, "/19", DAYS[2]), (2013, "seed", 22, "/seed", DAYS[2]),
    (2014, "b", 20, "/20", DAYS[2]), (2014, "c", 21, "/19", DAYS[2]), (2014, "still", 0, "/s2", None),
]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def warehouse(spark, path):
    return Warehouse(spark, path).create_tables(spark.createDataFrame(SEED, YEAR_SCHEMA), YEARS)


def tables(wh):
    return rows_of(wh.years.read_all(YEARS)), rows_of(wh.history.read()), rows_of(wh.read_quarantine())


def test_dates_may_arrive_in_any_order(spark, workdir):
    seeds = spark.createDataFrame(SEED, YEAR_SCHEMA).select(F.year("created_utc").alias("year"), "*")
    for n, order in enumerate([DAYS[1:] + DAYS[:1], DAYS[::-1]]):
        states, landing = PostStates(spark, f"{workdir}/states{n}", YEARS), f"{workdir}/landing{n}"
        for i, day in enumerate(order):
            # Each date comes in two files, one of them after the stream has been stopped and started.
            for part in (0, 1):
                own = raw_frame(spark, [r for j, r in enumerate(ROWS) if r[0] == day and j % 2 == part])
                own.drop("dump_date").coalesce(1).write.mode("append").parquet(f"{landing}/dump_date={day}")
                if part == i % 2 or i == 2:
                    stream_late_dates(spark, landing, states, f"{workdir}/checkpoint{n}", files_per_batch=2)
        found = states.year_tables(seeds).select("year", "id", "score", "permalink", "counters_date")
        assert rows_of(found) == sorted(EXPECTED, key=repr)
        states.add(C.clean_dumps(raw_frame(spark, ROWS)))
        assert rows_of(states.year_tables(seeds).select(*found.columns)) == sorted(EXPECTED, key=repr)
    assert rows_of(PostStates(spark, f"{workdir}/none", YEARS).year_tables(seeds).select("id", "counters_date")) == [("seed", None), ("still", None)]


def test_corrected_day_gives_what_a_full_replay_gives(spark, workdir):
    wh, dumps = warehouse(spark, f"{workdir}/a"), raw_frame(spark, ROWS)
    ingest_all(wh, dumps)
    M.apply_history(wh, YEARS)
    assert rows_of(wh.years.read_all(YEARS).select("year", "id", "score", "permalink")) == sorted((r[:4] for r in EXPECTED), key=repr)
    corrected = [post(DAYS[1], "a", 99), post(DAYS[1], "d", 98), post(DAYS[1], "y", "few")]
    M.reload_day(wh, raw_frame(spark, corrected), DAYS[1], YEARS)
    once = tables(wh)
    M.reload_day(wh, raw_frame(spark, corrected), DAYS[1], YEARS)
    assert tables(wh) == once
    fresh, right = warehouse(spark, f"{workdir}/b"), raw_frame(spark, [r for r in ROWS if r[0] != DAYS[1]] + corrected)
    for day in DAYS:
        run_day(fresh, right, day, YEARS)
    assert tables(fresh) == once
    # A rerun after a correction starts from before the corrected day.
    upsert_day(wh, DAYS[2], YEARS)
    assert tables(wh) == once


def test_a_refused_day_names_its_cause_and_changes_nothing(spark, workdir):
    wh = warehouse(spark, workdir)
    before = tables(wh)
    twice = [post(DAYS[0], "a", 1), post(DAYS[0], "a", 1), post(DAYS[0], "b", 1)]
    with pytest.raises(M.RefusedLoad, match="1 ids occur more than once"):
        M.load_strictly(wh, raw_frame(spark, twice), DAYS[0], YEARS)
    with pytest.raises(M.RefusedLoad, match="1 of 4 rows are invalid .score:unparsable"):
        M.load_strictly(wh, raw_frame(spark, ROWS), DAYS[1], YEARS)
    assert tables(wh) == before and wh.history.loads() == []
    dumps = raw_frame(spark, twice + [r for r in ROWS if r[0] != DAYS[0]])
    assert rows_of(M.strict_loads(wh, dumps, YEARS)) == [
        (DAYS[0], "refused", 3, 0, 1, 0, 0), (DAYS[1], "refused", 4, 1, 1, 0, 0), (DAYS[2], "loaded", 4, 0, 0, 4, 3),
    ]
    assert wh.history.loads() == [DAYS[2]] and wh.history.read().count() == 4


def test_a_failed_run_leaves_all_tables_readable(spark, workdir, monkeypatch):
    wh = warehouse(spark, workdir)
    run_day(wh, raw_frame(spark, ROWS), DAYS[0], YEARS)
    before = tables(wh)
    fail = F.udf(lambda x: 1 // 0, "int")
    monkeypatch.setattr(U, "upsert_years_tagged", lambda tagged, *_: tagged.withColumn("score", fail("score")))
    with pytest.raises(Exception, match="ZeroDivisionError"):
        run_day(wh, raw_frame(spark, ROWS), DAYS[1], YEARS)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        wh.history._rewrite({DAYS[0]: 1}, lambda rows: rows.withColumn("score", fail("score")))
    assert tables(wh) == before


def test_compaction_keeps_rows_in_as_few_files_as_needed(spark, data_dir, workdir):
    history = spark.read.parquet(f"{data_dir}/odd/post_history.parquet").where("load_date >= '2021-01-15' and created_utc >= '2013-06-01'")
    store = HistoryStore(spark, workdir)
    store.append_loads(history)
    before, sizes = rows_of(store.read()), {r.load_date: r.bytes for r in store.file_sizes().collect()}
    assert len(before) == history.count()
    for target in (40_000, 1 << 27):
        assert store.compact(target) == sorted(sizes)
        files = {r.load_date: r.files for r in store.file_sizes().collect()}
        assert all(files[d] <= -(-n // target) for d, n in sizes.items()) and (target > 40_000 or max(files.values()) > 1)
        assert rows_of(store.read()) == before
    assert store.compact() == []
    month, day = before[0][-1], max(sizes)
    assert store.read().where(F.col("created_month") == month).count() == sum(r[-1] == month for r in before)
    store.replace_load(history.limit(3), day)
    assert store.load(day).count() == 3 and store.read().count() == 3 + sum(r[-2] != day for r in before)


def test_compaction_fills_each_file_alike(spark, workdir):
    """Each file has a task of its own, so none gets the rows of several."""
    store = HistoryStore(spark, workdir)
    rows = spark.range(4000).selectExpr("cast(id as string) as id", "timestamp_ntz'2013-01-01' + make_dt_interval(cast(id % 300 as int)) as created_utc", "date'2021-01-18' + cast(id % 2 as int) as load_date")
    store.append_loads(rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in store.read().drop("created_month").dtypes]))
    store._rewrite({day: 8 for day in store.loads()}, lambda rows: rows)
    sizes = [r[0] for r in store.read().groupBy(F.input_file_name()).count().select("count").collect()]
    assert len(sizes) == 16 and sum(sizes) == 4000 and max(sizes) < 400


def test_taken_over_history_is_used_in_place(spark, data_dir, workdir):
    path = f"{data_dir}/odd/post_history.parquet"
    history, store = spark.read.parquet(path), HistoryStore(spark, workdir)
    store.take_over(path)
    assert not list(Path(workdir).rglob("load_date=*")) and rows_of(store.read().drop("created_month")) == rows_of(history)
    store.drop_repeats()
    assert rows_of(store.read().drop("created_month")) == rows_of(history.distinct())


def test_daily_runs_build_on_each_other(spark, workdir):
    wh = warehouse(spark, f"{workdir}/wh")
    for day in DAYS:
        write_dump_csv(raw_frame(spark, [r for r in ROWS if r[0] == day]), f"{workdir}/exports/dump_date={day}")
    reports = run_csv_days(wh, f"{workdir}/exports", DAYS, YEARS)
    assert rows_of(reports) == [
        (DAYS[0], 2013, 1, "t5_a", 3), (DAYS[1], 2013, 1, "t5_a", 11), (DAYS[1], 2014, 1, "t5_a", 12), (DAYS[2], 2013, 1, "t5_a", 23),
        (DAYS[2], 2013, 2, "t5_s", 22), (DAYS[2], 2014, 1, "t5_a", 21),
    ]
    before = tables(wh)
    again = run_csv_days(wh, f"{workdir}/exports", [DAYS[0]], YEARS)
    assert tables(wh) == before and [r[1:] for r in rows_of(again)] == [r[1:] for r in rows_of(reports) if r[0] == DAYS[2]]
    assert set(YEAR_COLUMNS) < set(wh.years.read_all(YEARS).columns)
