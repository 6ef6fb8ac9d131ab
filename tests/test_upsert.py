import datetime as dt

from pyspark.sql import functions as F

from postledger.operators import cleaning as C
from postledger.operators import report as R
from postledger.operators import upsert as U
from postledger.plans.jobs import Warehouse, replay
from postledger.schema import YEAR_SCHEMA

from helpers import raw_frame, raw_row

DAY1, DAY2 = dt.date(2021, 1, 24), dt.date(2021, 1, 25)

# Two days of dumps: (day, id, created_utc, score, ups, downs, subreddit_id, permalink).
GOLDEN = [
    (DAY1, "a", "1356998400.0", "100", "6000", "5900", "t5_x", "/a"),      # first second of 2013
    (DAY1, "b", "1388534399.0", "2000", "-8000", "-6000", "t5_y", "/b"),   # last second of 2013, negative votes
    (DAY1, "c", "1388534400.0", "9000", "15000", "6000", "t5_x", "/c"),    # first second of 2014
    (DAY1, "d", "1356998399.0", "9000", "15000", "6000", "t5_x", "/d"),    # last second of 2012
    (DAY1, "e", "1370000000.0", "7000", "5000", "6000", "t5_z", "/e"),     # ups on the bound
    (DAY1, "f", "1370000000.0", "10000", "15001", "5001", "t5_x", "/f"),   # gap on the bound
    (DAY1, "g", "1370000000.0", "9999", "15000", "5001", "t5_w", "/g"),    # gap just inside
    (DAY1, "h", "1370000000.0", "7000", "6000", "5000", "t5_z", "/h"),     # downs on the bound
    (DAY2, "a", "1388534400.0", "3000", "9000", "6000", "t5_moved", "/a2"),  # known id now dated 2014
    (DAY2, "g", "1370000000.0", "14999", "20000", "5001", "t5_w", "/g"),   # update leaves the report
    (DAY2, "i", "1375000000.0", "2000", "8000", "6000", "t5_v", "/i"),     # new; ties with b
    (DAY2, "j", "1400000000.0", "9000", "15000", "6000", "t5_v", "/j"),    # new but from 2014
]


def golden_rows(spark):
    rows = [
        raw_row(d, id=i, created_utc=c, score=s, ups=u, downs=dn, subreddit_id=sub, permalink=p)
        for d, i, c, s, u, dn, sub, p in GOLDEN
    ]
    return C.clean_dumps(raw_frame(spark, rows))


def as_rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_two_day_golden_scenario(spark):
    history = golden_rows(spark)
    table = spark.createDataFrame([], YEAR_SCHEMA)
    reports = []
    for day in (DAY1, DAY2):
        picks = U.load_picks(history.where(F.col("load_date") == day), [2013])
        table = U.upsert_year(table, picks, 2013)
        reports.append([tuple(r) for r in R.top_contested(table).collect()])
    ts = dt.datetime
    assert as_rows(table, ["id", "created_utc", "score", "ups", "downs", "subreddit_id", "permalink"]) == [
        ("a", ts(2013, 1, 1), 3000, 9000, 6000, "t5_x", "/a"),
        ("b", ts(2013, 12, 31, 23, 59, 59), 2000, 8000, 6000, "t5_y", "/b"),
        ("e", ts(2013, 5, 31, 11, 33, 20), 7000, 5000, 6000, "t5_z", "/e"),
        ("f", ts(2013, 5, 31, 11, 33, 20), 10000, 15001, 5001, "t5_x", "/f"),
        ("g", ts(2013, 5, 31, 11, 33, 20), 14999, 20000, 5001, "t5_w", "/g"),
        ("h", ts(2013, 5, 31, 11, 33, 20), 7000, 6000, 5000, "t5_z", "/h"),
        ("i", ts(2013, 7, 28, 8, 26, 40), 2000, 8000, 6000, "t5_v", "/i"),
    ]
    assert reports == [
        [("t5_w", 9999), ("t5_y", 2000), ("t5_x", 100)],
        [("t5_x", 3000), ("t5_v", 2000), ("t5_y", 2000)],
    ]


def test_duplicate_ids_in_one_load(spark):
    rows = [
        raw_row(DAY1, id="n", created_utc="1370000000", score="1", subreddit_id="t5_a", permalink="/n1"),
        raw_row(DAY1, id="n", created_utc="1370000000", score="2", subreddit_id="t5_a", permalink="/n2"),
        raw_row(DAY1, id="k", created_utc="1370000000", score="1", subreddit_id="t5_a", permalink="/k"),
        raw_row(DAY1, id="k", created_utc="1370000000", score="2", subreddit_id="t5_a", permalink="/k"),
        raw_row(DAY1, id="", created_utc="1370000000", score="4", subreddit_id="", permalink=""),
    ]
    batch = C.clean_dumps(raw_frame(spark, rows))
    target = spark.createDataFrame(
        [(dt.datetime(2013, 1, 5), 0, 0, 0, "/k", "k", "t5_a")], YEAR_SCHEMA
    )
    out = U.upsert_year(target, U.load_picks(batch, [2013]), 2013)
    got = {r.id: (r.score, r.permalink) for r in out.collect()}
    assert got == {"k": (2, "/k"), "n": (2, "/n2"), "": (4, "")}


def test_update_keeps_fixed_columns_and_counts_rows(spark):
    history = golden_rows(spark)
    picks = U.load_picks(history.where(F.col("load_date") == DAY1), [2013])
    first = U.upsert_year(spark.createDataFrame([], YEAR_SCHEMA), picks, 2013)
    picks2 = U.load_picks(history.where(F.col("load_date") == DAY2), [2013])
    matched = U.update_matched(first, picks2)
    assert matched.where("matched").count() == 2
    fresh = U.new_posts(first, picks2, 2013)
    assert [r.id for r in fresh.collect()] == ["i"]
    audit = U.upsert_audit(U.tag_year(first, 2013), picks2, [2013]).first()
    assert (audit.before, audit.matched, audit.changed, audit.inserted, audit.untouched, audit.after) == (6, 2, 2, 1, 4, 7)


def test_replay_is_idempotent_and_resumes(spark, workdir):
    history = golden_rows(spark)
    wh = Warehouse(spark, workdir)
    wh.years.publish(spark.createDataFrame([], YEAR_SCHEMA).withColumn("year", F.lit(2013)), [2013])
    assert replay(wh, history, "load_date", [DAY1], [2013]) == [DAY1]
    # A restart that sees both days applies only the unapplied one.
    assert replay(wh, history, "load_date", [DAY1, DAY2], [2013]) == [DAY2]
    assert replay(wh, history, "load_date", [DAY1, DAY2], [2013]) == []
    final = wh.years.read(2013)
    assert final.count() == 7
    assert final.where("id = 'g'").first().score == 14999


def test_closed_form_replay_equals_date_by_date(spark, sf001, workdir):
    from postledger.plans.jobs import Warehouse, replay
    from postledger.plans.upserts import seed_snapshots
    from postledger.sources.tables import dump_dates, read_dumps, read_year_posts

    years = [2012, 2013, 2014]
    rows = C.clean_dumps(read_dumps(spark, sf001))
    table = read_year_posts(spark, sf001)
    closed = U.union_years(U.replay_final({y: U.year_rows(table, y) for y in years}, rows, years))
    wh = Warehouse(spark, workdir)
    seed_snapshots(wh.years, table, years)
    replay(wh, rows, "load_date", dump_dates(read_dumps(spark, sf001)), years)
    stepwise = wh.years.read_all(years)
    assert sorted(map(tuple, closed.collect())) == sorted(map(tuple, stepwise.collect()))


def test_closed_form_golden(spark):
    history = golden_rows(spark)
    final = U.replay_final({2013: spark.createDataFrame([], YEAR_SCHEMA)}, history, [2013])[2013]
    got = {r.id: (r.score, r.ups, r.downs, r.subreddit_id) for r in final.collect()}
    assert got == {
        "a": (3000, 9000, 6000, "t5_x"), "b": (2000, 8000, 6000, "t5_y"), "e": (7000, 5000, 6000, "t5_z"),
        "f": (10000, 15001, 5001, "t5_x"), "g": (14999, 20000, 5001, "t5_w"), "h": (7000, 6000, 5000, "t5_z"),
        "i": (2000, 8000, 6000, "t5_v"),
    }


def test_daily_run_rerun_is_idempotent(spark, workdir):
    from postledger.plans.jobs import Warehouse, run_day

    rows = [
        raw_row(DAY1, id="x", created_utc="1370000000", score="5", ups="6000", downs="5500", subreddit_id="t5_a"),
        raw_row(DAY1, id="x", created_utc="1400000000", score="10", ups="7000", downs="5500", subreddit_id="t5_a"),
    ]
    dumps = raw_frame(spark, rows)
    wh = Warehouse(spark, workdir)
    wh.years.publish(spark.createDataFrame([], YEAR_SCHEMA).withColumn("year", F.lit(2013)), [2013])
    first = sorted(map(tuple, run_day(wh, dumps, DAY1, [2013]).collect()))
    table1 = sorted(map(tuple, wh.years.read(2013).collect()))
    second = sorted(map(tuple, run_day(wh, dumps, DAY1, [2013]).collect()))
    assert first == second == [(2013, "t5_a", 5)]
    assert sorted(map(tuple, wh.years.read(2013).collect())) == table1
    assert wh.history.read().count() == 2
