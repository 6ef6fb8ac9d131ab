"""Streaming jobs: results equal the batch jobs, and a restart neither loses nor repeats rows."""

import datetime as dt

from pyspark.sql import functions as F

from postledger.operators import cleaning as C
from postledger.plans.jobs import Warehouse, ingest_all, ingest_day, run_day, write_days
from postledger.sources.tables import dump_dates, read_dumps
from postledger.streaming import dumps as S
from helpers import raw_frame, raw_row


def land(dumps, root, days):
    for day in days:
        rows = dumps.where(F.col("dump_date") == F.lit(day)).drop("dump_date").coalesce(1)
        rows.write.mode("overwrite").parquet(f"{root}/dump_date={day.isoformat()}")


def land_in_parts(spark, rows, root, parts):
    for part in parts:
        for day in sorted({r[0] for r in rows}):
            own = raw_frame(spark, [r for i, r in enumerate(rows) if r[0] == day and i % 4 == part])
            own.drop("dump_date").coalesce(1).write.mode("append").parquet(f"{root}/dump_date={day.isoformat()}")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_ingest_restarts_without_loss_or_duplicates(spark, data_dir, workdir):
    dumps = read_dumps(spark, f"{data_dir}/sf0.001")
    days = dump_dates(dumps)
    landing, checkpoint = f"{workdir}/landing", f"{workdir}/checkpoint"
    wh = Warehouse(spark, f"{workdir}/wh")
    land(dumps, landing, days[:5])
    S.stream_ingest(spark, landing, wh, checkpoint)
    assert set(wh.history.loads()) == set(days[:5])
    # New files land after the stop; the restarted query picks up only those.
    land(dumps, landing, days[5:])
    S.stream_ingest(spark, landing, wh, checkpoint)
    got = wh.history.read().drop("created_month")
    assert rows_of(got) == rows_of(C.clean_dumps(dumps))


def test_stream_community_counts_across_restart(spark, data_dir, workdir):
    dumps = read_dumps(spark, f"{data_dir}/sf0.001")
    days = dump_dates(dumps)
    land(dumps, f"{workdir}/landing", days[:4])
    S.stream_community_counts(spark, f"{workdir}/landing", f"{workdir}/state", f"{workdir}/ck")
    land(dumps, f"{workdir}/landing", days[4:])
    S.stream_community_counts(spark, f"{workdir}/landing", f"{workdir}/state", f"{workdir}/ck")
    clean = C.clean_dumps(dumps)
    want = clean.groupBy("subreddit_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_posts"),
        F.min("load_date").alias("first_date"), F.max("load_date").alias("last_date"),
    )
    assert rows_of(S.community_counts(spark, f"{workdir}/state")) == rows_of(want)
    assert dt.date(2021, 1, 18) in days


DAYS = [dt.date(2021, 1, 18), dt.date(2021, 1, 19)]


def posts_of_two_days():
    """Made-up posts: each day brings eight, of which four are known from the day before with other scores."""
    return [
        raw_row(day, id=f"p{4 * d + i}", subreddit_id="t5_a", permalink=f"/r/a/{4 * d + i}", score=str(10 * d + i), ups="1", downs="1")
        for d, day in enumerate(DAYS) for i in range(8)
    ]


def expected_scores():
    return {f"p{i}": i for i in range(4)} | {f"p{4 + i}": 10 + i for i in range(8)}


def test_dates_that_arrive_in_several_files_are_whole_after_a_restart(spark, workdir):
    rows, landing = posts_of_two_days(), f"{workdir}/landing"
    wh, ingested = Warehouse(spark, f"{workdir}/wh"), Warehouse(spark, f"{workdir}/ingested")
    for parts in ((0, 1), (2, 3)):
        land_in_parts(spark, rows, landing, parts)
        S.stream_ingest(spark, landing, ingested, f"{workdir}/ck1", files_per_batch=1)
        S.stream_upsert(spark, landing, wh, [2013], f"{workdir}/ck2", report_path=f"{workdir}/report", files_per_batch=3)
    assert ingested.history.read().count() == 16
    assert {r.id: r.score for r in wh.years.read(2013).collect()} == expected_scores()
    assert spark.read.parquet(f"{workdir}/report").count() == 0


def test_dates_of_a_batch_are_stored_together(spark, workdir):
    wh, landing = Warehouse(spark, f"{workdir}/wh"), f"{workdir}/landing"
    land_in_parts(spark, posts_of_two_days(), landing, range(4))
    S.stream_ingest(spark, landing, wh, f"{workdir}/ck")
    assert wh.history.loads() == sorted(DAYS[:2]) and wh.history.read().count() == 16
    assert len({e.folder for e in wh.history.current().values()}) == 1


def test_dedupe_keeps_rows_of_a_date_from_all_its_files(spark, workdir):
    rows, landing, out = posts_of_two_days() * 2, f"{workdir}/landing", S.distinct_rows(spark, f"{workdir}/out")
    # The first day's last files come after those of the second.
    for own, parts in ((rows[:8], (0, 1)), (rows[8:16] * 2, range(4)), (rows[:8] * 2, (2, 3))):
        land_in_parts(spark, own, landing, parts)
        S.stream_dedupe(spark, landing, out, f"{workdir}/ck", files_per_batch=1)
    assert rows_of(out.read()) == rows_of(raw_frame(spark, posts_of_two_days()))


def test_rerun_of_an_earlier_day_keeps_later_days(spark, workdir):
    wh = Warehouse(spark, f"{workdir}/wh")
    dumps = raw_frame(spark, posts_of_two_days())
    for day in (DAYS[0], DAYS[1], DAYS[0], DAYS[1]):
        run_day(wh, dumps, day, [2013])
        if day == DAYS[0] and len(wh.history.loads()) == 2:
            assert {r.id: r.score for r in wh.years.read(2013).collect()} == expected_scores()
    assert {r.id: r.score for r in wh.years.read(2013).collect()} == expected_scores()
    assert wh.years.state()[2013][1] == set(DAYS)


def test_corrected_dump_replaces_months_and_rejects_of_a_day(spark, workdir):
    wh = Warehouse(spark, f"{workdir}/wh")
    bad = [raw_row(DAYS[0], id="bad", score="12x"), raw_row(DAYS[0], id="old", created_utc="1200000000.0")]
    write_days(wh, raw_frame(spark, [*posts_of_two_days(), *bad]), [DAYS[0]])  # as left by a run that stopped before its commit
    assert not wh.history.loads() and wh.read_quarantine().count() == 0
    ingest_all(wh, raw_frame(spark, [*posts_of_two_days(), *bad]))
    assert wh.read_quarantine().count() == 1 and wh.history.read().count() == 17
    ingest_day(wh, raw_frame(spark, posts_of_two_days()), DAYS[0])
    assert wh.read_quarantine().count() == 0 and wh.history.read().count() == 16
