"""The physical plans keep the shape the jobs rely on at scale."""

import contextlib
import io

from postledger.plans import cleaning, reports


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_pushes_vote_filters_and_uses_top_n(spark, sf001):
    p = plan(reports.top_contested_communities(spark, sf001))
    assert "TakeOrderedAndProject" in p
    assert "GreaterThan(ups,5000)" in p and "GreaterThan(downs,5000)" in p
    assert "created_utc" in p and "GreaterThanOrEqual(created_utc" in p


def test_cleaning_is_one_narrow_stage_without_python(spark, sf001):
    p = plan(cleaning.clean_dump_rows(spark, sf001))
    assert "Exchange" not in p
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_multi_year_merge_reads_the_load_once(spark, sf001):
    from pyspark.sql import functions as F

    from postledger.operators import upsert as U
    from postledger.plans.upserts import DEFAULT_LOAD, history_load
    from postledger.sources.tables import read_year_posts, with_year

    years = [2012, 2013, 2014]
    picks = U.load_picks(history_load(spark, sf001, DEFAULT_LOAD), years)
    tagged = with_year(read_year_posts(spark, sf001)).where(F.col("year").isin(*years))
    p = plan(U.upsert_years_tagged(tagged, picks, years))
    physical = p.split("== Physical Plan ==")[-1].split("\n\n")[0]
    assert physical.count("Scan parquet") == 2
    assert physical.count("SortMergeJoin") + physical.count("HashJoin") == 1
    assert "PartitionFilters" in p or "EqualTo(load_date" in p
    # One exchange per side, both on id: the load's aggregation and the year rows' grouping; the join adds none.
    assert physical.count("Exchange") == 2
    assert p.count("Arguments: hashpartitioning(id") == 2


def test_load_write_does_not_multiply_files_by_input_tasks(spark, sf001, workdir):
    """A load read by many tasks still writes about one file per creation month."""
    import glob

    from pyspark.sql import functions as F

    from postledger.operators import cleaning as C
    from postledger.sources.history_store import HistoryStore
    from postledger.sources.tables import read_dumps

    dumps = read_dumps(spark, sf001)
    day = dumps.agg(F.max("dump_date")).first()[0]
    rows = C.clean_dumps(dumps.where(F.col("dump_date") == day).repartition(8))
    store = HistoryStore(spark, f"{workdir}/history")
    store.replace_load(rows, day)
    months = store.load(day).select("created_month").distinct().count()
    files = glob.glob(f"{workdir}/history/*/load_date={day.isoformat()}/*/*.parquet")
    assert months <= len(files) <= months + 8
    assert store.load(day).count() == rows.count()


def test_legacy_ingest_joins_small_tables_by_broadcast(spark, sf001):
    """Block offsets and written batches are small derived tables: both joins broadcast them."""
    physical = plan(cleaning.legacy_compatible_ingest(spark, sf001, chunk_rows=50)).split("\n\n")[0]
    assert physical.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in physical
