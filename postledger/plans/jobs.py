"""End-to-end jobs with stored state: ingest, the daily run, replays and exports.

State lives in path-based tables under a working folder: the partitioned
history (`HistoryStore`), a quarantine of rejected rows, and versioned year
tables (`YearSnapshots`). One log says which files are current in all of them.
Every job can be rerun: a load is replaced, never appended twice, and a replay
resumes after the last load that the log lists.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postledger.operators import cleaning as C
from postledger.operators import erasure as E
from postledger.operators import report as R
from postledger.operators import upsert as U
from postledger.plans.upserts import seed_snapshots
from postledger.schema import DEFAULT_YEARS, RAW_COLUMNS
from postledger.session import new_workspace
from postledger.sources.commit_log import CommitLog, Entry, remove_own
from postledger.sources.csv_dumps import file_headers, new_columns, read_columns
from postledger.sources.history_store import HistoryStore, LoadTable, rejected_table
from postledger.sources.jdbc import export_table, read_table
from postledger.sources.large_csv import read_day_csv, read_large_csv
from postledger.sources.snapshots import YearSnapshots
from postledger.sources.tables import HISTORY, dump_dates, read_dumps, read_history, read_year_posts, table_path

DEFAULT_INGEST_DAY = dt.date(2021, 1, 25)
FEED_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("ups", T.IntegerType()),
        T.StructField("downs", T.IntegerType()),
        T.StructField("prev_score", T.IntegerType()),
        T.StructField("load_date", T.DateType()),
    ]
)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("score", T.IntegerType()),
    ]
)
DEFAULT_RUN_DAY = dt.date(2021, 1, 18)
REQUEST_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("requested", T.DateType())])
ERASED_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("source", T.StringType()), T.StructField("n_rows", T.LongType()), T.StructField("requested", T.DateType())]
)
#: Which columns each file had that others lack; one row for each file.
COLUMNS_SCHEMA = T.StructType(
    [
        T.StructField("dump_date", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("new_columns", T.ArrayType(T.StringType())),
        T.StructField("dropped_columns", T.ArrayType(T.StringType())),
    ]
)


class Warehouse:
    """The stored tables of one deployment: history, quarantine and year tables, which change together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/log")
        self.history = HistoryStore(spark, f"{self.root}/history", self.log)
        self.rejected = rejected_table(spark, f"{self.root}/quarantine", self.log)
        self.years = YearSnapshots(spark, f"{self.root}/years", self.log)
        self.reports = LoadTable(spark, f"{self.root}/reports", self.log, "reports", REPORT_SCHEMA, "run_date")
        self.columns = LoadTable(spark, f"{self.root}/columns", self.log, "columns", COLUMNS_SCHEMA, "dump_date")
        self.requests = LoadTable(spark, f"{self.root}/requests", self.log, "requests", REQUEST_SCHEMA, "requested")
        self.erased = LoadTable(spark, f"{self.root}/erased", self.log, "erased", ERASED_SCHEMA, "requested")

    def create_tables(self, year_posts: DataFrame | None, years) -> "Warehouse":
        """Fill the tables of years that do not exist yet from `year_posts`; a table without a commit is an empty one."""
        state = self.years.state()
        missing = [y for y in years if y not in state]
        if missing and year_posts is not None:
            seed_snapshots(self.years, year_posts, missing)
        return self

    def read_quarantine(self) -> DataFrame:
        return self.rejected.read()

    def without_erased(self, rows: DataFrame) -> DataFrame:
        """Rows of posts that nobody has asked to erase."""
        return E.other_posts(rows, self.requests.read().select("id")) if self.requests.loads() else rows

    def remove_unused(self) -> list[str]:
        """Remove replaced files that this process wrote; returns the paths of all others, for the deployment to remove.

        No job may be reading the tables as they were before.
        """
        tables = (self.history, self.rejected, self.years, self.reports, self.columns, self.requests, self.erased)
        return remove_own(self.spark, [path for table in tables for path in table.unused()])


def write_days(wh: Warehouse, dumps: DataFrame, days: list) -> list[Entry]:
    """Validate the dumps of some days and write their accepted and rejected rows, to be committed together.

    The validated rows are kept (memory, spilling to disk) between the two
    writes, so a dump is scanned and validated once; a lost executor's blocks
    are recomputed from the dump.
    """
    rows = wh.without_erased(dumps.where(F.col("dump_date").isin(days)))
    parsed = C.parse_dumps(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return wh.rejected.write(C.rejected_rows(parsed), days) + wh.history.write_months(C.accepted_rows(parsed), days)
    finally:
        parsed.unpersist()


def ingest_day(wh: Warehouse, dumps: DataFrame, day: dt.date) -> None:
    """Replace load `day` and its quarantined rows by those of its dump."""
    wh.log.commit(write_days(wh, dumps, [day]))


def daily_ingest(spark: SparkSession, folder: str, day: dt.date = DEFAULT_INGEST_DAY) -> DataFrame:
    """Ingest one day's dump into a partitioned history table; return that load as stored."""
    wh = Warehouse(spark, new_workspace(spark, "warehouse")).create_tables(None, [])
    ingest_day(wh, read_dumps(spark, folder), day)
    return wh.history.load(day)


def ingest_all(wh: Warehouse, dumps: DataFrame) -> list:
    """Ingest every dump date the history does not hold yet, in one pass; returns the dates ingested.

    Dates already present are skipped, so a rerun after a stop resumes
    without loading any date twice. Pending dates are validated together and
    become current together, each as its own load.
    """
    done = set(wh.history.loads())
    pending = [d for d in dump_dates(dumps) if d not in done]
    if pending:
        wh.log.commit(write_days(wh, dumps, pending))
    return pending


def ingest_all_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history plus every received dump date ingested on top, as the history now stands."""
    wh = Warehouse(spark, new_workspace(spark, "warehouse"))
    wh.history.take_over(table_path(folder, HISTORY))
    ingest_all(wh, read_dumps(spark, folder))
    return wh.history.read()


def month_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows per (load_date, created_month) folder of a freshly ingested history."""
    wh = Warehouse(spark, new_workspace(spark, "warehouse")).create_tables(None, [])
    ingest_all(wh, read_dumps(spark, folder))
    return wh.history.read().groupBy("load_date", "created_month").agg(F.count(F.lit(1)).alias("n_rows"))


def upsert_day(wh: Warehouse, day: dt.date, years, staged: list[Entry] = ()) -> None:
    """Merge the load of `day` into every year table and commit that with `staged`, other changes not current yet.

    The merge starts from the tables without this load and later ones, and
    then applies the later ones again, in date order. So a day can be rerun, or
    arrive late, and the tables are the same as if all days had come in order.
    """
    current = wh.years.state()
    applied = set().union(*(current.get(y, ("", set()))[1] for y in years))
    state, written = wh.years.state(before=day), []
    held = set().union(*(state.get(y, ("", set()))[1] for y in years))
    for load in sorted((applied | {day}) - held):
        picks = U.load_picks(wh.history.read([load], staged), years)
        written += wh.years.write(U.upsert_years_tagged(wh.years.read_all(years, state), picks, years), years, [load])
        state = {y: (written[-1].folder, set()) for y in years}
    wh.log.commit([*staged, *written])


def report_years(wh: Warehouse, years) -> DataFrame:
    """The top contested communities of each year, from the current tables."""
    state = wh.years.state()
    return reduce(DataFrame.unionByName, [R.top_contested(wh.years.read(y, state)).select(F.lit(y).cast("int").alias("year"), "*") for y in years])


def run_day(wh: Warehouse, dumps: DataFrame, day: dt.date, years) -> DataFrame:
    """One day: ingest the dump, upsert each year from that load, report each year.

    History, quarantine and year tables change together, or not at all if the
    run fails.
    """
    upsert_day(wh, day, years, write_days(wh, dumps, [day]))
    return report_years(wh, years)


def ingest_file(wh: Warehouse, path: str, day: dt.date) -> DataFrame:
    """Make one large CSV file the load of `day`; returns all its rows as text, with their lines and why any were refused.

    Refused rows go to quarantine with both. Running it again for the same day
    replaces the load.
    """
    raw = read_large_csv(wh.spark, path).withColumn("dump_date", F.lit(day))
    parsed = C.parse_dumps(wh.without_erased(raw), carry=("line",))
    rejected = parsed.where(F.size(C.REASONS) > 0).select("dump_date", *RAW_COLUMNS, C.REASONS, "line")
    wh.log.commit(wh.rejected.write(rejected, [day]) + wh.history.write_months(C.accepted_rows(parsed), [day]))
    return parsed.select("line", *RAW_COLUMNS, C.REASONS)


def ingest_changing_files(wh: Warehouse, exports: str) -> DataFrame:
    """Ingest CSV files whose columns differ from day to day; returns each file's new and dropped columns.

    `exports` holds a folder `dump_date=YYYY-MM-DD` for each day, which becomes
    its load. A column that a file lacks is missing in all its rows. A new one
    is kept as text, in history and quarantine; loads stored before stay as they
    are and read as null there. A file that lacks a column every row needs is
    refused with its name, and then no table changes.
    """
    headers = file_headers(wh.spark, exports)
    extra = tuple(new_columns(headers))
    day = lambda file: dt.date.fromisoformat(re.search(r"dump_date=([^/]+)", file)[1])
    changes = [(day(file), file, [c for c in extra if c in names], [c for c in RAW_COLUMNS if c not in names]) for file, names in headers.items()]
    days = sorted({c[0] for c in changes})
    raw = read_columns(wh.spark, exports, headers, [*RAW_COLUMNS, *extra]).withColumn("dump_date", F.col("dump_date").cast("date"))
    parsed = C.parse_dumps(wh.without_erased(raw.drop("source_file")), carry=extra).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = wh.rejected.write(C.rejected_rows(parsed, extra), days, extra=extra)
        written += wh.history.write_months(C.accepted_rows(parsed, extra), days, extra)
    finally:
        parsed.unpersist()
    wh.log.commit(written + wh.columns.write(wh.spark.createDataFrame(changes, COLUMNS_SCHEMA).coalesce(1), days))
    return wh.columns.read(days)


def run_csv_day(wh: Warehouse, exports: str, day: dt.date, years) -> DataFrame:
    """One day of a lasting deployment, from its CSV export to the reports.

    `exports` holds a folder `dump_date=YYYY-MM-DD` of CSV files for each day;
    only that of `day` is read. The tables in `wh` are created on the first
    day, and each further day adds its load and new year tables to them.
    """
    wh.create_tables(None, years)
    rows = read_day_csv(wh.spark, f"{exports.rstrip('/')}/dump_date={day.isoformat()}")
    return run_day(wh, rows.select(F.lit(day).alias("dump_date"), *RAW_COLUMNS), day, years)


def run_csv_days(wh: Warehouse, exports: str, days, years) -> DataFrame:
    """`run_csv_day` for several days, each building on the last; the ranked reports after every run, by `run_date`."""
    for day in days:
        run_csv_day(wh, exports, day, years)
        report = R.ranked_top_contested(wh.years.read_all(years)).select(F.lit(day).alias("run_date"), "*")
        wh.log.commit(wh.reports.write(report.coalesce(1), [day]))
    return wh.reports.read(days)


def daily_run(spark: SparkSession, folder: str, day: dt.date = DEFAULT_RUN_DAY, years=(2013,)) -> DataFrame:
    """The daily entry point: create tables, ingest the day, upsert each year, report each year."""
    wh = Warehouse(spark, new_workspace(spark, "warehouse")).create_tables(read_year_posts(spark, folder), years)
    wh.history.take_over(table_path(folder, HISTORY))
    return run_day(wh, read_dumps(spark, folder), day, years)


def replay(wh: Warehouse, batches: DataFrame, date_col: str, dates, years, feed_path: str | None = None) -> list:
    """Apply loads in date order to the year tables, one published version per date.

    Dates the log already lists for every year are skipped, so a restart
    resumes at the first unfinished date and never applies one twice. With
    `feed_path`, each date's inserts and counter changes are appended there.
    """
    state = wh.years.state()
    done = set.intersection(*[state.get(y, ("", set()))[1] for y in years]) if years else set()
    todo = [d for d in sorted(dates) if d not in done]
    for day in todo:
        batch = batches.where(F.col(date_col) == F.lit(day))
        picks = U.load_picks(batch, years)
        before = {y: wh.years.read(y, state) for y in years}
        if feed_path is not None:
            feed = None
            for y in years:
                part = U.change_feed(before[y], picks, y)
                feed = part if feed is None else feed.unionByName(part)
            feed.write.mode("overwrite").parquet(f"{feed_path}/load_date={day.isoformat()}")
        merged = U.upsert_years_tagged(wh.years.read_all(years, state), picks, years)
        wh.years.publish(merged, years, day, state)
    return todo


def _backfill(spark: SparkSession, folder: str, years, with_feed: bool = False) -> tuple[Warehouse, str]:
    wh = Warehouse(spark, new_workspace(spark, "warehouse")).create_tables(read_year_posts(spark, folder), years)
    dumps = read_dumps(spark, folder)
    ingest_all(wh, dumps)
    feed_path = f"{wh.root}/change_feed" if with_feed else None
    history = wh.history.read()
    replay(wh, history, "load_date", dump_dates(dumps), years, feed_path)
    return wh, feed_path


def backfill_dumps(spark: SparkSession, folder: str, years=DEFAULT_YEARS) -> DataFrame:
    """Replay every received dump day in order through ingest and upsert; the final year tables."""
    wh, _ = _backfill(spark, folder, years)
    return wh.years.read_all(years)


def replayed_year_tables(spark: SparkSession, folder: str, years=DEFAULT_YEARS) -> DataFrame:
    """Year tables after every received dump date is applied in order, in closed form (no per-date loop)."""
    table = read_year_posts(spark, folder)
    final = U.replay_final({y: U.year_rows(table, y) for y in years}, C.clean_dumps(read_dumps(spark, folder)), years)
    return U.union_years(final)


def report_after_backfill(spark: SparkSession, folder: str, years=DEFAULT_YEARS) -> DataFrame:
    """The flagship report, ranked, for each year on the tables after replaying all dumps.

    The replayed tables come from the closed form, which equals the per-date
    backfill (checked in the tests) at the cost of one aggregation and one
    join per year instead of one merge and snapshot per date.
    """
    return R.ranked_top_contested(replayed_year_tables(spark, folder, years))


def year_table_change_feed(spark: SparkSession, folder: str, years=DEFAULT_YEARS) -> DataFrame:
    """Every insert and counter change the dump replay makes to the year tables, per day."""
    wh, feed_path = _backfill(spark, folder, years, with_feed=True)
    return spark.read.schema(FEED_SCHEMA).parquet(feed_path).select(*FEED_SCHEMA.fieldNames()[-1:], *FEED_SCHEMA.fieldNames()[:-1])


def replay_history_upserts(spark: SparkSession, folder: str, years=DEFAULT_YEARS) -> DataFrame:
    """Rebuild the year tables by applying every stored history load, once each, in date order."""
    wh = Warehouse(spark, new_workspace(spark, "warehouse")).create_tables(read_year_posts(spark, folder), years)
    history = read_history(spark, folder)
    dates = [r[0] for r in history.select("load_date").distinct().collect()]
    replay(wh, history, "load_date", dates, years)
    return wh.years.read_all(years)


def jdbc_export_year_table(
    spark: SparkSession, folder: str, year: int = 2013, url: str | None = None, table: str = "posts_year"
) -> DataFrame:
    """Copy one year's table into a relational table with batched inserts; read it back."""
    url = url or f"jdbc:derby:memory:{new_workspace(spark, 'db').rsplit('/', 1)[-1]};create=true"
    rows = U.year_rows(read_year_posts(spark, folder), year)
    export_table(rows, url, table)
    return read_table(spark, url, table)
