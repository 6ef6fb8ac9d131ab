"""Upsert jobs: merge one history load into the year tables, and each half of the merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postledger.operators import upsert as U
from postledger.schema import DEFAULT_YEARS
from postledger.session import new_workspace
from postledger.sources.snapshots import YearSnapshots
from postledger.sources.tables import read_history, read_year_posts, with_year

DEFAULT_YEAR = 2013
DEFAULT_LOAD = dt.date(2021, 1, 12)


def history_load(spark: SparkSession, folder: str, day: dt.date) -> DataFrame:
    return read_history(spark, folder).where(F.col("load_date") == F.lit(day))


def _target(spark: SparkSession, folder: str, year: int) -> DataFrame:
    return U.year_rows(read_year_posts(spark, folder), year)


def seed_snapshots(store: YearSnapshots, year_posts: DataFrame, years) -> YearSnapshots:
    """Year tables as a store's first snapshot: year_posts split by year of created_utc."""
    tagged = with_year(year_posts).where(F.col("year").isin(*years))
    store.publish(tagged, years)
    return store


def new_year_tables(spark: SparkSession, folder: str, years) -> YearSnapshots:
    return seed_snapshots(YearSnapshots(spark, new_workspace(spark, "year-tables")), read_year_posts(spark, folder), years)


def daily_upsert(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, day: dt.date = DEFAULT_LOAD
) -> DataFrame:
    """Merge load `day` of history into the table of `year` and publish it as a new snapshot."""
    store = new_year_tables(spark, folder, [year])
    batch = history_load(spark, folder, day)
    merged = U.upsert_year(store.read(year), U.load_picks(batch, [year]), year)
    store.publish(U.tag_year(merged, year), [year], day)
    return store.read(year)


def multi_year_upsert(
    spark: SparkSession, folder: str, years=DEFAULT_YEARS, day: dt.date = DEFAULT_LOAD
) -> DataFrame:
    """Merge load `day` into every configured year table; the load is aggregated once for all years."""
    store = new_year_tables(spark, folder, years)
    state = store.state()
    picks = U.load_picks(history_load(spark, folder, day), years)
    merged = U.upsert_years_tagged(store.read_all(years, state), picks, years)
    store.publish(merged, years, day)
    return store.read_all(years)


def update_matched(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, day: dt.date = DEFAULT_LOAD
) -> DataFrame:
    """The update half: year-table rows with counters refreshed from load `day`, flagged when matched."""
    picks = U.load_picks(history_load(spark, folder, day))
    return U.update_matched(_target(spark, folder, year), picks)


def new_posts_for_year(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, day: dt.date = DEFAULT_LOAD
) -> DataFrame:
    """The anti-join half: posts of `year` in load `day` that the year table lacks."""
    picks = U.load_picks(history_load(spark, folder, day), [year])
    return U.new_posts(_target(spark, folder, year), picks, year)


def insert_new(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, day: dt.date = DEFAULT_LOAD
) -> DataFrame:
    """The insert half alone: the year table plus the load's unseen posts of the year."""
    picks = U.load_picks(history_load(spark, folder, day), [year])
    return U.insert_new(_target(spark, folder, year), picks, year)


def upsert_audit(
    spark: SparkSession, folder: str, years=DEFAULT_YEARS, day: dt.date = DEFAULT_LOAD
) -> DataFrame:
    """Per year: rows before, matched, changed, inserted, untouched and after one day's upsert."""
    picks = U.load_picks(history_load(spark, folder, day), years)
    table = with_year(read_year_posts(spark, folder)).where(F.col("year").isin(*years))
    return U.upsert_audit(table, picks, years)
