"""Jobs over loads: the history table, accepted dump rows, and the year tables' keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postledger.functions.parsing import month_key, year_of
from postledger.operators import cleaning as C
from postledger.operators import history as H
from postledger.operators import quality as Q
from postledger.operators import related as R
from postledger.schema import DEFAULT_YEARS, HISTORY_COLUMNS
from postledger.sources.tables import read_dumps, read_history, read_year_posts, with_year


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_dumps(read_dumps(spark, folder))


def _all_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history and the accepted dump rows as one set of loads."""
    return read_history(spark, folder).select(*HISTORY_COLUMNS).unionByName(_clean(spark, folder))


def distinct_load_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Loads held in the history table, ascending, with their row counts."""
    return Q.load_row_counts(read_history(spark, folder)).orderBy("load_date")


def repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: rows, distinct rows, repeats and the most copies of a row, exposing doubled loads."""
    return Q.repeated_loads(read_history(spark, folder))


def latest_post_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's state from the latest load that holds it."""
    return H.latest_state(read_history(spark, folder))


def vote_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How each post's counters changed since the previous dump it appeared in."""
    return H.vote_changes(_clean(spark, folder))


def vote_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned counters per post over history and dumps: one row per unchanged run of loads."""
    return H.vote_versions(_all_loads(spark, folder))


def post_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """When each post first arrived, how old it was then, and in how many loads it appears."""
    return H.first_seen(_all_loads(spark, folder))


def late_arrivals_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: posts seen for the first time, those over a year old, and future-dated ones."""
    return H.late_arrivals(H.first_seen(_all_loads(spark, folder)))


def community_directory(spark: SparkSession, folder: str) -> DataFrame:
    """A readable name for each community id, with its posts and first and last load."""
    return H.community_directory(_all_loads(spark, folder))


def related_communities(spark: SparkSession, folder: str) -> DataFrame:
    """For each community, the ten others most like it by the sites that their posts link to."""
    return R.related_communities(_all_loads(spark, folder))


def moved_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose creation time, community or permalink differ between dump rows."""
    return H.moved_posts(_clean(spark, folder))


def community_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per community and load: rows, distinct posts, vote totals and best score."""
    return _clean(spark, folder).groupBy("load_date", "subreddit_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_posts"),
        F.sum(F.col("ups").cast("bigint")).alias("sum_ups"),
        F.sum(F.col("downs").cast("bigint")).alias("sum_downs"),
        F.max("score").alias("max_score"),
    )


def monthly_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts per creation month and community over all dumps."""
    rows = _clean(spark, folder).select(month_key("created_utc").alias("created_month"), "subreddit_id", "id")
    return rows.groupBy("created_month", "subreddit_id").agg(F.count_distinct("id").alias("n_posts"))


def years_present(spark: SparkSession, folder: str) -> DataFrame:
    """Creation years in the dumps with rows, posts and first and last load."""
    rows = _clean(spark, folder)
    return rows.groupBy(year_of("created_utc").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_posts"),
        F.min("load_date").alias("first_load"),
        F.max("load_date").alias("last_load"),
    )


def duplicate_ids_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """Ids held more than once by one load's accepted rows, with how many versions they show."""
    return Q.duplicate_ids_per_load(_clean(spark, folder))


def duplicate_ids_year_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ids held more than once within one year's table."""
    return Q.duplicate_keys(with_year(read_year_posts(spark, folder)), ["year", "id"])


def cross_year_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Posts held in more than one year table, with their years and communities."""
    rows = with_year(read_year_posts(spark, folder))
    per_id = rows.groupBy("id").agg(
        F.array_sort(F.collect_set("year")).alias("years"),
        F.array_sort(F.collect_set("subreddit_id")).alias("subreddit_ids"),
    )
    return per_id.where(F.size("years") > 1)


def year_table_reconciliation(spark: SparkSession, folder: str, years=DEFAULT_YEARS) -> DataFrame:
    """Year tables against each post's latest history state: missing, extra, moved, stale or ok."""
    latest = H.latest_state(read_history(spark, folder)).select(
        "id", year_of("created_utc").cast("int").alias("h_year"),
        F.col("score").alias("h_score"), F.col("ups").alias("h_ups"), F.col("downs").alias("h_downs"),
    )
    table = with_year(read_year_posts(spark, folder)).where(F.col("year").isin(*years))
    t = table.join(latest, "id", "left")
    same_year = F.col("h_year") == F.col("year")
    differs = (F.col("score") != F.col("h_score")) | (F.col("ups") != F.col("h_ups")) | (F.col("downs") != F.col("h_downs"))
    status = (
        F.when(same_year & differs, "stale")
        .when(same_year, "ok")
        .when(F.col("h_year").isNotNull(), "moved")
        .otherwise("extra")
    )
    table_side = t.select(
        "year", "id", status.alias("status"),
        F.col("score").alias("table_score"),
        F.when(same_year, F.col("h_score")).alias("history_score"),
    )
    hist_years = latest.where(F.col("h_year").isin(*years))
    missing = hist_years.join(
        table.select(F.col("year").alias("h_year"), "id"), ["h_year", "id"], "left_anti"
    ).select(
        F.col("h_year").alias("year"), "id", F.lit("missing").alias("status"),
        F.lit(None).cast("int").alias("table_score"), F.col("h_score").alias("history_score"),
    )
    return table_side.unionByName(missing)
