"""Reports over the year tables: the flagship top-ten and its building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postledger.operators import history as H
from postledger.operators import report as R
from postledger.operators.upsert import year_rows
from postledger.sources.tables import read_history, read_year_posts, with_year

DEFAULT_YEAR = 2013


def top_contested_communities(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Flagship: the ten communities whose best contested post of `year` scores highest."""
    return R.top_contested_for_year(read_year_posts(spark, folder), year)


def contested_posts(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The year's posts with both vote counts above 5000 and less than 10000 apart."""
    return R.filter_contested(year_rows(read_year_posts(spark, folder), year))


def max_score_by_community(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Highest score and post count per community in one year's table, before any vote filter."""
    rows = year_rows(read_year_posts(spark, folder), year)
    return rows.groupBy("subreddit_id").agg(F.max("score").alias("score"), F.count(F.lit(1)).alias("n_posts"))


def top_contested_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report for every year present in the year tables, ranked 1 to 10."""
    return R.ranked_top_contested(with_year(read_year_posts(spark, folder)))


def report_from_history(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The flagship report computed from each post's latest history state instead of the year table."""
    latest = H.latest_state(read_history(spark, folder))
    return R.top_contested_for_year(latest, year)


def score_quantiles_per_community(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per (year, community): post count and approximate median, 90th and 99th percentile score.

    percentile_approx keeps a bounded sketch per group and merges partial
    sketches, so a hot community is never gathered into one task.
    """
    rows = with_year(read_year_posts(spark, folder))
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("year", "subreddit_id").agg(F.count(F.lit(1)).alias("n_posts"), q.alias("__q")).select(
        "year", "subreddit_id", "n_posts",
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"),
    )
