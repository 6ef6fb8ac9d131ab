"""The flagship report: communities ranked by their best contested post.

A post is contested when both vote counts exceed `min_votes` and they differ
by less than `max_gap`. Each community's score is the highest score among its
contested posts; the report keeps the `k` highest, ties broken by community id.

Plan: the vote bounds reach the Parquet scan as pushed filters, the per
community maximum is a partial aggregation (one row per community per task
before the shuffle), and the final order + limit is a TakeOrderedAndProject,
so no global sort runs. Per-year top-k uses a row_number filter, which Spark
turns into a per-partition group limit before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postledger.operators.upsert import year_rows

MIN_VOTES = 5000
MAX_GAP = 10000
TOP_K = 10


def filter_contested(df: DataFrame, min_votes: int = MIN_VOTES, max_gap: int = MAX_GAP) -> DataFrame:
    """Rows whose ups and downs both exceed min_votes and differ by less than max_gap."""
    gap = F.abs(F.col("ups").cast("bigint") - F.col("downs").cast("bigint"))
    return df.where((F.col("ups") > min_votes) & (F.col("downs") > min_votes) & (gap < max_gap))


def max_score_by_group(df: DataFrame, key: str = "subreddit_id") -> DataFrame:
    return df.groupBy(key).agg(F.max("score").alias("score"))


def top_k(df: DataFrame, by: str = "score", key: str = "subreddit_id", k: int = TOP_K) -> DataFrame:
    """The k rows with the highest `by`, ties broken by `key` ascending."""
    return df.orderBy(F.col(by).desc_nulls_first(), F.col(key).asc()).limit(k)


def top_contested(
    year_table: DataFrame,
    min_votes: int = MIN_VOTES,
    max_gap: int = MAX_GAP,
    k: int = TOP_K,
) -> DataFrame:
    """Top k communities of one year table by their best contested post."""
    contested = filter_contested(year_table.select("subreddit_id", "score", "ups", "downs"), min_votes, max_gap)
    return top_k(max_score_by_group(contested), k=k).select("subreddit_id", "score")


def top_contested_for_year(table: DataFrame, year: int, **kw) -> DataFrame:
    return top_contested(year_rows(table, year), **kw)


def ranked_top_contested(
    tagged: DataFrame,
    min_votes: int = MIN_VOTES,
    max_gap: int = MAX_GAP,
    k: int = TOP_K,
) -> DataFrame:
    """Per `year` of a year-tagged table: rank 1..k of its top contested communities."""
    best = (
        filter_contested(tagged.select("year", "subreddit_id", "score", "ups", "downs"), min_votes, max_gap)
        .groupBy("year", "subreddit_id")
        .agg(F.max("score").alias("score"))
    )
    w = Window.partitionBy("year").orderBy(F.col("score").desc_nulls_first(), F.col("subreddit_id").asc())
    return (
        best.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(F.col("year").cast("int"), F.col("rank").cast("int"), "subreddit_id", "score")
    )
