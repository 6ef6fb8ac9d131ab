"""Which rows belong to posts that someone asked to erase.

A row belongs to a post by its id or by the id in its own link, as either may
be damaged. Ids compare without leading and trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postledger.functions.parsing import link_id


def requested_ids(requests: DataFrame) -> DataFrame:
    """The ids to erase, each once; an empty id names no post."""
    return requests.select(F.trim("id").alias("id")).where(F.col("id") != "").distinct()


def other_posts(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows that belong to none of `ids`, repeats included."""
    wanted = ids.select(F.col("id").alias("__post"))
    for own in (F.trim("id"), F.trim(link_id())):
        rows = rows.withColumn("__post", own).join(wanted, "__post", "left_anti").drop("__post")
    return rows


def rows_per_post(rows: DataFrame, ids: DataFrame, *by: str) -> DataFrame:
    """How many rows belong to each of `ids`, by further columns: id, those columns, n_rows."""
    both = F.array_distinct(F.array(F.trim("id"), F.trim(link_id())))
    return rows.select(F.explode(both).alias("id"), *by).groupBy("id", *by).agg(F.count(F.lit(1)).alias("n_rows")).join(ids, "id", "left_semi")
