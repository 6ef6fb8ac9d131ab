"""Per-post views over the load history: latest state, changes, versions, arrival.

All of these first reduce rows to one state per (id, load_date) with a
partial aggregation, which bounds every later per-id group by the number of
loads, whatever the number of raw rows of a hot id. Windows then run over ids
that are already co-partitioned by the aggregation's shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postledger.schema import PICK_ORDER

STATE = "__state"


def load_states(rows: DataFrame) -> DataFrame:
    """One row per (id, load_date): the greatest row of that load by the pick order."""
    return rows.groupBy("id", "load_date").agg(F.max(F.struct(*PICK_ORDER)).alias(STATE))


def _state_columns() -> list:
    return [F.col(f"{STATE}.{c}").alias(c) for c in PICK_ORDER]


def latest_state(history: DataFrame) -> DataFrame:
    """Every post's row from the latest load holding it (greatest row within that load).

    A single aggregation: the maximum of (load_date, pick order...) is the
    greatest row of the latest load.
    """
    best = F.max(F.struct("load_date", *PICK_ORDER)).alias("__s")
    return history.groupBy("id").agg(best).select(
        "id",
        F.col("__s.load_date").alias("load_date"),
        *[F.col(f"__s.{c}").alias(c) for c in ("created_utc", "score", "ups", "downs", "permalink", "subreddit_id")],
    )


def vote_changes(rows: DataFrame) -> DataFrame:
    """Per (id, load) with an earlier load: counters and their change since that load."""
    s = load_states(rows).select("id", "load_date", *_state_columns())
    w = Window.partitionBy("id").orderBy("load_date")
    prev = {c: F.lag(c).over(w) for c in ("load_date", "score", "ups", "downs")}
    return (
        s.select(
            "id", "load_date",
            prev["load_date"].alias("prev_load_date"),
            "score", "ups", "downs",
            *[(F.col(c).cast("bigint") - prev[c].cast("bigint")).alias(f"d_{c}") for c in ("score", "ups", "downs")],
        )
        .where(F.col("prev_load_date").isNotNull())
    )


def vote_versions(rows: DataFrame) -> DataFrame:
    """Type-2 history of counters: one row per run of loads with equal (score, ups, downs).

    valid_to is the first load of the next version (NULL for the current one).
    A return to earlier values starts a new version.
    """
    s = load_states(rows).select("id", "load_date", *_state_columns())
    w = Window.partitionBy("id").orderBy("load_date")
    same = (
        (F.lag("score").over(w) == F.col("score"))
        & (F.lag("ups").over(w) == F.col("ups"))
        & (F.lag("downs").over(w) == F.col("downs"))
    )
    starts = s.withColumn("__new", F.when(same, 0).otherwise(1))
    numbered = starts.withColumn("__v", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.groupBy("id", "__v").agg(
        F.min("load_date").alias("valid_from"),
        F.first("score").alias("score"),
        F.first("ups").alias("ups"),
        F.first("downs").alias("downs"),
        F.count(F.lit(1)).alias("n_loads"),
    )
    wv = Window.partitionBy("id").orderBy("valid_from")
    return versions.select(
        "id", "valid_from",
        F.lead("valid_from").over(wv).alias("valid_to"),
        "score", "ups", "downs", "n_loads",
    )


def first_seen(rows: DataFrame) -> DataFrame:
    """Per id: first load, creation time as seen then, age in days at arrival, loads holding it."""
    s = load_states(rows)
    first = F.min(F.struct("load_date", STATE)).alias("__f")
    per_id = s.groupBy("id").agg(first, F.count(F.lit(1)).alias("n_loads"))
    created = F.col(f"__f.{STATE}.created_utc")
    return per_id.select(
        "id",
        F.col("__f.load_date").alias("first_load"),
        created.alias("created_utc"),
        F.datediff(F.col("__f.load_date"), F.to_date(created)).alias("age_days"),
        "n_loads",
    )


def late_arrivals(first: DataFrame, late_days: int = 365) -> DataFrame:
    """Per first-load date: new ids, those created more than `late_days` earlier, and future-dated ones."""
    return first.groupBy(F.col("first_load").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_new"),
        F.count(F.when(F.col("age_days") > late_days, 1)).alias("n_late"),
        F.count(F.when(F.col("age_days") < 0, 1)).alias("n_future"),
    )


def moved_posts(rows: DataFrame) -> DataFrame:
    """Ids whose rows disagree on created_utc, subreddit_id or permalink."""
    per_id = rows.groupBy("id").agg(
        F.array_sort(F.collect_set("created_utc")).alias("created_values"),
        F.array_sort(F.collect_set("subreddit_id")).alias("subreddit_ids"),
        F.count_distinct("permalink").alias("n_permalinks"),
        F.min("load_date").alias("first_date"),
        F.max("load_date").alias("last_date"),
    )
    return per_id.where(
        (F.size("created_values") > 1) | (F.size("subreddit_ids") > 1) | (F.col("n_permalinks") > 1)
    )


def community_directory(rows: DataFrame) -> DataFrame:
    """Each community's name, as most of its posts carry it in their permalink (`/r/<name>/...`).

    Posts are counted once however often they were loaded; ties go to the
    smallest name. Posts are first reduced to one row each with its few names,
    so a large community is spread by its posts until only counts are left.
    """
    name = F.nullif(F.regexp_extract("permalink", "^/r/([^/]+)/", 1), F.lit(""))
    dates = [F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")]
    posts = rows.groupBy("subreddit_id", "id").agg(
        F.collect_set(name).alias("names"), F.min("load_date").alias("first_date"), F.max("load_date").alias("last_date")
    )
    named = posts.select("subreddit_id", "first_date", "last_date", F.posexplode_outer("names").alias("nth", "name"))
    names = named.groupBy("subreddit_id", "name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce("nth", F.lit(0)) == 0).alias("posts"), *dates
    )
    best = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("n"), "name")))
    return names.groupBy("subreddit_id").agg(
        best["name"].alias("name"), F.count("name").alias("n_names"), F.sum("posts").alias("n_posts"), *dates
    )
