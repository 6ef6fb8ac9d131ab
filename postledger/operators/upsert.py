"""Incremental maintenance of the per-year current-state post tables.

A year table holds one row per post created in that year. A daily load
updates the vote counters of every post it mentions that the table already
holds (whatever year the load dates the post in) and inserts the posts of
that year the table does not hold yet. Nothing is ever deleted.

Plan shape: the load is reduced once to one row per id (`load_picks`), with a
partial (map-side) aggregation, so a hot id never reaches one reducer with all
its rows. Each year table is then merged with one full outer join on `id`; the
aggregated side is already hash-partitioned by `id`, so only the year table is
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postledger.schema import PICK_ORDER, YEAR_COLUMNS

BEST = "__best"


def year_start(year: int) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'{int(year):04d}-01-01 00:00:00'")


def in_year(ts: Column | str, year: int) -> Column:
    """Creation time within calendar year `year`, as a range that Parquet can push down."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= year_start(year)) & (ts < year_start(year + 1))


def year_rows(table: DataFrame, year: int) -> DataFrame:
    """The rows of a table whose created_utc falls in `year`."""
    return table.where(in_year("created_utc", year))


def pick_struct() -> Column:
    """Struct whose maximum is the row chosen when an id repeats in one load."""
    return F.struct(*PICK_ORDER)


def load_picks(batch: DataFrame, years: Iterable[int] = ()) -> DataFrame:
    """One row per id of a load: the greatest row overall and the greatest per year.

    Columns: id, `__best` (struct of the pick order columns) and one
    `__best_<year>` per requested year (NULL when the load has no row of the
    id created in that year).
    """
    pick = pick_struct()
    aggs = [F.max(pick).alias(BEST)]
    for y in years:
        aggs.append(F.max(F.when(in_year("created_utc", y), pick)).alias(f"{BEST}_{y}"))
    return batch.groupBy("id").agg(*aggs)


def update_matched(target: DataFrame, picks: DataFrame) -> DataFrame:
    """Target rows with counters refreshed from the load; `matched` marks refreshed rows.

    created_utc, permalink and subreddit_id are never changed, even when the
    load dates the post in another year.
    """
    j = target.join(picks.select("id", BEST), "id", "left")
    matched = F.col(BEST).isNotNull()
    return j.select(
        "created_utc",
        *[F.when(matched, F.col(f"{BEST}.{c}")).otherwise(F.col(c)).alias(c) for c in ("score", "ups", "downs")],
        "permalink", "id", "subreddit_id",
        matched.alias("matched"),
    )


def new_posts(target: DataFrame, picks: DataFrame, year: int) -> DataFrame:
    """Posts of `year` in the load whose id the target does not hold, one row per id."""
    col = f"{BEST}_{year}"
    fresh = picks.where(F.col(col).isNotNull()).join(target.select("id"), "id", "left_anti")
    return fresh.select(F.col("id"), *[F.col(f"{col}.{c}").alias(c) for c in PICK_ORDER]).select(*YEAR_COLUMNS)


def insert_new(target: DataFrame, picks: DataFrame, year: int) -> DataFrame:
    """The target unchanged plus the load's unseen posts of `year`."""
    return target.select(*YEAR_COLUMNS).unionByName(new_posts(target, picks, year))


def upsert_year(target: DataFrame, picks: DataFrame, year: int) -> DataFrame:
    """Update then insert in one full outer join; one row per id of the new year table."""
    best_y = f"{BEST}_{year}"
    t = target.select(*YEAR_COLUMNS, F.lit(True).alias("__in_target"))
    p = picks.select("id", BEST, best_y)
    j = t.join(p, "id", "full_outer")
    in_t = F.col("__in_target").isNotNull()
    matched = in_t & F.col(BEST).isNotNull()

    def value(c: str) -> Column:
        if c == "id":
            return F.col("id")
        if c in ("score", "ups", "downs"):
            kept = F.when(matched, F.col(f"{BEST}.{c}")).otherwise(F.col(c))
        else:
            kept = F.col(c)
        return F.when(in_t, kept).otherwise(F.col(f"{best_y}.{c}")).alias(c)

    return j.where(in_t | F.col(best_y).isNotNull()).select(*[value(c) for c in YEAR_COLUMNS])


def _merge_flags(target: DataFrame, picks: DataFrame, year: int) -> DataFrame:
    """Target counters joined to the load's picks, with in_target, matched, changed, inserted."""
    best_y = f"{BEST}_{year}"
    t = target.select("id", "score", "ups", "downs", F.lit(True).alias("__in_target"))
    j = t.join(picks.select("id", BEST, best_y), "id", "full_outer")
    in_t = F.col("__in_target").isNotNull()
    matched = in_t & F.col(BEST).isNotNull()
    changed = matched & (
        (F.col("score") != F.col(f"{BEST}.score"))
        | (F.col("ups") != F.col(f"{BEST}.ups"))
        | (F.col("downs") != F.col(f"{BEST}.downs"))
    )
    inserted = ~in_t & F.col(best_y).isNotNull()
    return j.select(
        "*",
        in_t.alias("in_target"),
        matched.alias("matched"),
        changed.alias("changed"),
        inserted.alias("inserted"),
    )


def upsert_audit(tagged: DataFrame, picks: DataFrame, years: Iterable[int]) -> DataFrame:
    """Per year, what an upsert does: rows before, matched, changed, inserted, untouched and after.

    `tagged` holds the year tables' rows with their `year`. As in
    `upsert_years_tagged`, they are grouped per id and joined once with the
    load's picks, so each input is read once for all years.
    """
    counters = ("score", "ups", "downs")
    held = tagged.groupBy("id").agg(F.collect_list(F.struct("year", *counters)).alias("__held"))
    j, best = held.join(picks, "id", "full_outer"), F.col(BEST)

    def differs(h: Column) -> Column:
        return (h["score"] != best["score"]) | (h["ups"] != best["ups"]) | (h["downs"] != best["downs"])

    def total(n: Column, name: str) -> Column:
        return F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(name)

    per_year = []
    for y in years:
        mine = F.filter(F.coalesce(F.col("__held"), F.array()), lambda h: h["year"] == y)
        before = F.size(mine)
        per_year.append(F.struct(
            F.lit(int(y)).alias("year"),
            total(before, "before"),
            total(F.when(best.isNotNull(), before), "matched"),
            total(F.size(F.filter(mine, differs)), "changed"),
            total(F.when((before == 0) & F.col(f"{BEST}_{y}").isNotNull(), 1), "inserted"),
        ))
    counts = j.agg(F.array(*per_year).alias("years")).select(F.inline("years"))
    return counts.select(
        "*", (F.col("before") - F.col("matched")).alias("untouched"), (F.col("before") + F.col("inserted")).alias("after")
    )


def change_feed(target: DataFrame, picks: DataFrame, year: int) -> DataFrame:
    """Rows an upsert of `year` inserts or whose counters it changes, with the score before."""
    j = _merge_flags(target, picks, year)
    inserted = F.col("inserted")
    src = F.when(inserted, F.col(f"{BEST}_{year}")).otherwise(F.col(BEST))
    return j.where(F.col("changed") | inserted).select(
        F.lit(year).alias("year"),
        "id",
        F.when(inserted, F.lit("insert")).otherwise(F.lit("update")).alias("action"),
        src["score"].alias("score"),
        src["ups"].alias("ups"),
        src["downs"].alias("downs"),
        F.when(inserted, F.lit(None).cast("int")).otherwise(F.col("score")).alias("prev_score"),
    )


def tag_year(df: DataFrame, year: int) -> DataFrame:
    return df.select(F.lit(year).cast("int").alias("year"), *df.columns)


def union_years(tables: dict[int, DataFrame]) -> DataFrame:
    """One frame of several year tables with a leading `year` column."""
    out = None
    for y in sorted(tables):
        part = tag_year(tables[y], y)
        out = part if out is None else out.unionByName(part)
    return out


def load_states(rows: DataFrame, years) -> DataFrame:
    """What the loads in `rows` say about each id: its latest row, and the first one created in each year.

    Columns: id, `__last` (load date and greatest row of the latest load) and
    one `__first_<year>` per year (negated load date and greatest row of the
    earliest load that holds a row of that year). All are maxima, so states of
    parts of the loads merge into that of all (`merge_states`) in any order and
    with any repeats.
    """
    aggs = [F.max(F.struct("load_date", *PICK_ORDER)).alias("__last")]
    for y in years:
        first = F.struct((-F.unix_date("load_date")).alias("__neg_day"), *PICK_ORDER)
        aggs.append(F.max(F.when(in_year("created_utc", y), first)).alias(f"__first_{y}"))
    return rows.groupBy("id").agg(*aggs)


def merge_states(*states: DataFrame) -> DataFrame:
    """One state per id out of those of several sets of loads."""
    rows = reduce(DataFrame.unionByName, states)
    return rows.groupBy("id").agg(*[F.max(c).alias(c) for c in rows.columns if c != "id"])


def apply_states(target: DataFrame, states: DataFrame, year: int) -> DataFrame:
    """The table of `year` after all loads behind `states`, with `counters_date`, the latest load that holds the id.

    Applying loads one by one has a closed form per id:
    * an id already in a year table ends with the counters of its greatest
      row in the latest load that holds it (any year), if any load holds it;
    * an id not in the table enters at the first load holding a row of it
      created in that year (its greatest such row) and then takes the
      counters of its latest load, if that load is later.
    """
    t = target.select(*YEAR_COLUMNS, F.lit(True).alias("__in_target"))
    j = t.join(states.select("id", "__last", f"__first_{year}"), "id", "full_outer")
    in_t = F.col("__in_target").isNotNull()
    first_y = F.col(f"__first_{year}")
    later = F.col("__last.load_date") > F.date_from_unix_date(-first_y["__neg_day"])

    def value(c: str) -> Column:
        if c == "id":
            return F.col("id")
        if c in ("score", "ups", "downs"):
            kept = F.when(F.col("__last").isNotNull(), F.col(f"__last.{c}")).otherwise(F.col(c))
            new = F.when(later, F.col(f"__last.{c}")).otherwise(first_y[c])
        else:
            kept, new = F.col(c), first_y[c]
        return F.when(in_t, kept).otherwise(new).alias(c)

    return j.where(in_t | first_y.isNotNull()).select(*[value(c) for c in YEAR_COLUMNS], F.col("__last.load_date").alias("counters_date"))


def replay_final(targets: dict[int, DataFrame], rows: DataFrame, years) -> dict[int, DataFrame]:
    """Year tables after applying every load in `rows` in load_date order, without a loop.

    This needs one aggregation per id over all loads (partial, so a hot id is
    reduced per task) and one full outer join per year, instead of one merge
    and one table rewrite per load.
    """
    states = load_states(rows, years)
    return {y: apply_states(targets[y], states, y).select(*YEAR_COLUMNS) for y in years}


def upsert_years_tagged(tagged: DataFrame, picks: DataFrame, years) -> DataFrame:
    """Merge one load into several year tables in one plan; input and output carry `year`.

    The year tables are grouped per id into the short list of rows that id
    has across the years (a post sits in at most a few year tables), and
    joined once on `id` with the load aggregated per id (`load_picks` with
    all `years`). Both sides arrive hash-partitioned by `id` from their
    aggregations, so the join adds no exchange: the load is scanned,
    aggregated and shuffled a single time however many years are maintained,
    and each year table row crosses the network once.

    Per year, an id's rows in that table take the load's counters when the
    load holds the id; an id with no row in that table is inserted from its
    greatest row of that year, if the load has one.
    """
    years = sorted(int(y) for y in years)
    held = tagged.groupBy("id").agg(F.collect_list(F.struct("year", *YEAR_COLUMNS)).alias("__held"))
    j = held.join(picks.select("id", BEST, *[f"{BEST}_{y}" for y in years]), "id", "full_outer")
    best = F.col(BEST)

    def kept(h: Column) -> Column:
        def value(c: str) -> Column:
            if c in ("score", "ups", "downs"):
                return F.when(best.isNotNull(), best[c]).otherwise(h[c]).alias(c)
            return h[c].alias(c)

        return F.struct(h["year"].cast("int").alias("year"), *[value(c) for c in YEAR_COLUMNS])

    per_year = []
    for y in years:
        mine = F.filter(F.coalesce(F.col("__held"), F.array()), lambda h: h["year"] == y)
        new = F.col(f"{BEST}_{y}")
        inserted = F.struct(
            F.lit(y).cast("int").alias("year"),
            *[(F.col("id") if c == "id" else new[c]).alias(c) for c in YEAR_COLUMNS],
        )
        per_year.append(F.when(F.size(mine) > 0, F.transform(mine, kept)).when(new.isNotNull(), F.array(inserted)))
    rows = F.explode(F.flatten(F.filter(F.array(*per_year), lambda a: a.isNotNull()))).alias("__row")
    return j.select(rows).select("__row.*")
