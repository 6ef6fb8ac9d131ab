"""Care of stored tables: fewer files, no repeated rows, only flawless loads, and corrected days."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postledger.functions.parsing import link_id
from postledger.operators import cleaning as C
from postledger.operators import upsert as U
from postledger.plans.jobs import Warehouse, ingest_all, upsert_day, write_days
from postledger.schema import DEFAULT_YEARS, HISTORY_COLUMNS, PICK_ORDER
from postledger.session import new_workspace
from postledger.sources.history_store import FILE_BYTES, HistoryStore
from postledger.sources.tables import HISTORY, dump_dates, read_dumps, read_history, read_year_posts, table_path, with_year

STRICT_SCHEMA = T.StructType(
    [T.StructField("dump_date", T.DateType()), T.StructField("status", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("n_input", "n_rejected", "n_duplicate_ids", "n_loaded", "n_inserted")]
)


def history_compaction(spark: SparkSession, folder: str, target_bytes: int = FILE_BYTES) -> DataFrame:
    """The history, ingested month by month and then compacted to as few files as the target size allows."""
    store = HistoryStore(spark, new_workspace(spark, "history"))
    store.append_loads(read_history(spark, folder))
    store.compact(target_bytes)
    return store.read()


def dedupe_history(spark: SparkSession, folder: str) -> DataFrame:
    """History without exact repeated rows (all 22 columns compared, NULL equal to NULL), replaced in one step."""
    store = HistoryStore(spark, new_workspace(spark, "history"))
    store.take_over(table_path(folder, HISTORY))
    store.drop_repeats()
    return store.read().select(*HISTORY_COLUMNS)


def keep_recent(wh: Warehouse, days: int = 7) -> list[str]:
    """Keep the loads of the last `days` days whole, and of older ones only rows whose post no later load holds.

    So every post keeps its most recent rows. Year-table snapshots that only
    served to take back older loads go too, and those loads can't be corrected
    any more. Replaced files that this process wrote are removed; the paths of
    all others are returned, for the deployment to remove.
    """
    latest = wh.history.read().agg(F.max("load_date")).first()[0]
    if latest is not None:
        first = latest - dt.timedelta(days - 1)
        wh.years.keep_from(first)
        wh.history.drop_outdated(first)
    return wh.remove_unused()


def history_retention(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """What is left of the full history once only recent loads and each post's latest rows are kept."""
    wh = Warehouse(spark, new_workspace(spark, "warehouse"))
    wh.history.take_over(table_path(folder, HISTORY))
    ingest_all(wh, read_dumps(spark, folder))
    keep_recent(wh, days)
    return wh.history.read()


def with_link_ids(rows: DataFrame) -> DataFrame:
    """Posts under the id in their own link, where it holds one."""
    return rows.withColumn("id", F.coalesce(link_id(), "id"))


def replaced_ids(rows: DataFrame) -> DataFrame:
    """The ids that `with_link_ids` replaces: old_id, new_id, n_rows."""
    changed = rows.select(F.col("id").alias("old_id"), link_id().alias("new_id")).where("new_id is not null and not new_id <=> old_id")
    return changed.groupBy("old_id", "new_id").agg(F.count(F.lit(1)).alias("n_rows"))


def load_with_link_ids(wh: Warehouse, dumps: DataFrame, year_posts: DataFrame, years) -> DataFrame:
    """Fill new tables from dumps and year tables whose ids are repaired first; returns the ids replaced, by `source`.

    If posts of a year then share an id, the greatest by votes stays, as when
    a load holds an id more than once. All loads reach the year tables in one
    snapshot.
    """
    path = new_workspace(wh.spark, "replaced-ids")
    for name, rows in (("dumps", dumps), ("years", year_posts)):
        replaced_ids(rows).write.parquet(f"{path}/source={name}")
    best = with_year(with_link_ids(year_posts)).groupBy("year", "id").agg(F.max(F.struct(*PICK_ORDER)).alias("best"))
    wh.create_tables(best.select("id", "best.*"), years)
    ingest_all(wh, with_link_ids(dumps))
    apply_history(wh, years)
    return wh.spark.read.parquet(path)


def repair_post_ids(spark: SparkSession, folder: str, years=DEFAULT_YEARS) -> DataFrame:
    """The year tables after all dumps, with every post under the id in its own link."""
    wh = Warehouse(spark, new_workspace(spark, "warehouse"))
    load_with_link_ids(wh, read_dumps(spark, folder), read_year_posts(spark, folder), years)
    return wh.years.read_all(years)


class RefusedLoad(ValueError):
    """A dump that holds an invalid row or an id more than once; nothing of it was loaded."""

    def __init__(self, day: dt.date, n_input: int, n_rejected: int, n_duplicate_ids: int, reasons: list[str]):
        causes = [f"{n_rejected} of {n_input} rows are invalid ({', '.join(reasons)})"] * (n_rejected > 0)
        causes += [f"{n_duplicate_ids} ids occur more than once"] * (n_duplicate_ids > 0)
        super().__init__(f"dump of {day} refused: {'; '.join(causes)}")
        self.n_input, self.n_rejected, self.n_duplicate_ids = n_input, n_rejected, n_duplicate_ids


def load_strictly(wh: Warehouse, dumps: DataFrame, day: dt.date, years) -> int:
    """Ingest and upsert one day if every row is valid and no id repeats; returns its number of rows.

    Otherwise raises `RefusedLoad` before anything is written. History and year
    tables change in one commit, so a run that fails later changes neither.
    """
    rows = dumps.where(F.col("dump_date") == F.lit(day)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed = C.parse_dumps(rows)
        valid = F.size(C.REASONS) == 0
        ids = parsed.groupBy(F.when(valid, F.col("__t_id")).alias("id")).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(~valid).alias("bad"), F.array_distinct(F.flatten(F.collect_set(C.REASONS))).alias("reasons")
        )
        found = ids.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_input"), F.coalesce(F.sum("bad"), F.lit(0)).alias("n_rejected"),
            F.count_if(F.col("id").isNotNull() & (F.col("n") > 1)).alias("n_duplicate_ids"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons"),
        ).first()
        if found.n_rejected or found.n_duplicate_ids:
            raise RefusedLoad(day, *found)
        upsert_day(wh, day, years, write_days(wh, rows, [day]))
        return found.n_input
    finally:
        rows.unpersist()


def strict_daily_loads(spark: SparkSession, folder: str, years=DEFAULT_YEARS) -> DataFrame:
    """Try each dump date in order, all or nothing: what was loaded, what was refused and why."""
    wh = Warehouse(spark, new_workspace(spark, "warehouse")).create_tables(read_year_posts(spark, folder), years)
    return strict_loads(wh, read_dumps(spark, folder), years)


def strict_loads(wh: Warehouse, dumps: DataFrame, years) -> DataFrame:
    """`load_strictly` for every date of `dumps`, ascending; a refused date doesn't stop later ones."""
    out = []
    for day in dump_dates(dumps):
        before = wh.years.read_all(years).count()
        try:
            n = load_strictly(wh, dumps, day, years)
            out.append((day, "loaded", n, 0, 0, n, wh.years.read_all(years).count() - before))
        except RefusedLoad as refused:
            out.append((day, "refused", refused.n_input, refused.n_rejected, refused.n_duplicate_ids, 0, 0))
    return wh.spark.createDataFrame(out, STRICT_SCHEMA)


def apply_history(wh: Warehouse, years) -> None:
    """Bring the year tables up to date with all loads that are later than those already applied, in one snapshot."""
    state = wh.years.state()
    applied = set().union(*(state[y][1] for y in years if y in state))
    pending = [d for d in wh.history.loads() if not applied or d > max(applied)]
    if pending:
        tables = {y: wh.years.read(y, state) for y in years}
        final = U.replay_final(tables, wh.history.read(pending), years)
        wh.log.commit(wh.years.write(U.union_years(final), years, pending))


def reload_day(wh: Warehouse, dumps: DataFrame, day: dt.date, years) -> None:
    """Replace a day that was already loaded by its corrected dump, in history, quarantine and year tables at once.

    Only posts that the old or the new load holds can change. Their rows are
    computed anew from the last snapshot without that day and the loads since;
    all others are copied from the current tables.
    """
    state = wh.years.state()
    applied = sorted(set().union(*(state[y][1] for y in years if y in state)))
    staged = write_days(wh, dumps, [day])
    if day not in applied:
        upsert_day(wh, day, years, staged)
        return
    touched = wh.history.load(day).select("id").unionByName(wh.history.read([day], staged).select("id")).distinct()
    earlier = wh.years.state(before=day)
    held = set().union(*(earlier[y][1] for y in years if y in earlier))
    since = [d for d in applied if d not in held]
    seeds = {y: wh.years.read(y, earlier).join(touched, "id", "left_semi") for y in years}
    rows = wh.history.read(since, staged).join(touched, "id", "left_semi")
    anew = U.union_years(U.replay_final(seeds, rows, years))
    kept = wh.years.read_all(years, state).join(touched, "id", "left_anti")
    # The new snapshot takes the place of all those that held this day or a later one.
    written = wh.years.write(kept.unionByName(anew), years, since)
    wh.log.commit([*staged, *written])
