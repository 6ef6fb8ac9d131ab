"""Tables kept by load: the typed history and the quarantine of rejected rows.

Every write makes files in a folder of its own, `<root>/version=.../load_date=...`,
and the commit log says which folder holds each load now. So a load is replaced
as a whole, months that it no longer has included, and the old files stay
readable until the new ones are committed.

History lies in one of three layouts. The ingest writes a folder for each
creation month. Compaction writes as few files as a target size allows, each
with one or more months in order, so that Parquet's statistics still skip
months. Files of an existing history table can be taken over where they are.
Readers see the same columns for all of them. Loads may have further text
columns, which are null in loads without them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postledger.functions.parsing import month_key, q
from postledger.schema import HISTORY_COLUMNS, RAW_SCHEMA, STORED_HISTORY_SCHEMA
from postledger.sources.commit_log import CommitLog, Entry, new_folder

BY_MONTH, BY_LOAD, TAKEN_OVER = "by month", "by load", "taken over"
FILE_BYTES = 128 << 20
REJECTED_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("line", T.LongType())])


def with_created_month(rows: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """History rows with `created_month` = created_utc as 'yyyy-MM', and their further columns."""
    return rows.select(*HISTORY_COLUMNS, month_key("created_utc").alias("created_month"), *map(q, extra))


class LoadTable:
    """Rows by load; `date` is the column that names a row's load."""

    def __init__(self, spark: SparkSession, root: str, log: CommitLog | None, name: str, schema: T.StructType, date: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = log or CommitLog(spark, f"{self.root}/log")
        self.name, self.schema, self.date = name, schema, date

    def current(self, staged: Iterable[Entry] = ()) -> dict[dt.date, Entry]:
        """Where each load is, as committed or else as in `staged`, whose entries need no commit yet."""
        return {e.load_date: e for e in [*self.log.entries(self.name), *staged] if e.table == self.name}

    def loads(self) -> list[dt.date]:
        """Dates of all loads, ascending, also of those without rows; no table is read for it."""
        return sorted(self.current())

    def read(self, days: Iterable[dt.date] | None = None, staged: Iterable[Entry] = ()) -> DataFrame:
        """All loads, or those of some days; only their folders are listed."""
        entries = [e for d, e in self.current(staged).items() if days is None or d in set(days)]
        extra = sorted({c for e in entries for c in e.extra})
        parts = [self._files(x, [e for e in entries if e.layout == x], extra) for x in sorted({e.layout for e in entries})]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*self.schema.fieldNames(), *map(q, extra)) if parts else self.spark.createDataFrame([], self.schema)

    def load(self, day: dt.date) -> DataFrame:
        return self.read([day])

    def _files(self, layout: str, entries: list[Entry], extra: list[str]) -> DataFrame:
        # Versions and loads are folders, so those that aren't current are skipped before any file is opened.
        stored = T.StructType([*self.schema.fields, *[T.StructField(c, T.StringType()) for c in [*extra, "version"]]])
        rows = self.spark.read.schema(stored).option("basePath", self.root).parquet(*sorted({e.folder for e in entries}))
        own = [f"{e.folder.rsplit('=', 1)[1]}/{e.load_date}" for e in entries]
        return rows.where(F.concat_ws("/", "version", F.col(self.date).cast("string")).isin(own)).select(*self.schema.fieldNames(), *map(q, extra))

    def write(self, rows: DataFrame, days: Iterable[dt.date], layout: str = BY_LOAD, extra: Iterable[str] = ()) -> list[Entry]:
        """Write the rows of some loads to new files; they become current once the entries returned are committed.

        `extra` names text columns of `rows` to keep besides those of the table.
        """
        folder = new_folder(self.root)
        rows.write.partitionBy(self.date, *(["created_month"] if layout == BY_MONTH else [])).parquet(folder)
        return [Entry(self.name, folder, layout, d, extra=tuple(extra)) for d in sorted(set(days))]

    def unused(self) -> list[str]:
        """Paths that hold replaced loads only; a table taken over is one path."""
        path = lambda e: e.folder if e.layout == TAKEN_OVER else f"{e.folder}/{self.date}={e.load_date}"
        return sorted({path(e) for e in self.log.entries(self.name)} - {path(e) for e in self.current().values()})


def rejected_table(spark: SparkSession, root: str, log: CommitLog | None = None) -> LoadTable:
    """Rejected raw rows by dump date, with their reasons and, if known, the lines of their file."""
    return LoadTable(spark, root, log, "quarantine", REJECTED_SCHEMA, "dump_date")


class HistoryStore(LoadTable):
    """The history table: 22 typed columns and the creation month."""

    def __init__(self, spark: SparkSession, root: str, log: CommitLog | None = None):
        super().__init__(spark, root, log, "history", STORED_HISTORY_SCHEMA, "load_date")

    def _files(self, layout: str, entries: list[Entry], extra: list[str]) -> DataFrame:
        if layout != TAKEN_OVER:
            return super()._files(layout, entries, extra)
        tables = {e.folder for e in entries}
        parts = [self.spark.read.parquet(x).where(F.col("load_date").isin([e.load_date for e in entries if e.folder == x])) for x in sorted(tables)]
        return with_created_month(reduce(DataFrame.unionByName, parts))

    def write_months(self, rows: DataFrame, days: Iterable[dt.date], extra: Iterable[str] = ()) -> list[Entry]:
        """Write new loads with a folder for each month, to be committed.

        Rows are rebalanced by load and month first, so each task writes few
        files, and adaptive execution can split a hot month over several tasks.
        """
        return self.write(with_created_month(rows, extra).hint("rebalance", "load_date", "created_month"), days, BY_MONTH, extra)

    def replace_load(self, rows: DataFrame, day: dt.date) -> None:
        """Make `rows` the load of `day`, whatever it held before; other loads stay."""
        self.log.commit(self.write_months(rows.withColumn("load_date", F.lit(day)), [day]))

    def append_loads(self, rows: DataFrame, days: Iterable[dt.date] | None = None) -> None:
        """Write any number of loads in one job; those already there are replaced."""
        if days is None:
            days = [r[0] for r in rows.select("load_date").distinct().collect()]
        self.log.commit(self.write_months(rows, days))

    def take_over(self, path: str) -> None:
        """Make the loads of an existing Parquet history part of this one, without copying or changing its files.

        A load that is replaced later leaves the rows there unused.
        """
        days = self.spark.read.parquet(path).select("load_date").distinct().collect()
        self.log.commit([Entry(self.name, path, TAKEN_OVER, r[0]) for r in days])

    def file_sizes(self) -> DataFrame:
        """Number and bytes of each load's current files: load_date, files, bytes."""
        entries = [e for e in self.current().values() if e.layout != TAKEN_OVER]
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        if not entries:
            return self.spark.createDataFrame([], "load_date date, files long, bytes long")
        found = files.load(sorted({e.folder for e in entries})).select("path", "length")
        key = F.regexp_extract("path", r"version=([^/]+/load_date=[^/]+)/", 1)
        own = [f"{e.folder.rsplit('=', 1)[1]}/load_date={e.load_date}" for e in entries]
        day = F.split_part(key, F.lit("="), F.lit(2)).cast("date").alias("load_date")
        return found.where(key.isin(own)).groupBy(day).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))

    def files_needed(self, target_bytes: int = FILE_BYTES) -> dict[dt.date, int]:
        """How many files of a size each load fills. The bytes of a table taken over are shared out by rows."""
        sizes = {r.load_date: r.bytes for r in self.file_sizes().collect()}
        current = self.current()
        for path in {e.folder for e in current.values() if e.layout == TAKEN_OVER}:
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            size = files.agg(F.sum("length")).first()[0]
            rows = {r[0]: r[1] for r in self.spark.read.parquet(path).groupBy("load_date").count().collect()}
            sizes |= {d: size * n // sum(rows.values()) for d, n in rows.items() if current[d].folder == path}
        return {d: max(1, -(-sizes.get(d, 0) // target_bytes)) for d in current}

    def compact(self, target_bytes: int = FILE_BYTES) -> list[dt.date]:
        """Rewrite loads that lie in more files than their size needs; returns their dates.

        Each ends in at most as many files as its size before, divided by
        `target_bytes` and rounded up. Rows stay as they are, repeats included.
        """
        needed = {r.load_date: -(-r.bytes // target_bytes) for r in self.file_sizes().collect() if r.files > -(-r.bytes // target_bytes)}
        self._rewrite(needed, lambda rows: rows)
        return sorted(needed)

    def drop_repeats(self, target_bytes: int = FILE_BYTES) -> None:
        """Keep each distinct row of each load once, in all loads or, if the run fails, in none."""
        self._rewrite(self.files_needed(target_bytes), DataFrame.distinct)

    def drop_outdated(self, first_day: dt.date, target_bytes: int = FILE_BYTES) -> list[dt.date]:
        """Drop rows of loads before `first_day` whose id a later load holds; returns the loads that lost rows.

        Loads that lose nothing aren't rewritten. A load that loses all its
        rows stays listed, so that it isn't ingested again.
        """
        old = [d for d in self.loads() if d < first_day]
        last = self.read().groupBy("id").agg(F.max("load_date").alias("__last"))
        outdated = F.coalesce(F.col("load_date") < F.col("__last"), F.lit(False))
        lost = self.read(old).select("id", "load_date").join(last, "id").where(outdated).select("load_date").distinct()
        days = sorted(r[0] for r in lost.collect())
        if days:
            needed = self.files_needed(target_bytes)
            self._rewrite({d: needed[d] for d in days}, lambda rows: rows.join(last, "id", "left").where(~outdated).select(*rows.columns))
        return days

    def _rewrite(self, files: dict[dt.date, int], change: Callable[[DataFrame], DataFrame]) -> None:
        self.log.commit(self.rewritten(files, change))

    def rewritten(self, files: dict[dt.date, int], change: Callable[[DataFrame], DataFrame]) -> list[Entry]:
        """Write loads anew in at most so many files each, to be committed.

        A load's files take up its months in order. Where a month begins and
        ends among them follows from the months' row counts, and a hash deals
        the rows of a month over the files that it spans. Each file is written
        by a task of its own, so none reads more than a file's rows.
        """
        if not files:
            return []
        rows = self.read(files)
        months = rows.groupBy("load_date", "created_month").agg(F.count(F.lit(1)).alias("n"))
        firsts = accumulate(files.values(), initial=0)
        wanted = self.spark.createDataFrame([(*load, first) for load, first in zip(files.items(), firsts)], "load_date date, files int, first int")
        share = F.expr("sum(n) over (partition by load_date order by created_month)"), F.expr("sum(n) over (partition by load_date)")
        spans = months.join(wanted, "load_date").select("load_date", F.col("created_month").alias("month"), "files", "first", (share[0] - F.col("n")).alias("before"), "n", share[1].alias("all"))
        even = F.shiftrightunsigned(F.xxhash64("id", "title", "permalink", "score", "ups", "num_comments"), 11) * F.lit(2.0**-53)
        part = F.least(F.floor((F.col("before") + even * F.col("n")) / F.col("all") * F.col("files")), F.col("files") - 1)
        matched = (F.col("r.load_date") == F.col("s.load_date")) & F.col("r.created_month").eqNullSafe(F.col("s.month"))
        dealt = change(rows).alias("r").join(F.broadcast(spans.alias("s")), matched).select("r.*", (F.col("first") + part).cast("int").alias("__file"))
        spread = dealt.repartitionById(sum(files.values()), "__file").sortWithinPartitions("load_date", "created_month").drop("__file")
        return self.write(spread, files, extra=[c for c in rows.columns if c not in self.schema.fieldNames()])
