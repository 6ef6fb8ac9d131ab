"""Versioned year tables on plain Parquet: write a whole new snapshot, then name it in the commit log.

Each write makes `<root>/version=.../year=YYYY/part-*.parquet`. The log says for
every snapshot and year which loads it added to the snapshot before it. A write
that fails before its commit leaves the previous snapshot current and readable,
and an interrupted replay finds there which loads are already applied.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postledger.schema import YEAR_SCHEMA
from postledger.sources.commit_log import CommitLog, Entry, new_folder

_TAGGED_SCHEMA = T.StructType(YEAR_SCHEMA.fields + [T.StructField("year", T.IntegerType())])


class YearSnapshots:
    """Current-state year tables, each a chain of immutable snapshots."""

    def __init__(self, spark: SparkSession, root: str, log: CommitLog | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = log or CommitLog(spark, f"{self.root}/log")

    def state(self, before: dt.date | None = None) -> dict:
        """{year: (folder of its snapshot, applied load dates)} from the log alone.

        Applying a load supersedes every snapshot that added it or a later one,
        so the snapshots that count always rest on each other in date order.
        With `before`, the state is that without this load and later ones; it
        must not be older than what `keep_from` keeps.
        """
        if before is not None and before < self.kept_from():
            raise ValueError(f"year tables without the loads from {before} on are no longer kept, only those from {self.kept_from()} on")
        out: dict = {}
        for year, entries in self._chains().items():
            kept = [e for e in entries if before is None or not e.loads or max(e.loads) < before]
            if kept:
                out[year] = (kept[-1].folder, {d for e in kept for d in e.loads})
        return out

    def _chains(self) -> dict[int, list[Entry]]:
        """Each year's snapshots that rest on each other, oldest first."""
        chains: dict = {}
        for e in self.log.entries("years"):
            kept = [x for x in chains.get(e.year, []) if not e.loads or not x.loads or max(x.loads) < min(e.loads)]
            chains[e.year] = [*kept, e]
        return chains

    def kept_from(self) -> dt.date:
        """The first load that can still be taken back."""
        return max((e.load_date for e in self.log.entries("years kept")), default=dt.date.min)

    def keep_from(self, day: dt.date) -> None:
        """Give up snapshots that only serve to take back loads before `day`.

        A snapshot that added loads from before and after `day` at once can't
        be taken back in part, so its later loads are given up too.
        """
        both = [max(e.loads) for entries in self._chains().values() for e in entries if e.loads and min(e.loads) < day <= max(e.loads)]
        day = max([day, *(d + dt.timedelta(1) for d in both)])
        if day > self.kept_from():
            self.log.commit([Entry("years kept", "", load_date=day)])

    def needed(self) -> list[Entry]:
        """The current snapshots and those that a load can be taken back to, in the order of their commits."""
        first, found = self.kept_from(), set()
        for entries in self._chains().values():
            following = [*entries[1:], None]
            found |= {e for e, then in zip(entries, following) if then is None or (then.loads and max(then.loads) >= first)}
        return [e for e in dict.fromkeys(self.log.entries("years")) if e in found]

    def unused(self) -> list[str]:
        """Paths of snapshots that aren't needed any more."""
        path = lambda e: f"{e.folder}/year={e.year}"
        return sorted({path(e) for e in self.log.entries("years")} - {path(e) for e in self.needed()})

    def rewritten(self, change: Callable[[DataFrame], DataFrame]) -> list[Entry]:
        """Write every needed snapshot anew with its rows changed, to be committed together."""
        writes: dict = {}
        for e in self.needed():
            writes.setdefault((e.folder, e.loads), []).append(e.year)
        out = []
        for (folder, loads), years in writes.items():
            out += self.write(change(self.read_all(years, {y: (folder, set()) for y in years})), years, loads)
        return out

    def read(self, year: int, state: dict | None = None) -> DataFrame:
        """The current table of `year` (empty when never published)."""
        state = self.state() if state is None else state
        if year not in state:
            return self.spark.createDataFrame([], YEAR_SCHEMA)
        rows = self.spark.read.schema(_TAGGED_SCHEMA).parquet(state[year][0])
        return rows.where(F.col("year") == year).select(*YEAR_SCHEMA.fieldNames())

    def read_all(self, years, state: dict | None = None) -> DataFrame:
        """Current tables of `years` with a leading `year` column."""
        state = self.state() if state is None else state
        out = None
        for y in sorted(years):
            part = self.read(y, state).select(F.lit(y).cast("int").alias("year"), "*")
            out = part if out is None else out.unionByName(part)
        return out

    def write(self, tagged: DataFrame, years, loads: Iterable[dt.date] = ()) -> list[Entry]:
        """Write a year-tagged frame as a snapshot that adds `loads`; it becomes current once the entries are committed."""
        folder = new_folder(self.root)
        tagged.select(*YEAR_SCHEMA.fieldNames(), F.col("year").cast("int")).write.partitionBy("year").parquet(folder)
        return [Entry("years", folder, year=int(y), loads=tuple(sorted(loads))) for y in sorted(years)]

    def publish(self, tagged: DataFrame, years, load_date: dt.date | None = None, state: dict | None = None) -> None:
        """Write new snapshots of `years` from a year-tagged frame in one job and make them current.

        A current `state()` is brought up to date in place, so a loop of
        publishes reads it only once.
        """
        loads = set() if load_date is None else {load_date}
        entries = self.write(tagged, years, loads)
        self.log.commit(entries)
        if state is not None:
            state.update({e.year: (e.folder, state.get(e.year, ("", set()))[1] | loads) for e in entries})
