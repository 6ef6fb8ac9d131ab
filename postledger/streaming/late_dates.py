"""Year tables from dump dates that arrive in any order.

For each post, a state keeps its latest row and, for each year, its first one,
both with the dates of their dumps. Such states merge by taking maxima, so the
order of arrival, the files that a date is split into and batches applied twice
make no difference, and a late date costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postledger.operators import cleaning as C
from postledger.operators import upsert as U
from postledger.schema import RAW_SCHEMA
from postledger.sources.commit_log import CommitLog, Entry, new_folder
from postledger.streaming.dumps import FILES_PER_BATCH, dump_stream, run_available

STATES = "post states"


class PostStates:
    """The states of all posts seen so far, under a path."""

    def __init__(self, spark: SparkSession, root: str, years):
        self.spark, self.root, self.years = spark, root.rstrip("/"), sorted(years)
        self.log = CommitLog(spark, f"{self.root}/log")

    def read(self) -> DataFrame | None:
        """One row per id, as `load_states` gives it; None before the first dump."""
        entries = self.log.entries(STATES)
        return self.spark.read.parquet(entries[-1].folder) if entries else None

    def add(self, loads: DataFrame) -> None:
        """Take in rows of any loads; a run that stops before the commit leaves the states as they were."""
        known, new = self.read(), U.load_states(loads, self.years)
        folder = new_folder(self.root)
        (new if known is None else U.merge_states(known, new)).write.parquet(folder)
        self.log.commit([Entry(STATES, folder)])

    def year_tables(self, tables: DataFrame) -> DataFrame:
        """The year tables after all loads so far, from those before any (with a `year` column), and each post's `counters_date`."""
        states = self.read()
        if states is None:
            states = U.load_states(C.clean_dumps(self.spark.createDataFrame([], RAW_SCHEMA)), self.years)
        own = {y: U.apply_states(tables.where(f"year = {y}"), states, y) for y in self.years}
        return U.union_years(own)


def stream_late_dates(spark: SparkSession, landing: str, states: PostStates, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Take in every dump file that has landed since the last run, whatever date it is of."""
    run_available(dump_stream(spark, landing, files_per_batch), lambda batch, _: states.add(C.clean_dumps(batch)), checkpoint)
