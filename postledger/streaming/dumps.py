"""Structured Streaming over dump files as they land.

The landing folder receives one folder per dump date (`dump_date=YYYY-MM-DD`)
of raw rows. A file stream with a fixed schema picks files up in arrival
order; `maxFilesPerTrigger` bounds each micro-batch, and a checkpoint records
which files were consumed, so a restarted query continues where it stopped.

Each sink is written inside `foreachBatch` with writes keyed by dump date or
batch id that replace rather than append; those keyed by date take all that has
landed for it. A batch replayed after a failure therefore rewrites the same
folders instead of adding copies, which makes the end-to-end result
exactly-once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postledger.operators import cleaning as C
from postledger.operators import report as R
from postledger.operators.quality import INPUT_MARK
from postledger.plans.jobs import Warehouse, upsert_day, write_days
from postledger.schema import RAW_SCHEMA
from postledger.sources.history_store import LoadTable

#: Files that a micro-batch takes at most. A date's files may fall into several batches.
FILES_PER_BATCH = 1000
PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def dump_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw dump rows of files arriving under `landing` (dump_date from the folder name)."""
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _dates(batch: DataFrame) -> list:
    return [r[0] for r in batch.select("dump_date").distinct().orderBy("dump_date").collect()]


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything that has landed, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landed_days(spark: SparkSession, landing: str, days: list[dt.date]) -> DataFrame:
    """All rows of some dump dates that have landed so far."""
    return spark.read.schema(RAW_SCHEMA).option("basePath", landing).parquet(*[f"{landing}/dump_date={day.isoformat()}" for day in days])


def stream_ingest(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Clean, quarantine and store each landed dump date in history as its own load.

    A date that gets further files is stored anew with all of them, so neither
    late files nor a repeated batch lose or double rows. The dates of a batch
    are cleaned together, on all cores, and become current together.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if days := _dates(batch):
            wh.log.commit(write_days(wh, landed_days(spark, landing, days), days))

    run_available(dump_stream(spark, landing, files_per_batch), handle, checkpoint)


def stream_upsert(spark: SparkSession, landing: str, wh: Warehouse, years, checkpoint: str, report_path: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Ingest each landed dump date, then upsert it into every year table.

    A date that gets further files, arrives late or is repeated after a restart
    is applied anew, with the later ones after it, so the tables are always
    those that all landed dates give in order. With `report_path`, the flagship
    report of each year is refreshed after every date.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = _dates(batch)
        staged = write_days(wh, landed_days(spark, landing, days), days) if days else []
        for day in days:
            upsert_day(wh, day, years, [e for e in staged if e.load_date == day])
            if report_path is not None:
                refresh_report(wh, years, report_path)

    run_available(dump_stream(spark, landing, files_per_batch), handle, checkpoint)


def refresh_report(wh: Warehouse, years, path: str) -> None:
    """Rewrite the ranked flagship report of the current year tables."""
    R.ranked_top_contested(wh.years.read_all(years)).write.mode("overwrite").parquet(path)


def distinct_rows(spark: SparkSession, root: str) -> LoadTable:
    """The table that `stream_dedupe` keeps: distinct raw rows by dump date."""
    return LoadTable(spark, root, None, "distinct rows", RAW_SCHEMA, "dump_date")


def stream_dedupe(spark: SparkSession, landing: str, rows: LoadTable, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Drop raw rows repeated within a dump date, whose files may come in several batches and after later dates.

    A date that gets further files is written anew from all of them, so nothing
    has to be remembered between batches and no row comes too late.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if days := _dates(batch):
            rows.log.commit(rows.write(landed_days(spark, landing, days).distinct(), days))

    run_available(dump_stream(spark, landing, files_per_batch), handle, checkpoint)


def stream_community_counts(spark: SparkSession, landing: str, state: str, checkpoint: str) -> None:
    """Keep per-community accepted rows and first/last load, plus the set of (community, id) seen.

    Each batch writes its own folders (`batch_id=N`): row counters of the
    batch and the (community, id) pairs not seen in earlier batches. Replaying
    a batch overwrites its folders, so nothing is counted twice.
    """
    pairs_path, counts_path = f"{state}/pairs", f"{state}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = C.clean_dumps(batch)
        rows.groupBy("subreddit_id").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("load_date").alias("first_date"),
            F.max("load_date").alias("last_date"),
        ).write.mode("overwrite").parquet(f"{counts_path}/batch_id={batch_id}")
        pairs = rows.select("subreddit_id", "id").distinct()
        if batch_id > 0:
            seen = batch.sparkSession.read.schema(PAIRS_SCHEMA).parquet(pairs_path).where(F.col("batch_id") < batch_id)
            pairs = pairs.join(seen.select("subreddit_id", "id"), ["subreddit_id", "id"], "left_anti")
        pairs.write.mode("overwrite").parquet(f"{pairs_path}/batch_id={batch_id}")

    run_available(dump_stream(spark, landing), handle, checkpoint)


def community_counts(spark: SparkSession, state: str) -> DataFrame:
    """Current per-community totals from the streaming state folders."""
    counts = spark.read.parquet(f"{state}/counts").groupBy("subreddit_id").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    posts = spark.read.parquet(f"{state}/pairs").groupBy("subreddit_id").agg(F.count(F.lit(1)).alias("n_posts"))
    return counts.join(posts, "subreddit_id", "left").select(
        "subreddit_id", "n_rows", F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"), "first_date", "last_date"
    )


def stream_rejected(spark: SparkSession, landing: str, state: str, checkpoint: str) -> None:
    """Quarantine rejected rows as they land and keep per-batch counts by date and reason.

    Counts and input totals come from one aggregation over the validated
    batch (input rows carry a marker reason), so the batch is validated once
    for the counts and once for the quarantine write.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = C.parse_dumps(batch)
        C.rejected_rows(parsed).write.mode("overwrite").parquet(f"{state}/quarantine/batch_id={batch_id}")
        marked = parsed.select("dump_date", F.explode(F.array_append(C.REASONS, F.lit(INPUT_MARK))).alias("reason"))
        marked.groupBy("dump_date", "reason").agg(F.count(F.lit(1)).alias("n_rows")).write.mode("overwrite").parquet(
            f"{state}/reasons/batch_id={batch_id}"
        )

    run_available(dump_stream(spark, landing), handle, checkpoint)


def rejected_counts(spark: SparkSession, state: str) -> DataFrame:
    """Rejected rows per (dump_date, reason) with the date's input rows, from the streaming state."""
    counts = spark.read.parquet(f"{state}/reasons").groupBy("dump_date", "reason").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows")
    )
    n_input = F.max(F.when(F.col("reason") == INPUT_MARK, F.col("n_rows"))).over(Window.partitionBy("dump_date"))
    return counts.select("dump_date", "reason", "n_rows", n_input.alias("n_input")).where(F.col("reason") != INPUT_MARK)
