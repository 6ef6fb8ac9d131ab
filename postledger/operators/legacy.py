"""Compatibility ingest: reproduce the losses of the original chunked loader.

The original loader read each day's export in chunks of 500,000 rows, in file
order, and wrote every chunk month by month, one transaction per (chunk,
month) batch, with 16-bit vote and 8-bit comment counters. Two kinds of bad
value lost data there instead of being quarantined:

* a value the reader itself could not type (a missing or non-numeric
  counter, a missing or non-boolean over_18, a missing or unparsable
  created_utc, an unparsable edited epoch) raised while the chunk was being
  read, which stopped that day's run: that chunk and every later chunk of
  the day were never written;
* a value only the database refused (an over-long bounded text, an is_self
  spelling the boolean column rejects) failed the insert of its batch, so
  every row of that month in that chunk was lost, while other batches went
  through.

`legacy_batches` states the fate of every (day, chunk, month) batch and
`legacy_rows` keeps the rows of the batches that were written.

Plan shape: a row's position within its day is computed without a window
over the whole day. Rows are cut into fixed blocks of each file by their
row index, block sizes are counted (a small table), and a window over that
small table gives each block's offset within the day (see `read_positions`
for the rows inside a block). Batch fates are decided
on an aggregate with one row per batch; the rows are then kept by a join on
(day, chunk, month) with that small table, broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postledger.functions.parsing import month_key
from postledger.operators.cleaning import REASONS, _T, accepted_rows, parse_dumps
from postledger.schema import MISSING_TOKENS
from postledger.session import shared_root

# Rows per chunk the original reader used.
CHUNK_ROWS = 500_000
# Rows of one file numbered by one window partition when positions are computed.
BLOCK_ROWS = 1 << 20
# Most rows of a small derived table (per block or per batch, about 100 bytes each) to broadcast.
BROADCAST_MAX_ROWS = 1_000_000
# Reasons only the database raised; every other reason stopped the reader.
INSERT_FAILURES = ("is_self:unparsable",)
INSERT_FAILURE_SUFFIX = ":too_long"

POSITION = "__pos"
CHUNK = "chunk"
MONTH = "created_month"


def read_positions(
    rows: DataFrame, block_rows: int = BLOCK_ROWS, broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Add `__pos`, the 0-based position of each row among its day's rows in (file, row index) order.

    `rows` needs `dump_date`, `__file` and `__row` (see `read_dumps_in_file_order`).
    Where a day's rows in a block form one contiguous run, as they do when
    each export is written in one piece, the position is arithmetic on the
    row index; only rows of blocks where days interleave are numbered by a
    window, which shuffles just those rows. The per-block table (one row per
    day, file and block) is checkpointed, counted, and broadcast only when it
    holds at most `broadcast_rows` rows; beyond that the join shuffles on the
    block keys, whose groups hold at most `block_rows` rows.
    """
    shared_root(rows.sparkSession)
    blocked = rows.withColumn("__blk", F.floor(F.col("__row") / F.lit(block_rows)))
    keys = ["dump_date", "__file", "__blk"]
    sizes = blocked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__lo"), F.max("__row").alias("__hi")
    )
    before = Window.partitionBy("dump_date").orderBy("__file", "__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"),
        "__lo",
        (F.col("__hi") - F.col("__lo") + 1 == F.col("__n")).alias("__run"),
    )
    joined = blocked.join(_bounded_broadcast(offsets, broadcast_rows), keys)
    runs = joined.where(F.col("__run")).withColumn(POSITION, F.col("__off") + F.col("__row") - F.col("__lo"))
    within = Window.partitionBy(*keys).orderBy("__row")
    scattered = joined.where(~F.col("__run")).withColumn(
        POSITION, F.col("__off") + F.row_number().over(within) - 1
    )
    return runs.unionByName(scattered).drop("__blk", "__off", "__lo", "__run")


def _bounded_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """Checkpoint a derived table; mark it for broadcast only when a count proves it holds at most `max_rows`."""
    small = small.checkpoint()
    return F.broadcast(small) if small.limit(max_rows + 1).count() <= max_rows else small


def _insert_failure(reason: Column) -> Column:
    return reason.isin(*INSERT_FAILURES) | reason.endswith(INSERT_FAILURE_SUFFIX)


def legacy_parse(
    positioned: DataFrame, chunk_rows: int = CHUNK_ROWS, tokens: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """Validated rows with narrow counters, their chunk, creation month and failure kind."""
    parsed = parse_dumps(positioned, tokens=tokens, narrow_counters=True, carry=(POSITION,))
    reasons = F.col(REASONS)
    return parsed.select(
        "*",
        F.floor(F.col(POSITION) / F.lit(chunk_rows)).alias(CHUNK),
        month_key(f"{_T}created_utc").alias(MONTH),
        F.exists(reasons, lambda r: ~_insert_failure(r)).alias("__stops_run"),
        (F.size(reasons) > 0).alias("__fails_insert"),
    )


def legacy_batches(parsed: DataFrame) -> DataFrame:
    """Fate of every (dump_date, chunk, month) batch the original loader would have formed.

    status is 'written', 'insert_failed' (a value in the batch was refused)
    or 'run_stopped' (this or an earlier chunk of the day held a value the
    reader could not type). A chunk the reader never got through has no month
    list, so the rows of each such chunk form one batch with a NULL month.
    """
    keys = ["dump_date", CHUNK, MONTH]
    batches = parsed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("__stops_run").alias("__stops"),
        F.max("__fails_insert").alias("__fails"),
    )
    # Whether the run stopped at or before a chunk is decided on one row per
    # (day, chunk), so the ordered window holds a day's chunks, not its batches.
    chunks = batches.groupBy("dump_date", CHUNK).agg(F.max("__stops").alias("__chunk_stops"))
    so_far = Window.partitionBy("dump_date").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, 0)
    chunks = chunks.select("dump_date", CHUNK, F.max("__chunk_stops").over(so_far).alias("__stopped"))
    per_chunk = batches.join(chunks, ["dump_date", CHUNK])
    stopped = F.col("__stopped")
    status = (
        F.when(stopped, F.lit("run_stopped"))
        .when(F.col("__fails"), F.lit("insert_failed"))
        .otherwise(F.lit("written"))
    )
    return per_chunk.select(
        "dump_date",
        F.col(CHUNK).cast("long").alias(CHUNK),
        F.when(~stopped, F.col(MONTH)).alias(MONTH),
        "n_rows",
        status.alias("status"),
    ).groupBy("dump_date", CHUNK, MONTH, "status").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))


def legacy_rows(parsed: DataFrame, broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Typed history rows of the batches the original loader would have written.

    The written batches (one row per day, chunk and month) are checkpointed
    and broadcast when their count allows, so the rows are filtered where
    they are read; otherwise the semi join shuffles on the batch keys.
    """
    written = legacy_batches(parsed).where(F.col("status") == "written").select("dump_date", CHUNK, MONTH)
    kept = parsed.join(_bounded_broadcast(written, broadcast_rows), ["dump_date", CHUNK, MONTH], "left_semi")
    return accepted_rows(kept)
