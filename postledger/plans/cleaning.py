"""Jobs over the raw daily dumps: typed rows, quarantine, and each cleaning rule on its own.

Each function takes a session and the folder holding the tables and returns
a DataFrame; all are single narrow projections over the dump scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postledger.functions import parsing as P
from postledger.operators import cleaning as C
from postledger.operators import legacy as L
from postledger.schema import COUNTER_COLUMNS, TEXT_COLUMNS
from postledger.session import new_workspace
from postledger.sources.tables import read_dumps, read_dumps_in_file_order


def clean_dump_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every dump row that passes validation, typed as a history row (load_date = dump_date)."""
    return C.clean_dumps(read_dumps(spark, folder))


def quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Write rejected rows, with their reasons, to a quarantine table partitioned by dump date."""
    rejected.write.mode("append").partitionBy("dump_date").parquet(path)
    return rejected.sparkSession.read.parquet(path).select(*rejected.columns)


def rejected_dump_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Dump rows that fail validation, raw and unchanged, with the sorted reasons; kept in quarantine."""
    rejected = C.reject_dumps(read_dumps(spark, folder))
    return quarantine(rejected, new_workspace(spark, "quarantine"))


def width_check(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values longer than their column's stored width, and whether they are cut or rejected."""
    return C.width_violations(read_dumps(spark, folder))


def edited_flag(spark: SparkSession, folder: str) -> DataFrame:
    """The edited field as a boolean: was the post edited after it was created."""
    raw = read_dumps(spark, folder)
    created = P.epoch_to_timestamp("created_utc")
    staged = raw.select("dump_date", "id", F.col("edited").alias("edited_raw"), created.alias("created"))
    return staged.where(F.col("created").isNotNull()).select(
        "dump_date", "id", "edited_raw", "created", P.edited_flag("edited_raw", "created").alias("edited")
    )


def boolean_flags(spark: SparkSession, folder: str) -> DataFrame:
    """over_18 (strict true/false) and is_self (the stored boolean spellings) parsed from text."""
    raw = read_dumps(spark, folder)
    return raw.select(
        "dump_date", "id",
        F.col("over_18").alias("over_18_raw"),
        F.col("is_self").alias("is_self_raw"),
        P.parse_strict_bool("over_18").alias("over_18"),
        P.is_self_flag("is_self").alias("is_self"),
        P.is_self_bad("is_self").alias("is_self_bad"),
    )


def _counters(raw: DataFrame, narrow: bool) -> DataFrame:
    return raw.select(
        "dump_date", "id",
        *[C.parse_counter(c, narrow).alias(c) for c in COUNTER_COLUMNS],
    )


def vote_counters(spark: SparkSession, folder: str) -> DataFrame:
    """score, ups, downs and num_comments as INT; vote counts made non-negative."""
    return _counters(read_dumps(spark, folder), narrow=False)


def narrow_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Counters wrapped to 16 bits (8 for comments) as an older store kept them."""
    return _counters(read_dumps(spark, folder), narrow=True)


def epoch_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """created_utc epoch text as a zoneless UTC timestamp and its 'yyyy-MM' month."""
    raw = read_dumps(spark, folder)
    created = P.epoch_to_timestamp("created_utc")
    return raw.select(
        "dump_date", "id", F.col("created_utc").alias("created_raw"), created.alias("created")
    ).withColumn("created_month", P.month_key("created"))


def missing_text_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns with missing-value tokens replaced by '' and real text untouched."""
    raw = read_dumps(spark, folder)
    return raw.select("dump_date", *[P.fill_missing_text(c).alias(c) for c in TEXT_COLUMNS])


def _legacy_parsed(spark: SparkSession, folder: str, chunk_rows: int) -> DataFrame:
    return L.legacy_parse(L.read_positions(read_dumps_in_file_order(spark, folder)), chunk_rows)


def legacy_compatible_ingest(spark: SparkSession, folder: str, chunk_rows: int = L.CHUNK_ROWS) -> DataFrame:
    """History rows the original chunked loader would have stored, losses included.

    Counters wrap to 16 and 8 bits; a value the reader cannot type stops the
    day at its chunk; a value the store refuses drops its (chunk, month)
    batch. Rows are taken in storage order (file, then row within file).
    """
    return L.legacy_rows(_legacy_parsed(spark, folder, chunk_rows))


def legacy_ingest_batches(spark: SparkSession, folder: str, chunk_rows: int = L.CHUNK_ROWS) -> DataFrame:
    """What the original loader did with each (dump_date, chunk, month) batch, and how many rows it held."""
    return L.legacy_batches(_legacy_parsed(spark, folder, chunk_rows))
