"""Read the three post tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postledger.functions.parsing import year_of

DUMPS = "post_dumps"
HISTORY = "post_history"
YEAR_POSTS = "year_posts"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Raw daily export rows: dump_date plus the 21 export columns as text."""
    return read_table(spark, folder, DUMPS)


def read_dumps_in_file_order(spark: SparkSession, folder: str) -> DataFrame:
    """Raw dump rows plus where each sits in storage: `__file` (path) and `__row` (index within that file).

    Both come from the Parquet scan's metadata, so the order is the order the
    rows were written in, independent of how the scan is split into tasks.
    """
    return read_table(spark, folder, DUMPS).select(
        "*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")
    )


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Typed history of earlier loads (22 columns, load_date last)."""
    return read_table(spark, folder, HISTORY)


def read_year_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Union of the year tables, seven columns; a row's year is that of created_utc."""
    return read_table(spark, folder, YEAR_POSTS)


def with_year(df: DataFrame) -> DataFrame:
    """Prefix a `year` column (year of created_utc)."""
    return df.select(year_of("created_utc").cast("int").alias("year"), *df.columns)


def dump_dates(dumps: DataFrame) -> list:
    """Received dump dates, ascending (one small row per date reaches the driver)."""
    return [r[0] for r in dumps.select("dump_date").distinct().orderBy("dump_date").collect()]
