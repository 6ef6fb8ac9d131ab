"""Prefix sums within groups of any size, by ranges of a uniform key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_ROWS = 50_000


def uniform_key(*columns: str) -> Column:
    """A number from 0 up to 1 that looks random and is the same on every run."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0**-53)).cast("double")


def running_total(rows: DataFrame, group: str, key: str, value: str, ties: list[str], into: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add column `into`: the sum of `value` over the rows that come earlier in their group.

    The order is by `key`, a uniform number in [0, 1), then by `ties`. `group`
    must not be null. Each group is dealt into ranges of the key of about
    `range_rows` rows, so that no task gets a whole large group: the ranges'
    sums give each range its start, and a window adds up within the range.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / range_rows).alias("__ranges"))
    dealt = rows.join(sizes, group).withColumn("__range", F.floor(F.col(key) * F.col("__ranges"))).drop("__ranges")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "__range").agg(F.sum(value).alias("__sum"))
        .withColumn("__start", F.coalesce(F.sum("__sum").over(earlier.partitionBy(group).orderBy("__range")), F.lit(0)))
        .drop("__sum")
    )
    within = earlier.partitionBy(group, "__range").orderBy(key, *ties)
    return (
        dealt.join(starts, [group, "__range"])
        .withColumn(into, F.col("__start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("__range", "__start")
    )
