"""Mixing of sources to target weights, in words, repeating documents where a source is short."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postledger.llm.running_totals import running_total, uniform_key
from postledger.llm.staging import stage

WEIGHTS = (5, 2, 1)


def n_words(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, epochs: float = 2.0) -> DataFrame:
    """What each source contributes: columns `source`, `number`, `source_size` and `target`.

    `sizes` has columns `source` and `size`. The sources, by code point with
    null last, take the weights in turn and divide `share` times the sum of
    all sizes by them. No target exceeds `epochs` times its source's size; what
    is over goes to the others by weight. So each target is the smaller of that
    limit and weight times one common level. The level is the highest of those
    that follow from taking the first n sources at their limit, in the order
    in which a rising level reaches them.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("number"), F.lit(len(weights))) + 1)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    reached = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    full = F.coalesce(F.sum("limit").over(reached.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(reached.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("number", number).withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(epochs)))
        .withColumn("level", (share * F.sum("source_size").over(whole) - full) / open_weight)
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(whole)))
        .select("source", "number", "source_size", "target")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, epochs: float = 2.0, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How many words of each document the mix takes.

    Returns a row for each row of `docs`: `doc_id`, `check` (a hash of the
    text), `source`, `size` in words, `source_size`, the source's `target` and
    `taken`. A source gives all its documents as often as its target holds
    them, then further ones in an order that looks random but is the same on
    every run, up to the exact target, rounded to a word; the last one taken
    may be taken in part. Rows that are equal may stand for each other. Null
    texts have no words, and rows with a null source make a source.
    """
    sized = stage(
        docs.select(F.col(id).alias("doc_id"), F.xxhash64(text).alias("check"), F.col(source).alias("source"), n_words(text).alias("size")), "sizes"
    ).withColumn("key", uniform_key("doc_id", "check"))
    targets = source_targets(sized, weights, share, epochs)
    placed = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    placed = running_total(placed, "number", "key", "size", ["doc_id", "check"], "before")
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - F.col("whole") * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return placed.withColumn("whole", whole).select(
        "doc_id", "check", "source", "size", "source_size", "target", (F.col("whole") * F.col("size") + part).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", **mix) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all columns of `docs`.

    Takes the arguments of `mix_sources`. Texts stay whole: the one document of
    a source that is taken in part comes once more if that part is at least
    half of it. One without words is never taken.
    """
    taken = mix_sources(docs, id=id, text=text, source=source, **mix).where("taken > 0").select(
        F.col("doc_id").alias("__id"), F.col("check").alias("__check"), "size", "taken"
    ).dropDuplicates(["__id", "__check"]).select("__id", "__check", F.struct("size", "taken").alias("__mix"))
    copies = F.floor(F.col("__mix.taken") / F.col("__mix.size") + 0.5).cast("int")
    joined = docs.join(taken, docs[id].eqNullSafe(F.col("__id")) & (F.xxhash64(docs[text]) == F.col("__check")))
    return joined.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies))).select(*[F.col(f"`{c}`") for c in docs.columns])
