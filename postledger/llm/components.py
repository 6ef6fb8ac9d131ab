"""Connected components of a graph of links between ids, wholly in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postledger.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns `id`, `component_id`.

    `links` has two long columns `a` and `b`. Every step hangs each id's
    neighbours under the smallest of them, first the larger neighbours, then
    the smaller ones, until all ids of a component point to its smallest. The
    number of steps grows with the logarithm of a component's diameter; each
    one's result is written to the shared folder, which cuts the lineage.
    Ids without a link don't appear. Links with a null end or from an id to
    itself count for nothing.
    """
    tree = stage(
        links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("up")).distinct(), "links"
    )
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("id", "up").cast("decimal(38,0)")))
    last = None
    while (now := tree.agg(mark).first()[0]) != last:
        last = now
        both = tree.unionByName(tree.select(F.col("up").alias("id"), F.col("id").alias("up")))
        least = both.groupBy("id").agg(F.least("id", F.min("up")).alias("root"))
        larger = both.where("up > id").join(least, "id").select(F.col("up").alias("id"), F.col("root").alias("up"))
        roots = larger.groupBy("id").agg(F.min("up").alias("root"))
        hung = larger.join(roots, "id").select(
            F.explode(F.array(F.struct("id", F.col("root").alias("up")), F.struct(F.col("up").alias("id"), F.col("root").alias("up")))).alias("x")
        )
        tree = stage(hung.select("x.*").where("id <> up").distinct(), "links")
    roots = tree.select(F.col("up").alias("id"), F.col("up").alias("component_id")).distinct()
    return tree.select("id", F.col("up").alias("component_id")).unionByName(roots)
