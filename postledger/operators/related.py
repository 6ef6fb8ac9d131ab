"""Communities that are alike by the sites that their posts link to.

Similarity is the share of sites that two communities have in common, of all
that either has. Comparing every two communities that share a site would grow
with the square of those that link to a popular one, so:

* communities with the same sites are compared once, as one set;
* sets that share a rare site are compared first, which bounds how alike a
  further set must be to be listed;
* a set that alike shares at least one of the rarer sites of the two, so each
  set's most popular sites need no comparison at all.

The result is exact: the bounds leave out only pairs that can't be listed.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postledger.session import new_workspace

#: Sites in at most so many different sets count as rare.
RARE = 200
_MARGIN = 1e-9


def sites_of_communities(rows: DataFrame) -> DataFrame:
    """Each community's linked sites, sorted; links to the community itself (`self.<name>`) don't count."""
    site = F.translate("domain", string.ascii_uppercase, string.ascii_lowercase)
    links = rows.select("subreddit_id", site.alias("site")).where("site != '' and not startswith(site, 'self.')").distinct()
    return links.groupBy("subreddit_id").agg(F.sort_array(F.collect_list("site")).alias("sites"))


def related_communities(rows: DataFrame, k: int = 10, rare: int = RARE) -> DataFrame:
    """The k communities most like each one: subreddit_id, rank, other_id, n_shared, similarity; ties to the smaller id.

    Only communities that share a site are listed. Repeated rows change nothing.
    """
    spark = rows.sparkSession

    def written(part: DataFrame, name: str) -> DataFrame:
        path = new_workspace(spark, name)
        part.write.parquet(path)
        return spark.read.parquet(path)

    first = lambda n, key, *order: F.row_number().over(Window.partitionBy(key).orderBy(*order)) <= n
    communities = written(sites_of_communities(rows).withColumn("key", F.sha2(F.to_json(F.struct("sites")), 256)), "communities")
    sets = written(communities.groupBy("key").agg(F.any_value("sites").alias("sites")), "site-sets")
    # One more than k, as a community is itself among those with its sites.
    members = communities.select("key", "subreddit_id").withColumn("listed", first(k + 1, "key", "subreddit_id")).where("listed")

    each = sets.select("key", F.size("sites").alias("size"), F.explode("sites").alias("site"))
    known = each.join(each.groupBy("site").agg(F.count(F.lit(1)).alias("n")), "site")
    nth = F.row_number().over(Window.partitionBy("key").orderBy("n", "site"))
    known = written(known.withColumn("nth", nth), "sites")
    other = known.select("site", F.col("key").alias("other"), F.col("size").alias("other_size"))

    def compared(pairs: DataFrame) -> DataFrame:
        theirs = sets.select(F.col("key").alias("other"), F.col("sites").alias("other_sites"))
        both = pairs.distinct().join(sets, "key").join(theirs, "other")
        shared = both.withColumn("n_shared", F.size(F.array_intersect("sites", "other_sites")).cast("long"))
        return shared.select("key", "other", "n_shared", (F.col("n_shared") / (F.size("sites") + F.size("other_sites") - F.col("n_shared"))).alias("similarity"))

    itself = sets.select("key", F.col("key").alias("other"))
    near = written(compared(known.where(F.col("n") <= rare).join(other, "site").select("key", "other").unionByName(itself)), "compared")
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("similarity")))
    bound = near.select("key", "similarity", place.alias("place")).where(F.col("place") == k + 1).select("key", F.col("similarity").alias("least"))

    popular = known.where(F.col("n") > rare).join(bound, "key", "left").fillna(0.0, ["least"])
    needed = F.ceil(F.col("least") * F.col("size") - _MARGIN)
    popular = popular.where(F.col("nth") <= F.col("size") - needed + 1)
    sizes = (F.col("other_size") >= F.col("least") * F.col("size") - _MARGIN) & (F.col("other_size") * F.col("least") <= F.col("size") + _MARGIN)
    more = compared(popular.join(other, "site").where(sizes).select("key", "other"))

    others = members.select(F.col("key").alias("other"), F.col("subreddit_id").alias("other_id"))
    listed = near.unionByName(more).distinct().join(others, "other").drop("other")
    best = listed.withColumn("listed", first(k + 1, "key", F.desc("similarity"), "other_id")).where("listed").drop("listed")
    found = communities.select("key", "subreddit_id").join(best, "key").where("other_id != subreddit_id")
    rank = F.row_number().over(Window.partitionBy("subreddit_id").orderBy(F.desc("similarity"), "other_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("subreddit_id", "rank", "other_id", "n_shared", "similarity")
