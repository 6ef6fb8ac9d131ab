"""URL filtering by rules, and by trust that spreads over links between hosts where no rule decides.

The pages that a rule allows give their hosts trust, those that a rule blocks
give distrust. Trust follows links to the hosts they lead to; distrust goes the
other way, to hosts that link to distrusted ones. Both are personalised
PageRanks: at each link a share `DAMPING` goes on, the rest stays.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postledger.llm.staging import stage

#: Host and path of each rule, and what it does with the pages under it.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
DAMPING = 0.85
#: Share of each host's own trust or distrust that may still be under way when spreading ends.
TOLERANCE = 0.01
#: A host is blocked if distrust makes up more than this share of what has reached it.
THRESHOLD = 0.5
LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; then up to `?`, `#` or the end."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits a host, or a domain above it, and the beginning of a path; null if none does."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def spread(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Trust and distrust of each host: columns `host`, `trust`, `distrust`.

    `seeds` has the same columns and a row for each host; `links` has `host`,
    `to` and the number `n` of links. Each step passes on what the last one
    brought, so the sum over all steps is the rank. What reaches a host with no
    way on ends there. Spreading ends when nothing moves, or after as many steps
    as damping takes to bring any mass down to `tolerance` of it, so hosts that
    have no part in it don't change how far it goes. Steps are written to the
    shared folder.
    """
    ways = links.select(F.lit("trust").alias("kind"), "host", "to", "n").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("to").alias("host"), F.col("host").alias("to"), "n")
    )
    out = ways.groupBy("kind", "host").agg(F.sum("n").alias("all"))
    ways = stage(ways.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("all")).alias("share")), "host-links")
    kinds = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "mass"))
    moving = stage(kinds.where("mass > 0"), "trust")
    steps = [moving]
    for _ in range(math.ceil(math.log(tolerance) / math.log(damping))):
        if moving.isEmpty():
            break
        moving = stage(
            moving.join(ways, ["kind", "host"]).groupBy("kind", F.col("to").alias("host")).agg(F.sum(damping * F.col("mass") * F.col("share")).alias("mass")), "trust"
        )
        steps.append(moving.select("host", "kind", "mass"))
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0)).alias(kind)
    return reduce(DataFrame.unionByName, steps).groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, id: str = "page_id", url: str = "url", html: str = "html", threshold: float = THRESHOLD) -> DataFrame:
    """Whether to allow or block each page, by the longest rule that fits or else by its host's links.

    Returns a row for each row of `pages`: its id under its own name, `host`,
    `path`, `rule` (null if none fits) and `verdict`. Links are the addresses
    in `href` attributes of the pages' html; those within a host don't count.
    A host that neither trust nor distrust reaches is allowed, and so are pages
    whose url is null or has no `://`, for they have no host. `rules` are few
    and written by hand: they become one expression.
    """
    host, path = host_and_path(F.col(url))
    placed = pages.select(F.col(id), host.alias("host"), path.alias("path")).withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    allowed = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "allow"])
    by_rule = F.when(F.col("rule").isNotNull(), F.when(allowed, F.lit("allow")).otherwise(F.lit("block")))
    placed = stage(placed.withColumn("verdict", by_rule), "urls")

    number = lambda verdict: F.count(F.when(F.col("verdict") == verdict, 1)).cast("double")
    seeds = placed.where("host <> ''").groupBy("host").agg(number("allow").alias("trust"), number("block").alias("distrust"))
    links = (
        pages.select(host.alias("host"), F.explode(F.regexp_extract_all(F.col(html), F.lit(LINKED_HOST), F.lit(1))).alias("to"))
        .select("host", lower_ascii(F.col("to")).alias("to")).where("host <> '' and host <> to")
        .groupBy("host", "to").agg(F.count(F.lit(1)).alias("n"))
    )
    bad = spread(seeds, links).where(F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))).select("host", F.lit("block").alias("__by_links"))
    return placed.join(bad, "host", "left").select(id, "host", "path", "rule", F.coalesce("verdict", "__by_links", F.lit("allow")).alias("verdict"))
