"""Related communities against comparing every two, on links made up for the test."""

import random

import pytest

from postledger.operators.related import related_communities


def all_pairs(rows, k):
    sites = {}
    for community, domain in rows:
        if domain and not domain.lower().startswith("self."):
            sites.setdefault(community, set()).add(domain.lower())
    out = []
    for a, own in sites.items():
        found = [(-len(own & x) / len(own | x), b, len(own & x)) for b, x in sites.items() if b != a and own & x]
        out += [(a, i + 1, b, n, -s) for i, (s, b, n) in enumerate(sorted(found)[:k])]
    return sorted(out)


@pytest.mark.parametrize("rare", [0, 3, 200])
def test_related_communities_match_all_pairs(spark, rare):
    rng = random.Random(5)
    # A few sites that most communities link to, many that few do, and many communities with the same one or two sites.
    rows = [(f"c{i}", f"Site{int(rng.paretovariate(0.6)) % 90}.com") for i in range(90) for _ in range(rng.choice([1, 2, 9, 25]))]
    rows += [(f"c{i}", d) for i in range(0, 90, 7) for d in ("self.c", "SELF.c", "", None)] + [("", "site1.com"), ("only self", "self.x"), ("alone", "nobody.else")]
    table = spark.createDataFrame(rows + rows[:50], "subreddit_id string, domain string")
    assert sorted(map(tuple, related_communities(table, 4, rare).collect())) == all_pairs(rows, 4)


def test_no_posts(spark):
    assert related_communities(spark.createDataFrame([], "subreddit_id string, domain string")).count() == 0
