"""Approximate jobs checked against exact answers computed in the test."""

import math
from postledger.plans import reports
from postledger.sources.tables import read_year_posts, with_year


def within(approx, exact, rel=0.05):
    return approx == exact if exact < 100 else abs(approx - exact) <= rel * exact


def test_score_quantile_ranks(spark, sf001):
    groups = {}
    for r in with_year(read_year_posts(spark, sf001)).select("year", "subreddit_id", "score").collect():
        groups.setdefault((r.year, r.subreddit_id), []).append(r.score)
    for r in reports.score_quantiles_per_community(spark, sf001).collect():
        scores = sorted(groups[(r.year, r.subreddit_id)])
        n = len(scores)
        assert r.n_posts == n
        for p, value in ((50, r.p50), (90, r.p90), (99, r.p99)):
            target = math.ceil(p / 100 * n)
            slack = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, s in enumerate(scores) if s == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
