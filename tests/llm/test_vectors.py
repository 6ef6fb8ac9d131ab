"""Operators on embeddings against brute-force versions, on vectors made up for the tests."""

import numpy as np
import pytest

from postledger.llm import vector_duplicates
from postledger.llm.vector_duplicates import near_duplicate_vectors
from postledger.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, size string"
ODD = [(9001, None, "x"), (9002, [0.0] * 16, "x"), (9003, [float("nan")] + [1.0] * 15, "x"), (9004, [None] + [1.0] * 15, "x"), (9005, [], "x"), (9006, [float("inf")] * 16, "x")]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(60, 16))
    x = middles[rng.integers(0, 60, 1500)] + rng.normal(size=(1500, 16)) * rng.choice([0.05, 0.2, 0.5], 1500)[:, None]
    x[100:130] = x[100]
    return x


def table(spark, x):
    return spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)] + ODD, SCHEMA).repartition(4)


@pytest.mark.parametrize("block", [vector_duplicates.BLOCK, 60])
def test_near_duplicate_vectors_match_all_pairs(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    found = {r.vec_id: r for r in near_duplicate_vectors(table(spark, vectors)).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, True)
    root = np.arange(len(vectors))
    while (new := np.array([root[row].min() for row in near])).tolist() != root.tolist():
        root = new
    assert [found[i].component_id for i in range(len(root))] == root.tolist()
    assert [found[i].n_links for i in range(len(root))] == (near.sum(1) - 1).tolist()
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept and found[r[0]].component_id == r[0] for r in ODD)


def test_nearest_vectors_find_most_true_neighbours(spark, vectors):
    rows = table(spark, vectors)
    found = nearest_vectors(rows, rows.where("vec_id % 20 = 0")).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append(r)
    hits = 0
    assert set(by_query) == set(range(0, len(vectors), 20))
    for q, own in by_query.items():
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(len(distance)), distance))[:10]
        hits += len(set(best) & {r.vec_id for r in own})
        assert [r.rank for r in own] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        assert all(np.isclose(r.score, distance[r.vec_id], rtol=1e-12) for r in own)
    assert hits >= 0.9 * 10 * len(by_query)


def test_few_or_no_vectors(spark, vectors):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(none, none).count() == near_duplicate_vectors(none).count() == 0
    few = table(spark, vectors[:4])
    assert nearest_vectors(few, few).count() == 12
