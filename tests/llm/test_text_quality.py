"""The quality model on texts made up for the tests: held-out accuracy, pairs of features, and odd rows."""

import random

import numpy as np
import pyarrow as pa

from postledger.llm.text_quality import FACTORS, QualityModel, fit_quality_model, read_features, score_quality

SCHEMA = "doc_id long, text string, score string, quality string, site string"


def made_up_texts(n):
    """Good texts are words; poor ones have signs behind many words, or come from a site that has only poor ones."""
    rng = random.Random(4)
    words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrs')}{i % 30}" for i in range(600)]
    rows, labels = [], []
    for i in range(n):
        good, signs = i % 3 > 0, i % 2 == 0
        own = [rng.choice(words) + ("" if good or not signs else rng.choice(["***", "$$", "#"])) for _ in range(rng.randrange(5, 80))]
        rows.append((i, " ".join(own), "x", "y", "bad.example" if not good and not signs else "site.example"))
        labels.append((i, int(good)))
    return rows, labels


def test_held_out_texts_are_told_apart(spark):
    rows, labels = made_up_texts(1500)
    odd = [(-1, None, None, None, None), (-2, "", "", "", ""), (-3, "é" * 300_000, "x", "y", "z"), (-4, rows[0][1], "x", "y", "site.example")]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    marks = spark.createDataFrame([x for x in labels if x[0] % 5] + [(-1, None), (-2, 7)], "doc_id long, quality int")
    model = fit_quality_model(docs, marks, metadata=("site",))
    scored = score_quality(docs, model, metadata=("site",))
    assert sorted(scored.columns) == sorted(["doc_id", "text", "quality", "site", "score"])
    scores = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert len(scores) == len(rows + odd) and all(0 <= x <= 1 for x in scores.values())
    held_out = [(scores[i] >= 0.5) == good for i, good in labels if i % 5 == 0]
    assert np.mean(held_out) > 0.95
    again = fit_quality_model(docs.repartition(1).orderBy("doc_id"), marks, metadata=("site",))
    assert np.mean([(x >= 0.5) == (scores[i] >= 0.5) for i, x in score_quality(docs, again, metadata=("site",)).select("doc_id", "score").collect()]) > 0.98


def test_pairs_are_summed_as_if_one_by_one():
    rng = np.random.default_rng(1)
    model = QualityModel(0.3)
    model.weights = rng.normal(size=model.weights.shape).astype(np.float32) / 9
    model.factors = rng.normal(size=model.factors.shape).astype(np.float32) / 9
    x = read_features(pa.array(["one two two three", None, "Four!"]), pa.array([[5], [], [7, 8]], pa.list_(pa.int64())))
    for i, found in enumerate(model.probabilities(x)):
        own = range(x.first[i], x.first[i + 1])
        raw = 0.3 + sum(model.weights[x.numbers[a]] * x.values[a] for a in own)
        raw += sum(model.factors[x.numbers[a]] @ model.factors[x.numbers[b]] * x.values[a] * x.values[b] for a in own for b in own if a < b)
        assert abs(found - 1 / (1 + np.exp(-raw))) < 1e-5 and model.factors.shape[1] == FACTORS


def test_without_labels_or_rows(spark):
    rows, _ = made_up_texts(3)
    docs = spark.createDataFrame(rows, SCHEMA)
    model = fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["score"] for r in score_quality(docs, model).collect()} == {0.5}
    assert score_quality(docs.limit(0), model).count() == 0
