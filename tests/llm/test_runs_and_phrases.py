"""Periodic runs and phrases against brute-force versions, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from postledger.llm import collocations as mining
from postledger.llm.collocations import collocations
from postledger.llm.periodic_runs import collapse_periodic_runs, find_runs
from postledger.llm.words import read_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_runs(words, shortest=12):
    """Compare all words at all distances."""
    runs = {}
    for lag in range(1, len(words) // 2 + 1):
        i = 0
        while i + lag < len(words):
            j = i
            while j + lag < len(words) and words[j] == words[j + lag]:
                j += 1
            if j > i and j + lag - i >= max(shortest, 2 * lag):
                runs.setdefault((i, j + lag - i), lag)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in runs.items())


def made_up_words(rng):
    """Few different words, so that they repeat by chance, and often a stretch with a period."""
    n = rng.randrange(150)
    words = [rng.choice("ab" if rng.random() < 0.5 else "abcdefg") for _ in range(n)]
    if n and rng.random() < 0.5:
        begin, period = rng.randrange(n), rng.randrange(1, n // 2 + 2)
        for i in range(begin + period, rng.randrange(begin, n)):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_are_those_of_brute_force(shortest):
    rng = random.Random(shortest)
    for _ in range(300):
        texts = [made_up_words(rng) for _ in range(rng.randrange(1, 5))]
        words = read_words(pa.array([" ".join(x) for x in texts]))
        found = sorted((int(a), int(b - a), int(p)) for a, b, p in zip(*find_runs(words, shortest)))
        assert found == sorted((int(f) + a, n, p) for f, x in zip(words.first, texts) for a, n, p in expected_runs(x, shortest))


def test_runs_are_cut_to_their_first_period(spark):
    rng = random.Random(3)
    texts = [rng.choice([" ", "\n", " \t"]).join(made_up_words(rng)) for _ in range(80)]
    texts += [None, "", " \n", "é " * 40 + "fin", " ".join(["same"] * 50_000), "no run  here\n"]
    rows = [(i, x, "mine", None) for i, x in enumerate(texts + texts[:5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, `a.b` int").repartition(3)
    found = {r["doc_id"]: r for r in collapse_periodic_runs(docs).collect()}
    assert len(found) == len(rows) and collapse_periodic_runs(docs).columns == ["doc_id", "text", "a.b", "n_words", "runs"]
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = expected_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        row = found[doc]
        assert [tuple(r) for r in row["runs"]] == runs and row["n_words"] == len(words)
        assert WORD.findall(row["text"] or "") == [w for i, w in enumerate(words) if i not in gone]
        assert gone or row["text"] == text
    assert collapse_periodic_runs(docs.limit(0)).count() == 0


def expected_phrases(rows, support, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= support}
    covered = {
        (lang, words[i : i + k])
        for (lang, words), n in frequent.items() for k in range(2, len(words)) for i in range(len(words) - k + 1)
        if 100 * n >= 80 * counts[lang, words[i : i + k]]
    }
    ranked = defaultdict(list)
    for (lang, words), a in frequent.items():
        if (lang, words) not in covered:
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
            ranked[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, found in ranked.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)
    )


@pytest.mark.parametrize("range_bytes, top", [(mining.RANGE_BYTES, 2000), (2_000, 7)])
def test_phrases_are_those_of_brute_force(spark, monkeypatch, range_bytes, top):
    monkeypatch.setattr(mining, "RANGE_BYTES", range_bytes)
    rng = random.Random(8)
    some = lambda: rng.choice(["the", "The", "of", "É", "é", "new york", "new  york city", "new\tyork city hall", *"abcdefgh"])
    texts = ["".join(some() + rng.choice([" ", " ", " ", " ", ". ", ",", "\n", " "]) for _ in range(rng.choice([0, 1, 5, 90]))) for _ in range(300)]
    rows = [(x, rng.choice(["en", "en", "de", "und", None])) for x in texts] + [(None, "en"), ("", "xx"), ("word " * 20_000, "en")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, n int").repartition(12)
    found = collocations(docs, support=12, top=top)
    assert sorted(map(tuple, found.collect())) == expected_phrases(rows, 12, top)


def test_no_phrases_without_texts(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations(docs).count() == 0
