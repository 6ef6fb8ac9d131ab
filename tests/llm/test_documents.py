"""Operators on documents against brute-force versions, on rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postledger.llm import near_duplicates as nd
from postledger.llm import repeated_passages
from postledger.llm.language import fit_language_model, identify_language
from postledger.llm.mixing import mix_sources, mixed_documents
from postledger.llm.near_duplicates import near_duplicates
from postledger.llm.packing import pack_documents, plan_patterns
from postledger.llm.repeated_passages import remove_repeated_passages
from postledger.llm.token_counts import count_tokens
from postledger.llm.vocabularies import Vocabulary
from postledger.session import new_workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, size string"


def made_up_documents():
    """Random words with shared passages, copies, near copies, odd white space, and null, empty and long texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["é", "日本", "A", "a\u00a0b"]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    passage = some(60)
    texts = []
    for i in range(120):
        own = some(rng.choice([0, 1, 3, 12, 13, 40, 200]))
        if i % 4 == 0:
            at, begin = rng.randrange(len(own) + 1), rng.randrange(30)
            own = own[:at] + passage[begin : begin + rng.choice([12, 13, 30])] + own[at:]
        texts.append(rng.choice([" ", "\n", "\t "]).join(own))
    base = some(300)
    for i in range(12):
        near = list(base)
        near[i * 20] = "changed"
        texts.append(" ".join(near))
    texts += [texts[5]] * 4 + [" ".join(base).upper(), None, "", " \n ", " ".join(some(30_000))]
    rng.shuffle(texts)
    rows = [(i * 3, x, "en", rng.choice(["a", "b", "b", "b", None]), "x", "y") for i, x in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    rows = made_up_documents()
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def expected_cut(rows, window=13):
    first = {}
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    out = {}
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < doc:
                gone.update(range(i, i + window))
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("tree_suffixes", [repeated_passages.TREE_SUFFIXES, 5_000])
def test_repeated_passages_are_cut_as_by_brute_force(documents, monkeypatch, tree_suffixes):
    rows, docs = documents
    monkeypatch.setattr(repeated_passages, "SUMMARY_STEP", 64)
    found = remove_repeated_passages(docs, tree_suffixes=tree_suffixes).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, " ".join(WORD.findall(r.text or ""))) for r in found} == expected_cut(rows)
    assert {r.doc_id: r.text for r in found if not r.n_removed} == {r[0]: r[1] for r in rows if not expected_cut(rows)[r[0]][1]}
    assert set(found[0].asDict()) == {"doc_id", "text", "lang", "source", "size", "n_words", "n_removed"}


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(ids, links):
    up = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            up[a] = up[b] = min(up[a], up[b])
    return up


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(documents, percent):
    rows, docs = documents
    sets = {r[0]: shingles(r[1]) for r in rows}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    groups = components(ids, links)
    found = near_duplicates(docs, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), groups[i], groups[i] == i) for i in ids}
    assert len(links) > 20


def test_large_groups_of_near_copies_hang_together_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_POSTINGS", 20)
    monkeypatch.setattr(nd, "TASK_POSTINGS", 500)
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 5_000)
    monkeypatch.setattr(nd, "TASK_SHINGLES", 10_000)
    words = [f"x{i}" for i in range(200)]
    rows = [(i, " ".join([*words[:i], "other", *words[i:]])) for i in range(150)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1


def test_mix_reaches_each_target_exactly(documents):
    rows, docs = documents
    found = mix_sources(docs.drop("size")).collect()
    size = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    own = defaultdict(int)
    for r in rows:
        own[r[3]] += size[r[0]]
    weights = dict(zip(sorted(own, key=lambda x: (x is None, x)), [5, 2, 1]))
    targets, total, open_ = {}, 1.5 * sum(own.values()), set(own)
    while True:
        level = (total - sum(targets.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 2 * own[s]}
        if not full:
            break
        targets |= {s: 2.0 * own[s] for s in full}
        open_ -= full
    targets |= {s: weights[s] * level for s in open_}
    taken = defaultdict(int)
    for r in found:
        taken[r.source] += r.taken
        assert r.size == size[r.doc_id] and r.source_size == own[r.source] and 0 <= r.taken <= 2 * r.size
        assert math.isclose(r.target, targets[r.source])
    assert {s: n for s, n in taken.items()} == {s: round(t) for s, t in targets.items()}
    assert sorted(mix_sources(docs.drop("size").repartition(3)).collect(), key=str) == sorted(found, key=str)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = {r.doc_id: int(r.taken / r.size + 0.5) for r in found if r.size}
    texts = {r[0]: r[1] for r in rows}
    assert sorted((r.doc_id, r.text) for r in mixed.collect()) == sorted((i, texts[i]) for i, n in copies.items() for _ in range(n))


@pytest.fixture(scope="module")
def tokenizers(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return lambda name: (Vocabulary(spark, f"{folder}/{name}"), f"{folder}/{name}")


def test_packing_places_every_token_once(documents, tokenizers):
    import tokenizers as library

    rows, docs = documents
    vocabulary, path = tokenizers("byte_bpe_50k.json")
    odd = [(1, "two  spaces <|endoftext|> 's it's\n\n x \u00a0 y\x1c z "), (None, "a null id"), (4, None)]
    docs = docs.select("doc_id", "text").unionByName(docs.sparkSession.createDataFrame(odd, "doc_id long, text string"))
    rows = [r[:2] for r in rows] + odd
    pieces = pack_documents(docs, vocabulary, keep_ids=True).collect()
    plain = library.Tokenizer.from_file(path)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert p.ids_crc32 == zlib.crc32(bytes(p.ids)) and len(p.ids) == 4 * p.length
    for doc, text in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted(by_doc[doc], key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))] and own[0].doc_tokens == len(ids)
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) <= 2048


def test_short_documents_are_packed_with_little_padding(spark, tokenizers):
    vocabulary, _ = tokenizers("byte_bpe_50k.json")
    rng = random.Random(9)
    docs = spark.createDataFrame([(i, " the" * rng.randint(15, 45)) for i in range(12_000)], "doc_id long, text string").coalesce(2)
    used = defaultdict(int)
    for p in pack_documents(docs, vocabulary).collect():
        assert p.offset + p.length <= 2048
        used[p.sequence_id] += p.length
    assert sum(used.values()) >= 0.98 * 2048 * len(used)


def test_patterns_hold_all_pieces_with_little_waste():
    rng = random.Random(3)
    counts = defaultdict(int)
    for _ in range(20_000):
        counts[rng.choice([rng.randint(1, 128), rng.randint(1, 30)])] += 1
    plan = plan_patterns(dict(counts), 128)
    held = defaultdict(int)
    for times, pattern in plan:
        assert sum(size * n for size, n in pattern.items()) <= 128
        for size, n in pattern.items():
            held[size] += times * n
    assert held == counts
    assert sum(times for times, _ in plan) <= 1.01 * sum(size * n for size, n in counts.items()) / 128
    assert plan_patterns({}, 128) == []


def test_token_counts_encode_only_what_the_cache_lacks(spark, documents, tokenizers, monkeypatch):
    import sentencepiece

    rows, docs = documents
    vocabulary, path = tokenizers("piece_bpe_32k.model")
    cache = new_workspace(spark, "token-counts")
    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = {r[0]: (len((r[1] or "").encode()), len(plain.encode(r[1] or ""))) for r in rows}
    half = count_tokens(docs.where("doc_id < 200"), vocabulary, cache)
    stored = spark.read.parquet(cache).count()
    assert half.count() == sum(r[0] < 200 for r in rows) and stored == len({r[1] or "" for r in rows if r[0] < 200})
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, vocabulary, cache).collect()} == expected
    count_tokens(docs, vocabulary, cache)
    assert spark.read.parquet(cache).count() == len({r[1] or "" for r in rows})


def test_language_model_knows_held_out_texts_and_unseen_words(spark):
    stems = {"aa": ["kato", "kete", "takko", "okta"], "bb": ["blum", "lumba", "mulbo", "umbla"]}
    rng = random.Random(9)
    text = lambda lang: " ".join(rng.choice(stems[lang]) + rng.choice(["", "s", "n"]) for _ in range(12))
    rows = [(i, text(x), x) for i, x in enumerate(["aa", "bb"] * 40)]
    model = fit_language_model(spark.createDataFrame([*rows, (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string"))
    asked = [(i, text(x), x) for i, x in enumerate(["aa", "bb"] * 20)] + [(90, "katokete", "aa"), (91, "LUMBLUM", "bb"), (92, None, "und"), (93, "12 !", "und"), (94, "", "und"), (95, "日本語", "aa")]
    found = identify_language(spark.createDataFrame(asked, "doc_id long, text string, score string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {r[0]: r[2] for r in asked}
    assert all(0 <= r.score <= 1 for r in found)


def test_small_languages_keep_their_words_beside_large_ones(spark):
    # Made-up words: a large language with many, and two small ones, one of them in phrases without spaces.
    large = [(i, " ".join(f"{a}{b}{c}" for a in "abcde" for b in "fghij" for c in "klmno"), "aa") for i in range(300)]
    small = [(900, "юла яма", "yy"), (901, "日本語文章", "zz")]
    model = fit_language_model(spark.createDataFrame(large + small, "doc_id long, text string, lang string"))
    assert [model.predict(x)[0] for x in ("юла", "ямы", "日本語文章", "文語", "afk bgl")] == ["yy", "yy", "zz", "zz", "aa"]
    assert {"юла", "яма", "日本語文章"} <= set(model.rows)
    assert sum(x[0] != "\0" for x in model.rows) == 125 + 3


def test_languages_with_few_texts_are_fitted_on_all_of_them(spark):
    rows = [(i, f"kato {chr(97 + i % 26)}{chr(97 + i // 26 % 26)}x", "aa") for i in range(600)] + [(900 + i, f"юла{'яма'[:i]}", "yy") for i in range(3)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), fit_texts=50)
    assert {"юла", "юлая", "юлаям"} <= set(model.rows) and len([x for x in model.rows if x.endswith("x") and x[0] != "\0"]) < 200


def test_only_certain_evidence_drops_a_document_for_its_language(spark):
    kept = lambda rows, *wanted: sorted(r.doc_id for r in corpus_pipeline.keep_wanted_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "", *wanted).collect())
    unlabelled = [(1, "some words", None), (2, "日本", None), (3, "12 !", None), (4, None, None)]
    assert kept(unlabelled) == kept(unlabelled, ("aa",)) == [1, 2]
    labelled = [(10 * i + j, f"{x}{x} {x}o{x} {x}" * 5, x * 2) for i in range(1, 6) for j, x in enumerate("abc")]
    assert kept(labelled + unlabelled, None) == sorted([r[0] for r in labelled] + [1, 2])
    assert kept([*labelled, (2, "日本", None)], ("aa", "bb")) == sorted([r[0] for r in labelled if r[2] != "cc"] + [2])


def test_empty_tables_give_empty_results(spark, tokenizers):
    none = spark.createDataFrame([], SCHEMA)
    vocabulary, _ = tokenizers("byte_bpe_50k.json")
    for result in (
        remove_repeated_passages(none), near_duplicates(none), mix_sources(none), mixed_documents(none), pack_documents(none, vocabulary),
        count_tokens(none, vocabulary, new_workspace(spark, "token-counts")), identify_language(none, fit_language_model(none)),
    ):
        assert result.count() == 0


def test_rows_with_null_or_repeated_ids_stay(spark):
    long_text = " ".join(f"v{i}" for i in range(40))
    rows = [(None, long_text, None, None, None, None), (None, None, None, None, None, None), (7, long_text, None, None, None, None)] + [(8, long_text, "x", "s", "n", "z")] * 3
    docs = spark.createDataFrame(rows, SCHEMA)
    cut = remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id or -1, r.n_removed or 0) for r in cut) == [(-1, 0), (-1, 0), (7, 0), (8, 40), (8, 40), (8, 40)]
    groups = near_duplicates(docs).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in groups) == [(-1, -1, True), (-1, -1, True), (7, 7, True)] + [(8, 7, False)] * 3
    assert mix_sources(docs).count() == 6
