"""Phrases whose words occur together more often than apart, mined shard by shard and then counted exactly.

The corpus is dealt into `SHARDS` shards. A phrase that occurs `support` times
in all occurs at least `support` / `SHARDS` times, rounded up, in one of them,
so every shard is mined completely at that lower support, and what is frequent
in any shard is a candidate. A second pass counts all candidates exactly.

A shard grows with the corpus, so several tasks mine it: words and phrases
travel as hashes, dealt out by their first bits, and each task counts one range
of hashes for all shards. As hashes of equal phrases are equal, a phrase is
never missed; where two share a hash, the exact count sorts them out. The
second pass knows the candidates by a bitmap of fixed size, whatever their
number; a bit that two phrases share only costs a needless exact count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postledger.llm.repeated_passages import pack, unpack
from postledger.llm.staging import stage
from postledger.llm.words import WINDOW_BASE, Words, mix, read_words, slices

SHARDS = 10
LONGEST = 4
#: Bytes of text whose phrases one task counts at a time, about.
RANGE_BYTES = 8 << 20
#: Phrases are read in slices of about this many bytes of text, half as large as elsewhere, as there are four lengths of them.
SLICE_BYTES = 2 << 20
#: Bytes of a hash that are sent, after the bits that name its range.
CODE_BYTES = 5
BITMAP_BITS = 27
#: Bits in a bitmap of Spark's bitmap functions.
BITMAP_ROW = 32_768
BREAKS = ".,;:!?"
NO_LANGUAGE = "und"
DEALT = pa.schema([("range", pa.int32()), ("shard", pa.int32()), ("once", pa.binary()), ("more", pa.binary()), ("times", pa.binary())])


def phrases(words: Words, languages: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to `LONGEST`: the first words of all phrases within a piece of text, and their hashes by language."""
    text, n = words.text_of_word(), len(words.starts)
    broken = np.cumsum(np.isin(words.data, np.frombuffer(b"\n\v\f\r", np.uint8)))
    piece = (broken[words.starts] if n else text) + text
    codes, at = languages.view(np.uint64)[text], np.arange(n)
    for size in range(1, LONGEST + 1):
        inside = at + size <= n
        at, codes = at[inside], codes[inside]
        inside = piece[at + size - 1] == piece[at]
        at, codes = at[inside], codes[inside]
        codes = mix(codes * WINDOW_BASE + words.hashes[at + size - 1])
        yield size, at, codes


def deal_phrases(batches: Iterator[pa.RecordBatch], range_bits: int) -> Iterator[pa.RecordBatch]:
    """Counted hashes of all words and phrases of each slice of texts, a row for each range of hashes."""
    shard = TaskContext.get().partitionId() % SHARDS
    for part in slices(batches, "text", SLICE_BYTES):
        words = read_words(part.column("text"), lower=True)
        if not len(words.starts):
            continue
        codes = np.sort(np.concatenate([x for _, _, x in phrases(words, part.column("key").to_numpy())]))
        first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
        codes, times = codes[first], np.diff(np.r_[first, len(codes)])
        ranges = (codes >> np.uint64(63 - range_bits) >> np.uint64(1)).astype(np.int64)
        codes = codes >> np.uint64(64 - range_bits - 8 * CODE_BYTES)
        cuts = np.r_[np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]]), len(ranges)]
        out = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            own, n = codes[a:b], times[a:b]
            more = n > 1
            out.append({"range": int(ranges[a]), "shard": shard, "once": pack(own[~more], CODE_BYTES), "more": pack(own[more], CODE_BYTES), "times": pack(n[more], 4)})
        yield pa.RecordBatch.from_pylist(out, DEALT)


def mine_range(parts: pa.Table, support: int) -> pa.Table:
    """Bitmap places of one range's hashes that are frequent in a shard and can be frequent in all."""
    codes, times, shards = [], [], []
    for row in parts.to_pylist():
        once, more = unpack(row["once"], CODE_BYTES), unpack(row["more"], CODE_BYTES)
        codes += [once, more]
        times += [np.ones(len(once), np.int64), unpack(row["times"], 4).astype(np.int64)]
        shards.append(np.full(len(once) + len(more), row["shard"], np.uint64))
    keys = np.concatenate(codes) << np.uint64(8) | np.concatenate(shards)
    order = np.argsort(keys)
    keys = keys[order]
    own = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    local, codes = np.add.reduceat(np.concatenate(times)[order], own), keys[own] >> np.uint64(8)
    all_ = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    candidate = (np.maximum.reduceat(local, all_) >= -(-support // SHARDS)) & (np.add.reduceat(local, all_) >= support)
    return pa.table({"place": (codes[all_][candidate] & np.uint64((1 << BITMAP_BITS) - 1)).view(np.int64)})


def candidate_bitmap(docs: DataFrame, support: int, range_bits: int) -> np.ndarray:
    """A bitmap over hashes in which every word and phrase that occurs `support` times has its bit set."""
    dealt = docs.mapInArrow(lambda batches: deal_phrases(batches, range_bits), "range int, shard int, once binary, more binary, times binary")
    places = dealt.groupBy("range").applyInArrow(lambda parts: mine_range(parts, support), "place long")
    rows = places.groupBy(F.floor(F.col("place") / BITMAP_ROW).cast("int").alias("row")).agg(F.bitmap_construct_agg(F.col("place") % BITMAP_ROW).alias("bits"))
    bitmap = np.zeros(((1 << BITMAP_BITS) // BITMAP_ROW, BITMAP_ROW // 8), np.uint8)
    for row in rows.toLocalIterator():
        bitmap[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def spell(words: Words, begin: np.ndarray, size: int) -> pa.Array:
    """The words from each of `begin` on, joined by single spaces."""
    a, b = words.starts[begin], words.ends[begin + size - 1]
    offsets = np.r_[0, np.cumsum(b - a)]
    data = words.data[np.arange(offsets[-1]) + np.repeat(a - offsets[:-1], b - a)]
    spelt = pa.LargeStringArray.from_buffers(len(a), pa.py_buffer(offsets), pa.py_buffer(data))
    return pc.replace_substring_regex(spelt, r"[ \t]+", " ") if size > 1 else spelt


def count_phrases(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, range_bits: int) -> Iterator[pa.RecordBatch]:
    """Exact counts of the candidates in each slice of texts, and of all words under the size 0."""
    for part in slices(batches, "text", SLICE_BYTES):
        words = read_words(part.column("text"), lower=True)
        language = part.column("language")
        many = pa.table({"language": language, "n": np.diff(words.first)}).group_by("language").aggregate([("n", "sum")])
        none = pa.array([""] * many.num_rows, pa.large_string())
        found = [pa.table({"language": many["language"], "size": np.zeros(many.num_rows, np.int32), "phrase": none, "n": many["n_sum"]})]
        text = words.text_of_word()
        for size, at, codes in phrases(words, part.column("key").to_numpy()):
            place = codes >> np.uint64(64 - range_bits - 8 * CODE_BYTES) & np.uint64((1 << BITMAP_BITS) - 1)
            hit = (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)
            _, first, n = np.unique(codes[hit], return_index=True, return_counts=True)
            begin = at[hit][first]
            found.append(pa.table({"language": language.take(pa.array(text[begin])), "size": np.full(len(n), size, np.int32), "phrase": spell(words, begin, size), "n": n}))
        yield from pa.concat_tables(found).cast(COUNTED).combine_chunks().to_batches()


COUNTED = pa.schema([("language", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())])


def frequent_phrases(docs: DataFrame, text: str, language: str, support: int) -> DataFrame:
    """All words and phrases that occur `support` times in a language: language, size, phrase, n; size 0 counts its words."""
    own = docs.select(
        F.coalesce(F.col(language).cast("string"), F.lit(NO_LANGUAGE)).alias("language"),
        F.translate(F.coalesce(F.col(text), F.lit("")), BREAKS, "\n" * len(BREAKS)).alias("text"),
    ).withColumn("key", F.xxhash64("language"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    range_bits = min((size // RANGE_BYTES).bit_length(), 63 - 8 * CODE_BYTES)
    sent = docs.sparkSession.sparkContext.broadcast(candidate_bitmap(own.where("text != ''"), support, range_bits))
    counted = own.mapInArrow(lambda batches: count_phrases(batches, sent.value, range_bits), "language string, size int, phrase string, n long")
    return counted.groupBy("language", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("size") == 0) | (F.col("n") >= support))


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", support: int = 30, covered_percent: int = 80, top: int = 2000, scale: int = 2_000_000) -> DataFrame:
    """The `top` phrases of 2 to 4 words of each language, by how firmly their words hold together.

    A-Z count as lower case. Texts are split at `.,;:!?` and line breaks, and
    the pieces at spaces and tabs. Every occurrence counts, overlapping ones
    too. A phrase needs `support` occurrences. Cut in two after some word, with
    `a` occurrences of the whole and `l` and `r` of the parts, it scores
    floor(scale * a / (l + r)); its weakest cut counts, the first of equals. A
    phrase goes if a longer one with at least `covered_percent` of its
    occurrences holds it.

    Returns `lang`, `rank` (from 1; by score, then occurrences, then phrase),
    `phrase`, `a`, `l`, `r`, `n` (all words of the language) and `score`. A null
    language is `und`; null texts count as empty. Without phrases: no rows.
    """
    counts = stage(frequent_phrases(docs, text, language, support), "phrases")
    long_ = counts.where("size > 1").select("language", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    joined = lambda begin, many: F.array_join(F.slice("words", begin, many), " ")
    cuts = long_.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "language", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest")
    )
    part = lambda name, n: counts.where(f"size between 1 and {LONGEST - 1}").select("language", F.col("phrase").alias(name), F.col("n").alias(n))
    parted = cuts.join(part("first", "l"), ["language", "first"]).join(part("rest", "r"), ["language", "rest"])
    # Decimals, as products of counts may pass 64 bits.
    score = F.expr(f"({scale} * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    scored = parted.groupBy("language", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    within = long_.where("size > 2").withColumn("many", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).withColumn("begin", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("many") + 1)))
    covered = within.groupBy("language", joined(F.col("begin"), F.col("many")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(covered, ["language", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("language").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("language", F.col("n").alias("total"))
    return best.join(totals, "language").select(
        F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )
