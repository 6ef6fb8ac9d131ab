"""Removal of passages that an earlier document holds too, in prefix-partitioned groups of suffixes.

A passage repeats if a window of `window` words does. Each window belongs to
its anchor: the three words in a row inside it that hash lowest. The suffixes
that start at anchors are ordered by those first words, and common ones by the
rest of the window too. This order is cut where it has gathered `tree_suffixes`
windows, so each part holds what lies under a few prefixes of varying length
and fits in a task's memory. Neighbouring windows mostly share their anchor.
A repeated passage therefore comes back from a few parts in a few stretches,
however many parts there are. Stretches that touch or overlap join into the
maximal repeats when they are cut.

Windows travel as hashes: 56 bits tell those of one part apart, so two
different passages meet in a part of 1.5 million windows once in about sixty
thousand parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postledger.llm.words import WINDOW_BASE, mix, read_words, slices

WINDOW = 13
TREE_SUFFIXES = 1_500_000
#: One suffix of so many stands for its neighbours when the order is cut into subtrees.
SUMMARY_STEP = 4096
#: Words of an anchor.
ANCHOR = 3
TOP = np.uint64(1 << 63)


def order_keys(hashes: np.ndarray, windows: np.ndarray, begins: np.ndarray, window: int) -> np.ndarray:
    """Keys that order windows by their anchors, then by the whole window, as signed integers."""
    if not len(windows):
        return np.zeros(0, np.int64)
    size = min(ANCHOR, window)
    grams = np.zeros(len(hashes) - size + 1, np.uint64)
    for j in range(size):
        grams *= WINDOW_BASE
        grams += hashes[j : len(grams) + j]
    grams = mix(grams)
    lowest = grams[: len(hashes) - window + 1].copy()
    for j in range(1, window - size + 1):
        np.minimum(lowest, grams[j : len(lowest) + j], out=lowest)
    rest = np.uint64(16)
    key = (lowest[np.flatnonzero(begins)] >> rest << rest) | (windows >> np.uint64(48))
    return (key ^ TOP).view(np.int64)


def pack(values: np.ndarray, width: int) -> bytes:
    """The low `width` bytes of unsigned values, byte by byte of all values, so that equal high bytes compress."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


def tree_bounds(docs: DataFrame, text: str, window: int, tree_suffixes: int) -> list[int]:
    """Order keys at which the suffixes of all documents are cut into subtrees of about `tree_suffixes`."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []
        for part in slices(batches, text):
            words = read_words(part.column(text))
            windows, begins = words.windows(window)
            rest.append(order_keys(words.hashes, windows, begins, window))
            if sum(map(len, rest)) >= 64 * SUMMARY_STEP:
                yield pa.record_batch({"key": np.sort(np.concatenate(rest))[SUMMARY_STEP // 2 :: SUMMARY_STEP]})
                rest = []
        if rest:
            yield pa.record_batch({"key": np.sort(np.concatenate(rest))[SUMMARY_STEP // 2 :: SUMMARY_STEP]})

    summary = docs.select(text).mapInArrow(summarise, "key long")
    trees = F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) * SUMMARY_STEP / tree_suffixes))
    marks = summary.agg(trees.cast("int").alias("trees"), F.percentile_approx("key", [i / 1024 for i in range(1, 1024)], 20_000).alias("marks")).first()
    if marks["trees"] == 1 or not marks["marks"]:
        return []
    if marks["trees"] <= 1024:
        return sorted({marks["marks"][round(i * 1023 / marks["trees"])] for i in range(1, marks["trees"])})
    shares = [i / marks["trees"] for i in range(1, marks["trees"])]
    return sorted(set(summary.agg(F.percentile_approx("key", shares, 20 * marks["trees"])).first()[0]))


def deal_suffixes(batches: Iterator[pa.RecordBatch], window: int, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each slice of documents and subtree, its suffixes in one row.

    Suffixes under the same node within the slice are settled here: only
    those of the smallest document go on, and the others are already known
    to repeat (`known`). A passage in millions of documents so reaches its
    subtree once for each slice. What is known needs no subtree: it travels in
    one row for the slice, under a negative number of the slice's own.
    """
    for part in slices(batches, "text"):
        words = read_words(part.column("text"))
        windows, begins = words.windows(window)
        if not len(windows):
            continue
        ids = part.column("doc_id").to_numpy()
        row = words.text_of_word()[begins]
        place = (np.arange(len(begins)) - np.repeat(words.first[:-1], np.diff(words.first)))[begins]
        order = np.argsort(windows, kind="stable")
        same = np.flatnonzero(np.r_[True, windows[order][1:] != windows[order][:-1]])
        least = np.minimum.reduceat(ids[row[order]], same)
        known = np.zeros(len(windows), bool)
        known[order] = ids[row[order]] > np.repeat(least, np.diff(np.r_[same, len(order)]))
        tree = np.searchsorted(bounds, order_keys(words.hashes, windows, begins, window), "right")
        tree[known] = -1 - (zlib.crc32(ids) >> 1)
        by_tree = np.argsort(tree, kind="stable")
        cuts = np.flatnonzero(np.r_[True, np.diff(tree[by_tree]) != 0])
        out = []
        for own in np.split(by_tree, cuts[1:]):
            rows, first = np.unique(row[own], return_index=True)
            steps = np.diff(place[own], prepend=0)
            steps[first] = place[own][first]
            t = int(tree[own[0]])
            out.append({
                "tree": t, "known": t < 0, "ids": pack(ids[rows].view(np.uint64), 8),
                "checks": pack(part.column("check").to_numpy()[rows], 4),
                "counts": pack(np.diff(np.r_[first, len(own)]), 4), "steps": pack(steps, 4),
                "suffixes": b"" if t < 0 else pack(windows[own], 7),
            })
        yield pa.RecordBatch.from_pylist(out, DEALT)


DEALT = pa.schema([("tree", pa.int32()), ("known", pa.bool_()), ("ids", pa.binary()), ("checks", pa.binary()), ("counts", pa.binary()), ("steps", pa.binary()), ("suffixes", pa.binary())])
DEALT_DDL = "tree int, known boolean, ids binary, checks binary, counts binary, steps binary, suffixes binary"
FOUND_DDL = "doc_id long, check long, start long, windows long"


def repeats_of_tree(parts: pd.DataFrame) -> pd.DataFrame:
    """Stretches of windows of one subtree that also start in a document with a smaller id, a row for each."""
    ids, checks, places, suffixes, known = [], [], [], [], []
    for p in parts.itertuples():
        counts = unpack(p.counts, 4).astype(np.int64)
        steps, first = unpack(p.steps, 4).astype(np.int64), np.cumsum(counts) - counts
        total = np.cumsum(steps)
        places.append(total - np.repeat(total[first] - steps[first], counts))
        ids.append(np.repeat(unpack(p.ids, 8).view(np.int64), counts))
        checks.append(np.repeat(unpack(p.checks, 4).view(np.int64), counts))
        known.append(np.full(len(steps), p.known))
        suffixes.append(np.zeros(len(steps), np.uint64) if p.known else unpack(p.suffixes, 7))
    ids, checks, places, suffixes, repeated = map(np.concatenate, (ids, checks, places, suffixes, known))
    open_ = np.flatnonzero(~repeated)
    order = open_[np.argsort(suffixes[open_], kind="stable")]
    if len(order):
        nodes = np.flatnonzero(np.r_[True, suffixes[order][1:] != suffixes[order][:-1]])
        least = np.minimum.reduceat(ids[order], nodes)
        repeated[order] = ids[order] > np.repeat(least, np.diff(np.r_[nodes, len(order)]))
    at = np.flatnonzero(repeated)
    at = at[np.lexsort((places[at], checks[at], ids[at]))]
    ids, checks, places = ids[at], checks[at], places[at]
    goes_on = (np.diff(ids) == 0) & (np.diff(checks) == 0) & (np.diff(places) == 1)
    begin = np.flatnonzero(np.r_[True, ~goes_on][: len(at)])
    return pd.DataFrame({"doc_id": ids[begin], "check": checks[begin], "start": places[begin], "windows": np.diff(np.r_[begin, len(at)])})


def cut_repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Cut the words that repeated windows cover out of each text; white space before them goes with the cut."""
    for part in slices(batches, "text"):
        words = read_words(part.column("text"))
        gone = np.zeros(len(words.starts) + 1, np.int32)
        stretches = part.column("stretches")
        start, windows = (x.to_numpy(zero_copy_only=False) for x in stretches.flatten().flatten())
        start = start + np.repeat(words.first[:-1], pc.fill_null(pc.list_value_length(stretches), 0).to_numpy())
        np.add.at(gone, start, 1)
        np.add.at(gone, start + windows - 1 + window, -1)
        covered = np.cumsum(gone[:-1]) > 0
        removed = np.add.reduceat(np.r_[covered, False].astype(np.int64), words.first[:-1]) * (np.diff(words.first) > 0)
        texts = part.column("text").to_pylist()
        for i in np.flatnonzero(removed):
            a, b = words.first[i], words.first[i + 1]
            flips = np.flatnonzero(np.diff(np.r_[True, covered[a:b], True].astype(np.int8)))
            kept = []
            for begin, end in zip(flips[::2], flips[1::2]):
                kept.append(bytes(words.data[words.starts[a + begin] : words.ends[a + end - 1]]))
            texts[i] = b"\n".join(kept).decode()
        yield pa.record_batch([part.column("row"), pa.array(texts, pa.string()), pa.array(np.diff(words.first)), pa.array(removed)], ["row", "kept_text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW, tree_suffixes: int = TREE_SUFFIXES) -> DataFrame:
    """Cut every passage of at least `window` words that also stands in a document with a smaller id.

    Returns all columns of `docs` with the texts cut, and `n_words` (words
    before) and `n_removed`. Exactly the words covered by a repeated window of
    `window` words go; windows are judged on the texts as given. The pieces
    left of a cut text are joined by a line break; other texts stay as they
    are, null included. Repeats inside one document, or between rows that
    share an id, stay. A row with a null id is neither cut nor compared.
    Columns with these names in `docs` are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    own = docs.select(others.alias("row"), F.col(text).alias("text"), F.col(id).cast("long").alias("doc_id"), F.crc32(text).alias("check"))
    compared = own.select("doc_id", "check", "text").where("doc_id is not null and text is not null")
    bounds = np.array(tree_bounds(compared, "text", window, tree_suffixes), np.int64)
    dealt = compared.mapInArrow(lambda batches: deal_suffixes(batches, window, bounds), DEALT_DDL)
    found = dealt.groupBy("tree").applyInPandas(repeats_of_tree, FOUND_DDL).groupBy("doc_id", "check").agg(F.collect_list(F.struct("start", "windows")).alias("stretches"))
    kind = own.schema["row"].dataType.simpleString()
    cut = (
        own.join(found, ["doc_id", "check"], "left").select("row", "text", "stretches")
        .mapInArrow(lambda batches: cut_repeats(batches, window), f"row {kind}, kept_text string, n_words long, n_removed long")
    )
    return cut.select(*[F.col("kept_text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns], "n_words", "n_removed")
