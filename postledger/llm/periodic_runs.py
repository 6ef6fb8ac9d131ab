"""Runs of words that repeat with a period inside one document, found by seeds extended along diagonals.

If a run of at least `shortest` words and two periods is laid over itself one
period (its lag) later, the overlap is at least half of `shortest` and at least
one period long. So the greater the lag, the longer the word n-grams that such
an overlap must hold: each round doubles their length and takes the lags that
guarantee it. Of all n-grams at multiples of their length, one lies whole in
every overlap; only these are looked up among the document's n-grams, and only
within the round's lags, so there are at most four pairs a word and round,
also where one word fills a document.

Pairs are sorted by lag and place. A pair whose predecessor at the same lag
reaches up to it is covered already, so each overlap is extended once, and by
less than one n-gram, as its whole n-grams are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postledger.llm.words import WINDOW_BASE, Words, mix, read_words, slices

SHORTEST = 12
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def pairs_at_lags(grams: np.ndarray, places: np.ndarray, size: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal n-grams whose first place is a multiple of `size` and whose lag is in [least, most).

    Returns the first places, the lags, and those of `places` whose n-gram occurs more than once.
    """
    order = np.argsort(grams[places], kind="stable")
    at, values = places[order], grams[places[order]]
    same = values[1:] == values[:-1]
    repeated = np.r_[same, False] | np.r_[False, same]
    group = np.cumsum(np.r_[True, ~same])[repeated] if len(at) else at
    at = at[repeated]
    # Groups lie so far apart in `line` that no lag leads from one to the next.
    step = len(grams) + most
    line = group * step + at
    first = np.flatnonzero(at % size == 0)
    begin, end = np.searchsorted(line, line[first] + least), np.searchsorted(line, line[first] + most)
    many = end - begin
    second = np.arange(many.sum()) + np.repeat(begin - np.cumsum(many) + many, many)
    left = np.repeat(at[first], many)
    return left, at[second] - left, np.sort(at)


def find_runs(words: Words, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of several texts by start and period: first word, word after the last, and smallest period."""
    codes, n = words.hashes, len(words.hashes)
    text = words.text_of_word()
    begins, ends = words.first[:-1][text], words.first[1:][text]
    size = (-(-shortest // 2) + 1) // 2
    # N-grams of one text never equal those of another.
    grams = mix(text.astype(np.uint64))
    for j in range(size):
        grams[: n - j] = grams[: n - j] * WINDOW_BASE + codes[j:]
    grams = mix(grams)
    places = np.flatnonzero(np.arange(n) + size <= ends)
    levels: list[tuple[int, np.ndarray]] = []
    found = [np.zeros((3, 0), np.int64)]
    least = 1
    while len(places):
        left, lag, places = pairs_at_lags(grams, places, size, least, 4 * size)
        order = np.lexsort((left, lag))
        left, lag = left[order], lag[order]
        new = np.r_[True, (lag[1:] != lag[:-1]) | (left[1:] != left[:-1] + size) | (text[left[1:]] != text[left[:-1]])][: len(left)]
        heads = np.flatnonzero(new)
        lag, start, end = lag[heads], left[heads], left[np.r_[heads[1:], len(left)][: len(heads)] - 1] + size
        lower, upper = begins[start], ends[start]
        for length, known in [*reversed(levels), *[(1, codes)] * (levels[0][0] - 1 if levels else size - 1)]:
            back, on = np.maximum(start - length, 0), np.minimum(end + lag, n - 1)
            start = start - length * ((start - length >= lower) & (known[back] == known[back + lag]))
            end = end + length * ((end + lag + length <= upper) & (known[np.minimum(end, n - 1)] == known[on]))
        run = end + lag - start >= np.maximum(shortest, 2 * lag)
        found.append(np.stack([start, end + lag, lag])[:, run])
        # A longer n-gram can only repeat where both its halves do.
        levels.append((size, grams))
        repeats = np.zeros(n + size, bool)
        repeats[places] = True
        places = places[repeats[places + size]]
        places = places[places + 2 * size <= ends[places]]
        if len(places):
            grams = mix(grams * WINDOW_BASE + np.r_[grams[size:], np.zeros(min(size, n), np.uint64)])
        least, size = 4 * size, 2 * size
    start, end, period = np.concatenate(found, axis=1)
    # The same stretch at several lags is one run, whose period is the smallest of them.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    once = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
    start, end, period = start[once], end[once], period[once]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def cut_words(texts: pa.Array, words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without the words marked in `gone`, nor the white space between each and the next word."""
    text = words.text_of_word()
    last = np.r_[words.first[1:][text] - 1 == np.arange(len(text))]
    until = np.where(last, words.text_starts[1:][text], np.r_[words.starts[1:], 0])
    steps = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(steps, words.starts[gone], 1)
    np.add.at(steps, until[gone], -1)
    kept = np.cumsum(steps[:-1], dtype=np.int8) == 0
    offsets = np.r_[0, np.cumsum(kept)][words.text_starts].astype(np.int64)
    cut = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(words.data[kept]))
    return pc.if_else(pc.is_valid(texts), cut.cast(pa.string()), pa.scalar(None, pa.string()))


def collapse_slices(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        texts = part.column("text")
        words = read_words(texts)
        start, end, period = find_runs(words, shortest)
        steps = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(steps, start + period, 1)
        np.add.at(steps, end, -1)
        gone = np.cumsum(steps[:-1]) > 0
        own = words.first[np.searchsorted(words.first, start, "right") - 1]
        offsets = pa.array(np.searchsorted(start, words.first), pa.int32())
        runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(x) for x in (start - own, end - start, period)], fields=list(RUNS.value_type)))
        cut = cut_words(texts, words, gone) if len(start) else texts
        yield pa.record_batch([part.column("row"), cut, pa.array(np.diff(words.first)), runs], ["row", "text", "n_words", "runs"])


def collapse_periodic_runs(docs: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """Find all runs of each text and cut them down to their first period.

    A run is a stretch of at least `shortest` (2 or more) words and of at least
    twice its smallest period, in which words one period apart are equal, and
    which no neighbouring word continues. Words are what white space separates.
    Returns all columns of `docs` with the texts cut, and `n_words` (words
    before) and `runs`: start (number of the first word, from 0), length and
    period of each run, by start and then period. A word goes if any run holds
    it behind the run's first period. Texts without a run stay as they are, null
    included, and have an empty list. Columns with these names are replaced.
    Texts never leave their task; the longest text bounds its memory.
    """
    docs = docs.drop("n_words", "runs")
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text], F.lit(0).alias("__"))
    own = docs.select(others.alias("row"), F.col(text).alias("text"))
    runs = T.ArrayType(T.StructType([T.StructField(x.name, T.LongType()) for x in RUNS.value_type]))
    schema = T.StructType([*own.schema.fields]).add("n_words", T.LongType()).add("runs", runs)
    out = own.mapInArrow(lambda batches: collapse_slices(batches, shortest), schema)
    return out.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns], "n_words", "runs")
