"""Language identification by word frequencies, backing off to character n-grams."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postledger.llm.running_totals import uniform_key
from postledger.llm.staging import stage
from postledger.llm.words import slices

#: Labelled texts that a model is fitted on, about, for each language; all where there are fewer.
FIT_TEXTS = 4_000
LONGEST_GRAM = 5
#: Added to each count; so small that one labelled text tells a small language from large ones.
SMOOTHING = 0.01
#: Words are split into n-grams in slices of about this many bytes, which bounds a task's memory.
GRAM_SLICE = 1 << 18
UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")


class LanguageModel:
    """Scores a text's words by their log frequency in each language.

    A word that fitting has not seen takes the mean score of its character
    n-grams, of the greatest length of which it has a known one, from
    `LONGEST_GRAM` down to single characters; word ends count as characters.
    """

    def __init__(self, texts: dict[str, int], totals: dict[tuple[str, int], int], counts: pa.Table):
        """`texts`: labelled texts of each language; `totals`: counts of all its words (size 0) and n-grams of each size.

        `counts` has columns `language`, `size`, `key` (a word, or an n-gram as
        `grams` gives it) and `n`. A language without words counts for nothing.
        """
        self.languages = sorted({x for x, _ in totals})
        column = {x: i for i, x in enumerate(self.languages)}
        keys = counts["key"].combine_chunks().dictionary_encode()
        codes = keys.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        self.rows = {x: i for i, x in enumerate(keys.dictionary.to_pylist())}
        # The languages of each key lie in a row, from its start to that of the next.
        self.starts = np.searchsorted(codes[order], np.arange(len(self.rows) + 1))
        languages = counts["language"].combine_chunks().dictionary_encode()
        of = np.array([column[x] for x in languages.dictionary.to_pylist()], np.int32)
        self.columns = of[languages.indices.to_numpy()[order]] if len(of) else of
        # Each count is topped up by `SMOOTHING`; words and each gram length have their own totals.
        self.gains = np.log1p(counts["n"].to_numpy()[order] / SMOOTHING).astype(np.float32)
        kinds = np.zeros(len(self.rows), np.int64)
        kinds[codes] = counts["size"].to_numpy()
        sums = np.array([[totals.get((x, size), 0) for x in self.languages] for size in range(LONGEST_GRAM + 1)], float)
        self.absent = np.log(SMOOTHING / (sums + SMOOTHING * (np.bincount(kinds, minlength=LONGEST_GRAM + 1)[:, None] + 1)))
        shares = np.array([texts[x] for x in self.languages], float)
        self.prior = np.log(shares / shares.sum())

    def unseen(self, word: str) -> tuple[int, list[int]]:
        """The greatest length of which an n-gram of the word is known, and the rows of those; 0 and none if none is."""
        for size in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
            known = [self.rows[x] for x in grams(word, size) if x in self.rows]
            if known:
                return size, known
        return 0, []

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; `und` and 0 for a text without letters.

        A text of which nothing is known gets the most frequent language and 0.
        """
        words = [w for w in LETTERS.findall((text or "").lower()) if any(map(str.isalpha, w))]
        found = np.fromiter(map(self.rows.get, words, iter(lambda: -1, 0)), np.int64, len(words))
        rows, kinds = [found[found >= 0]], np.zeros(LONGEST_GRAM + 1)
        kinds[0] = len(rows[0])
        weights = [np.ones(len(rows[0]))]
        for i in np.flatnonzero(found < 0):
            size, known = self.unseen(words[i])
            if known:
                kinds[size] += 1
                rows.append(np.array(known))
                weights.append(np.full(len(known), 1 / len(known)))
        if not words or not self.languages:
            return UNKNOWN, 0.0
        if not kinds.any():
            return self.languages[int(self.prior.argmax())], 0.0
        rows, weights = np.concatenate(rows), np.concatenate(weights)
        begin, many = self.starts[rows], self.starts[rows + 1] - self.starts[rows]
        at = np.arange(many.sum()) + np.repeat(begin - np.cumsum(many) + many, many)
        total = self.prior + kinds @ self.absent + np.bincount(self.columns[at], self.gains[at] * np.repeat(weights, many), len(self.languages))
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with its ends marked; a zero character tells them from words."""
    padded = f"\1{word}\2" if size > 1 else word
    return ["\0" + padded[i : i + size] for i in range(len(padded) - size + 1)]


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the n-grams of counted words, added up within each slice."""
    for batch in batches:
        for part in slices(iter([batch]), "word", GRAM_SLICE):
            counts = defaultdict(int)
            for language, word, n in zip(*(part.column(x).to_pylist() for x in ("language", "word", "n"))):
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in grams(word, size):
                        counts[language, size, gram] += n
            languages, sizes, keys = zip(*counts)
            columns = [pa.array(languages, pa.string()), pa.array(sizes, pa.int32()), pa.array(keys, pa.string()), pa.array(counts.values(), pa.int64())]
            yield pa.record_batch(columns, ["language", "size", "key", "n"])


def fit_language_model(labelled: DataFrame, text: str = "text", language: str = "lang", fit_texts: int = FIT_TEXTS) -> LanguageModel:
    """Learn from rows with a text and a language; others count for nothing.

    About `fit_texts` of each language, picked by a hash of the text, give the
    counts of words and of their n-grams, all of which make the model. So a
    language's part doesn't depend on how large the others are, and the model
    grows only with their number.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null and language is not null")
    texts = stage(rows.groupBy("language").agg(F.count(F.lit(1)).alias("texts")), "languages")
    picked = rows.join(F.broadcast(texts), "language").where(uniform_key("text") * F.col("texts") < fit_texts)
    words = stage(
        picked.select("language", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
        .groupBy("language", "word").agg(F.count(F.lit(1)).alias("n")), "words",
    )
    split = words.mapInArrow(count_grams, "language string, size int, key string, n long").groupBy("language", "size", "key").agg(F.sum("n").alias("n"))
    counts = stage(words.select("language", F.lit(0).alias("size"), F.col("word").alias("key"), "n").unionByName(split), "counts")
    totals = {(r["language"], r["size"]): r["total"] for r in counts.groupBy("language", "size").agg(F.sum("n").alias("total")).collect()}
    return LanguageModel({r["language"]: r["texts"] for r in texts.collect()}, totals, counts.select("language", "size", "key", "n").toArrow())


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """All rows and columns of `docs`, with `lang_pred` and `score` (0 to 1) from the whole text.

    A text that is null or has no letter gets `und` and 0, as every text does
    from a model fitted on nothing. One of which the model knows no character
    gets its most frequent language, with a score of 0. Columns with these
    names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c != text]
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in others], F.lit(0).alias("__")).alias("row"), F.col(text).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for part in slices(batches, "text"):
            found = [known.predict(x) for x in part.column("text").to_pylist()]
            yield pa.record_batch([*part.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["row", "text", "lang_pred", "score"])

    out = own.mapInArrow(predict, f"row {own.schema['row'].dataType.simpleString()}, text string, lang_pred string, score double")
    return out.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns], "lang_pred", "score")
