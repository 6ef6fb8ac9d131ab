"""Text quality by a factorisation machine over hashed words, structure statistics and metadata.

Besides its own weight, every feature has a vector of a few factors, and two
features together count by the product of their vectors, so a pair that
fitting has hardly seen still gets a weight. The sum over all pairs is half the
difference between the square of the summed vectors and the sum of their
squares: a text costs time in proportion to its features, not to their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postledger.llm.running_totals import uniform_key
from postledger.llm.words import BASE, Words, mix, read_words, slices

#: Labelled texts that a model is fitted on, about; all where there are fewer.
FIT_TEXTS = 10_000
#: Features are hashed to so many bits.
FEATURE_BITS = 17
FACTORS = 8
ROUNDS = 10
BATCH = 128
RATE = 0.1
#: Weight decay, per update of a feature.
DECAY = 1e-5
#: Steps into which each structure statistic is cut; a step is a feature.
STEPS = 12

UPPER, DIGIT, STOP, SYMBOL, LETTER, SPACE = range(6)
CLASS_OF_BYTE = np.full(256, SYMBOL)
for _kind, _bytes in {UPPER: range(65, 91), LETTER: [*range(97, 123), *range(128, 256)], DIGIT: range(48, 58), STOP: b".,;:'\"()-", SPACE: [32, *range(9, 14)]}.items():
    CLASS_OF_BYTE[list(_bytes)] = _kind


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of `values` from each of `first` up to the next; 0 for none."""
    return np.diff(np.r_[0, np.cumsum(values, dtype=np.float64)][first])


def structure(words: Words) -> np.ndarray:
    """A row of statistics for each text, between 0 and 1: what its bytes are, and how its words repeat, end and vary in number and length."""
    kinds = CLASS_OF_BYTE[words.data]
    size, many = np.maximum(np.diff(words.text_starts), 1), np.diff(words.first)
    n, text = np.maximum(many, 1), words.text_of_word()
    again = np.r_[False, (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])][: len(text)]
    ends = kinds[words.ends - 1] == SYMBOL if len(text) else again
    distinct = np.bincount(text[np.unique(words.hashes + mix(text.astype(np.uint64)), return_index=True)[1]], minlength=len(many))
    shares = [sums(kinds == k, words.text_starts) / size for k in (UPPER, DIGIT, STOP, SYMBOL)]
    shares += [sums(again, words.first) / n, sums(ends, words.first) / n, distinct / n]
    return np.stack([*shares, np.minimum(np.log2(size / n + 1) / 8, 1), np.minimum(np.log2(many + 1) / 24, 1)], axis=1)


@dataclass
class Features:
    """Hashed features of several texts: numbers and values, and the first feature of each text; none is without any."""

    numbers: np.ndarray
    values: np.ndarray
    first: np.ndarray


def read_features(texts: pa.Array, metadata: pa.Array) -> Features:
    """Features of whole texts; the words of a text weigh 1 together, and each statistic and each metadata value as much."""
    words = read_words(texts)
    text = words.text_of_word()
    low = np.uint64((1 << FEATURE_BITS) - 1)
    keys, counts = np.unique((text.astype(np.uint64) << np.uint64(FEATURE_BITS)) | (words.hashes & low), return_counts=True)
    of, weight = (keys >> np.uint64(FEATURE_BITS)).astype(np.int64), np.log1p(counts)
    weight = weight / np.sqrt(np.bincount(of, weight**2, len(texts)))[of]
    form = structure(words)
    steps = np.minimum(np.sqrt(form) * STEPS, STEPS - 1).astype(np.uint64)
    steps = mix((steps + np.arange(form.shape[1], dtype=np.uint64) * np.uint64(STEPS) + np.uint64(1)) * BASE) & low
    lists = metadata.flatten().to_numpy(zero_copy_only=False).view(np.uint64) & low
    owner = np.repeat(np.arange(len(texts)), metadata.value_lengths().to_numpy())
    of = np.concatenate([of, np.repeat(np.arange(len(texts)), form.shape[1]), owner])
    order = np.argsort(of, kind="stable")
    numbers = np.concatenate([(keys & low), steps.ravel(), lists]).astype(np.int32)[order]
    values = np.concatenate([weight, np.ones(steps.size + len(lists))]).astype(np.float32)[order]
    return Features(numbers, values, np.searchsorted(of[order], np.arange(len(texts) + 1)))


@dataclass
class QualityModel:
    """Weights and factors by feature number; as created it gives every text 0.5."""

    bias: float = 0.0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << FEATURE_BITS, np.float32))
    factors: np.ndarray = field(default_factory=lambda: np.zeros((1 << FEATURE_BITS, FACTORS), np.float32))

    def probabilities(self, x: Features) -> np.ndarray:
        return self._score(x)[0]

    def _score(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = self.factors[x.numbers] * x.values[:, None]
        total = np.add.reduceat(own, x.first[:-1])
        pairs = (total**2 - np.add.reduceat(own**2, x.first[:-1])).sum(axis=1) / 2
        raw = self.bias + np.add.reduceat(self.weights[x.numbers] * x.values, x.first[:-1]) + pairs
        return 1 / (1 + np.exp(-np.clip(raw.astype(np.float64), -30, 30))), own, total

    def fit(self, x: Features, labels: np.ndarray) -> QualityModel:
        """Fit to labels 0 and 1 by steps whose length shrinks with each feature's past gradients; the same on every run."""
        random = np.random.default_rng(0)
        self.factors = random.normal(0, 0.05, self.factors.shape).astype(np.float32)
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.bias = float(np.log(share / (1 - share)))
        past = np.full((len(self.weights), 1 + FACTORS), 1e-3, np.float32)
        for _ in range(ROUNDS):
            for rows in np.array_split(random.permutation(len(labels)), -(-len(labels) // BATCH)):
                many = (x.first[1:] - x.first[:-1])[rows]
                first = np.r_[0, np.cumsum(many)]
                at = np.arange(first[-1]) + np.repeat(x.first[rows] - first[:-1], many)
                part = Features(x.numbers[at], x.values[at], first)
                found, own, total = self._score(part)
                error = np.repeat((found - labels[rows]).astype(np.float32), many)[:, None] * part.values[:, None]
                steps = error * np.concatenate([np.ones((len(at), 1), np.float32), np.repeat(total, many, axis=0) - own], axis=1)
                order = np.argsort(part.numbers, kind="stable")
                numbers = part.numbers[order]
                new = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1]])
                steps, numbers = np.add.reduceat(steps[order], new), numbers[new]
                past[numbers] += steps**2
                steps = RATE * steps / np.sqrt(past[numbers])
                self.weights[numbers] -= steps[:, 0] + DECAY * self.weights[numbers]
                self.factors[numbers] -= steps[:, 1:] + DECAY * self.factors[numbers]
        return self


def described(docs: DataFrame, metadata: tuple[str, ...]) -> Column:
    """Hashes of a row's metadata by column name; a number counts by its order of magnitude, and null as nothing."""
    kinds = {f.name: f.dataType for f in docs.schema}

    def value(c: str) -> Column:
        own = F.col(f"`{c}`")
        if isinstance(kinds[c], T.NumericType):
            own = F.signum(own) * F.floor(F.log2(F.abs(own) + 1))
        return F.when(own.isNotNull(), F.xxhash64(F.lit(c), own.cast("string")))

    return F.array_compact(F.array(F.lit(None).cast("long"), *map(value, metadata)))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", label: str = "quality", text: str = "text", metadata: tuple[str, ...] = (), fit_texts: int = FIT_TEXTS
) -> QualityModel:
    """Learn from the documents that `labels` marks 0 or 1; other marks and null ones count for nothing.

    About `fit_texts` labels, picked by a hash of their id, are used, with the
    whole texts. So few can be broadcast, and texts need not be shuffled. Their
    features come to the driver, 8 bytes for each distinct word of a text.
    `metadata` names further columns of `docs` to learn from. Ids should be
    unique; every pair of a document and a label counts. Without labelled
    documents the model gives every text 0.5.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select(F.col(id).alias("__id"), F.col(label).cast("int").alias("label"))
    chosen = marked.where(uniform_key("__id") * marked.count() < fit_texts)
    own = docs.select(F.col(id).alias("__id"), F.col(text).alias("text"), described(docs, metadata).alias("metadata"))
    rows = own.join(F.broadcast(chosen), "__id").select("label", "text", "metadata")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            x = read_features(part.column("text"), part.column("metadata"))
            lists = [pa.ListArray.from_arrays(pa.array(x.first, pa.int32()), pa.array(v)) for v in (x.numbers, x.values)]
            yield pa.record_batch([part.column("label"), *lists], ["label", "numbers", "values"])

    found = rows.mapInArrow(extract, "label int, numbers array<int>, values array<float>").toArrow().combine_chunks()
    if not found.num_rows:
        return QualityModel()
    numbers, values = found["numbers"].combine_chunks(), found["values"].combine_chunks()
    first = np.r_[0, np.cumsum(numbers.value_lengths().to_numpy())]
    return QualityModel().fit(Features(numbers.flatten().to_numpy(), values.flatten().to_numpy(), first), found["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", metadata: tuple[str, ...] = ()) -> DataFrame:
    """All rows and columns of `docs`, with `score`: how likely its whole text is labelled 1, from 0 to 1.

    A null text counts as an empty one, which is scored like any other.
    `metadata` must name the columns that the model was fitted with. A column
    named `score` is replaced.
    """
    docs = docs.drop("score")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text], F.lit(0).alias("__"))
    own = docs.select(others.alias("row"), F.col(text).alias("text"), described(docs, metadata).alias("metadata"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = sent.value.probabilities(read_features(part.column("text"), part.column("metadata")))
            yield pa.record_batch([part.column("row"), part.column("text"), pa.array(found)], ["row", "text", "score"])

    out = own.mapInArrow(score, T.StructType(own.schema.fields[:2]).add("score", T.DoubleType()))
    return out.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns], "score")
