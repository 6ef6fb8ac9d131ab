"""Packing of documents into training sequences by cutting-stock column generation.

Documents are cut where they exceed a sequence, and short ones that follow each
other are bundled, as rounding would cost them most. How these pieces share
sequences is planned on the histogram of their lengths alone, which has a fixed number of
classes whatever the corpus holds: a linear program over patterns (so many
pieces of each class in a sequence), whose columns a knapsack prices. Whole
multiples of each pattern are laid out, what rounding leaves is fitted in piece
by piece, and the pieces of each class then take their places by rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postledger.llm.running_totals import running_total, uniform_key
from postledger.llm.staging import stage
from postledger.llm.vocabularies import Vocabulary
from postledger.llm.words import hash_ranges, slices

SEQUENCE, END_ID = 2048, 1
#: Lengths of so many tokens make one class; a piece or bundle wastes at most one token less.
GRAIN = 16
#: A bundle holds at most this share of a sequence, and pieces of at most half as much.
BUNDLE = 1 / 4
#: Bytes that may follow a space at which a text is cut into parts: no white space, nor the first byte of any beyond ASCII.
VISIBLE = ~np.isin(np.arange(256), [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])


#: Ids that a worker remembers the words of, at most, when it goes on to the next slice of texts.
REMEMBERED = 6_000_000


class TextEncoder:
    """Ids of texts from a byte-level tokenizer, encoding each word once as long as it is remembered.

    Byte-level pre-tokenizing always starts a new part at a space before a
    visible character, so the ids of a text are those of its parts, each with
    its space, one after the other. New parts are encoded in a row; where one
    begins shows in the ids, as only its first token begins with a space.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.tokenizer = vocabulary.load()
        tokens = self.tokenizer.get_vocab(with_added_tokens=True)
        self.spaced = np.zeros(max(tokens.values()) + 1, bool)
        # Byte-level vocabularies spell a space as this letter.
        self.spaced[[i for token, i in tokens.items() if token.startswith("\u0120")]] = True
        self.forget()

    def forget(self) -> None:
        """Known parts by hash, in order, and the range of `ids` that each has."""
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.begin = self.end = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's begin, with the end of the last."""
        at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        if at[-1] == at[0]:
            return self.ids[:0], np.zeros(len(at), np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]]
        at = at - at[0]
        inner = np.ones(len(data) + 1, bool)
        inner[at] = False
        spaces = np.flatnonzero((data[:-1] == 0x20) & VISIBLE[data[1:]] & inner[:-2] & inner[1:-1])
        starts = np.sort(np.concatenate([at[:-1][np.diff(at) > 0], spaces]))
        ends = np.r_[starts[1:], len(data)]
        hashes, first, which = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.ids) > REMEMBERED:
            self.forget()
        place = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != hashes[inside]
        self.learn(hashes[new], place[new], data, starts[first[new]], ends[first[new]])
        own = np.searchsorted(self.hashes, hashes)[which]
        begin, end = self.begin[own], self.end[own]
        return gather(self.ids, begin, end), np.r_[0, np.cumsum(end - begin)][np.searchsorted(starts, at)]

    def learn(self, hashes: np.ndarray, place: np.ndarray, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        """Encode parts of `data` and remember them; `place` is where their hashes belong among those known."""
        # Parts with one space, at their start, are encoded together; others, such as most texts' beginnings, one by one.
        spaces = np.r_[0, np.cumsum(data == 0x20)]
        plain = (data[begin] == 0x20) & (spaces[end] - spaces[begin] == 1) & VISIBLE[data[np.minimum(begin + 1, len(data) - 1)]] & (end - begin > 1)
        groups = np.array_split(np.flatnonzero(plain), plain.sum() // 30 + 1)
        together = np.concatenate(self._encode([gather(data, begin[x], end[x]) for x in groups]))
        alone = self._encode([data[a:b] for a, b in zip(begin[~plain], end[~plain])])
        order = np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)]
        sizes = np.r_[np.diff(np.r_[np.flatnonzero(self.spaced[together]), len(together)])[: plain.sum()], [len(x) for x in alone]].astype(np.int64)
        upto = np.zeros(len(hashes), np.int64)
        upto[order] = len(self.ids) + np.cumsum(sizes)
        many = np.zeros(len(hashes), np.int64)
        many[order] = sizes
        self.ids = np.concatenate([self.ids, together, *alone])
        self.hashes = np.insert(self.hashes, place, hashes)
        self.begin, self.end = np.insert(self.begin, place, upto - many), np.insert(self.end, place, upto)

    def _encode(self, parts: list[np.ndarray]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch([x.tobytes().decode() for x in parts], add_special_tokens=False)]


def gather(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The values of several ranges, one after the other."""
    many = end - begin
    return values[np.arange(many.sum()) + np.repeat(begin - np.cumsum(many) + many, many)]


def bundle_starts(lengths: np.ndarray, most: int, grain: int) -> np.ndarray:
    """Where bundles begin in a row of pieces of at most half of `most` tokens.

    Each ends between half of `most` and `most` tokens, where rounding up to
    `grain` adds least; the last may be shorter.
    """
    upto = np.r_[0, np.cumsum(lengths)]
    starts, at = [], 0
    while at < len(lengths):
        starts.append(at)
        last = int(np.searchsorted(upto, upto[at] + most, "right")) - 1
        first = min(last, max(at + 1, int(np.searchsorted(upto, upto[at] + most // 2))))
        waste = -(upto[first : last + 1] - upto[at]) % grain
        at = last - int(waste[::-1].argmin())
    return np.array(starts, np.int64)


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, nth long, within long, bundle_length long"
_encoders: dict[str, TextEncoder] = {}


def cut_documents(docs: DataFrame, vocabulary: Vocabulary, sequence: int, grain: int, keep_ids: bool) -> DataFrame:
    """The pieces of each document: its ids and an end id, cut at every full sequence.

    The pieces of a bundle follow each other. `nth` counts them from 0, `within`
    is the number of tokens before a piece in its bundle. Long pieces are alone.
    """
    most = int(sequence * BUNDLE)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary.version not in _encoders:
            _encoders[vocabulary.version] = TextEncoder(vocabulary)
        for part in slices(batches, "text"):
            ids, at = _encoders[vocabulary.version].encode(part.column("text"))
            rows = []
            for doc, a, b in zip(part.column("doc_id").to_pylist(), at[:-1], at[1:]):
                own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4").tobytes()
                for begin in range(0, len(own), 4 * sequence):
                    piece = own[begin : begin + 4 * sequence]
                    rows.append((doc, begin // 4, len(piece) // 4, zlib.crc32(piece), len(own) // 4, piece if keep_ids else None))
            rows.sort(key=lambda r: r[2] <= most // 2)
            lengths = np.array([r[2] for r in rows], np.int64)
            alone = int((lengths > most // 2).sum())
            starts = np.r_[np.arange(alone), alone + bundle_starts(lengths[alone:], most, grain)]
            sizes, upto = np.diff(np.r_[starts, len(rows)]), np.r_[0, np.cumsum(lengths)]
            own = np.repeat(starts, sizes)
            bundles = [np.arange(len(rows)) - own, upto[:-1] - upto[own], np.repeat(np.add.reduceat(lengths, starts), sizes)]
            columns = [pa.array(x, pa.int64()) for x in [*list(zip(*rows))[:5], *bundles]]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "nth", "within", "bundle_length"]
            yield pa.record_batch([*columns, pa.array([r[5] for r in rows], pa.binary())] if keep_ids else columns, names + ["ids"] * keep_ids)

    return docs.mapInArrow(cut, PIECES + ", ids binary" * keep_ids)


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of a sequence, by dynamic programming over its room."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        fits = np.searchsorted(sizes, r, "right")
        best[r], last[r] = best[r - 1], -1
        if fits:
            worth = best[r - sizes[:fits]] + values[:fits]
            i = int(worth.argmax())
            if worth[i] > best[r]:
                best[r], last[r] = worth[i], i
    pattern, r = np.zeros(len(sizes)), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            pattern[last[r]] += 1
            r -= sizes[last[r]]
    return best[room], pattern


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product on one thread, which suits small matrices."""
    return np.einsum("ij,jk->ik", a, b)


def plan_patterns(counts: dict[int, int], room: int, gap: float = 1e-3) -> list[tuple[int, dict[int, int]]]:
    """How often to use which pattern so that few sequences hold all pieces.

    `counts` gives the number of pieces of each size, `room` a sequence's size.
    Returns (times, {size: pieces}) whose pieces add up to `counts`. The linear
    program is solved until at most a share `gap` of the sequences can still be
    saved.
    """
    sizes = np.array(sorted(k for k, n in counts.items() if n))
    if not len(sizes):
        return []
    wanted = np.array([counts[k] for k in sizes], float)
    patterns = np.diag(room // sizes).astype(float)
    inverse, times = np.diag(1 / np.diag(patterns)), wanted / np.diag(patterns)
    # All pieces together fill so many sequences at least.
    least = sizes @ wanted / room
    for step in range(50 * len(sizes)):
        if times.sum() <= (1 + gap) * least:
            break
        worth, pattern = best_pattern(np.maximum(inverse.sum(0), 0), sizes, room)
        if worth <= 1 + max(gap, 1e-9):
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        patterns[:, out] = pattern
        times = np.maximum(times - ratio[out] * change, 0)
        times[out] = ratio[out]
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        if step % 50 == 49:  # a Newton step takes out what rounding has added up
            inverse = 2 * inverse - product(product(inverse, patterns), inverse)
            times = np.maximum(product(inverse, wanted[:, None])[:, 0], 0)
    left, plan = wanted.astype(int), []
    for n, pattern in zip(np.floor(times + 1e-6).astype(int), patterns.T.astype(int)):
        n = min([n, *(left[pattern > 0] // pattern[pattern > 0])])
        if n > 0:
            left = left - n * pattern
            plan.append((int(n), {int(sizes[i]): int(pattern[i]) for i in np.flatnonzero(pattern)}))
    rooms: list[tuple[int, int]] = []
    fitted: list[dict[int, int]] = []
    for i in np.argsort(-sizes):
        size = int(sizes[i])
        for _ in range(left[i]):
            at = bisect_left(rooms, (size, -1))
            free, k = rooms.pop(at) if at < len(rooms) else (room, len(fitted))
            if k == len(fitted):
                fitted.append({})
            fitted[k][size] = fitted[k].get(size, 0) + 1
            insort(rooms, (free - size, k))
    return plan + [(1, x) for x in fitted]


def places(plan: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """For each size, rows of (first rank, pieces in a sequence, first sequence) in order of rank."""
    out: dict[int, list[tuple[int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for times, pattern in plan:
        for size, n in pattern.items():
            out.setdefault(size, []).append((ranks.get(size, 0), n, sequence))
            ranks[size] = ranks.get(size, 0) + n * times
        sequence += times
    return {k: np.array(v) for k, v in out.items()}


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, id: str = "doc_id", text: str = "text", sequence: int = SEQUENCE, grain: int = GRAIN, keep_ids: bool = False) -> DataFrame:
    """Place every token of every document in sequences of at most `sequence` tokens.

    A document is its ids, without added special tokens, and the end id 1; a
    null text counts as empty. Returns a row for each piece: `doc_id`, `start`
    (ids of the document before it), `length`, `ids_crc32` (checksum of its ids
    as little-endian unsigned 32-bit integers), `doc_tokens`, `sequence_id` and
    `offset` (where it begins in that sequence, without gaps). `keep_ids` adds
    the ids themselves as `ids`. Each row of `docs` is packed by itself, also
    if its id is null or repeated. `vocabulary` must be a byte-level tokenizer.
    """
    texts = docs.select(F.col(id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # These ids are consecutive within a partition, so a bundle is known by that of its first piece.
    cut = cut_documents(texts, vocabulary, sequence, grain, keep_ids).withColumn("bundle", F.monotonically_increasing_id() - F.col("nth"))
    pieces = stage(cut, "pieces")
    # Only sizes and lengths are dealt around; ids join their places at the end.
    length = F.col("bundle_length")
    sized = pieces.where("nth = 0").select("bundle", length.alias("length"), F.ceil(length / grain).cast("int").alias("size"))
    counts = {r["size"]: r["count"] for r in sized.groupBy("size").count().collect()}
    where = places(plan_patterns(counts, sequence // grain))
    keyed = sized.withColumns({"key": uniform_key("bundle"), "one": F.lit(1)})
    ranked = running_total(keyed, "size", "key", "one", ["bundle"], "rank").drop("key", "one")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ranks = batch.column("size").to_numpy(), batch.column("rank").to_numpy()
            found = np.zeros(len(sizes), np.int64)
            for size in np.unique(sizes):
                own, table = sizes == size, where[int(size)]
                row = table[np.searchsorted(table[:, 0], ranks[own], "right") - 1]
                found[own] = row[:, 2] + (ranks[own] - row[:, 0]) // row[:, 1]
            yield pa.record_batch([*batch.columns, pa.array(found)], [*batch.schema.names, "sequence_id"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema)
    placed = ranked.mapInArrow(place, kinds + ", sequence_id long")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0).cast("long")))
    placed = placed.select("bundle", "sequence_id", F.col("offset").alias("begin"))
    whole = pieces.join(placed, "bundle").withColumn("offset", F.col("begin") + F.col("within"))
    return whole.drop("bundle", "nth", "within", "bundle_length", "begin")
