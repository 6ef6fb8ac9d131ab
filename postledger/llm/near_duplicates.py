"""Near-duplicate documents by an inverted join on MinHash coordinates.

Each distinct set of word shingles gets a signature of `COORDINATES` minimum
hashes. Two sets agree in a coordinate with a probability equal to their
similarity. Documents are posted under their coordinate-value pairs, and
agreements are counted where postings meet:

* A pair that must agree in `m` of the `r` values that a document shares with
  any other also meets in the `r - m + 1` rarest of them, so only that prefix
  is posted. Values that very many documents have are hardly ever in it.
* Documents that already hang together are not compared again, so a large
  group of copies gives few links, not all pairs.

What stays linked is confirmed on the full sets of shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postledger.llm.components import connected_components
from postledger.llm.merging import Merger, in_cells, runs
from postledger.llm.staging import stage
from postledger.llm.words import BASE, mix, read_words, slices

SHINGLE_WORDS = 5
COORDINATES = 32
#: Chance that a pair at the wanted similarity agrees in too few coordinates to be found.
MISSED = 1e-5
#: Most postings or shingles that a task holds at once, about.
TASK_POSTINGS, BLOCK_POSTINGS = 200_000, 3_000
TASK_SHINGLES, BLOCK_SHINGLES = 4_000_000, 1_000_000
FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * BASE) | np.uint64(1)


def least_matches(similarity: float, coordinates: int = COORDINATES, missed: float = MISSED) -> int:
    """Agreements that a pair of this similarity reaches but for a chance of `missed`."""
    total = 0.0
    for m in range(coordinates + 1):
        total += math.comb(coordinates, m) * similarity**m * (1 - similarity) ** (coordinates - m)
        if total > missed:
            return max(1, m)
    return coordinates


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words = read_words(texts, lower=True)
    hashes, begins = words.windows(size)
    first = np.r_[0, np.cumsum(begins)][words.first]
    sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
    counts = np.diff(words.first)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = words.hashes[words.first[i] : words.first[i + 1]]
        sets[i] = mix(np.bitwise_xor.reduce(mix(own + np.arange(1, len(own) + 1, dtype=np.uint64) * BASE), keepdims=True))
    return sets


SKETCH_DDL = "doc_id long, check long, n_shingles long, digest binary, coordinates array<long>"


def sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Set size, digest and signature of each document; each coordinate's number is in its value's high half."""
    for part in slices(batches, "text"):
        sets = shingle_sets(part.column("text"), size)
        full = [i for i, s in enumerate(sets) if len(s)]
        values = np.zeros((len(sets), COORDINATES), np.int64)
        digest = [b""] * len(sets)
        if full:
            every = np.concatenate([sets[i] for i in full])
            starts = np.r_[0, np.cumsum([len(sets[i]) for i in full])[:-1]]
            for j, factor in enumerate(FACTORS):
                values[full, j] = np.minimum.reduceat(((every * factor) >> np.uint64(32)), starts).astype(np.int64) + (j << 32)
            sums = np.c_[np.add.reduceat(mix(every ^ BASE), starts), np.bitwise_xor.reduceat(every, starts)]
            for i, x in zip(full, sums):
                digest[i] = x.tobytes()
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES), pa.array(values.ravel()))
        yield pa.record_batch([part.column("doc_id"), part.column("check"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digest, pa.binary()), lists], ["doc_id", "check", "n_shingles", "digest", "coordinates"])


LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def links_by_matches(postings: pa.Table, least: int) -> pa.Table:
    """Link documents posted under the same value that agree in at least `least` coordinates."""
    ids, row = np.unique(postings["doc_id"].to_numpy(), return_inverse=True)
    signatures = np.zeros((len(ids), COORDINATES), np.uint32)
    signatures[row] = postings["coordinates"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES).astype(np.uint32)
    order, begin = runs(postings["value"].to_numpy(), postings["cell"].to_numpy())
    row, end = row[order], np.repeat(begin[1:], np.diff(begin))
    merger, at, step = Merger(len(ids)), np.arange(len(order)), 0
    while len(at := at[at + step + 1 < end[at]]):
        step += 1
        a, b = row[at], row[at + step]
        new = merger.label[a] != merger.label[b]
        a, b = a[new], b[new]
        same = [np.count_nonzero(signatures[x] == signatures[y], axis=1) for x, y in zip(*(np.array_split(z, len(a) // 50_000 + 1) for z in (a, b)))]
        found = np.concatenate(same) >= least
        merger.merge(a[found], b[found])
    pairs = ids[np.array(merger.links, np.int64).reshape(-1, 2)]
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]}, LINKS)


def links_by_shingles(members: pa.Table, size: int, percent: int) -> pa.Table:
    """Link documents of one group whose shingle sets share `percent` of their union or more."""
    members = members.combine_chunks()
    ids, pairs = members["doc_id"].to_numpy(), []
    order, begin = runs(members["component_id"].to_numpy(), members["cell"].to_numpy())
    text = members["text"].combine_chunks()
    for own in np.split(order, begin[1:-1]):
        sets = shingle_sets(text.take(pa.array(own)), size)
        counts = np.array([len(s) for s in sets])
        every, dense = np.unique(np.concatenate(sets), return_inverse=True)
        starts, marked = np.r_[0, np.cumsum(counts)[:-1]], np.zeros(len(every), np.int32)
        merger = Merger(len(own))
        for i in range(len(own) - 1):
            if not (merger.label != merger.label[i]).any():
                break
            mine = dense[starts[i] : starts[i] + counts[i]]
            marked[mine] = 1
            shared = np.add.reduceat(marked[dense], starts)
            marked[mine] = 0
            near = np.flatnonzero((100 * shared >= percent * (counts + counts[i] - shared)) & (merger.label != merger.label[i]))
            merger.merge(np.full(len(near), i), near)
        pairs += [(ids[own[a]], ids[own[b]]) for a, b in merger.links]
    pairs = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]}, LINKS)


def near_duplicates(docs: DataFrame, percent: int = 80, id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of documents that links between near duplicates hold together.

    A document's set is that of its distinct runs of `shingle_words` words,
    A-Z lower-cased; one with fewer words is a single shingle, and one without
    words, or null, has none and links with nothing. Two documents link if
    their sets share at least `percent` of their union.

    Returns a row for each row of `docs`: `doc_id`, `n_shingles`,
    `component_id` (the smallest id in the group, its own if alone), `kept`
    (whether it is that one) and `check` (a hash of the text). Rows that share an id and a text get equal rows.
    A null id stands for itself: no group takes it in, and it is kept.
    """
    texts = docs.select(F.col(id).cast("long").alias("doc_id"), F.xxhash64(text).alias("check"), F.col(text).alias("text"))
    sketches = stage(texts.mapInArrow(lambda b: sketch(b, shingle_words), SKETCH_DDL), "sketches")

    sets = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min(F.struct("doc_id", "check", "n_shingles")).alias("first"), F.any_value("coordinates").alias("coordinates")
    )
    sets = stage(sets.select("digest", "first.*", "coordinates"), "shingle-sets")

    least = least_matches(percent / 100)
    values = sets.select("doc_id", F.explode("coordinates").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rarest = (
        values.join(shared, "value").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("all"))
        .where(F.size("all") >= least)
        .select("doc_id", F.explode(F.slice("all", F.lit(1), F.size("all") - least + 1)).alias("x")).select("doc_id", "x.*")
    )
    postings = in_cells(rarest, F.ceil(F.col("n") / BLOCK_POSTINGS), "doc_id").join(sets.select("doc_id", "coordinates"), "doc_id")
    tasks = max(1, sets.count() * (COORDINATES - least + 1) // TASK_POSTINGS)
    met = (
        postings.groupBy(F.pmod(F.xxhash64("value", "cell"), F.lit(tasks)).alias("task"))
        .applyInArrow(lambda table: links_by_matches(table, least), "a long, b long")
    )
    groups = connected_components(met)

    members = stage(groups.join(sets.select(F.col("doc_id").alias("id"), "check", "n_shingles"), "id"), "candidates")
    members_shingles = members.agg(F.sum("n_shingles")).first()[0]
    sizes = members.groupBy("component_id").agg(F.sum("n_shingles").alias("all_shingles"))
    members = in_cells(members.join(sizes, "component_id"), F.ceil(F.col("all_shingles") / BLOCK_SHINGLES), "id")
    tasks = max(1, (members_shingles or 0) // TASK_SHINGLES)
    # By sorting at every size: the candidates' number has no bound, so they are never broadcast.
    members = members.select(F.col("id").alias("doc_id"), "check", "component_id", "cell").hint("merge")
    candidates = texts.join(members, ["doc_id", "check"])
    links = (
        candidates.groupBy(F.pmod(F.xxhash64("component_id", "cell"), F.lit(tasks)).alias("task"))
        .applyInArrow(lambda table: links_by_shingles(table, shingle_words, percent), "a long, b long")
    )
    roots = connected_components(links)

    found = sets.select("digest", "doc_id").join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "digest", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return sketches.join(found, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"), "check"
    ).select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "check")
