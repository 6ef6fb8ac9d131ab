"""Nearest neighbours by a forest of hash prefixes.

Each tree gives every vector a long string of bits: the sides of random
hyperplanes on which it lies. A tree is kept as a sorted array of strings, in
blocks of rows, so the rows under any prefix are a range of it. A query
descends to the longest prefix that it shares with a row, then all trees
ascend together, a bit at a time, until the ranges of all trees hold enough
rows between them. These are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postledger.llm.running_totals import uniform_key
from postledger.llm.staging import stage
from postledger.llm.vectors import matrix, usable_vectors

TREES, BITS = 32, 32
#: Rows that the ranges of all trees hold at least, repeats counted, as a multiple of all rows.
REACH = 1.0
#: Vectors that give each hyperplane its offset, about; rows and queries compared in one task.
FIT_ROWS, ROW_BLOCK, QUERY_BLOCK = 10_000, 20_000, 2_000
SEED = 30_011


class Forest:
    """Hyperplanes of all trees, each through the middle of the vectors it is fitted on."""

    def __init__(self, sample: np.ndarray, trees: int = TREES):
        self.planes = np.random.default_rng(SEED).standard_normal((sample.shape[1], trees * BITS))
        self.middle = np.median(sample @ self.planes, axis=0)
        self.trees = trees

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The bit strings of each vector, first bit highest: a column for each tree."""
        sides = (vectors @ self.planes > self.middle).reshape(len(vectors), self.trees, BITS)
        return (sides * (np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64))).sum(2, dtype=np.uint64)


def ranges(sorted_strings: np.ndarray, strings: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the rows that share the first `depth` bits with each string begin and end in a sorted array."""
    rest = (BITS - depth).astype(np.uint64)
    low = (strings >> rest) << rest
    return np.searchsorted(sorted_strings, low), np.searchsorted(sorted_strings, low + (np.uint64(1) << rest))


def count_by_depth(queries: pa.Table, rows: pa.Table, forest: Forest) -> pa.Table:
    """For each query and prefix length, the rows of this block under it in all trees."""
    size = forest.planes.shape[0]
    own, asked = forest.strings(matrix(rows["vector"], size)), forest.strings(matrix(queries["vector"], size))
    total = np.zeros((len(asked), BITS + 1), np.int64)
    for tree in range(forest.trees):
        order = np.sort(own[:, tree])
        for depth in range(BITS + 1):
            begin, end = ranges(order, asked[:, tree], np.full(len(asked), depth))
            total[:, depth] += end - begin
    ids = queries["id"].to_numpy()
    return pa.table({"query_id": np.repeat(ids, BITS + 1), "depth": np.tile(np.arange(BITS + 1), len(ids)), "n": total.ravel()})


def nearest_of_block(queries: pa.Table, rows: pa.Table, forest: Forest, k: int) -> pa.Table:
    """Each query's k nearest among the rows of this block under its prefixes, but for its own id."""
    size = forest.planes.shape[0]
    x, q = matrix(rows["vector"], size), matrix(queries["vector"], size)
    ids, asked, depth = rows["id"].to_numpy(), queries["id"].to_numpy(), queries["depth"].to_numpy()
    own, strings = forest.strings(x), forest.strings(q)
    near = np.zeros((len(q), len(x)), bool)
    for tree in range(forest.trees):
        order = np.argsort(own[:, tree], kind="stable")
        for i, (begin, end) in enumerate(zip(*ranges(own[order, tree], strings[:, tree], depth))):
            near[i, order[begin:end]] = True
    out = []
    for i in range(len(q)):
        at = np.flatnonzero(near[i] & (ids != asked[i]))
        distance = np.sqrt(((x[at] - q[i]) ** 2).sum(1))
        best = np.lexsort((ids[at], distance))[:k] if len(at) <= k else None
        if best is None:
            close = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
            best = close[np.lexsort((ids[at[close]], distance[close]))[:k]]
        out.append(pa.table({"query_id": np.full(len(best), asked[i]), "vec_id": ids[at[best]], "score": distance[best]}))
    return pa.concat_tables(out)


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 10, id: str = "vec_id", vector: str = "embedding", trees: int = TREES, reach: float = REACH) -> DataFrame:
    """The k nearest rows by Euclidean distance that the forest finds for each query.

    Returns `query_id`, `rank` from 1, `vec_id` and `score` (the distance in
    double precision), ties to the smaller id. A row with the query's own id
    is no candidate. Vectors that are null, zero, or have null or non-finite
    components take no part; nor do those of another length than most have.
    Every row is indexed; only the hyperplanes' offsets come from a sample of
    about `FIT_ROWS`. `reach` sets how many rows are compared, as a multiple of
    all rows over all trees: more finds more of the true neighbours.
    """
    every = stage(usable_vectors(rows, id, vector), "vectors")
    sizes = every.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    empty = rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if sizes is None:
        return empty
    size, n = sizes
    every = every.where(F.col("size") == size)
    asked = stage(usable_vectors(queries, id, vector).where(F.col("size") == size).dropDuplicates(["id"]), "queries")
    sample = every.where(uniform_key("id") < FIT_ROWS / n).select("vector").toArrow()
    sample = sample if len(sample) else every.select("vector").limit(FIT_ROWS).toArrow()
    forest = Forest(matrix(sample["vector"], size), trees)

    row_blocks, query_blocks = -(-n // ROW_BLOCK), max(1, -(-asked.count() // QUERY_BLOCK))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = every.select("id", "vector", block(row_blocks).alias("rows"), numbers(query_blocks).alias("asked")).groupBy("rows", "asked")
    deal = lambda q: q.withColumns({"asked": block(query_blocks)}).withColumn("rows", numbers(row_blocks)).groupBy("rows", "asked")

    counts = deal(asked).cogroup(dealt).applyInArrow(
        lambda q, r: count_by_depth(q, r, forest) if len(q) and len(r) else pa.table({"query_id": pa.array([], pa.int64()), "depth": pa.array([], pa.int64()), "n": pa.array([], pa.int64())}),
        "query_id long, depth long, n long",
    )
    # A row counts once for each tree at most, so this many hold k others besides the query itself.
    enough = F.col("n") >= min(max(reach * n, trees * (k + 1)), trees * n)
    depth = counts.groupBy("query_id", "depth").agg(F.sum("n").alias("n")).groupBy(F.col("query_id").alias("id")).agg(F.max(F.when(enough, F.col("depth"))).alias("depth"))
    found = deal(asked.join(depth, "id")).cogroup(dealt).applyInArrow(
        lambda q, r: nearest_of_block(q, r, forest, k) if len(q) and len(r) else pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())}),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
