"""Near-duplicate embeddings by random-hyperplane hashing in several tables.

A table gives each vector one bit for each of its random hyperplanes: the side
on which it lies. Vectors at a small angle often get the same bits. Those that
share a bucket in some table are compared exactly. The numbers of bits and of
tables follow from the number of vectors and the chance of missing a pair.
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
from postledger.llm.vectors import matrix, usable_vectors

#: Wanted vectors in a bucket; most in a block of a larger one; in a task, about.
BUCKET, BLOCK, TASK = 400, 4_000, 100_000
MISSED = 1e-4
SEED = 20_011


def table_plan(vectors: int, cosine: float, missed: float = MISSED) -> tuple[int, int]:
    """Bits of a table and number of tables at which a pair of this cosine is missed with a chance of `missed`."""
    bits = min(30, max(1, math.ceil(math.log2(max(2, vectors / BUCKET)))))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(missed) / math.log(1 - together)))


def hash_vectors(batches: Iterator[pa.RecordBatch], bits: int, tables: int) -> Iterator[pa.RecordBatch]:
    """Add each vector's bucket in every table."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            planes = np.random.default_rng(SEED).standard_normal((size, tables * bits))
            sides = (matrix(part.column("vector"), size) @ planes > 0).reshape(-1, tables, bits)
            codes = (sides * (1 << np.arange(bits))).sum(2).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1, dtype=np.int32) * tables), pa.array(codes.ravel()))
            yield pa.record_batch([*part.columns, lists], [*part.schema.names, "codes"])


FOUND = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])


def compare_buckets(rows: pa.Table, cosine: float) -> pa.Table:
    """Links within buckets, each pair in the first table that brings it together.

    Rows with a null `b` add `n` to the links of `a`; the others are links of
    a spanning forest of the bucket.
    """
    rows = rows.combine_chunks()
    col = {k: rows[k].to_numpy() for k in ("id", "copies", "tab", "code", "size", "cell", "block", "alone")}
    order, begin = runs(col["tab"], col["code"], col["size"], col["cell"])
    vectors, codes = rows["vector"].combine_chunks(), matrix(rows["codes"], len(rows["codes"][0]))
    out = []
    for own in np.split(order, begin[1:-1]):
        if len(own) < 2:
            continue
        table, ids, copies, block = col["tab"][own[0]], col["id"][own], col["copies"][own], col["block"][own]
        x = matrix(vectors.take(pa.array(own)), col["size"][own[0]])
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        merger, count = Merger(len(own)), np.zeros(len(own), np.int64)
        for start in range(0, len(own), 500):
            a, b = np.nonzero(x[start : start + 500] @ x.T >= cosine)
            a += start
            new = (a < b) & (col["alone"][own[0]] | (block[a] != block[b]))
            a, b = a[new], b[new]
            for part in range(0, len(a), 200_000):
                p, q = a[part : part + 200_000], b[part : part + 200_000]
                first = ~(codes[own[p], :table] == codes[own[q], :table]).any(axis=1)
                p, q = p[first], q[first]
                count += np.bincount(p, copies[q], len(own)).astype(np.int64) + np.bincount(q, copies[p], len(own)).astype(np.int64)
                apart = merger.label[p] != merger.label[q]
                merger.merge(p[apart], q[apart])
        out += [(int(ids[i]), None, int(count[i])) for i in np.flatnonzero(count)]
        out += [(int(ids[a]), int(ids[b]), 0) for a, b in merger.links]
    return pa.table([pa.array([x[i] for x in out], pa.int64()) for i in range(3)], schema=FOUND)


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.95, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links between vectors whose cosine, in double precision, is at least `cosine`, and the groups they form.

    Returns a row for each row of `rows`: `vec_id`, `n_links` (other vectors
    linked directly), `component_id` (smallest id reachable, itself included)
    and `kept` (whether it is its own). Equal vectors are compared once and
    counted as often as they occur. A vector that is null, zero, or has null or
    non-finite components links with nothing, nor do vectors of different
    lengths with each other. A null id stays alone and is kept.
    """
    every = usable_vectors(rows, id, vector)
    distinct = every.groupBy("vector", "size").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = stage(distinct, "distinct-vectors")
    bits, tables = table_plan(distinct.count(), cosine)
    hashed = distinct.mapInArrow(
        lambda b: hash_vectors(b, bits, tables), "vector array<double>, size int, id long, copies long, codes array<int>"
    ).select("*", F.posexplode("codes").alias("tab", "code"))
    crowd = hashed.groupBy("tab", "code").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    dealt = in_cells(hashed.join(crowd, ["tab", "code"]), F.ceil(F.col("n") / BLOCK), "id")
    tasks = max(1, distinct.count() * tables // TASK)
    found = stage(
        dealt.groupBy(F.pmod(F.xxhash64("tab", "code", "cell"), F.lit(tasks)).alias("task")).applyInArrow(lambda t: compare_buckets(t, cosine), "a long, b long, n long"),
        "vector-links",
    )
    counts = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    roots = connected_components(found.where("b is not null").select("a", "b"))
    groups = distinct.join(counts, "id", "left").join(roots, "id", "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("root")
    )
    own = rows.select(F.col(id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    root = F.when(F.col("vec_id").isNotNull(), F.coalesce("root", "vec_id"))
    n_links = F.when(F.col("vec_id").isNotNull(), F.col("n_links"))
    return own.join(groups, "vector", "left").select(
        "vec_id", F.coalesce(n_links, F.lit(0).cast("long")).alias("n_links"), root.alias("component_id"), F.col("vec_id").eqNullSafe(root).alias("kept")
    )
