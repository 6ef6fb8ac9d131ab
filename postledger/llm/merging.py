"""Merging of linked rows within one task's group, so that a group gives a spanning forest of links, not all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Merger:
    """Disjoint sets of the numbers 0 to n - 1; `label` has the same value for all of one set."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def merge(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the sets of each pair; pairs that join two sets are kept in `links`."""
        up: dict[int, int] = {}

        def top(x: int) -> int:
            while x in up:
                x = up[x]
            return x

        for x, y, p, q in zip(self.label[a].tolist(), self.label[b].tolist(), a.tolist(), b.tolist()):
            x, y = top(x), top(y)
            if x != y:
                up[max(x, y)] = min(x, y)
                self.links.append((p, q))
        if up:
            old = np.fromiter(up, np.int64, len(up))
            to = np.arange(len(self.label))
            to[old] = [top(x) for x in old.tolist()]
            self.label = to[self.label]


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each run of them begins, with the end last."""
    order = np.lexsort(keys[::-1])
    if not len(order):
        return order, np.zeros(1, np.int64)
    change = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    return order, np.r_[0, np.flatnonzero(change) + 1, len(order)]


def in_cells(rows: DataFrame, blocks: Column, by: str) -> DataFrame:
    """Spread groups that are too large for one task over cells; adds columns `cell`, `block` and `alone`.

    `blocks` says into how many blocks a row's group is split, by a hash of
    `by`. There is a cell for every two blocks, so each two rows of a group
    meet in some cell, and a group of one block is one cell. A row's `block`
    also has a cell of its own, where its rows are marked `alone`.
    """
    own = F.pmod(F.xxhash64(by), F.col("__blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("__blocks") - 1))
    spread = rows.withColumn("__blocks", blocks.cast("long")).withColumn("block", own).withColumn("__other", other)
    cell = F.least("block", "__other") * F.col("__blocks") + F.greatest("block", "__other")
    return spread.withColumns({"cell": cell, "alone": F.col("block") == F.col("__other")}).drop("__blocks", "__other")
