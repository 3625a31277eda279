"""Connected groups of linked items: inside one task, and over a whole table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedprep.llm.tables import saved


class LocalGroups:
    """Groups of the numbers 0 to n - 1, joined by arrays of links; the smallest number names a group.

    A task that finds a great many links among few items passes on one link per item, which connects the same groups.
    """

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (the smallest node reachable) for each node of ``links`` (``a``, ``b``: longs).

    Alternating star contraction: every node hands its larger neighbours, then its smaller ones, to the smallest of them,
    until the links are stars. Each round is written to the shared folder. Minima are pre-aggregated, so a node with very
    many links costs little.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "links")
    mark = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if tuple(state) == mark or not state[0]:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).union(edges.select("u", "u").distinct())
        mark = tuple(state)
        both = edges.union(edges.select("u", "v"))  # v: the node, u: its neighbour
        least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.where("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u"))
        large = large.union(least.where("v != m")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").where("u != m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = saved(small.union(least.select("v", "m")).where("v != u").distinct(), "links")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by ``key`` so that none is cut inside a group; with the row at which each group starts."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if waiting and waiting[-1].column(key)[-1].as_py() != keys[0]:
            yield _with_starts(waiting, key)
            waiting = []
        cut = int(np.searchsorted(keys, keys[-1])) if keys[0] <= keys[-1] else 0
        if cut:
            yield _with_starts([*waiting, batch.slice(0, cut)], key)
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield _with_starts(waiting, key)


def _with_starts(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
