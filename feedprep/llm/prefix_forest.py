"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree gives every vector a long string of hash bits (sides of random planes) and keeps the strings as a sorted array.
A query descends each tree to the entries that share the longest prefix with its own string; then all trees go up
together, one bit at a time, until enough candidates share the remaining prefix. The candidates are ranked by the measure
itself on the original vectors.

For the largest inner product, vectors are lengthened by one component that gives all the same norm, so that the nearest
by angle is the largest by product. Vectors are dealt into blocks, each with a forest of its own, and a set of queries
meets every block; a query's best finds in each block are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedprep.llm.vectors import read_embeddings, usable

_BITS = 32


class PrefixForest:
    """Sorted hash strings of ``points`` (rows) in ``trees`` trees."""

    def __init__(self, points: np.ndarray, trees: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.planes = rng.standard_normal((trees, points.shape[1], _BITS)).astype(np.float32)
        self.order, self.keys = [], []
        for keys in self.strings(points):
            order = np.argsort(keys, kind="stable")
            self.order.append(order)
            self.keys.append(keys[order])

    def strings(self, points: np.ndarray):
        weights = np.uint64(1) << np.arange(_BITS - 1, -1, -1, dtype=np.uint64)
        points = points.astype(np.float32)
        for planes in self.planes:
            yield ((points @ planes) > 0) @ weights

    def candidates(self, queries: np.ndarray, enough: int):
        """For each query, the numbers of the points found once at least ``enough`` entries share its prefix."""
        strings = list(self.strings(queries))
        low = np.zeros((len(strings), len(queries)), dtype=np.int64)
        high = low.copy()
        climbing = np.arange(len(queries))
        for dropped in range(_BITS + 1):
            rest = np.uint64((1 << dropped) - 1)
            for tree, (keys, mine) in enumerate(zip(self.keys, strings, strict=True)):
                low[tree, climbing] = np.searchsorted(keys, mine[climbing] & ~rest)
                high[tree, climbing] = np.searchsorted(keys, mine[climbing] | rest, side="right")
            climbing = climbing[(high - low)[:, climbing].sum(axis=0) < enough]
            if not len(climbing):
                break
        for query in range(len(queries)):
            found = np.zeros(len(self.order[0]), dtype=bool)
            for order, a, b in zip(self.order, low[:, query], high[:, query], strict=True):
                found[order[a:b]] = True
            yield np.flatnonzero(found)


def _search(width: int, longest: float, k: int, trees: int, part: float):
    def run(pair: pd.DataFrame) -> pd.DataFrame:
        asks = pair["asks"].to_numpy()
        ids = pair["id"].to_numpy()
        x = np.array(pair["vector"].tolist(), dtype=np.float64).reshape(-1, width)
        points, queries, ids, asking = x[~asks], x[asks], ids[~asks], ids[asks]
        out = []
        if len(points) and len(queries):
            lift = np.sqrt(np.maximum(longest ** 2 - (points ** 2).sum(axis=1), 0))
            forest = PrefixForest(np.column_stack([points, lift]), trees)
            found = forest.candidates(np.column_stack([queries, np.zeros(len(queries))]), int(trees * (part * len(points) + 1.5 * k)))
            for query, me, near in zip(queries, asking, found, strict=True):
                near = near[ids[near] != me]
                score = (points[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                out.append(pd.DataFrame({"query_id": me, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return run


def nearest(vectors: DataFrame, is_query, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", trees: int = 48,
            part: float = 1 / 96, block: int = 8192, query_block: int = 2048) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on the column ``id``. Candidates are all other rows; ties go to the smaller id. Vectors
    that are null or zero, or hold null or non-finite components, take no part; of rows that repeat an id one does. Each
    tree contributes at least ``part`` of a block's vectors and 1.5 ``k`` on average; more trees or a larger part find more of the true neighbours.
    """
    rows, width = usable(vectors, id_column, vector_column)
    n = rows.agg(F.count("*").alias("all"), F.count(F.when(is_query, 1)).alias("asks"),
                 F.max(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double"))).alias("longest")).first()
    blocks, query_blocks = max(-(-n["all"] // block), 1), max(-(-n["asks"] // query_block), 1)
    points = rows.select("id", "vector", F.lit(False).alias("asks"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    queries = rows.where(is_query).select("id", "vector", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                          F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("query_block"))
    found = points.union(queries).groupBy("block", "query_block").applyInPandas(
        _search(width, float(n["longest"] or 0) ** 0.5, k, trees, part), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings, by inner product, for each embedding whose id is divisible by 20."""
    return nearest(read_embeddings(spark, folder), F.col("id") % 20 == 0)
