"""Near-duplicate embeddings: pairs of vectors whose cosine reaches a threshold, through learned binary codes.

Iterative quantisation learns a rotation for which the signs of the centred vectors lose least, so that the bits are
balanced and close vectors differ in few. Several rotations from different starts give independent codes. Each code is cut
into chunks, and each chunk is the key of a hash table (a multi-index over Hamming space): vectors that share a chunk in
any table are compared by the cosine of their original components. A pair is counted in the first table it shares.

How many tables that takes depends on the vectors: where they have few components or a strong common direction, two at the
threshold are far apart once centred. So the share of such pairs that the tables find is measured on the fitting sample, and
rotations are added, then chunks shortened, until it reaches a goal. A chunk of no bits holds every pair.

A table's bucket of more than ``tile`` vectors is dealt into tiles and compared tile by tile, so a crowded bucket
spreads over tasks and none of its pairs is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.llm.links import LocalGroups, components, whole_groups
from feedprep.llm.tables import join_results, saved
from feedprep.llm.vectors import matrix, read_embeddings, sample, usable


def learn_rotations(unit: np.ndarray, rounds: int = 30, seed: int = 5) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """The centre of unit vectors, and matrices without end that turn a centred vector into one whose signs are its code."""
    centre = unit.mean(axis=0)
    _, _, axes = np.linalg.svd((unit - centre).T @ (unit - centre))
    projected = (unit - centre) @ axes.T
    rng = np.random.default_rng(seed)

    def turns() -> Iterator[np.ndarray]:
        while True:
            turn, _ = np.linalg.qr(rng.standard_normal((len(centre), len(centre))))
            for _ in range(rounds):
                u, _, v = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
                turn = (u @ v).T
            yield axes.T @ turn
    return centre, turns()


def pairs_at(unit: np.ndarray, threshold: float, count: int = 4096, seed: int = 6) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs whose cosine is the threshold: sample vectors turned towards others of the sample, and in any direction."""
    rng, pairs = np.random.default_rng(seed), []
    x = unit[rng.integers(len(unit), size=count)]
    for towards in (unit[rng.integers(len(unit), size=count)], rng.standard_normal(x.shape)):
        side = towards - (towards * x).sum(axis=1, keepdims=True) * x
        length = np.linalg.norm(side, axis=1, keepdims=True)
        apart = length[:, 0] > 1e-6
        pairs.append((x[apart], threshold * x[apart] + np.sqrt(1 - threshold ** 2) * side[apart] / length[apart]))
    return pairs


def _chunks(centred: np.ndarray, turns: np.ndarray, bits: int) -> np.ndarray:
    weights, starts = 1 << np.arange(bits), range(0, centred.shape[1] - bits + 1, bits) if bits else [0]
    return np.stack([(signs[:, at:at + bits] > 0) @ weights for signs in (centred @ turn for turn in turns) for at in starts], axis=1).astype(np.int16)


def choose_tables(vectors: np.ndarray, threshold: float, recall: float, rotations: int, chunk_bits: int, most_tables: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Centre, rotations and bits a chunk with which at least ``recall`` of the pairs at the threshold share a chunk."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    centre, fresh = learn_rotations(unit)
    pairs, turns, width = pairs_at(unit, threshold), [], len(centre)
    for bits in range(min(chunk_bits, width, 15), 0, -2):
        found = [np.zeros(len(a), dtype=bool) for a, _ in pairs]
        for used in range(1, max(rotations, most_tables // (width // bits)) + 1):
            if used > len(turns):
                turns.append(next(fresh))
            for hit, (a, b) in zip(found, pairs, strict=True):
                hit |= (_chunks(a - centre, turns[used - 1:used], bits) == _chunks(b - centre, turns[used - 1:used], bits)).any(axis=1)
            if used >= rotations and all(hit.sum() >= recall * len(hit) for hit in found):
                return centre, np.array(turns[:used]), bits
    return centre, np.eye(width)[None], 0


def _coded(centre: np.ndarray, turns: np.ndarray, bits: int):
    width = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector"), width)
            x = x / np.linalg.norm(x, axis=1, keepdims=True) - centre
            codes = _chunks(x, turns, bits)
            ends = np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.ravel()))], ["id", "vector", "codes"])
    return run


def _linked(width: int, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "bucket"):
            ids, tile, number = (table.column(c).to_numpy() for c in ("id", "tile", "table"))
            x = matrix(table.column("vector"), width)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            codes = matrix(table.column("codes"), len(table.column("codes")[0])).astype(np.int16)
            links, groups = np.zeros(len(ids), dtype=np.int64), LocalGroups(len(ids))
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                if b - a < 2:
                    continue
                i, j = np.nonzero(np.triu(x[a:b] @ x[a:b].T >= threshold, 1))
                i, j = i + a, j + a
                # two tiles that meet are each compared within themselves elsewhere
                right = (tile[i] != tile[j]) | (tile[a] == tile[a:b]).all()
                i, j = i[right], j[right]
                for earlier in range(number[a]):
                    if not len(i):
                        break
                    fresh = codes[i, earlier] != codes[j, earlier]
                    i, j = i[fresh], j[fresh]
                np.add.at(links, i, 1)
                np.add.at(links, j, 1)
                groups.join(i, j)
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(ids[groups.root[some]])], ["a", "links", "b"])
    return run


def link_vectors(rows: DataFrame, width: int, threshold: float = 0.95, rotations: int = 3, chunk_bits: int = 12, tile: int = 2048,
                 fit_rows: int = 20_000, recall: float = 0.99, most_tables: int = 64) -> DataFrame:
    """``a``, ``links``, ``b``: parts of the number of vectors that vector ``a`` is linked with, and one link of its group.

    The rotations are learned from at most ``fit_rows`` vectors; every vector is indexed. ``rotations`` is their least
    number. More are added until ``recall`` of the sample's pairs at the threshold share a chunk; closer pairs do so more
    surely. If ``most_tables`` tables do not reach that, chunks get shorter, which costs comparisons, down to comparing all
    vectors with all. With 64 components around zero, 3 rotations and 12-bit chunks (15 tables) are enough. For corpora of
    billions raise ``chunk_bits`` with the logarithm of their size, and ``most_tables``.
    """
    centre, turns, bits = choose_tables(sample(rows, fit_rows), threshold, recall, rotations, chunk_bits, most_tables)
    element = rows.schema["vector"].dataType.simpleString()
    coded = rows.mapInArrow(_coded(centre, turns, bits), f"id long, vector {element}, codes array<smallint>")
    coded = saved(coded, "vector-codes")
    chunks = coded.select("id", F.posexplode("codes").alias("table", "chunk")).select("table", "chunk")
    crowded = chunks.groupBy("table", "chunk").count().where(F.col("count") > tile).select("table", "chunk", F.ceil(F.col("count") / tile).cast("int").alias("tiles"))
    dealt = (join_results(coded.select("id", "vector", "codes", F.posexplode("codes").alias("table", "chunk")), crowded, "crowded-chunks", ["table", "chunk"])
             .withColumn("tiles", F.coalesce("tiles", F.lit(1))).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("bucket", F.xxhash64("table", "chunk", F.least("tile", "other"), F.greatest("tile", "other"))))
    met = dealt.select("bucket", "id", "vector", "codes", "table", "tile").repartition("bucket").sortWithinPartitions("bucket")
    return met.mapInArrow(_linked(width, threshold), "a long, links long, b long")


def similar_groups(vectors: DataFrame, threshold: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding", **options) -> DataFrame:
    """``id_column``, ``n_links``, ``component_id`` (smallest id reachable by links) and ``kept`` for each row.

    Vectors that are null or zero or hold null or non-finite components have no links and are kept. Rows that repeat an
    id are one vector and get the same result. ``options`` go to :func:`link_vectors`.
    """
    ids = vectors.select(F.col(id_column).alias("id"))
    rows, width = usable(vectors, id_column, vector_column)
    if not width:
        return ids.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = saved(link_vectors(rows, width, threshold, **options), "vector-links")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("n_links"))
    groups = components(links.select("a", "b")).select(F.col("node").alias("id"), F.col("component"))
    return (ids.join(counts, "id", "left").join(groups, "id", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings: links at cosine 0.95 or more, the group they form, and whether the vector is its group's first."""
    return similar_groups(read_embeddings(spark, folder))
