"""Near-duplicate texts by SimHash: fingerprints that differ in few bits belong to one group.

Fingerprints are compared exactly, all with all, in tiles. Two fingerprints cannot differ in fewer bits than their
population counts differ, so tiles hold fingerprints of one count, and only tiles whose counts are within the radius
meet. Inside a pair of tiles the same rule, on the counts of the four quarters, skips most blocks. What remains is an
exclusive-or and a bit count in numpy. Equal fingerprints are compared once, and a pair of tiles returns at most one link
per fingerprint, however many pairs it finds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.llm import repeats
from feedprep.llm.hashing import text_words
from feedprep.llm.links import LocalGroups, components
from feedprep.llm.tables import join_results, read_documents, saved

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _fingerprint_rows(shingle: int):
    def work(batch: pa.RecordBatch, row: int, data: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        start, end, first_word = text_words(data, at)
        # the same bytes with one blank between words, where every shingle is one slice
        kept = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        text = np.where(kept, _LOWER[data], 0x20).astype(np.uint8)
        kept[end[end < len(data)]] = True
        moved = np.concatenate([[0], np.cumsum(kept)])
        text, start, end = text[kept].tobytes(), moved[start], moved[end]
        n_words = np.diff(first_word)
        n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
        place, doc = repeats.expand(np.zeros(len(n_words), dtype=np.int64), n_shingles - 1)
        first = first_word[doc] + place
        last = np.minimum(first + shingle, first_word[doc + 1]) - 1
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter([digest(text[a:b], 42) for a, b in zip(start[first].tolist(), end[last].tolist(), strict=True)], dtype=np.uint64, count=len(first))
        prints = np.zeros(len(n_words), dtype=np.uint64)
        some = np.flatnonzero(n_shingles)
        if len(some):
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones = np.add.reduceat(bits, (np.cumsum(n_shingles) - n_shingles)[some], axis=0, dtype=np.int32)
            prints[some] = np.packbits(ones * 2 > n_shingles[some, None], axis=1, bitorder="little").view(np.uint64).ravel()
        return pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(at) - 1), pa.array(prints.view(np.int64))], ["id", "fingerprint"])
    return work


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and 64-bit ``fingerprint`` of each row; a text without words (or a null one) has fingerprint zero.

    A bit is set if it is set in over half of the XXH64 hashes (seed 42) of the text's word shingles, repeats included.
    Only A to Z are lower-cased. A text of fewer words than a shingle is one shingle.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(repeats.map_blocks(_fingerprint_rows(shingle)), f"id {repeats.type_of(texts, 'id')}, fingerprint long")


def _quarters(prints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int16)


def _close_pairs(radius: int, block: int = 512):
    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        prints, tile = pair["fingerprint"].to_numpy().view(np.uint64), pair["tile"].to_numpy()
        counts = _quarters(prints)
        order = np.lexsort((*counts.T[::-1], tile))
        prints, tile, counts = prints[order], tile[order], counts[order]
        split = int(np.searchsorted(tile, tile[-1]))  # 0 if the tile meets itself
        starts = np.unique(np.concatenate([np.arange(0, split, block), np.arange(split, len(prints), block)]).astype(np.int64))
        ends = np.append(starts[1:], len(prints))
        low, high = np.minimum.reduceat(counts, starts), np.maximum.reduceat(counts, starts)
        groups = LocalGroups(len(prints))
        for i in range(len(starts) if not split else int(np.searchsorted(starts, split))):
            others = np.arange(i if not split else int(np.searchsorted(starts, split)), len(starts))
            apart = np.maximum(np.maximum(low[i] - high[others], low[others] - high[i]), 0).sum(axis=1)
            mine = prints[starts[i]:ends[i], None]
            for j in others[apart <= radius]:
                a, b = np.nonzero(np.bitwise_count(mine ^ prints[None, starts[j]:ends[j]]) <= radius)
                if len(a) > (ends[i] - starts[i] if i == j else 0):
                    groups.join(a + starts[i], b + starts[j])
        linked = np.flatnonzero(groups.root != np.arange(len(prints)))
        signed = prints.view(np.int64)
        return pd.DataFrame({"a": signed[linked], "b": signed[groups.root[linked]]})
    return compare


def close_fingerprints(prints: DataFrame, radius: int = 3, tile: int = 16384) -> DataFrame:
    """Links ``a``, ``b`` that connect every two distinct fingerprints which differ in at most ``radius`` bits.

    ``tile`` bounds the fingerprints that a task compares with as many others.
    """
    spark = prints.sparkSession
    distinct = saved(prints.select("fingerprint").distinct().withColumn("ones", F.bit_count("fingerprint")), "fingerprints")
    tiles = {r["ones"]: -(-r["count"] // tile) for r in distinct.groupBy("ones").count().collect()}
    first, total = {}, 0
    for ones in sorted(tiles):
        first[ones], total = total, total + tiles[ones]
    # a class of one count meets the classes within the radius, whose tiles are numbered without a gap
    ranges = [(ones, first[ones], tiles[ones], min(first[o] for o in near), max(first[o] + tiles[o] for o in near) - 1)
              for ones in tiles for near in [[o for o in tiles if abs(o - ones) <= radius]]]
    classes = spark.createDataFrame(ranges, "ones int, first int, tiles int, low int, high int")
    dealt = (distinct.join(F.broadcast(classes), "ones").withColumn("tile", F.col("first") + F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence("low", "high")))
             .select("fingerprint", "tile", F.least("tile", "other").alias("_low"), F.greatest("tile", "other").alias("_high")))
    return dealt.groupBy("_low", "_high").applyInPandas(_close_pairs(radius), "a long, b long")


def _grouped(docs: DataFrame, shingle: int, radius: int, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``fingerprint``, ``component`` (a fingerprint that names the group) and ``component_id`` of each row."""
    prints = saved(fingerprints(docs, shingle, id_column, text_column), "document-fingerprints")
    groups = components(close_fingerprints(prints, radius)).select(F.col("node").alias("fingerprint"), "component")
    least = (prints.groupBy("fingerprint").agg(F.min("id").alias("id")).join(groups, "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    named = least.join(least.groupBy("component").agg(F.min("id").alias("component_id")), "component").select("fingerprint", "component", "component_id")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``fingerprint`` (long) and ``component_id``, the smallest id among all texts reachable by links.

    Null and empty texts share fingerprint zero and are linked like any other. Rows that repeat an id keep one row each.
    """
    return _grouped(docs, shingle, radius, id_column, text_column).select(F.col("id").alias(id_column), "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with only the first document (by id) of each near-duplicate group, once.

    Different texts under one id are told apart by their fingerprints, so each can be first in its own group. A row
    without an id cannot stand for a group; such rows all stay.
    """
    groups = saved(_grouped(docs, shingle, radius, id_column, text_column), "document-groups")
    first = groups.where("id = component_id").groupBy("id", "component").agg(F.min("fingerprint").alias("fingerprint")).select("id", "fingerprint")
    shared = groups.where("id is not null").groupBy("id").count().where("count > 1").select("id")
    packed = docs.select(F.col(id_column).alias("id"), F.struct(*docs.columns).alias("others"))
    kept = join_results(packed, first.join(shared, "id", "left_anti").select("id"), "group-firsts", "id", "inner").select("others.*")
    # only rows that share an id need their fingerprint to be recognised
    several = join_results(packed, shared, "shared-ids", "id", "inner").select("others", F.col("others")[text_column].alias("text"))
    several = fingerprints(several, shingle, "others", "text").select(F.col("id")[id_column].alias("id"), "fingerprint", F.col("id").alias("others"))
    several = several.join(first, ["id", "fingerprint"], "left_semi").dropDuplicates(["id", "fingerprint"]).select("others.*")
    return kept.union(several).union(docs.where(F.col(id_column).isNull()))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their fingerprint in hex and the smallest document id of their near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
