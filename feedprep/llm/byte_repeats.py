"""Removal of long byte strings that occur more than once in a corpus, by prefix doubling at content-chosen positions.

Ranking every byte position of a large corpus would move many times its size. Positions are therefore sampled by content:
the anchor of a window is the position, among its first ``reach`` ones, whose next few bytes have the smallest hash. Equal
windows have the same anchor at the same distance, so only anchors need ranks. Each anchor stands for the run of window
starts that it serves.

1. A rank is a hash: equal for equal bytes, in no order. Anchors are grouped by the rank of their first bytes. Those with
   a rank of their own drop out; the others are ranked anew by (rank, name of the bytes at the next offset), which doubles
   the compared length, until it covers what all windows of the run have in common.
2. Runs that are equal as a whole, by a hash of all their bytes, are repeated as a whole. Where runs of equal rank differ, at the edges of a match, one
   of each kind is read again and its windows are compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedprep.llm import repeats
from feedprep.llm.hashing import BYTE_SYMBOLS, SliceHashes, scramble
from feedprep.llm.tables import read_documents, saved

_ANCHORS = "rank long, name1 long, name2 long, whole long, copies int, doc long, first int, last int"
_GRAM = 16


def _shared_length(window: int) -> int:
    """Bytes after an anchor that lie in each window it serves: a power of two near two thirds of the window."""
    return 1 << int(np.log2(2 * window / 3))


def _anchor_of(grams: np.ndarray, reach: int) -> np.ndarray:
    """For each position, where the smallest value of the next ``reach`` ones stands, the first one of equals."""
    place = np.uint64(max(len(grams) - 1, 1).bit_length())
    low = (np.uint64(1) << place) - np.uint64(1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while span * 2 <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if reach > span:
        least = np.minimum(least[:span - reach], least[reach - span:])
    return (least & low).astype(np.int64)


def _anchor_rows(window: int):
    shared = _shared_length(window)
    reach, gram = window - shared + 1, min(_GRAM, shared)

    def work(batch: pa.RecordBatch, row: int, data: np.ndarray, at: np.ndarray) -> pa.RecordBatch | None:
        if len(data) < window:
            return None
        hashes = SliceHashes(BYTE_SYMBOLS[data])
        places = np.arange(len(data) - gram + 1)
        anchor = _anchor_of(hashes(places, places + gram), reach)[:len(data) - window + 1]
        doc = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(anchor)]
        inside = np.arange(len(anchor)) + window <= at[doc + 1]
        fresh = np.ones(len(anchor), dtype=bool)
        fresh[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
        first = np.flatnonzero(fresh & inside)
        last = np.flatnonzero(inside & np.append(fresh[1:] | ~inside[1:], True))
        anchor, doc = anchor[first], doc[first]
        whole = hashes(first, last + window) ^ scramble((anchor - first).astype(np.uint64))
        keys = batch.column("doc").to_numpy()[row:row + len(at) - 1][doc]
        first_in_doc, last_in_doc = first - at[doc], last - at[doc]
        # runs that are equal as a whole inside this block: one stands for all, the others are settled
        _, one, group, count = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
        stands = np.zeros(len(whole), dtype=bool)
        stands[one] = True
        settled = repeats.merge_runs(keys[~stands], first_in_doc[~stands], last_in_doc[~stands])
        own_key = scramble(settled[0].astype(np.uint64) ^ scramble(settled[1].astype(np.uint64)))
        none = np.zeros(len(own_key), dtype=np.uint64)
        a = anchor[stands]
        columns = [
            np.concatenate([hashes(a, a + shared // 4), own_key]).view(np.int64),
            np.concatenate([hashes(a + shared // 4, a + shared // 2), none]).view(np.int64),
            np.concatenate([hashes(a + shared // 2, a + shared), none]).view(np.int64),
            np.concatenate([whole[stands], none]).view(np.int64),
            np.concatenate([np.minimum(count[group[stands]], 2), np.full(len(own_key), 2)]).astype(np.int32),
            np.concatenate([keys[stands], settled[0]]),
            np.concatenate([first_in_doc[stands], settled[1]]).astype(np.int32),
            np.concatenate([last_in_doc[stands], settled[2]]).astype(np.int32),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _ANCHORS.split(", ")])
    return repeats.map_blocks(work)


def _rank_by_doubling(anchors: DataFrame) -> DataFrame:
    """Rank anchors by ever longer prefixes, keeping only those that share their rank."""
    for name in ("name1", "name2"):
        sharing = F.sum("copies").over(Window.partitionBy("rank"))
        anchors = anchors.withColumn("sharing", sharing).where("sharing > 1").withColumn("rank", F.xxhash64("rank", name)).drop(name, "sharing")
    return anchors


def _repeated_runs(anchors: DataFrame) -> DataFrame:
    """``repeated``: the whole run of starts occurs again. ``open``: its windows must be compared one by one."""
    same_rank, same_run = Window.partitionBy("rank"), Window.partitionBy("rank", "whole")
    return (_rank_by_doubling(anchors)
            .withColumn("kinds_differ", F.min("whole").over(same_rank) != F.max("whole").over(same_rank))
            .withColumn("repeated", F.sum("copies").over(same_run) > 1)
            .withColumn("open", F.col("kinds_differ") & (F.row_number().over(same_run.orderBy("doc", "first")) == 1))
            .where("repeated or open").select("doc", "first", "last", "repeated", "open"))


def _window_rows(window: int):
    def work(batch: pa.RecordBatch, row: int, data: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        hashes = SliceHashes(BYTE_SYMBOLS[data])
        doc, first, last = repeats.block_spans(batch, row, len(at) - 1)
        place, run = repeats.expand(first, last)
        begin = at[doc[run]] + place
        keys = batch.column("doc").to_numpy()[row:row + len(at) - 1]
        return repeats.start_rows(hashes(begin, begin + window), keys[doc[run]], place, place)
    return repeats.map_blocks(work)


def _kept(window: int):
    def work(batch: pa.RecordBatch, row: int, data: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        n = len(at) - 1
        doc, first, last = repeats.merge_runs(*(lambda d, a, b: (d, a, b + window - 1))(*repeats.block_spans(batch, row, n)))
        change = np.zeros(len(data) + 1, dtype=np.int32)
        np.add.at(change, at[doc] + first, 1)
        np.add.at(change, at[doc] + last + 1, -1)
        keep = np.cumsum(change)[:-1] == 0
        kept_at = np.concatenate([[0], np.cumsum(keep)])[at]
        kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(kept_at.astype(np.int64)), pa.py_buffer(data[keep])])
        ends = np.searchsorted(doc, np.arange(n + 1)).astype(np.int32)
        removed = pa.StructArray.from_arrays([pa.array(first.astype(np.int32)), pa.array((last + 1).astype(np.int32))], ["start", "end"])
        return pa.RecordBatch.from_arrays([batch.column("others").slice(row, n), pa.array(np.diff(at)), pa.ListArray.from_arrays(pa.array(ends), removed), kept.cast(pa.binary())], ["others", "n_bytes", "removed", "kept"])
    return repeats.map_blocks(work)


def remove_repeated_bytes(docs: DataFrame, window: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's UTF-8 bytes without those covered by a string of ``window`` bytes that also starts anywhere else.

    Returns ``id_column``, ``n_bytes``, ``removed`` (maximal runs as start and end byte) and ``kept`` (binary: a cut may
    fall inside a character), one row per row of ``docs``. Strings never cross documents, may overlap, and are judged on
    the input. Null texts are empty; rows that repeat a document are further copies of it.
    """
    texts = repeats.keyed(docs, id_column, text_column)
    runs = saved(_repeated_runs(texts.mapInArrow(_anchor_rows(window), _ANCHORS)), "repeated-runs")
    edges = repeats.with_spans(texts.select("doc", "text"), runs.where("open"), "match-edges", "inner")
    single = repeats.repeated_starts(edges.mapInArrow(_window_rows(window), repeats.START_ROWS))
    starts = runs.where("repeated").select("doc", "first", "last").union(single)
    found = repeats.with_spans(texts, starts, "repeated-bytes")
    kept = found.select("others", "text", "spans").mapInArrow(_kept(window), f"others {repeats.type_of(texts, 'others')}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
    return kept.select("others.*", "n_bytes", "removed", "kept")


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents: bytes, bytes removed as parts of repeated 400-byte strings, runs removed, a digest of the rest."""
    kept = remove_repeated_bytes(read_documents(spark, folder))
    lengths = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return kept.select("doc_id", "n_bytes", lengths.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
