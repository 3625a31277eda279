"""Finding windows that occur more than once in a corpus, by hash, without gathering a frequent one in one task.

Tasks emit one row per window start (or run of starts) with a hash. Within a task's block of text, starts that share a
hash are settled at once: they become finished runs under keys of their own, and a single witness row tells other tasks
that the hash exists. So a passage found in a third of all documents costs one row per block, not one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedprep.llm.hashing import scramble, text_blocks
from feedprep.llm.tables import document_key, join_results

#: hash: what is compared. copies: 2 if the row alone proves a repeat. doc: null for a witness, which needs no answer.
START_ROWS = "hash long, copies int, doc long, first int, last int"
_ARROW = pa.schema([("hash", pa.int64()), ("copies", pa.int32()), ("doc", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
SPANS = "array<struct<first:int,last:int>>"


def merge_runs(group: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite runs first..last (both included) of the same group that overlap or touch; sorted by group and start."""
    if not len(group):
        return group, first, last
    order = np.lexsort((first, group))
    group, first, last = group[order], first[order].astype(np.int64), last[order].astype(np.int64)
    fresh = np.ones(len(group), dtype=bool)
    fresh[1:] = group[1:] != group[:-1]
    lane = np.cumsum(fresh) << 33  # so that a running maximum never reaches from one group into the next
    reach = np.maximum.accumulate(last + lane)
    fresh[1:] |= (first + lane)[1:] > reach[:-1] + 1
    at = np.flatnonzero(fresh)
    end = np.append(at[1:], len(group)) - 1
    return group[at], first[at], reach[end] - lane[end]


def start_rows(hashes: np.ndarray, doc: np.ndarray, first: np.ndarray, last: np.ndarray, witness: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows for one block of text; starts whose hash already repeats inside the block are settled here.

    ``witness`` marks starts that are known to repeat and only stand as proof for others.
    """
    if witness is None:
        witness = np.zeros(len(hashes), dtype=bool)
    _, at, group, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    proven = (count > 1) | (np.bincount(group, weights=witness, minlength=len(count)) > 0)
    single = np.flatnonzero(~proven[group])
    settled = np.flatnonzero(proven[group] & ~witness)
    run_doc, run_first, run_last = merge_runs(doc[settled], first[settled], last[settled])
    proof = at[proven]
    own_key = scramble(run_doc.astype(np.uint64) ^ scramble(run_first.astype(np.uint64)))
    blank = len(proof)
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([hashes[single], hashes[proof], own_key]).view(np.int64)),
        pa.array(np.concatenate([np.ones(len(single), np.int32), np.full(blank + len(run_doc), 2, np.int32)])),
        pa.array(np.concatenate([doc[single], np.zeros(blank, np.int64), run_doc]), mask=np.repeat([False, True, False], [len(single), blank, len(run_doc)])),
        pa.array(np.concatenate([first[single], np.zeros(blank, np.int64), run_first]).astype(np.int32)),
        pa.array(np.concatenate([last[single], np.zeros(blank, np.int64), run_last]).astype(np.int32)),
    ], schema=_ARROW)


def repeated_starts(rows: DataFrame) -> DataFrame:
    """The rows of ``START_ROWS`` whose hash occurs at least twice, without witnesses."""
    total = F.sum("copies").over(Window.partitionBy("hash"))
    return rows.withColumn("total", total).where("total > 1 and doc is not null").select("doc", "first", "last")


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("spans")
        runs = lists.flatten()
        group = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        group, first, last = merge_runs(group, runs.field("first").to_numpy(), runs.field("last").to_numpy())
        ends = np.searchsorted(group, np.arange(len(lists) + 1)).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], ["first", "last"])
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.ListArray.from_arrays(pa.array(ends), spans)], ["doc", "spans"])


def spans_by_document(starts: DataFrame) -> DataFrame:
    """One row per document with its runs of starts united: ``doc``, ``spans``."""
    listed = starts.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return listed.mapInArrow(_merged, f"doc long, spans {SPANS}")


def with_spans(docs: DataFrame, starts: DataFrame, name: str, how: str = "left") -> DataFrame:
    """``docs`` (with a column ``doc``) and the united runs of each document; null where it has none."""
    return join_results(docs, spans_by_document(starts), name, "doc", how)


def keyed(docs: DataFrame, id_column: str, text_column: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc`` (a key), ``others`` (the id and the ``keep`` columns) and ``text``, so that columns of any name do no harm."""
    others = F.struct(*dict.fromkeys((id_column, *keep)))
    return docs.select(document_key((id_column, text_column)).alias("doc"), others.alias("others"), F.col(text_column).alias("text"))


def type_of(rows: DataFrame, column: str) -> str:
    return rows.schema[column].dataType.simpleString()


def block_spans(batch: pa.RecordBatch, first_row: int, n_rows: int, column: str = "spans") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans of some rows of a batch as flat arrays: row number within the block, first, last."""
    lists = batch.column(column).slice(first_row, n_rows)
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    runs = lists.flatten()
    return (np.repeat(np.arange(n_rows), counts), runs.field("first").to_numpy(zero_copy_only=False).astype(np.int64),
            runs.field("last").to_numpy(zero_copy_only=False).astype(np.int64))


def expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of each run first..last, and the run it comes from."""
    size = np.maximum(last - first + 1, 0)
    run = np.repeat(np.arange(len(size)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + first[run], run


def map_blocks(work: Callable[[pa.RecordBatch, int, np.ndarray, np.ndarray], pa.RecordBatch | None]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that applies ``work`` to each block of texts of a batch with a ``text`` column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, data, at in text_blocks(batch, "text"):
                out = work(batch, first_row, data, at)
                if out is not None and out.num_rows:
                    yield out
    return run
