"""Ranked lexical search: the documents that share the most telling words with each query text.

A document's score is the inner product of two vectors over terms: how much each term matters (rarer ones more) times its
count in the query, and the term's impact in the document, which levels off with repeats and falls with the text's length.

Method: norm buckets, as in the LEMP family of algorithms. Only terms of the queries get coordinates. Each task orders its
documents' vectors by length and cuts them into buckets. For a query and the score that it must reach,

* the Cauchy-Schwarz inequality prunes every bucket whose longest vector is too short, and so all buckets after it;
* inside a bucket, the query's heaviest coordinates are multiplied out and the others bounded by the lengths that remain;
* the survivors are scored again in exact integers.

The score to reach is the k-th best so far. It starts from a search over the documents with the most query terms, so most
tasks return little. That start only saves work: every document is searched.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedprep.llm.hashing import BYTE_SYMBOLS, SliceHashes, text_words
from feedprep.llm.repeats import expand, map_blocks, type_of
from feedprep.llm.tables import read_documents, saved

#: Term entries of the queries that one pass over the documents handles; more queries take more passes.
QUERY_TERMS = 1_000_000
#: Documents searched first, for the scores that the others must reach.
FIRST_DOCUMENTS = 16_384
#: Vectors of one bucket, and coordinates held by a task at a time.
BUCKET, HELD = 1024, 4_000_000
#: Share of a query's squared length that its heaviest coordinates hold together.
HEAVY = 0.75

_BYTES = np.arange(256, dtype=np.uint8)
_CAPITAL = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LOWER = np.where(_CAPITAL, _BYTES + 0x20, _BYTES).astype(np.uint8)
#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_SOLID = _CAPITAL | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | (_BYTES >= 0x80)


def _term_counts(vocabulary: np.ndarray | None):
    """Per text: the number of its terms, and each distinct one (as a hash) with its count; only those in ``vocabulary`` if given."""
    def work(batch: pa.RecordBatch, row: int, data: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        start, end, first = text_words(data, at, _SOLID[data])
        terms = SliceHashes(BYTE_SYMBOLS[_LOWER[data]])(start, end).view(np.int64)
        text = np.repeat(np.arange(len(at) - 1), np.diff(first))
        if vocabulary is not None:
            known = np.isin(terms, vocabulary)
            terms, text = terms[known], text[known]
        order = np.lexsort((terms, text))
        terms, text = terms[order], text[order]
        fresh = np.ones(len(terms), dtype=bool)
        fresh[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
        begin = np.flatnonzero(fresh)
        ends = pa.array(np.searchsorted(text[begin], np.arange(len(at))).astype(np.int32))
        counts = np.diff(np.append(begin, len(terms))).astype(np.int64)
        return pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(at) - 1), pa.array(np.diff(first).astype(np.int64)),
                                           pa.ListArray.from_arrays(ends, pa.array(terms[begin])), pa.ListArray.from_arrays(ends, pa.array(counts))],
                                          ["id", "length", "terms", "counts"])
    return map_blocks(work)


def term_counts(texts: DataFrame, id_column: str, text_column: str, vocabulary: np.ndarray | None = None) -> DataFrame:
    """``id``, ``length`` (terms of the text), ``terms`` (hashes) and ``counts`` of each row; a null text has no terms."""
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_term_counts(vocabulary), f"id {type_of(rows, 'id')}, length long, terms array<long>, counts array<long>")


class Queries:
    """The queries of one pass: their terms, weights and the scores that a document must reach."""

    def __init__(self, table: pa.Table, held_by: dict[int, int], documents: int, total_length: int):
        self.ids = table.column("id").combine_chunks()
        terms, counts = table.column("terms").combine_chunks(), table.column("counts").combine_chunks()
        self.documents, self.total_length = documents, total_length
        self.vocabulary, number = np.unique(terms.flatten().to_numpy(), return_inverse=True)
        holders = np.array([held_by.get(t, 0) for t in self.vocabulary.tolist()], dtype=np.float64)
        self.weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)
        cuts = np.cumsum(terms.value_lengths().to_numpy())[:-1]
        self.terms = np.split(number, cuts)
        self.counts = np.split(counts.flatten().to_numpy(), cuts)
        self.least = np.ones(len(self.terms), dtype=np.int64)

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How much a term that occurs ``counts`` times says about a text of ``lengths`` terms, in whole numbers."""
        damping = 25 + (75 * lengths * self.documents) // self.total_length
        return (1_000_000_000 * counts) // (1000 * counts + 8 * damping)


class _Bucket:
    """Vectors of similar length: postings by document for exact scores, and by term for the coordinate bounds."""

    def __init__(self, docs: np.ndarray, lengths: np.ndarray, size: np.ndarray, term: np.ndarray, impact: np.ndarray, share: np.ndarray):
        self.docs, self.lengths = docs, lengths
        self.end = np.cumsum(size)
        self.start = self.end - size
        self.term, self.impact = term, impact
        order = np.argsort(term, kind="stable")
        self.by_term = term[order]
        self.place = np.repeat(np.arange(len(docs)), size)[order]
        self.value = impact[order] * share[self.by_term]

    def reaching(self, terms: np.ndarray, weights: np.ndarray, light: float, least: int) -> np.ndarray:
        """Places of the vectors whose product with a query may be ``least``; ``light`` is the length of its other coordinates."""
        at, which = expand(np.searchsorted(self.by_term, terms), np.searchsorted(self.by_term, terms, side="right") - 1)
        place, value = self.place[at], self.value[at]
        product = np.bincount(place, value * weights[which], len(self.docs))
        rest = np.sqrt(np.maximum(self.lengths ** 2 * (1 + 1e-9) - np.bincount(place, value ** 2, len(self.docs)), 0))
        return np.flatnonzero((product + light * rest) * (1 + 1e-9) >= least)

    def scores(self, places: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """Exact scores; ``weight_of`` holds the query's weight of every term."""
        at, _ = expand(self.start[places], self.end[places] - 1)
        size = (self.end - self.start)[places]
        return np.add.reduceat(weight_of[self.term[at]] * self.impact[at], np.cumsum(size) - size)


def _buckets(rows: pa.Table, queries: Queries) -> list[_Bucket]:
    """The vectors of some documents, longest first."""
    terms = rows.column("terms").combine_chunks()
    size = terms.value_lengths().to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(size)), size)
    term = np.searchsorted(queries.vocabulary, terms.flatten().to_numpy())
    impact = queries.impacts(rows.column("counts").combine_chunks().flatten().to_numpy(), rows.column("length").to_numpy()[doc])
    share = np.sqrt(queries.weight)  # both vectors carry the root of a term's weight, so a common word lengthens neither
    length = np.sqrt(np.bincount(doc, (impact * share[term]) ** 2, len(size)))
    order = np.argsort(-length, kind="stable")
    end = np.cumsum(size)
    out = []
    for first in range(0, len(order), BUCKET):
        docs = order[first:first + BUCKET]
        at, _ = expand((end - size)[docs], end[docs] - 1)
        out.append(_Bucket(docs, length[docs], size[docs], term[at], impact[at], share))
    return out


def _best_documents(shared, k: int):
    """Search the documents of a task: at most ``k`` for each query, and none that cannot be among the best."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = shared.value
        share = np.sqrt(queries.weight)
        least = queries.least.copy()
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.terms]  # ids and scores

        def search(rows: pa.Table) -> None:
            ids = rows.column("id").to_numpy()
            buckets = _buckets(rows, queries)
            for q, (terms, counts) in enumerate(zip(queries.terms, queries.counts, strict=True)):
                vector = counts * share[terms]
                order = np.argsort(-vector, kind="stable")
                squares = np.cumsum(vector[order] ** 2)
                if not len(terms) or not squares[-1]:
                    continue
                heavy = order[:int(np.searchsorted(squares, HEAVY * squares[-1])) + 1]
                light = np.sqrt(max(squares[-1] - squares[len(heavy) - 1], 0.0))
                weight_of = np.zeros(len(queries.weight), dtype=np.int64)
                weight_of[terms] = counts * queries.weight[terms]
                for bucket in buckets:
                    if np.sqrt(squares[-1]) * bucket.lengths[0] * (1 + 1e-9) < least[q]:
                        break
                    places = bucket.reaching(terms[heavy], vector[heavy], light, least[q])
                    if not len(places):
                        continue
                    scores = bucket.scores(places, weight_of)
                    good = scores >= least[q]
                    found, scores = np.append(best[q][0], ids[bucket.docs[places[good]]]), np.append(best[q][1], scores[good])
                    first = np.lexsort((found, -scores))[:k]
                    best[q] = found[first], scores[first]
                    if len(first) == k:
                        least[q] = max(least[q], scores[first[-1]])

        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += len(batch.column("terms").flatten())
            if size >= HELD:
                search(pa.Table.from_batches(held))
                held, size = [], 0
        if held:
            search(pa.Table.from_batches(held))
        query = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        yield pa.RecordBatch.from_arrays([queries.ids.take(pa.array(query)), *[pa.array(np.concatenate([b[i] for b in best])) for i in (0, 1)]],
                                         ["item", "id", "score"])
    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _cut(sizes: pd.DataFrame) -> int:
    """The number of terms that about ``FIRST_DOCUMENTS`` documents exceed, from the count of documents for each size."""
    sizes = sizes.sort_values("size", ascending=False)
    return int(sizes["size"][sizes["count"].cumsum() > FIRST_DOCUMENTS].max()) if sizes["count"].sum() > FIRST_DOCUMENTS else 0


def _search(docs: DataFrame, asked: DataFrame, id_column: str, text_column: str, k: int) -> DataFrame:
    """One pass over the documents for the queries in ``asked``."""
    spark = docs.sparkSession
    found = f"item {type_of(asked, 'id')}, id long, score long"
    table = asked.toArrow()
    vocabulary = np.unique(table.column("terms").combine_chunks().flatten().to_numpy())
    vectors = saved(term_counts(docs, id_column, text_column, vocabulary), "term-vectors")
    whole = vectors.agg(F.count(F.when(F.col("length") > 0, 1)), F.sum("length")).first()
    held_by = {r["term"]: r["n"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    queries = Queries(table, held_by, whole[0], max(whole[1] or 0, 1))
    vectors = vectors.where((F.size("terms") > 0) & F.col("id").isNotNull())
    first = vectors.where(F.size("terms") > _cut(vectors.groupBy(F.size("terms").alias("size")).count().toPandas()))
    begin = _ranked(first.mapInArrow(_best_documents(spark.sparkContext.broadcast(queries), k), found), k).where(F.col("rank") == k)
    reach = {r["item"]: r["score"] for r in begin.collect()}
    queries.least = np.array([reach.get(i, 1) for i in queries.ids.to_pylist()], dtype=np.int64)
    return vectors.mapInArrow(_best_documents(spark.sparkContext.broadcast(queries), k), found)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id", text_column: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: ``item``, ``rank`` (from 1), ``id``, ``score`` (above 0); ties go to the smaller id.

    Documents and items hold their texts in ``text_column``. Of items that repeat an id, the one with the smallest text
    stands for all. Items without terms, or whose terms no document holds, get no rows. Every row of ``docs`` is a document,
    repeated ones too; ids are whole numbers, and documents without one count in the statistics but are not returned.
    The queries are sent to every task, at most about ``QUERY_TERMS`` terms at a time.
    """
    items = items.groupBy(F.col(item_id).alias("item")).agg(F.min(text_column).alias("text"))
    asked = saved(term_counts(items, "item", "text").where(F.size("terms") > 0), "query-terms")
    passes = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 1) // QUERY_TERMS)
    parts = [asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == part) for part in range(passes)]
    found = functools.reduce(DataFrame.union, [_search(docs, part, doc_id, text_column, k) for part in parts])
    return _ranked(found, k).select("item", "rank", "id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item in their words, to see what a corpus gives away."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = best_documents(read_documents(spark, folder), items)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
