"""Text quality by nearest-neighbour voting in a latent-semantic space.

Half the weight of a text's terms is its words, hashed without case and signs at their ends. The other half is how it is
written: the case of each word and the signs at its ends, how often a word repeats the one before, the share of distinct
words, and the length. The leading singular directions of the labelled texts' term table give the latent space. Every document is compared with all labelled vectors, in blocks, by
exact cosine; the labels of the nearest ones are averaged with weights that grow with their similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.llm import repeats
from feedprep.llm.hashing import BYTE_SYMBOLS, SliceHashes, text_words
from feedprep.llm.tables import held_out, read_documents

_SIGNS = 129  # an ASCII sign by its code, or 128 for a letter, digit or other character
_SHAPES = 3 * 2 * _SIGNS
_FORMS = _SHAPES + 2 + 8 + 24
_WORDS = 1024
TERMS = _FORMS + _WORDS
_ROWS = 1000  # texts whose terms are held at a time


def term_counts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of term weights for each text, of length one; a text without words has its length as only term."""
    n = len(at) - 1
    start, end, first_word = text_words(data, at)
    text, n_words = np.repeat(np.arange(n), np.diff(first_word)), np.diff(first_word)
    after_c3 = np.zeros(len(data), dtype=bool)
    after_c3[1:] = data[:-1] == 0xC3
    upper = (data >= 65) & (data <= 90) | after_c3 & (data <= 0x9E)
    lower = (data >= 97) & (data <= 122) | after_c3 & (data >= 0x9F)
    uppers, lowers = (np.concatenate([[0], np.cumsum(x)]) for x in (upper, lower))
    n_upper, n_lower = uppers[end] - uppers[start], lowers[end] - lowers[start]
    case = np.where(n_upper > n_lower, 2, np.where(n_upper > 0, 1, 0))
    plain = upper | lower | (data >= 128) | (data >= 48) & (data <= 57)
    shape = (case * 2 + ~plain[start]) * _SIGNS + np.where(plain[end - 1], 128, data[end - 1])
    word = SliceHashes(BYTE_SYMBOLS[data])(start, end)
    again = np.zeros(len(word), dtype=bool)
    again[1:] = (word[1:] == word[:-1]) & (text[1:] == text[:-1])
    counts = np.bincount(text * _FORMS + shape, minlength=n * _FORMS).reshape(n, _FORMS).astype(np.float64)
    rows = np.arange(n)
    counts[:, _SHAPES] = np.bincount(text, weights=again, minlength=n)
    counts[:, _SHAPES + 1] = n_words - counts[:, _SHAPES]
    order = np.lexsort((word, text))
    new = np.ones(len(word), dtype=bool)
    new[1:] = (word[order][1:] != word[order][:-1]) | (text[order][1:] != text[order][:-1])
    distinct = np.bincount(text[order], weights=new, minlength=n) / np.maximum(n_words, 1)
    counts[rows, _SHAPES + 2 + np.minimum((distinct * 8).astype(int), 7)] += n_words
    counts[rows, _SHAPES + 10 + np.minimum(np.log2(n_words + 1).astype(int), 23)] += np.maximum(n_words / 4, 1)
    inner = start + ~plain[start]
    same = SliceHashes(BYTE_SYMBOLS[data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)])(inner, np.maximum(end - ~plain[end - 1], inner))
    words = np.bincount(text * _WORDS + (same % np.uint64(_WORDS)).astype(np.int64), minlength=n * _WORDS).reshape(n, _WORDS)
    terms = np.hstack([counts / counts.sum(axis=1, keepdims=True), words / np.maximum(n_words, 1)[:, None]])
    return np.sqrt(terms / terms.sum(axis=1, keepdims=True))


def _terms(batch: pa.RecordBatch, row: int, data: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    counts = term_counts(data, at)
    ends = (np.arange(len(counts) + 1) * TERMS).astype(np.int32)
    return pa.RecordBatch.from_arrays([batch.column("label").slice(row, len(counts)), pa.ListArray.from_arrays(pa.array(ends), pa.array(counts.ravel()))], ["label", "terms"])


class NeighbourVote:
    """Labelled vectors in a latent space of ``rank`` directions."""

    def __init__(self, terms: np.ndarray, labels: np.ndarray, rank: int = 32, k: int = 15):
        _, axes = np.linalg.eigh(terms.T @ terms)  # the right singular vectors, the leading ones last
        self.axes, self.labels, self.k = axes[:, -min(rank, len(terms)):].astype(np.float32), labels.astype(np.float32), min(k, len(labels))
        self.vectors = self.place(terms)

    def place(self, terms: np.ndarray) -> np.ndarray:
        vectors = terms.astype(np.float32) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def __call__(self, terms: np.ndarray, block: int = 256) -> np.ndarray:
        """The weighted share of label 1 among each text's nearest labelled vectors."""
        placed, scores = self.place(terms), []
        for first in range(0, len(placed), block):
            cosine = placed[first:first + block] @ self.vectors.T
            near = np.argpartition(-cosine, self.k - 1, axis=1)[:, :self.k]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-3) ** 8
            scores.append((weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1))
        return np.clip(np.concatenate(scores), 0, 1).astype(np.float64)


def fit_on_sample(docs: DataFrame, labels: DataFrame, sample_docs: int = 4096, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> NeighbourVote | None:
    """A vote of at most ``sample_docs`` labelled documents, the same on each run; None if there are none."""
    chosen = (labels.where(F.col(label_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_docs))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    sample = texts.select("text", "label").mapInArrow(repeats.map_blocks(_terms), f"label {texts.schema['label'].dataType.simpleString()}, terms array<double>").toPandas()
    if sample.empty:
        return None
    order = np.lexsort((sample["label"].to_numpy(), sample["terms"].map(lambda t: hash(tuple(t))).to_numpy()))  # any fixed order
    return NeighbourVote(np.stack(sample["terms"].to_numpy())[order], sample["label"].to_numpy()[order] == 1)


def score_quality(docs: DataFrame, vote: NeighbourVote | None, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of each row and ``score``, from 0 to 1; without labelled documents it is 0.5.

    Null and empty texts are scored by their length alone.
    """
    packed = docs.select(F.struct(*keep).alias("others"), F.col(text_column).alias("text"))
    if vote is None:
        return packed.select("others.*", F.lit(0.5).alias("score"))

    def work(batch: pa.RecordBatch, row: int, data: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        parts = [at[i:i + _ROWS + 1] for i in range(0, len(at) - 1, _ROWS)]
        scores = np.concatenate([vote(term_counts(data[part[0]:part[-1]], part - part[0])) for part in parts])
        return pa.RecordBatch.from_arrays([batch.column("others").slice(row, len(at) - 1), pa.array(scores)], ["others", "score"])

    scored = packed.mapInArrow(repeats.map_blocks(work), f"others {packed.schema['others'].dataType.simpleString()}, score double")
    return scored.select("others.*", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of all documents, learned from the labelled ones outside the held-out fifth."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~held_out()).select("doc_id", "quality")
    scores = score_quality(docs, fit_on_sample(docs.select("doc_id", "text"), labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
