"""Removal of long word passages that occur more than once in a corpus.

A passage counts when ``window`` consecutive words also start anywhere else, in the same document or another.

Method: difference-cover anchors. A difference cover modulo a period holds, for any two positions, a common shift that
takes both onto the cover. So hashing only the short windows that start on the cover is enough: two equal long windows
always share an aligned short one. The first pass keeps the long windows around short ones that repeat; the second pass
reads just those again, extends each to its full length and compares the full hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.llm import repeats
from feedprep.llm.hashing import BYTE_SYMBOLS, SliceHashes, text_words
from feedprep.llm.tables import read_documents

#: Every number modulo 21 is a difference of two of these.
PERIOD = 21
COVER = (3, 6, 7, 12, 14)


def _words(data: np.ndarray, at: np.ndarray) -> tuple[SliceHashes, np.ndarray, np.ndarray, np.ndarray]:
    """Slice hashes over words, the number of each text's first word, and the words' bytes."""
    start, end, first_word = text_words(data, at)
    return SliceHashes(SliceHashes(BYTE_SYMBOLS[data])(start, end)), first_word, start, end


def _anchor_rows(window: int):
    length = window - PERIOD + 1
    on_cover = np.isin(np.arange(PERIOD), COVER)

    def work(batch: pa.RecordBatch, row: int, data: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        hashes, first_word, _, _ = _words(data, at)
        n_words = np.diff(first_word)
        doc = np.repeat(np.arange(len(n_words)), n_words)
        place = np.arange(first_word[-1]) - first_word[doc]
        pick = np.flatnonzero(on_cover[place % PERIOD] & (place + length <= n_words[doc]) & (n_words[doc] >= window))
        place, doc = place[pick], doc[pick]
        keys = batch.column("doc").to_numpy()[row:row + len(n_words)]
        return repeats.start_rows(hashes(pick, pick + length), keys[doc], np.maximum(place - PERIOD + 1, 0), np.minimum(place, n_words[doc] - window))
    return repeats.map_blocks(work)


def _window_rows(window: int):
    def work(batch: pa.RecordBatch, row: int, data: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        hashes, first_word, _, _ = _words(data, at)
        doc, first, last = repeats.block_spans(batch, row, len(at) - 1)
        place, run = repeats.expand(first, last)
        doc = doc[run]
        begin = first_word[doc] + place
        keys = batch.column("doc").to_numpy()[row:row + len(at) - 1]
        return repeats.start_rows(hashes(begin, begin + window), keys[doc], place, place)
    return repeats.map_blocks(work)


def _kept(window: int):
    def work(batch: pa.RecordBatch, row: int, data: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        start, end, first_word = text_words(data, at)
        doc, first, last = repeats.block_spans(batch, row, len(at) - 1)
        change = np.zeros(len(start) + 1, dtype=np.int64)
        np.add.at(change, first_word[doc] + first, 1)
        np.add.at(change, first_word[doc] + last + window, -1)
        keep = np.cumsum(change)[:-1] == 0
        removed = np.diff(np.concatenate([[0], np.cumsum(~keep)])[first_word])
        texts = []
        raw = data.tobytes()
        for i in range(len(at) - 1):
            words = slice(first_word[i], first_word[i + 1])
            which = keep[words]
            texts.append(b" ".join([raw[a:b] for a, b in zip(start[words][which].tolist(), end[words][which].tolist(), strict=True)]).decode())
        return pa.RecordBatch.from_arrays([batch.column("others").slice(row, len(at) - 1), pa.array(np.diff(first_word)), pa.array(removed), pa.array(texts, pa.string())], ["others", "n_words", "n_removed", "kept"])
    return repeats.map_blocks(work)


def remove_repeated_words(docs: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Each document's words without those in repeated passages of ``window`` words or more.

    Returns ``id_column``, the ``keep`` columns, ``n_words``, ``n_removed`` and ``kept`` (the other words joined by one blank), one row per row
    of ``docs``. Passages are judged on the input, so every copy of a passage goes. Null and empty texts have no words.
    Rows that repeat a document count as further copies of it. ``window`` must exceed the period of the cover.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be over {PERIOD} words")
    texts = repeats.keyed(docs, id_column, text_column, keep)
    near = repeats.repeated_starts(texts.mapInArrow(_anchor_rows(window), repeats.START_ROWS))
    around = repeats.with_spans(texts.select("doc", "text"), near, "anchored", "inner")
    full = repeats.repeated_starts(around.mapInArrow(_window_rows(window), repeats.START_ROWS))
    found = repeats.with_spans(texts, full, "repeated-words")
    kept = found.select("others", "text", "spans").mapInArrow(_kept(window), f"others {repeats.type_of(texts, 'others')}, n_words long, n_removed long, kept string")
    return kept.select("others.*", "n_words", "n_removed", "kept")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents: words, words removed as parts of repeated 35-word passages, and a digest of the words kept."""
    kept = remove_repeated_words(read_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
