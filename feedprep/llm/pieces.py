"""SentencePiece encoding and decoding of whole texts through a table of distinct words.

The model marks each blank and never merges a marker into the end of another piece, so a text falls apart into marked
words (a run of markers and what follows) whose pieces do not depend on their neighbours. Each distinct marked word is
segmented once by the library; the texts' ids are then joined back from that table by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.llm.tables import read_documents

MARKER = "▁"
_MARKED_WORD = re.compile(" +[^ ]*")


class WordTable:
    """The ids and the decoded text of each marked word seen so far, up to ``limit`` words."""

    def __init__(self, model: bytes, limit: int = 100_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        if self.model.encode("a  b", out_type=str) != [*self.model.encode("a", out_type=str), *self.model.encode(" b", out_type=str)]:
            raise ValueError("the model's pieces depend on more than the marked word")
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.decoded: list[str] = []
        self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def add(self, words: list[str]) -> None:
        new = [w for w in dict.fromkeys(words) if w not in self.number]
        if not new:
            return
        # the library puts one marker in front of a text and drops it when decoding
        ids = self.model.encode([w[1:] for w in new], num_threads=1)
        if " " in new:  # a blank at a text's end, for which the library would see an empty text
            ids[new.index(" ")] = [self.model.piece_to_id(MARKER)]
        self.number.update(zip(new, range(len(self.decoded), len(self.decoded) + len(new)), strict=True))
        self.decoded += [" " + text for text in self.model.decode(ids, num_threads=1)]
        self.sizes = np.append(self.sizes, np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)))
        self.ids = np.append(self.ids, np.fromiter((i for word in ids for i in word), dtype=np.int32))


def _encode(model: bytes, with_decoded: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts = [_MARKED_WORD.findall(" " + t.replace(MARKER, " ")) if t else [] for t in batch.column("text").to_pylist()]
                words = [w for text in texts for w in text]
                if len(table.decoded) > table.limit:
                    table.clear()
                table.add(words)
                number = np.fromiter(map(table.number.__getitem__, words), dtype=np.int64, count=len(words))
                sizes = table.sizes[number]
                ends = np.cumsum(sizes)
                first = np.cumsum(table.sizes) - table.sizes
                ids = table.ids[np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes - first[number], sizes)]
                word_ends = np.cumsum([0, *map(len, texts)])
                columns = [batch.column("others"), pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends])[word_ends].astype(np.int32)), pa.array(ids))]
                if with_decoded:
                    decoded = [table.decoded[i] for i in number.tolist()]
                    columns.append(pa.array(["".join(decoded[a:b])[1:] for a, b in zip(word_ends[:-1], word_ends[1:], strict=True)], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["others", "ids", "decoded"][:len(columns)])
    return run


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",), decoded: bool = False) -> DataFrame:
    """The ``keep`` columns of each row, ``ids`` (no begin or end id) and, on request, the text ``decoded`` from them.

    A null text is encoded as an empty one, which has no ids. The model travels with the tasks, so executors need no file.
    """
    packed = docs.select(F.struct(*keep).alias("others"), F.col(text_column).alias("text"))
    schema = f"others {packed.schema['others'].dataType.simpleString()}, ids array<int>" + ", decoded string" * decoded
    coded = packed.mapInArrow(_encode(model, decoded), schema)
    return coded.select(*(F.col("others")[c].alias(c) for c in keep), "ids", *["decoded"] * decoded)


def _decode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts = [processor.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("others"), pa.array(texts, pa.string())], ["others", "text"])
    return run


def decode(coded: DataFrame, model: bytes, ids_column: str = "ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and the ``text`` of each row of ids; null ids give an empty text."""
    packed = coded.select(F.struct(*keep).alias("others"), F.col(ids_column).alias("ids"))
    texts = packed.mapInArrow(_decode(model), f"others {packed.schema['others'].dataType.simpleString()}, text string")
    return texts.select(*(F.col("others")[c].alias(c) for c in keep), "text")


def piece_round_trip(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """All documents: number of ids, and digests of the ids and of the text decoded from them."""
    coded = encode(read_documents(spark, folder), read_model(model_path), decoded=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
