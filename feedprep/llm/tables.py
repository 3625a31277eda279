"""What the corpus operators share: keys of documents, written intermediate tables, size-checked joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.session import run_dir

#: A table of at most this many Parquet bytes may be sent to every executor.
BROADCAST_BYTES = 32 << 20

WORD = r"[^\x20\x09-\x0D]+"


def document_key(columns: tuple[str, ...] = ("doc_id", "text")) -> Column:
    """A 64-bit key of a document; rows that repeat id and text share it, and so share results that depend on both."""
    return F.xxhash64(*columns)


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the documents kept from training: crc32 of the id as text leaves no remainder."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def lower_ascii(text: Column) -> Column:
    """``text`` with only the letters A to Z in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    only_ascii = F.octet_length(text) == F.length(text)  # then the faster function does the same
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, capitals, capitals.lower()))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later steps and lost executors need not redo it."""
    return saved_with_size(df, name)[0]


def saved_with_size(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """As :func:`saved`, with the bytes written."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return spark.read.schema(df.schema).parquet(path), files.getContentSummary(folder).getLength()


def join_results(docs: DataFrame, results: DataFrame, name: str, on: str | list[str], how: str = "left") -> DataFrame:
    """Join per-document results to wide documents.

    The results are written and measured. Small ones go to every executor, so the texts stay where they are; beyond
    ``BROADCAST_BYTES`` both sides are shuffled by the key.
    """
    results, size = saved_with_size(results, name)
    return docs.join(F.broadcast(results) if size <= BROADCAST_BYTES else results, on, how)


#: Keys with more than this share of all rows are joined by broadcast; there are fewer of them than its inverse.
HOT_SHARE = 1e-4


def join_keys(rows: DataFrame, keys: DataFrame, on: str, count: str) -> DataFrame:
    """Inner join of many ``rows`` to one row for each key, where a single key may hold a third of all rows.

    ``count`` is a column of ``keys``: how many of the rows have the key. The rows of frequent keys stay where they are and
    meet them by broadcast; only the others are shuffled. Both tables are read twice and should be stored ones.
    """
    total = keys.agg(F.sum(count)).first()[0] or 0
    hot = F.col(count) > HOT_SHARE * total
    direct = rows.join(F.broadcast(keys.where(hot)), on)
    others = rows.join(F.broadcast(keys.where(hot).select(on)), on, "left_anti").join(keys.where(~hot), on)
    return direct.unionByName(others)


def use_small_batches(spark: SparkSession) -> None:
    """Hand Python workers 1000 texts at a time, so that a worker's memory does not depend on the table's row size."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents in ``folder``."""
    use_small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
