"""Removal of lines that many documents share, such as navigation, notices and footers.

Method: lines are normalised, hashed and exploded with their position; the documents of each hash are counted; lines over
the threshold are dropped, except in the first document that holds them; the others are put together again by position.
Only hashes and positions are shuffled, never the lines, and the counts are summed before the shuffle. So a line found in a
third of all documents costs one row per task when it is counted, and when the counts are joined back to the lines, those of
frequent lines go to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.llm.tables import join_keys, join_results, lower_ascii, read_documents, saved

WHITE_SPACE = "\t\n\x0b\x0c\r "


def line_key(line: Column) -> Column:
    """What makes two lines alike: the text without white space at its ends, A to Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(WHITE_SPACE)))


def _hashes(key: Column) -> Column:
    """Two 64-bit hashes with different seeds: at 10^12 lines a single one would confuse some."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def repeated_lines(docs: DataFrame, id_column: str, text_column: str, documents: int, least_length: int) -> DataFrame:
    """``id``, ``text_hash`` and the positions ``drop`` of the lost lines, for each document that loses any."""
    lines = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
                        F.posexplode(F.split(text_column, "\n", -1)).alias("at", "line"))
    keyed = lines.select("id", "text_hash", "at", F.explode(F.array(line_key(F.col("line")))).alias("key"))
    hashed = saved(keyed.where(F.length("key") >= least_length).select("id", "text_hash", "at", _hashes(F.col("key")).alias("hash")), "line-hashes")
    per_document = hashed.groupBy("hash", "id").agg(F.count("*").alias("lines"))
    holders = per_document.groupBy("hash").agg(F.count("*").alias("n"), F.sum("lines").alias("lines"), F.min("id").alias("first"))
    shared = saved(holders.where(F.col("n") >= documents).drop("n"), "shared-lines")
    dropped = join_keys(hashed, shared, "hash", "lines").where(~F.col("id").eqNullSafe(F.col("first")))
    return dropped.groupBy("id", "text_hash").agg(F.collect_set("at").alias("drop"))


def drop_repeated_lines(docs: DataFrame, documents: int = 2, least_length: int = 10, id_column: str = "doc_id", text_column: str = "text",
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Each document without the lines that at least ``documents`` documents hold; the one with the smallest id keeps them.

    Returns ``id_column``, the ``keep`` columns, ``n_lines`` (before), ``n_dropped`` and ``kept``, one row per row of
    ``docs``. Lines shorter than ``least_length`` characters always stay. A null or empty text is one empty line. Rows that
    repeat an id are the same document; rows without an id together are one that never keeps a shared line.
    """
    others = F.struct(*dict.fromkeys((id_column, *keep)))
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.coalesce(text_column, F.lit("")).alias("text"),
                        others.alias("others"))
    found = repeated_lines(docs, id_column, text_column, documents, least_length)
    # ids may be null, so a struct is compared, in which nulls are equal
    key = F.struct("id", "text_hash").alias("doc")
    joined = join_results(texts.select(key, "text", "others"), found.select(key, "drop"), "dropped-lines", "doc")
    # through a generator, as the optimizer would otherwise split the text again for every line that is kept
    split = joined.select("others", "text", "drop", F.explode(F.array(F.split("text", "\n", -1))).alias("lines"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "drop")
    kept = F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(F.transform(stay, lambda at: F.col("lines")[at]), "\n"))
    return split.select("others.*", F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped"),
                        kept.alias("kept"))


def shared_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """All documents: lines, lines dropped because an earlier document holds them too, and a digest of the text kept."""
    kept = drop_repeated_lines(read_documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
