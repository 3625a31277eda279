"""From raw documents to token ids: five stages, each on everything that the one before kept.

Language identification, near-duplicate removal, removal of repeated passages, mixing the sources to target weights, and
SentencePiece encoding with decoding. Each stage takes (spark, documents, folder of tables) and returns a DataFrame; all
but the last return the columns of the documents. :func:`run` writes each result as Parquet to the shared folder and
reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.llm import language, mixing, pieces, simhash, word_repeats
from feedprep.llm.tables import read_documents, saved, use_small_batches

#: A text of which no language holds at least this share is rejected.
LEAST_SHARE = 0.3


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the text where the documents have that column."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language (null texts and texts without letters too); fill in a missing ``lang``."""
    use_small_batches(spark)
    found = language.label_languages(docs, language.fit_on_sample(docs), keep=tuple(docs.columns), reject_unknown=True)
    clear = found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SHARE))
    return clear.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints (3-word shingles) are linked at 3 bits or fewer."""
    return simhash.one_of_each_group(docs, shingle=3, radius=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words or more that occur elsewhere; other texts stay as they are, white space included."""
    kept = word_repeats.remove_repeated_words(docs, window=35, keep=tuple(docs.columns))
    return _measured(kept.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))).select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of all sources by weight, as documents that hold the words it takes of them."""
    return _measured(mixing.mix_documents(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return pieces.encode(docs, pieces.read_model(), keep=("doc_id", "lang", "source"), decoded=True).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; the token ids of the finished mix."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
