"""Dictionaries learned from the data: every value of a column gets a position of its own, so no two values collide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedprep.operators.ordering import numbered

#: A dictionary with at most this many values is sent to every task; a larger one is joined by its key.
BROADCAST_VALUES = 1_000_000


def learn(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``feature``, ``value`` and ``position`` (gapless from 0, by code point of the value's text) of all distinct values."""
    values = rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])))
    return numbered(values.where("value is not null").distinct(), "feature", ["value"]).select("feature", "value", "position")


def encode(rows: DataFrame, dictionary: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<column>_index``: the value's position, or the dictionary's length for a value that it lacks.

    ``dictionary`` is a stored table as :func:`learn` makes it. In a join by key, adaptive execution splits frequent values.
    """
    sizes = {r["feature"]: r["n"] for r in dictionary.groupBy("feature").agg(F.count("*").alias("n")).collect()}
    for c in columns:
        size, found = sizes.get(c, 0), f"_{c}_position"
        part = dictionary.where(F.col("feature") == c).select(F.col("value").alias(f"_{c}_value"), F.col("position").alias(found))
        part = F.broadcast(part) if size <= BROADCAST_VALUES else part
        rows = rows.join(part, F.col(c).cast("string") == F.col(f"_{c}_value"), "left")
        rows = rows.withColumn(f"{c}_index", F.coalesce(found, F.lit(size).cast("long"))).drop(found, f"_{c}_value")
    return rows
