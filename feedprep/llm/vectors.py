"""Embedding vectors in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.llm.tables import saved


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The table of embeddings in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of ``width`` numbers in double precision; the column's lists must all have that length."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> tuple[DataFrame, int]:
    """A written table with ``id`` and ``vector`` of the rows that can be compared, and the vectors' length.

    Vectors that are null, hold a null or non-finite component, or are zero take no part; nor do those of another length
    than the most frequent one. Of rows that repeat an id, the one with the smallest vector stands for all.
    """
    x = F.col("vector")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = saved(vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where("id is not null").where(sound)
                 .groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    width = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (width["n"] if width else 0)), width["n"] if width else 0


def sample(rows: DataFrame, limit: int) -> np.ndarray:
    """At most ``limit`` vectors for fitting, the same ones on every run."""
    order = F.xxhash64("id")
    return np.array([r[0] for r in rows.orderBy(order, "id").limit(limit).select("vector").collect()], dtype=np.float64)
