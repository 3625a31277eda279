"""Reports on the shape of the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KEYS = ("user_id", "item_id", "file_name")
_KINDS = {"user": ("user_id",), "item": ("item_id",), "pair": ("user_id", "item_id"), "file": ("file_name",)}


def rows_per_key(records: DataFrame) -> DataFrame:
    """Rows of each user, item, pair and file of each log and hour.

    ``records`` has ``log``, ``log_hour``, ``user_id``, ``item_id`` and ``file_name``. Counts are combined before the
    shuffle, so a hot key costs one row per task.
    """
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), *[(F.col(k) if k in used else F.lit(None).cast(records.schema[k].dataType)).alias(k) for k in _KEYS])
                      for kind, used in _KINDS.items()])
    return (records.select("log", F.date_format("log_hour", "yyyyMMddHH").alias("period"), F.explode(kinds).alias("key"))
            .select("log", "period", "key.*").groupBy("log", "period", "kind", *_KEYS).agg(F.count("*").alias("rows")))


def largest_keys(counts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` keys of each log, period and kind with their share of the rows; period 'all' covers every hour."""
    overall = counts.groupBy("log", F.lit("all").alias("period"), "kind", *_KEYS).agg(F.sum("rows").alias("rows"))
    counts = counts.union(overall)
    totals = counts.where("kind = 'file'").groupBy("log", "period").agg(F.sum("rows").alias("total"))
    order = Window.partitionBy("log", "period", "kind").orderBy(F.desc("rows"), *_KEYS)
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, ["log", "period"]).select(
        "log", "period", "kind", "rank", *_KEYS, "rows", (F.col("rows") / F.col("total")).alias("share"))
