"""Positions and running totals over a whole table in a given order, without sorting it in one task.

The rows are range-partitioned by the order and written once; each part then needs only the totals of the parts before
it, which is a table of one row per part (and group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedprep.session import run_dir

_ROW_BITS = 33  # monotonically_increasing_id holds the row's number within its partition in the low 33 bits


def _written_in_order(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` sorted over the whole table, with the number of their part (``_part``) and of the row in it (``_row``)."""
    folder = run_dir(rows.sparkSession, "in_order")
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    placed.withColumns({"_part": F.shiftright("_id", _ROW_BITS), "_row": F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)}).drop(
        "_id").write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _before() -> Window:
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``position`` (gapless from 0 within each ``group``) and ``group_rows``, in ascending ``order``, nulls first.

    ``group`` must not be null. A group of any size is spread over many tasks. ``rows`` is read twice, once to find the
    ranges, so it should be a stored table. Rows that are equal in ``order`` get positions in no particular order.
    """
    placed = _written_in_order(rows, [F.col(c).asc_nulls_first() for c in (group, *order)])
    parts = placed.groupBy(group, "_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    offsets = parts.select(
        group, "_part", (F.coalesce(F.sum("_n").over(_before().partitionBy(group)), F.lit(0)) - F.col("_first")).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(group)).alias("group_rows"))
    return placed.join(offsets, [group, "_part"]).withColumn("position", F.col("_row") + F.col("_offset")).drop("_part", "_row", "_offset")


def with_sums_before(rows: DataFrame, order: str, columns: list[str], group: str | None = None) -> DataFrame:
    """Add ``<column>_below``, the sum of each column over all rows that come before in ``order``, and ``<column>_total``.

    With a ``group``, the sums are those of each group. ``order`` must be distinct in it, and neither may be null. However
    close the values lie together, the parts stay even.
    """
    groups = [group] if group else []
    placed = _written_in_order(rows, [F.col(c) for c in (*groups, order)])
    parts = placed.groupBy(*groups, "_part").agg(*[F.sum(c).alias(c) for c in columns])
    offsets = parts.select(*groups, "_part", *[F.coalesce(F.sum(c).over(_before().partitionBy(*groups)), F.lit(0)).alias(f"_{c}") for c in columns],
                           *[F.sum(c).over(Window.partitionBy(*groups)).alias(f"{c}_total") for c in columns])
    within = Window.partitionBy(*groups, "_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumns({f"{c}_below": F.coalesce(F.sum(c).over(within), F.lit(0)) for c in columns})
    return summed.join(offsets, [*groups, "_part"]).withColumns(
        {f"{c}_below": F.col(f"{c}_below") + F.col(f"_{c}") for c in columns}).drop("_part", "_row", *[f"_{c}" for c in columns])


def carried_forward(rows: DataFrame, group: list[str], order: list[str], value: str) -> DataFrame:
    """Replace each null ``value`` by the last one before it in ``order`` within the ``group``; nulls before the first stay.

    A group of any size is spread over many tasks: each part carries forward on its own, and only a group that goes on from
    an earlier part, of which each part has at most one, is handed the last value from there. No column of ``group`` may be null.
    """
    placed = _written_in_order(rows, [F.col(c) for c in (*group, *order)])
    within = Window.partitionBy(*group, "_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_values = placed.groupBy(*group, "_part").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_row"))).alias("_last"))
    cut = last_values.withColumn("_parts", F.count("*").over(Window.partitionBy(*group))).where("_parts > 1")
    handed = cut.select(*group, "_part", F.last("_last", ignorenulls=True).over(_before().partitionBy(*group)).alias("_handed"))
    filled = placed.withColumn(value, F.last(value, ignorenulls=True).over(within))
    return filled.join(F.broadcast(handed), [*group, "_part"], "left").withColumn(value, F.coalesce(value, "_handed")).drop("_part", "_row", "_handed")
