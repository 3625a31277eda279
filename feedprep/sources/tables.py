"""Line tables: one row per line of an hourly log file.

A line table has ``file_name``, ``line_no``, ``log_hour`` and ``line``. The
same (file_name, line_no) may be landed more than once; such rows are copies
of one line, so :func:`distinct_lines` keeps one of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedprep.schema import LINE_KEY

# Table name of each log inside a folder of Parquet tables.
LOG_TABLES = {"outcomes": "outcome_lines", "snapshots": "snapshot_lines"}
EXAMPLE_TABLE = "example_lines"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_log(spark: SparkSession, root: str, log: str) -> DataFrame:
    """The line table of ``log`` ('outcomes' or 'snapshots') under ``root``, spread over the cluster."""
    return spread_lines(read_table(spark, root, LOG_TABLES[log]))


def spread_lines(lines: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a line table that the scan would read in too few tasks.

    Parsing is CPU-heavy, so a table stored in a few large files is
    redistributed by a hash of (file_name, line_no) before parsing; that
    partitioning also serves :func:`distinct_lines` without a second shuffle.
    A table already read by enough tasks is returned unchanged.
    """
    want = min_partitions or lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= want:
        return lines
    return lines.repartition(want, *LINE_KEY)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): rows landed twice are copies of one line."""
    return lines.dropDuplicates(LINE_KEY)
