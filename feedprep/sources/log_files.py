"""Raw hourly gzip log files as line tables, with a report of the damaged ones.

A file table has one row per file: ``file_name`` (``dt=YYYYMMDD/YYYYMMDDHH-<log>-<node>.log.gz``) and ``content``, its
bytes. A file is unpacked by one task, as gzip cannot be split, and its text leaves the task in small batches. A file
counts as damaged if it cannot be unpacked to its end or its name holds no valid hour; none of its lines are used.
"""

from __future__ import annotations

import functools
import gzip
import io
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.session import glob_matches
from feedprep.sources.hourly import HourRange
from feedprep.sources.tables import LOG_TABLES

_LINES_PER_BATCH = 10_000


def files_in_folder(spark: SparkSession, folder: str, log: str, hours: HourRange) -> DataFrame:
    """The file table of the files that ``log`` has under ``folder`` for ``hours``; hours without a file are skipped."""
    pattern = hours.file_glob(folder, log)
    if not hours.hours or not glob_matches(spark, pattern):
        return spark.createDataFrame([], "file_name string, content binary")
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(F.regexp_extract("path", "([^/]+/[^/]+)$", 1).alias("file_name"), "content")


#: Up to this many file names are sent to every task.
BROADCAST_NAMES = 1_000_000


def _with_names(files: DataFrame, names: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of files by name; the names are counted first, so that no file content is shuffled for a few of them."""
    few = names.limit(BROADCAST_NAMES + 1).count() <= BROADCAST_NAMES
    return files.join(F.broadcast(names) if few else names, "file_name", how)


def each_once(files: DataFrame) -> DataFrame:
    """One file of each name. Names are compared first, so only files whose name repeats are shuffled."""
    repeated = files.groupBy("file_name").count().where("count > 1").select("file_name")
    if repeated.isEmpty():
        return files
    return _with_names(files, repeated, "left_anti").unionByName(_with_names(files, repeated, "left_semi").dropDuplicates(["file_name"]))


def with_hour(files: DataFrame) -> DataFrame:
    """Each file once, with the ``log_hour`` that its name gives; null where the name holds no valid hour."""
    stamp = F.regexp_extract("file_name", "(?:^|/)([0-9]{10})-[^/]*$", 1)
    year, month, day, hour = (F.substring(stamp, at, n).try_cast("int") for at, n in ((1, 4), (5, 2), (7, 2), (9, 2)))
    moment = F.try_make_timestamp(year, month, day, hour, F.lit(0), F.lit(0), F.lit("UTC"))
    return each_once(files).select("file_name", "content", moment.alias("log_hour"))


def _intact(content: bytes | None) -> bool:
    if content is None:
        return False
    try:
        with gzip.open(io.BytesIO(content)) as file:
            while file.read(1 << 20):
                pass
    except (EOFError, OSError, zlib.error):
        return False
    return True


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            content = batch.column("content")[row].as_py()
            if not _intact(content):
                continue
            # universal newlines: a line feed, a carriage return or both together end a line
            text = io.TextIOWrapper(gzip.open(io.BytesIO(content)), encoding="utf-8", errors="replace", newline=None)
            first = 1
            while lines := [line.removesuffix("\n") for line in itertools.islice(text, _LINES_PER_BATCH)]:
                same = pa.array(np.full(len(lines), row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("file_name").take(same), pa.array(np.arange(first, first + len(lines))),
                     batch.column("log_hour").take(same), pa.array(lines, pa.string())],
                    ["file_name", "line_no", "log_hour", "line"])
                first += len(lines)


def _find_damaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bad = [not _intact(content.as_py()) for content in batch.column("content")]
        yield batch.select(["file_name"]).filter(pa.array(bad, pa.bool_()))


def log_lines(files: DataFrame) -> DataFrame:
    """The line table of a file table: ``file_name``, ``line_no`` (from 1), ``log_hour`` and ``line``, unchanged."""
    return with_hour(files).where("log_hour is not null").mapInArrow(
        _unpack, "file_name string, line_no bigint, log_hour timestamp, line string")


def damaged_files(files: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """``file_name`` and ``reason`` ('no_hour' or 'not_readable') of each damaged file.

    Given the stored ``lines`` of the files, only those without any line are unpacked again.
    """
    named = with_hour(files)
    doubtful = named.where("log_hour is not null").select("file_name", "content")
    if lines is not None:
        doubtful = _with_names(doubtful, files.select("file_name").distinct().join(lines.select("file_name").distinct(), "file_name", "left_anti"), "left_semi")
    unreadable = doubtful.mapInArrow(_find_damaged, "file_name string")
    return named.where("log_hour is null").select("file_name", F.lit("no_hour").alias("reason")).union(
        unreadable.select("file_name", F.lit("not_readable")))


def import_logs(files: dict[str, DataFrame], out: str) -> None:
    """Write one line table per log, and ``damaged_files``, under ``out``.

    ``files`` has the file table of each log. ``out`` can then be read by every job that takes a folder of line tables.
    """
    damaged = []
    for log, table in files.items():
        path = f"{out}/{LOG_TABLES[log]}.parquet"
        log_lines(table).write.mode("overwrite").parquet(path)
        found = damaged_files(table, table.sparkSession.read.parquet(path))
        damaged.append(found.select(F.lit(log).alias("log"), "file_name", "reason"))
    functools.reduce(DataFrame.union, damaged).write.mode("overwrite").parquet(f"{out}/damaged_files")
