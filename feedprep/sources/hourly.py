"""Hourly file ranges and run windows.

Logs are written as one file per log and hour, laid out as
``<root>/dt=YYYYMMDD/YYYYMMDDHH-<log>-<node>.log.gz``. A range is given by an
inclusive end hour ``YYYYMMDDHH`` and a length, counting back. Membership
always follows the hour of the file, never the time written in a record.
All hours are UTC.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedprep.session import glob_matches

HOUR_FORMAT = "%Y%m%d%H"
_UTC = dt.timezone.utc


def parse_hour(hour: str) -> dt.datetime:
    """``'YYYYMMDDHH'`` as an aware UTC datetime."""
    return dt.datetime.strptime(hour, HOUR_FORMAT).replace(tzinfo=_UTC)


def format_hour(moment: dt.datetime) -> str:
    return moment.astimezone(_UTC).strftime(HOUR_FORMAT)


def default_hours(now: dt.datetime, lag_minutes: int) -> str:
    """The hour a run should end at: ``now`` minus the lag, truncated to the hour."""
    return format_hour(now.astimezone(_UTC) - dt.timedelta(minutes=lag_minutes))


def _ts_literal(moment: dt.datetime) -> Column:
    # An explicit offset keeps the literal independent of the session time zone.
    return F.lit(moment.astimezone(_UTC).strftime("%Y-%m-%d %H:%M:%S+00:00")).cast("timestamp")


@dataclasses.dataclass(frozen=True)
class HourRange:
    """``hours`` consecutive hours ending at (and including) ``end``."""

    end: str
    hours: int

    def __post_init__(self):
        parse_hour(self.end)
        if self.hours < 0:
            raise ValueError("hours must be >= 0")

    @property
    def last(self) -> dt.datetime:
        return parse_hour(self.end)

    @property
    def first(self) -> dt.datetime:
        return self.last - dt.timedelta(hours=self.hours - 1)

    def hour_names(self) -> list[str]:
        """The hours as 'YYYYMMDDHH', end hour first (a parameter list, not data)."""
        return [format_hour(self.last - dt.timedelta(hours=b)) for b in range(self.hours)]

    def contains(self, log_hour: Column) -> Column:
        """Predicate on a timestamp column; pushed down to the Parquet scan."""
        if self.hours == 0:
            return F.lit(False)
        return (log_hour >= _ts_literal(self.first)) & (log_hour <= _ts_literal(self.last))

    def overlaps(self, other: "HourRange") -> bool:
        if not self.hours or not other.hours:
            return False
        return self.first <= other.last and other.first <= self.last

    def covers(self, other: "HourRange") -> bool:
        if not other.hours:
            return True
        return bool(self.hours) and self.first <= other.first and other.last <= self.last

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per hour: back (0 for the end hour), log_hour, dt and hour names."""
        end_epoch = int(self.last.timestamp())
        back = F.col("id").cast("int")
        log_hour = F.timestamp_seconds(F.lit(end_epoch) - F.col("id") * 3600)
        return (
            spark.range(self.hours)
            .select(back.alias("back"), log_hour.alias("log_hour"))
            .withColumn("dt", F.date_format("log_hour", "yyyyMMdd"))
            .withColumn("hour", F.date_format("log_hour", "yyyyMMddHH"))
        )

    def file_glob(self, root: str, log: str) -> str:
        """One brace glob matching every file of the range for ``log``."""
        names = ",".join(f"dt={h[:8]}/{h}-{log}*" for h in self.hour_names())
        return f"{root.rstrip('/')}/{{{names}}}"


@dataclasses.dataclass(frozen=True)
class RunWindows:
    """The windows of one example-building run.

    Train outcomes are the ``hours`` ending at ``end_time``; test outcomes the
    ``test_hours`` ending at ``test_time``; snapshots are shared by both and are
    the ``hours + test_hours`` ending at ``test_time``.
    """

    end_time: str
    hours: int = 24
    test_time: str | None = None
    test_hours: int = 1

    @classmethod
    def from_clock(cls, now: dt.datetime, hours: int = 24, test_hours: int = 1,
                   train_lag_minutes: int = 130, test_lag_minutes: int = 70) -> "RunWindows":
        """The default schedule: train ends 130 minutes and test 70 minutes before ``now``."""
        return cls(default_hours(now, train_lag_minutes), hours,
                   default_hours(now, test_lag_minutes), test_hours)

    def ending(self, end_time: str | None = None, test_time: str | None = None) -> "RunWindows":
        """The same windows with other end hours, where given."""
        return dataclasses.replace(self, end_time=end_time or self.end_time, test_time=test_time or self.test_time)

    @property
    def train(self) -> HourRange:
        return HourRange(self.end_time, self.hours)

    @property
    def test(self) -> HourRange:
        return HourRange(self.test_time or self.end_time, self.test_hours)

    @property
    def snapshot(self) -> HourRange:
        return HourRange(self.test_time or self.end_time, self.hours + self.test_hours)

    def check(self) -> list[str]:
        """Warn (and return the messages) when the windows are inconsistent."""
        problems = []
        if self.train.overlaps(self.test):
            problems.append("train and test windows overlap")
        if not self.snapshot.covers(self.train):
            problems.append("snapshot window does not cover every train hour")
        for message in problems:
            warnings.warn(message, stacklevel=2)
        return problems


def in_range(lines: DataFrame, hours: HourRange, column: str = "log_hour") -> DataFrame:
    """Lines whose file hour lies in ``hours``."""
    return lines.where(hours.contains(F.col(column)))


_FILE_HOUR = r"(\d{10})-[^/]*$"


def read_log_files(spark: SparkSession, root: str, log: str, hours: HourRange) -> DataFrame:
    """Read the hourly text files of ``log`` in ``hours`` as a line table.

    Plain and gzip files are read alike; hours with no file are skipped, and a
    range with no file at all gives an empty table. ``file_name`` is the path
    below ``root`` and ``line_no`` the 1-based position of the line in its file.
    """
    schema = T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("log_hour", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ])
    pattern = hours.file_glob(root, log)
    if not hours.hours or not glob_matches(spark, pattern):
        return spark.createDataFrame([], schema)
    raw = spark.read.text(pattern)
    prefix = root.rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    with_pos = raw.select(
        F.regexp_replace(path, r"^.*?" + _escape(prefix.split("://")[-1]), "").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    from pyspark.sql.window import Window

    # Within one split lines keep their order; splits are ordered by offset.
    order = Window.partitionBy("file_name").orderBy("_block", "_pos")
    return with_pos.select(
        "file_name",
        F.row_number().over(order).cast("long").alias("line_no"),
        F.to_timestamp(F.regexp_extract("file_name", _FILE_HOUR, 1), "yyyyMMddHH").alias("log_hour"),
        "line",
    )


def _escape(text: str) -> str:
    import re

    return re.escape(text)
