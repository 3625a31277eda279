"""Hourly ingest and hourly merges into maintained tables.

**Ingest.** Each hour of a log is a partition ``<out>/hourly/hour=YYYYMMDDHH``
with a ``status`` column: valid typed rows and quarantined rejects (with their
reason) live side by side. Hours are written one at a time in their order, and
processing an hour again replaces exactly that hour, so the table never depends
on how often an hour ran. A resumed job skips the hours whose partition is complete.

**Merges.** A maintained table holds one resolved outcome, or the latest
snapshot, per key. Each hour's winners are stored as a small part of it, and
now and then the parts are brought together. Because the rule that picks a
key's row is a maximum, merging an hour twice changes nothing, and after a
stop the next run continues with the first hour not merged.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.operators import extract
from feedprep.session import glob_paths, run_dir
from feedprep.sources.tables import distinct_lines

HOUR_COLUMN = "hour"


def _hour_name(col: str = "log_hour"):
    return F.date_format(F.col(col), "yyyyMMddHH")


def _by_hour(rows: DataFrame, folder: str) -> DataFrame:
    """Rows with an ``hour`` column, stored by hour, so that one hour is read without the others."""
    rows.hint("rebalance", F.col(HOUR_COLUMN)).write.partitionBy(HOUR_COLUMN).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _lines_of(lines: DataFrame, hours: list[str]) -> DataFrame:
    return lines.where(F.col("log_hour").isin(*[F.to_timestamp(F.lit(h), "yyyyMMddHH") for h in hours]))


@dataclasses.dataclass
class HourlyIngest:
    """Hour-partitioned typed records and quarantine of one log under ``out``."""

    spark: SparkSession
    log: str  # 'outcomes' or 'snapshots'
    out: str

    @property
    def _parse(self):
        return extract.parse_outcomes if self.log == "outcomes" else extract.parse_snapshots

    @property
    def _columns(self) -> list[str]:
        return extract.OUTCOME_COLUMNS if self.log == "outcomes" else extract.SNAPSHOT_COLUMNS

    def done_hours(self) -> set[str]:
        """The hours whose partition is complete."""
        return {p.split("/")[-2].removeprefix(f"{HOUR_COLUMN}=") for p in glob_paths(self.spark, f"{self.out}/hourly/*/_SUCCESS")}

    def ingest(self, lines: DataFrame, hours: list[str]) -> None:
        """Replace the partitions of ``hours`` by what their lines say now, one at a time in hour order.

        A backlog of several hours is parsed in one job beforehand.
        """
        parsed = self._parse(distinct_lines(_lines_of(lines, hours)))
        status = F.when(F.col("reason").isNull(), "valid").otherwise("rejected")
        rows = parsed.select(
            *self._columns, F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
            "reason", status.alias("status"), _hour_name().alias(HOUR_COLUMN))
        if len(hours) > 1:
            rows = _by_hour(rows, run_dir(self.spark, "hours-to-ingest"))
        for hour in sorted(hours):
            rows.where(F.col(HOUR_COLUMN) == hour).drop(HOUR_COLUMN).write.mode("overwrite").parquet(
                f"{self.out}/hourly/{HOUR_COLUMN}={hour}")

    def run(self, lines: DataFrame, hours: list[str], stop_after: int | None = None) -> None:
        """Ingest every hour not yet done, or the first ``stop_after`` of them."""
        done = self.done_hours()
        todo = [h for h in sorted(hours) if h not in done][:stop_after]
        if todo:
            self.ingest(lines, todo)

    def _table(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/hourly")

    def records(self) -> DataFrame:
        """The typed table: valid rows of every ingested hour."""
        return self._table().where(F.col("status") == "valid").select(*self._columns)

    def quarantine(self) -> DataFrame:
        """Rejected lines with their reason."""
        return self._table().where(F.col("status") == "rejected").select(*extract.REJECT_COLUMNS)


def present_hours(lines: DataFrame) -> list[str]:
    """The hours that have lines (a list with one entry per hour, not per line)."""
    return [r[0] for r in lines.select(_hour_name().alias("h")).distinct().orderBy("h").collect()]


@dataclasses.dataclass
class MaintainedTable:
    """A table with one row per key, the one with the greatest ``rank``, kept current by small merges.

    Each merge writes one part with its own winners, and after ``parts_per_base`` merges everything is brought together
    in a new base. So a merge costs what its own rows cost, however large the table is. One job at a time may merge;
    readers are not disturbed, and a base that a newer one replaces can be removed when nobody reads it any more.
    """

    spark: SparkSession
    out: str
    keys: list[str]
    rank: str  # name of the struct column whose maximum wins
    parts_per_base: int = 168

    def _bases(self) -> int:
        return len(glob_paths(self.spark, f"{self.out}/base=*/_SUCCESS"))

    def _winners(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(F.max(self.rank).alias(self.rank))

    def current(self) -> DataFrame | None:
        """The table as it is now; None before the first merge."""
        bases = self._bases()
        folders = ([f"{self.out}/base={bases}"] if bases else []) + [
            p.rsplit("/", 1)[0] for p in glob_paths(self.spark, f"{self.out}/since={bases}/*/_SUCCESS")]
        return self._winners(self.spark.read.parquet(*folders)) if folders else None

    def merge(self, candidates: DataFrame, part: str) -> None:
        """Merge ``candidates`` (keys and rank) under the name ``part``; doing so again changes nothing."""
        bases = self._bases()
        self._winners(candidates).write.mode("overwrite").parquet(f"{self.out}/since={bases}/{part}")
        if len(glob_paths(self.spark, f"{self.out}/since={bases}/*/_SUCCESS")) >= self.parts_per_base:
            self.current().write.mode("overwrite").parquet(f"{self.out}/base={bases + 1}")

    def merged(self) -> set[str]:
        """Names of all parts merged so far."""
        return {p.split("/")[-2] for p in glob_paths(self.spark, f"{self.out}/since=*/*/_SUCCESS")}

    def merge_hours(self, lines: DataFrame, candidates: Callable[[DataFrame], DataFrame], stop_after: int | None = None) -> None:
        """Merge the hours of a line table that are not merged yet, one at a time in their order.

        ``candidates`` turns lines into keys, rank and ``log_hour``. All missing hours are parsed together beforehand.
        """
        done = self.merged()
        todo = [h for h in present_hours(lines) if h not in done][:stop_after]
        if not todo:
            return
        rows = candidates(_lines_of(lines, todo)).select(*self.keys, self.rank, _hour_name().alias(HOUR_COLUMN))
        parsed = _by_hour(rows, run_dir(self.spark, "hours-to-merge"))
        for hour in todo:
            self.merge(parsed.where(F.col(HOUR_COLUMN) == hour), hour)
