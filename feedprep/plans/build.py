"""Labelled point-in-time examples from the outcome and snapshot logs.

The order of steps matters and is fixed: resolve one outcome per user and
item, attach the latest strictly earlier snapshot, drop pairs whose chosen
snapshot is incomplete (no fallback to an older one), flatten it with the
winner's label, and, for training data, keep only users with a positive.

Repeated copies of a line need no removal here: the resolution is a
maximum and the as-of choice picks one of identical candidates, so copies
cannot change an example. Stages are kept as separate lazy DataFrames so a
caller can count each of them (see :meth:`ExampleBuild.stage_counts`).
"""

from __future__ import annotations

import dataclasses
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.operators import asof, examples, extract, labels, resolve
from feedprep.schema import EXAMPLE_COLUMNS, FEATURE_COLUMNS, LINE_KEY
from feedprep.session import work_dir
from feedprep.sources.hourly import HourRange, RunWindows, in_range

SNAPSHOT_JOIN_KEEP = ["user_key", "item_key", "snapshot_ts", "file_name", "line_no"]


def joinable_snapshots(snapshot_records: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Flattened snapshots keyed for the as-of join, with the raw like count and the columns to ``keep``."""
    keep = [*SNAPSHOT_JOIN_KEEP, *keep, F.col("i_like_num").alias("snapshot_like_num")]
    return examples.flatten_snapshots(snapshot_records, keep=keep)


@dataclasses.dataclass
class ExampleBuild:
    """One split's example build over line tables.

    ``outcome_hours`` / ``snapshot_hours`` restrict the lines by file hour
    (None reads every line); ``positive_users_only`` applies the training
    filter.
    """

    outcome_lines: DataFrame
    snapshot_lines: DataFrame
    outcome_hours: HourRange | None = None
    snapshot_hours: HourRange | None = None
    positive_users_only: bool = False
    rule: labels.LabelRule = labels.DEFAULT_RULE
    salt_buckets: int = 8
    pair_bits: int = 1 << 25  # size of the bitmap that keeps snapshots without an outcome from the join; 0: none
    with_ranker: bool = False  # carry the live ranker's model and prediction of the chosen snapshot

    # Lines already parsed by extract.parse_outcomes / parse_snapshots (for
    # example a checkpoint shared by several splits); read instead of the raw lines.
    outcome_parsed: DataFrame | None = None
    snapshot_parsed: DataFrame | None = None

    def _lines(self, lines: DataFrame, hours: HourRange | None) -> DataFrame:
        return lines if hours is None else in_range(lines, hours)

    @functools.cached_property
    def _outcome_parse(self) -> DataFrame:
        if self.outcome_parsed is not None:
            return self._lines(self.outcome_parsed, self.outcome_hours)
        return extract.parse_outcomes(self._lines(self.outcome_lines, self.outcome_hours))

    @functools.cached_property
    def _snapshot_parse(self) -> DataFrame:
        if self.snapshot_parsed is not None:
            return self._lines(self.snapshot_parsed, self.snapshot_hours)
        return extract.parse_snapshots(self._lines(self.snapshot_lines, self.snapshot_hours), self.with_ranker)

    @property
    def _ranker_columns(self) -> list[str]:
        return extract.RANKER_COLUMNS if self.with_ranker else []

    @functools.cached_property
    def outcome_records(self) -> DataFrame:
        return self._outcome_parse.where(F.col("reason").isNull()).select(*extract.OUTCOME_COLUMNS)

    @functools.cached_property
    def outcome_rejects(self) -> DataFrame:
        rows = self._outcome_parse.where(F.col("reason").isNotNull())
        return rows.select(*extract.REJECT_COLUMNS).dropDuplicates(LINE_KEY)

    @functools.cached_property
    def snapshot_records(self) -> DataFrame:
        return self._snapshot_parse.where(F.col("reason").isNull()).select(*extract.SNAPSHOT_COLUMNS, *self._ranker_columns)

    @functools.cached_property
    def snapshot_rejects(self) -> DataFrame:
        rows = self._snapshot_parse.where(F.col("reason").isNotNull())
        return rows.select(*extract.REJECT_COLUMNS).dropDuplicates(LINE_KEY)

    @functools.cached_property
    def outcomes(self) -> DataFrame:
        """Valid, labelled, non-click outcomes of the window."""
        return labels.label_outcomes(self.outcome_records, self.rule)

    @functools.cached_property
    def pairs(self) -> DataFrame:
        """One resolved outcome per (user_id, item_id)."""
        return resolve.resolve_outcomes(self.outcomes, rule=self.rule)

    @functools.cached_property
    def matched(self) -> DataFrame:
        """Resolved pairs with their chosen snapshot's features and completeness."""
        records = asof.with_outcome(self.snapshot_records, self.outcomes, self.pair_bits) if self.pair_bits else self.snapshot_records
        snaps = joinable_snapshots(records, self._ranker_columns)
        joined = asof.asof_join(
            self.pairs, snaps,
            order_columns=FEATURE_COLUMNS,
            carry_columns=["complete", *self._ranker_columns, "snapshot_like_num", "file_name", "line_no"],
            salt_buckets=self.salt_buckets,
        )
        return joined.select(
            F.col("user_id").alias("key_user_id"), F.col("item_id").alias("key_item_id"),
            "label", F.col("timestamp").alias("outcome_ts"), "action", "snapshot.*",
        )

    @functools.cached_property
    def complete(self) -> DataFrame:
        return examples.completeness_guard(self.matched)

    @functools.cached_property
    def final(self) -> DataFrame:
        rows = self.complete
        if self.positive_users_only:
            # The user filter reads the guarded rows twice (to find users with a
            # positive, then to keep their rows); a checkpoint in the shared
            # checkpoint folder makes the whole parse-resolve-join chain run once.
            work_dir(rows.sparkSession)
            rows = examples.keep_positive_users(rows.checkpoint(eager=True), user="user_id")
        return rows

    @functools.cached_property
    def examples(self) -> DataFrame:
        """Label and the 22 features of every surviving pair."""
        return self.final.select(*EXAMPLE_COLUMNS)

    def stage_frames(self) -> dict[str, DataFrame]:
        """Row sets of each stage, for yield reports."""
        return {
            "outcomes": self.outcomes.dropDuplicates(LINE_KEY),
            "pairs": self.pairs,
            "matched": self.matched,
            "complete": self.complete,
            "final": self.final,
        }


def train_build(outcome_lines: DataFrame, snapshot_lines: DataFrame, windows: RunWindows,
                **options) -> ExampleBuild:
    """The training split of a run: train outcomes, shared snapshots, positive users only."""
    return ExampleBuild(outcome_lines, snapshot_lines, windows.train, windows.snapshot,
                        positive_users_only=True, **options)


def test_build(outcome_lines: DataFrame, snapshot_lines: DataFrame, windows: RunWindows,
               **options) -> ExampleBuild:
    """The test split of a run: test outcomes, shared snapshots, no user filter."""
    return ExampleBuild(outcome_lines, snapshot_lines, windows.test, windows.snapshot,
                        positive_users_only=False, **options)


def missing_hours(spark: SparkSession, logs: dict[str, DataFrame], hours: HourRange) -> DataFrame:
    """Per log, the requested hours for which its table has no line at all.

    The present hours are aggregated (a map-side combine leaves one row per
    hour per task) and anti-joined to the requested hours, a frame whose size
    is the requested length.
    """
    wanted = hours.frame(spark).select("log_hour", "dt", "hour")
    parts = []
    for name, lines in logs.items():
        present = in_range(lines, hours).select("log_hour").distinct()
        gaps = wanted.join(present, "log_hour", "left_anti")
        parts.append(gaps.select(F.lit(name).alias("log"), "log_hour", "dt", "hour"))
    return functools.reduce(DataFrame.unionByName, parts)
