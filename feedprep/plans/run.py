"""The batch example job: both splits of a run, written as gzip CSV folders.

Layout of a run folder::

    <out>/examples/        typed Parquet of both splits (split column)
    <out>/train/, <out>/test/   headerless gzip CSV, one line per example
    <out>/split_sizes/     rows and positives of each split
    <out>/rejects/         outcome and snapshot lines that failed validation, with reasons
    <out>/logs/            line tables and damaged files, when the run starts from log files
    <out>/missing_hours/   hours of the snapshot window with no file, per log

Every write replaces what the folder held, so a rerun replaces both outputs.
Split sizes are gathered with ``DataFrame.observe`` while the typed examples
are written, so counting costs no extra pass.
"""

from __future__ import annotations

import dataclasses
import functools

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedprep.operators import extract
from feedprep.plans.build import ExampleBuild, missing_hours, test_build, train_build
from feedprep.schema import EXAMPLE_COLUMNS, EXAMPLE_FIELDS
from feedprep.session import run_dir
from feedprep.sources import example_csv as CSV
from feedprep.sources.hourly import HourRange, RunWindows, format_hour
from feedprep.sources.log_files import import_logs
from feedprep.sources.tables import read_log, spread_lines

SPLITS = ("train", "test")
SPLIT_EXAMPLE_SCHEMA = T.StructType(
    [T.StructField("split", T.StringType())] + [T.StructField(n, t) for n, t in EXAMPLE_FIELDS]
)


@dataclasses.dataclass
class RunResult:
    out: str
    examples: DataFrame
    split_sizes: dict[str, tuple[int, int]]
    problems: list[str]


def split_examples(train: ExampleBuild, test: ExampleBuild) -> DataFrame:
    """Both splits in one plan (shared snapshot work is reused), with a split column."""
    return train.examples.withColumn("split", F.lit("train")).unionByName(
        test.examples.withColumn("split", F.lit("test"))
    ).select("split", *EXAMPLE_COLUMNS)


def _size_metrics() -> list:
    metrics = []
    for split in SPLITS:
        is_split = F.col("split") == split
        metrics.append(F.count(F.when(is_split, 1)).alias(f"{split}_rows"))
        metrics.append(F.coalesce(F.sum(F.when(is_split, F.col("label"))), F.lit(0)).alias(f"{split}_positives"))
    return metrics


def _sizes(observation: Observation) -> dict[str, tuple[int, int]]:
    got = observation.get
    return {s: (int(got.get(f"{s}_rows", 0)), int(got.get(f"{s}_positives", 0))) for s in SPLITS}


def write_split_csv(examples: DataFrame, out: str) -> None:
    """One headerless gzip CSV folder per split under ``out``; empty splits get an empty folder."""
    for split in SPLITS:
        CSV.write_examples(examples.where(F.col("split") == split), f"{out}/{split}")


def run_examples(spark: SparkSession, outcome_lines: DataFrame, snapshot_lines: DataFrame,
                 windows: RunWindows, out: str, **options) -> RunResult:
    """Build, count and write both splits of one run under ``out``."""
    problems = windows.check()
    o_parsed, s_parsed = parse_once(outcome_lines, snapshot_lines, [windows.train, windows.test], windows.snapshot)
    shared = dict(options, outcome_parsed=o_parsed, snapshot_parsed=s_parsed)
    train = train_build(outcome_lines, snapshot_lines, windows, **shared)
    test = test_build(outcome_lines, snapshot_lines, windows, **shared)

    observation = Observation("split_sizes")
    both = split_examples(train, test).observe(observation, *_size_metrics())
    both.write.mode("overwrite").parquet(f"{out}/examples")
    typed = spark.read.schema(SPLIT_EXAMPLE_SCHEMA).parquet(f"{out}/examples")
    write_split_csv(typed, out)
    split_sizes_frame(spark, _sizes(observation)).write.mode("overwrite").parquet(f"{out}/split_sizes")

    store_reports(o_parsed, s_parsed, {"outcomes": outcome_lines, "snapshots": snapshot_lines}, windows, out)
    return RunResult(out, typed, _sizes(observation), problems)


def store_reports(o_parsed: DataFrame, s_parsed: DataFrame, logs: dict[str, DataFrame], windows: RunWindows, out: str) -> None:
    """Write the rejected lines with their reasons, and the hours without a file, under ``out``."""
    rejects = functools.reduce(DataFrame.unionByName, [
        o_parsed.where(F.col("reason").isNotNull()).select(*extract.REJECT_COLUMNS).withColumn("log", F.lit("outcomes")),
        s_parsed.where(F.col("reason").isNotNull()).select(*extract.REJECT_COLUMNS).withColumn("log", F.lit("snapshots")),
    ]).dropDuplicates(["log", "file_name", "line_no"])
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    missing_hours(o_parsed.sparkSession, logs, windows.snapshot).write.mode("overwrite").parquet(f"{out}/missing_hours")


def run_split(outcome_lines: DataFrame, snapshot_lines: DataFrame, windows: RunWindows, split: str, out: str, **options) -> DataFrame:
    """The examples of one split; its rejects and missing hours are stored under ``out`` from the same parse."""
    windows.check()
    hours, build = (windows.train, train_build) if split == "train" else (windows.test, test_build)
    o_parsed, s_parsed = parse_once(outcome_lines, snapshot_lines, [hours], windows.snapshot)
    store_reports(o_parsed, s_parsed, {"outcomes": outcome_lines, "snapshots": snapshot_lines}, windows, out)
    return build(outcome_lines, snapshot_lines, windows, outcome_parsed=o_parsed, snapshot_parsed=s_parsed, **options).examples


def run_from_files(spark: SparkSession, files: dict[str, DataFrame], windows: RunWindows, out: str) -> RunResult:
    """:func:`run_examples` on raw log files, given as a file table for 'outcomes' and one for 'snapshots'."""
    import_logs(files, f"{out}/logs")
    return run_examples(spark, *(read_log(spark, f"{out}/logs", log) for log in ("outcomes", "snapshots")), windows, out)


def parse_once(outcome_lines: DataFrame, snapshot_lines: DataFrame, outcome_hours: list[HourRange],
               snapshot_hours: HourRange, with_ranker: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse each log's lines of the given hours once and store them as Parquet in the shared work folder.

    Splits, quarantine and split counts read these tables, so no line is parsed twice, and each reader scans only its
    columns and hours. Valid rows keep their typed fields only; the raw line is kept for rejects, which need it.
    """
    hour = F.col("log_hour")
    wanted = functools.reduce(Column.__or__, [hours.contains(hour) for hours in outcome_hours])
    return (stored(extract.parse_outcomes(spread_lines(outcome_lines.where(wanted))), "parsed-outcomes"),
            stored(extract.parse_snapshots(spread_lines(snapshot_lines.where(snapshot_hours.contains(hour))), with_ranker), "parsed-snapshots"))


def stored(parsed: DataFrame, name: str) -> DataFrame:
    """Parsed lines written once to a new folder called after ``name``; the raw line is kept for rejects only."""
    spark = parsed.sparkSession
    keep_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    path = run_dir(spark, name)
    parsed.select(*[keep_line if c == "line" else c for c in parsed.columns]).write.parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


def split_sizes_frame(spark: SparkSession, sizes: dict[str, tuple[int, int]]) -> DataFrame:
    """The split sizes as a small DataFrame (two rows)."""
    rows = [(s, sizes.get(s, (0, 0))[0], sizes.get(s, (0, 0))[1]) for s in SPLITS]
    return spark.createDataFrame(rows, "split string, rows bigint, positives bigint")


def funnel(train: ExampleBuild, test: ExampleBuild) -> DataFrame:
    """Rows surviving each stage, per split, computed as one job."""
    parts = []
    for split, build in [("train", train), ("test", test)]:
        for stage, frame in build.stage_frames().items():
            parts.append(frame.agg(F.count("*").alias("rows")).select(
                F.lit(split).alias("split"), F.lit(stage).alias("stage"), "rows"))
    return functools.reduce(DataFrame.unionByName, parts)


def daily_windows(test_hour: str) -> RunWindows:
    """The default daily run: 24 train hours ending the hour before ``test_hour``, then that hour."""
    end = HourRange(test_hour, 2).first
    return RunWindows(end_time=format_hour(end), hours=24, test_time=test_hour, test_hours=1)


def backfill(spark: SparkSession, outcome_lines: DataFrame, snapshot_lines: DataFrame,
             test_hours: list[str], out: str, **options) -> DataFrame:
    """Independent daily runs, one CSV folder per run and split under ``out/run=<hour>/split=<split>``.

    Each run is one Spark job: both splits are rendered and written
    partitioned by split, and their sizes are observed during that write.
    Rerunning a run replaces only that run's folder.
    """
    rows = []
    first, last = daily_windows(min(test_hours)), daily_windows(max(test_hours))
    span = RunWindows(end_time=last.end_time, hours=int(last.snapshot.last.timestamp() // 3600
                      - first.snapshot.first.timestamp() // 3600), test_time=last.test_time, test_hours=1)
    # The runs overlap; every line of the whole span is parsed once and shared.
    o_parsed, s_parsed = parse_once(outcome_lines, snapshot_lines, [span.train, span.test], span.snapshot)
    shared = dict(options, outcome_parsed=o_parsed, snapshot_parsed=s_parsed)
    for hour in test_hours:
        windows = daily_windows(hour)
        windows.check()
        train = train_build(outcome_lines, snapshot_lines, windows, **shared)
        test = test_build(outcome_lines, snapshot_lines, windows, **shared)
        observation = Observation(f"run_{hour}")
        both = split_examples(train, test).observe(observation, *_size_metrics())
        lines = both.select("split", CSV.csv_line())
        lines.write.mode("overwrite").partitionBy("split").option("compression", "gzip").text(f"{out}/run={hour}")
        for split, (n, pos) in _sizes(observation).items():
            rows.append((hour, split, n, pos))
            if not n:  # a partitioned write neither makes nor empties the folder of a split without rows
                CSV.write_lines(spark.createDataFrame([], "line string"), f"{out}/run={hour}/split={split}")
    return spark.createDataFrame(rows, "run string, split string, rows bigint, positives bigint")
