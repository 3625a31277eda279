"""Ready-to-run jobs over a folder of line tables.

Every function here takes ``(spark, root)``, where ``root`` is a folder
holding the Parquet tables ``outcome_lines``, ``snapshot_lines`` and
``example_lines`` (one row per landed log or export line), and returns a
DataFrame. They are the operational entry points; the operators they chain
live in :mod:`feedprep.operators`, :mod:`feedprep.sources` and
:mod:`feedprep.plans`.

Run windows default to :data:`TWO_WEEK_RUN`, a run over the logs of
2025-03-03 to 2025-03-16: twelve days of training outcomes, the last two
days as test outcomes, and all fourteen days of snapshots.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedprep.functions import json as J
from feedprep.functions.text import first_genre, language_subtag
from feedprep.models import train as TR
from feedprep.operators import asof, batching as BT, encoders as E, examples as X, extract, labels, reports, resolve
from feedprep.plans import build as B
from feedprep.plans import ingest as ING
from feedprep.plans import run as RUN
from feedprep.schema import EXAMPLE_COLUMNS, LINE_KEY
from feedprep.session import configure, run_dir
from feedprep.sources import example_csv as CSV
from feedprep.sources import log_files as LF
from feedprep.sources.hourly import HourRange, RunWindows, format_hour, in_range
from feedprep.streaming import jobs as ST
from feedprep.sources.tables import (EXAMPLE_TABLE, LOG_TABLES, distinct_lines, read_log, read_table,
                                     spread_lines)

TWO_WEEK_RUN = RunWindows(end_time="2025031423", hours=288, test_time="2025031623", test_hours=48)


def _session(spark: SparkSession) -> SparkSession:
    return configure(spark)


def _logs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    _session(spark)
    return read_log(spark, root, "outcomes"), read_log(spark, root, "snapshots")


def _log_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Both logs as stored, for batch jobs, which spread the lines of their hours when they parse them."""
    _session(spark)
    return read_table(spark, root, LOG_TABLES["outcomes"]), read_table(spark, root, LOG_TABLES["snapshots"])


def _both_logs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines of both logs with a ``log`` column."""
    o, s = _logs(spark, root)
    return distinct_lines(o).withColumn("log", F.lit("outcomes")).unionByName(
        distinct_lines(s).withColumn("log", F.lit("snapshots"))
    )


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    o, _ = _logs(spark, root)
    return extract.outcome_extract(distinct_lines(o))


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    _, s = _logs(spark, root)
    return extract.snapshot_extract(distinct_lines(s))


def _whole_build(spark: SparkSession, root: str) -> B.ExampleBuild:
    o, s = _logs(spark, root)
    return B.ExampleBuild(o, s)


# ------------------------------------------------------------------ scans


def log_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct line of both logs, unchanged, with its file hour."""
    return _both_logs(spark, root).select("log", "file_name", "line_no", "log_hour", "line")


def hourly_range_scan(spark: SparkSession, root: str, end: str = "2025031423",
                      hours: int = 24) -> DataFrame:
    """Distinct outcome lines of the ``hours`` files counting back from ``end``."""
    o, _ = _logs(spark, root)
    return distinct_lines(in_range(o, HourRange(end, hours))).select(
        "file_name", "line_no", "log_hour", "line")


def missing_hours(spark: SparkSession, root: str, end: str = "2025031623",
                  hours: int = 336) -> DataFrame:
    """Hours of the range for which a log has no line at all."""
    o, s = _logs(spark, root)
    return B.missing_hours(spark, {"outcomes": o, "snapshots": s}, HourRange(end, hours))


def union_hours(spark: SparkSession, root: str) -> DataFrame:
    """Lines of two overlapping 48-hour ranges, concatenated with every duplicate kept."""
    o, _ = _logs(spark, root)
    ranges = {"a": HourRange("2025031423", 48), "b": HourRange("2025031523", 48)}
    parts = [distinct_lines(in_range(o, r)).withColumn("range", F.lit(name))
             for name, r in ranges.items()]
    return functools.reduce(DataFrame.unionByName, parts).select(
        "range", "file_name", "line_no", "log_hour", "line")


def drop_noise_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines that hold a '{' (lines without one are noise)."""
    lines = _both_logs(spark, root)
    return lines.where(J.has_brace(F.col("line"))).select("log", "file_name", "line_no", "line")


def json_payload(spark: SparkSession, root: str) -> DataFrame:
    """Payload of each line with a '{', and whether it starts with a complete object."""
    lines = _both_logs(spark, root).where(J.has_brace(F.col("line")))
    with_payload = lines.select("log", "file_name", "line_no", J.payload(F.col("line")).alias("payload"))
    return with_payload.withColumn("parses", J.parses(F.col("payload")))


def hour_partitions(spark: SparkSession, root: str, end: str = "2025030201",
                    hours: int = 3) -> DataFrame:
    """Day folder, hour name and file counts of each hour of a range."""
    o, s = _logs(spark, root)
    r = HourRange(end, hours)
    frame = r.frame(spark)
    for name, lines in [("outcome_files", o), ("snapshot_files", s)]:
        files = in_range(lines, r).groupBy("log_hour").agg(F.countDistinct("file_name").alias(name))
        frame = frame.join(files, "log_hour", "left")
    return frame.select(
        "back", "log_hour", "dt", "hour",
        F.coalesce("outcome_files", F.lit(0)).cast("long").alias("outcome_files"),
        F.coalesce("snapshot_files", F.lit(0)).cast("long").alias("snapshot_files"),
    )


def time_split(spark: SparkSession, root: str, windows: RunWindows = TWO_WEEK_RUN) -> DataFrame:
    """Which run windows each present hourly file of both logs belongs to."""
    o, s = _logs(spark, root)
    parts = []
    for log, lines, assigned in [("outcomes", o, {"train": windows.train, "test": windows.test}),
                                 ("snapshots", s, {"snapshot": windows.snapshot})]:
        hours = lines.select("log_hour").distinct()
        for window, r in assigned.items():
            parts.append(in_range(hours, r).select(
                F.lit(log).alias("log"), "log_hour", F.lit(window).alias("window")))
    return functools.reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- extract


def outcome_extract(spark: SparkSession, root: str) -> DataFrame:
    """Valid typed outcome records, one per distinct line."""
    return _outcomes(spark, root)


def outcome_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Outcome lines with a payload that fails validation, with the first reason."""
    o, _ = _logs(spark, root)
    return extract.outcome_rejects(distinct_lines(o))


def snapshot_extract(spark: SparkSession, root: str) -> DataFrame:
    """Valid typed snapshot records with nested fields, one per distinct line."""
    return _snapshots(spark, root)


def snapshot_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot lines with a payload that fails validation, with the first reason."""
    _, s = _logs(spark, root)
    return extract.snapshot_rejects(distinct_lines(s))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """How many whole hours records reach their file after their own hour, per log."""
    o = _outcomes(spark, root).select(F.lit("outcomes").alias("log"), "log_hour",
                                      F.col("timestamp").alias("t"))
    s = _snapshots(spark, root).select(F.lit("snapshots").alias("log"), "log_hour",
                                       F.col("snapshot_ts").alias("t"))
    # whole hours first, then the difference: any 64-bit time stays in range
    lag = F.expr("unix_timestamp(log_hour) div 3600 - (t div 3600 - int(t % 3600 < 0))")
    counts = o.unionByName(s).groupBy("log", lag.cast("long").alias("lag_hours")).agg(
        F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("log"))
    return counts.withColumn("share", F.col("rows") / total)


def hot_key_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest users, items, pairs and files of each log, per hour and overall, to judge skew before a run."""
    o = _outcomes(spark, root).select(F.lit("outcomes").alias("log"), "log_hour", "user_id", "item_id", "file_name")
    s = _snapshots(spark, root).select(F.lit("snapshots").alias("log"), "log_hour", F.col("user_key").alias("user_id"),
                                       F.col("item_key").alias("item_id"), "file_name")
    folder = run_dir(spark, "rows_per_key")
    reports.rows_per_key(o.unionByName(s)).write.parquet(folder)
    return reports.largest_keys(spark.read.parquet(folder))


# --------------------------------------------------------------- labelling


def drop_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Valid outcomes other than clicks."""
    return labels.drop_clicks(_outcomes(spark, root)).select("file_name", "line_no", "action")


def action_label(spark: SparkSession, root: str) -> DataFrame:
    """Label of each non-click outcome by its action alone."""
    rows = labels.drop_clicks(_outcomes(spark, root))
    return rows.select("file_name", "line_no", "action",
                       labels.action_label(F.col("action")).alias("action_label"))


def play_ratio_label(spark: SparkSession, root: str) -> DataFrame:
    """Final engagement label of each non-click outcome, with its play ratio."""
    rows = labels.label_outcomes(_outcomes(spark, root))
    return rows.select("file_name", "line_no", "action", "play_ratio", "label")


def pair_key(spark: SparkSession, root: str) -> DataFrame:
    """The (user, item) key of each valid outcome as two 64-bit integers."""
    return _outcomes(spark, root).select("file_name", "line_no", "user_id", "item_id")


def snapshot_project(spark: SparkSession, root: str) -> DataFrame:
    """Key, time and like count of each valid snapshot."""
    return _snapshots(spark, root).select(
        "file_name", "line_no", "user_key", "item_key", "snapshot_ts",
        F.col("i_like_num").alias("like_num"))


def resolve_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The winning outcome of each user and item over the whole log."""
    return _whole_build(spark, root).pairs


# ------------------------------------------------------------------- joins


def outcome_snapshot_join(spark: SparkSession, root: str) -> DataFrame:
    """Every resolved outcome paired with every snapshot of its user and item."""
    return asof.outcome_snapshot_join(resolve_outcomes(spark, root), _snapshots(spark, root))


def prior_snapshot_join(spark: SparkSession, root: str) -> DataFrame:
    """The pairings whose snapshot was recorded strictly before the outcome."""
    return asof.prior_snapshot_join(resolve_outcomes(spark, root), _snapshots(spark, root))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot time per user and item, with its multiplicity."""
    return asof.latest_snapshot(_snapshots(spark, root))


def _matched_view(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("key_user_id").alias("user_id"), F.col("key_item_id").alias("item_id"),
        "label", "outcome_ts", "snapshot_ts", F.col("snapshot_like_num").alias("like_num"))


def asof_join(spark: SparkSession, root: str) -> DataFrame:
    """Each resolved outcome with its latest strictly earlier snapshot."""
    return _matched_view(_whole_build(spark, root).matched)


def completeness_guard(spark: SparkSession, root: str) -> DataFrame:
    """As-of pairs whose chosen snapshot is complete."""
    return _matched_view(_whole_build(spark, root).complete)


def flatten_features(spark: SparkSession, root: str) -> DataFrame:
    """The 22 example features and completeness of every valid snapshot."""
    return X.flatten_snapshots(_snapshots(spark, root), keep=["file_name", "line_no"])


def language_subtag_job(spark: SparkSession, root: str) -> DataFrame:
    """Primary language subtag of each snapshot that names a language."""
    rows = _snapshots(spark, root).where(F.col("i_language").isNotNull())
    return rows.select("file_name", "line_no", F.col("i_language").alias("language"),
                       language_subtag(F.col("i_language")).alias("subtag"))


def first_genre_job(spark: SparkSession, root: str) -> DataFrame:
    """First listed genre (or the reserved 36) of each snapshot with song data."""
    rows = _snapshots(spark, root).where(F.col("has_song_info"))
    return rows.select("file_name", "line_no", F.col("s_song_genres").alias("genres"),
                       first_genre(F.col("s_song_genres")).alias("first_genre"))


# ---------------------------------------------------------------- examples


def train_examples(spark: SparkSession, root: str, windows: RunWindows = TWO_WEEK_RUN, out: str | None = None) -> DataFrame:
    """Labelled point-in-time training examples of the run (positive users only).

    Rejected lines and hours without a file are stored under ``out`` (a new folder in the shared work folder by default).
    """
    return RUN.run_split(*_log_tables(spark, root), windows, "train", out or run_dir(spark, "train_examples"))


def test_examples(spark: SparkSession, root: str, windows: RunWindows = TWO_WEEK_RUN, out: str | None = None) -> DataFrame:
    """Labelled point-in-time test examples of the run (no user filter), with the same reports as the training examples."""
    return RUN.run_split(*_log_tables(spark, root), windows, "test", out or run_dir(spark, "test_examples"))


def _train_rows(spark: SparkSession, root: str) -> DataFrame:
    return B.train_build(*_logs(spark, root), TWO_WEEK_RUN).examples


def examples_from_logs(spark: SparkSession, root: str) -> DataFrame:
    """Examples from both whole logs, with no windows and no user filter."""
    return _whole_build(spark, root).examples


def positives_per_user(spark: SparkSession, root: str, windows: RunWindows = TWO_WEEK_RUN) -> DataFrame:
    """Positive training rows per payload user, for users that have any."""
    o, s = _logs(spark, root)
    rows = B.ExampleBuild(o, s, windows.train, windows.snapshot).complete
    return X.positives_per_user(rows)


def preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` training examples in key order, ranked from 1."""
    rows = _train_rows(spark, root)
    order = [F.col(c).asc_nulls_first() for c in ["user_id", "item_id"] +
             [c for c in EXAMPLE_COLUMNS if c not in ("user_id", "item_id")]]
    top = rows.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *EXAMPLE_COLUMNS)


def csv_line(spark: SparkSession, root: str) -> DataFrame:
    """Each training example rendered as one headerless CSV line."""
    return _train_rows(spark, root).select(CSV.csv_line())


# ------------------------------------------------------------ example CSV


def _example_lines(spark: SparkSession, root: str) -> DataFrame:
    _session(spark)
    return spread_lines(read_table(spark, root, EXAMPLE_TABLE)).dropDuplicates(LINE_KEY)


def example_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Valid exported example lines as typed 23-column rows."""
    return CSV.example_csv_scan(_example_lines(spark, root))


def example_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Exported example lines that are not valid examples, with the reason."""
    return CSV.example_rejects(_example_lines(spark, root))


def label_feature_split(spark: SparkSession, root: str) -> DataFrame:
    """Label and the 22 named features of every valid exported example."""
    return example_csv_scan(spark, root).select("file_name", "line_no", *EXAMPLE_COLUMNS)


def positive_user_semi_join(spark: SparkSession, root: str) -> DataFrame:
    """Train examples of users with at least one positive train example."""
    rows = example_csv_scan(spark, root).where(F.col("split") == "train")
    return X.keep_positive_users(rows).select("file_name", "line_no", "user_id", "label")


# ---------------------------------------------------------------- encoders

_SPEC = E.SONG_FEED


def _scanned(spark: SparkSession, root: str) -> DataFrame:
    return E.as_read_back(example_csv_scan(spark, root))


def _indexed(spark: SparkSession, root: str, keep=("file_name", "line_no")) -> DataFrame:
    return E.indexed(example_csv_scan(spark, root), _SPEC, keep=list(keep))


def hash_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Hash buckets of the five id features."""
    return _indexed(spark, root).select("file_name", "line_no", *[E.bucket_name(h.column) for h in _SPEC.hashed])


def vocab_string(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary positions of the five text features (-1 when unknown)."""
    names = {"user_country": "country_index", "user_province": "province_index",
             "item_lang": "lang_index", "grade": "grade_index", "has_profile": "profile_index"}
    return _indexed(spark, root).select("file_name", "line_no", *[
        F.col(E.index_name(c)).alias(alias) for c, alias in names.items()])


def vocab_int(spark: SparkSession, root: str) -> DataFrame:
    """Position of the song source in its fixed, unsorted list (-1 when absent)."""
    rows = E.as_read_back(example_csv_scan(spark, root))
    return rows.select("file_name", "line_no", "song_src",
                       E.vocab_index(_SPEC.categorical_by_name("song_src")).alias("song_src_index"))


def vocab_oov(spark: SparkSession, root: str) -> DataFrame:
    """Country and language positions with one extra bucket for unknown text."""
    country = E.Vocabulary("user_country", tuple(E.COUNTRIES), oov_buckets=1)
    lang = E.Vocabulary("item_lang", tuple(E.LANGUAGES), oov_buckets=1)
    return example_csv_scan(spark, root).select(
        "file_name", "line_no", E.vocab_index(country).alias("country_index"),
        E.vocab_index(lang).alias("lang_index"))


_IDENTITY = ["user_level", "user_gender", "user_age", "media_type", "recall_level", "song_genres"]


def identity_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Small integer features as their own index within their range (-1 outside)."""
    return _indexed(spark, root).select("file_name", "line_no", *[E.index_name(c) for c in _IDENTITY])


def numeric_features(spark: SparkSession, root: str) -> DataFrame:
    """The five counters as unscaled doubles."""
    return example_csv_scan(spark, root).select(
        "file_name", "line_no", *[F.col(c).cast("double").alias(c) for c in _SPEC.numeric])


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Full-width indicator vector of each categorical feature."""
    return _indexed(spark, root).select("file_name", "line_no", *[
        E.one_hot(F.col(E.index_name(c.column)), c.width).alias(f"{c.column}_onehot") for c in _SPEC.categorical])


def embedding_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Starting embedding vector of each hashed id, fixed by the seed."""
    return _indexed(spark, root).select("file_name", "line_no", *[
        E.initial_embedding(h, F.col(E.bucket_name(h.column)), _SPEC.seed).alias(f"{h.column}_emb")
        for h in _SPEC.hashed])


def hashed_cross(spark: SparkSession, root: str) -> DataFrame:
    """The 17 cross buckets of each example."""
    return _indexed(spark, root).select("file_name", "line_no", *[x.name for x in _SPEC.crosses])


def dense_assemble(spark: SparkSession, root: str) -> DataFrame:
    """The twelve indicator vectors concatenated into one 331-value row."""
    return _indexed(spark, root).select("file_name", "line_no", E.dense_indicators(_SPEC).alias("dense"))


def wide_features(spark: SparkSession, root: str) -> DataFrame:
    """Active slots of the linear model's sparse input."""
    return _indexed(spark, root).select("file_name", "line_no", "label", E.wide_slots(_SPEC).alias("wide_slots"))


def deep_features(spark: SparkSession, root: str) -> DataFrame:
    """The network's dense input: numerics and indicators, then starting embeddings."""
    return _indexed(spark, root).select(
        "file_name", "line_no", "label",
        F.concat(E.numeric_values(_SPEC), E.dense_indicators(_SPEC)).alias("dense_part"),
        E.initial_embeddings(_SPEC).alias("embedding_part"))


_OOV_ORDER = ["user_country", "user_province", "user_gender", "user_age", "user_level", "has_profile",
              "item_lang", "grade", "media_type", "recall_level", "song_src", "song_genres"]


def oov_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per categorical feature, the examples that activate no slot."""
    rows = _indexed(spark, root)
    sums = rows.agg(F.count("*").alias("rows"), *[
        F.sum((F.col(E.index_name(c)) == -1).cast("long")).alias(c) for c in _OOV_ORDER])
    stacked = sums.select("rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit(0)).alias("no_slot"))
        for c in _OOV_ORDER])).alias("s"))
    return stacked.select("s.feature", "rows", "s.no_slot",
                          F.try_divide(F.col("s.no_slot"), F.col("rows")).alias("share"))


def hash_bucket_load(spark: SparkSession, root: str) -> DataFrame:
    """Collisions of each hashed id: distinct values, buckets used, worst bucket."""
    rows = _indexed(spark, root, keep=[h.column for h in _SPEC.hashed])
    pairs = rows.select(F.explode(F.array(*[
        F.struct(F.lit(h.column).alias("feature"), F.lit(h.buckets).cast("long").alias("buckets"),
                 F.col(h.column).alias("value"), F.col(E.bucket_name(h.column)).alias("bucket"))
        for h in _SPEC.hashed])).alias("p")).select("p.*").distinct()
    per_bucket = pairs.groupBy("feature", "buckets", "bucket").agg(F.count("*").alias("ids"))
    return per_bucket.groupBy("feature", "buckets").agg(
        F.sum("ids").alias("distinct_values"), F.count("*").alias("buckets_used"),
        F.max("ids").alias("max_per_bucket"))


def distinct_ids_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counts (HyperLogLog++, 0.5% relative standard error) of the ids."""
    rows = _scanned(spark, root)
    ids = [h.column for h in _SPEC.hashed]
    est = rows.agg(*[F.approx_count_distinct(c, 0.005).alias(c) for c in ids])
    return est.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("estimate")) for c in ids
    ])).alias("e")).select("e.*")


# ---------------------------------------------------------------- batching

_SEED, _EPOCHS, _SHARDS, _BATCH = 7, 10, 4, 5120


def _train_scan(spark: SparkSession, root: str) -> DataFrame:
    return example_csv_scan(spark, root).where(F.col("split") == "train")


def seeded_shuffle(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible permutation 1..N of the training examples (seed 7, epoch 0)."""
    rows = _train_scan(spark, root).select("file_name", "line_no")
    return BT.seeded_shuffle(rows, _SEED, 0).select("file_name", "line_no", "position")


def epoch_repeat(spark: SparkSession, root: str) -> DataFrame:
    """Every training example once per epoch, ten epochs."""
    rows = _train_scan(spark, root).select("file_name", "line_no")
    return BT.epoch_repeat(rows, _EPOCHS).select("file_name", "line_no", F.col("epoch").cast("int"))


def minibatch_assign(spark: SparkSession, root: str) -> DataFrame:
    """Shard and mini-batch of every (training example, epoch)."""
    rows = _train_scan(spark, root).select("file_name", "line_no")
    out = BT.minibatch_assign(rows, _EPOCHS, _SHARDS, _BATCH, _SEED)
    return out.select("file_name", "line_no", F.col("epoch").cast("int"), "shard", "batch_id")


def training_input(spark: SparkSession, root: str) -> DataFrame:
    """Shuffled, repeated, batched training rows with label and features."""
    rows = _train_scan(spark, root).select("file_name", "line_no", *EXAMPLE_COLUMNS)
    out = BT.minibatch_assign(rows, _EPOCHS, _SHARDS, _BATCH, _SEED)
    return out.select("file_name", "line_no", F.col("epoch").cast("int"), "shard", "batch_id",
                      *EXAMPLE_COLUMNS)


# --------------------------------------------------------------- batch job


def _log_files(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    _session(spark)
    return {"outcomes": read_table(spark, root, "outcome_files"), "snapshots": read_table(spark, root, "snapshot_files")}


def read_log_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw hourly gzip files written as one line table per log, with a table of damaged files; returns all lines."""
    folder = out or run_dir(spark, "read_log_files")
    LF.import_logs(_log_files(spark, root), folder)
    return functools.reduce(DataFrame.unionByName, [
        read_log(spark, folder, log).select(F.lit(log).alias("log"), "file_name", "line_no", "log_hour", "line") for log in LOG_TABLES])


def scheduled_build(spark: SparkSession, root: str, now: dt.datetime = dt.datetime(2025, 3, 18, 16, 25, tzinfo=dt.timezone.utc),
                    end_time: str | None = None, hours: int = 24, test_time: str | None = None, test_hours: int = 1,
                    out: str | None = None) -> DataFrame:
    """The batch job as a schedule starts it: windows from the clock, unless given, and raw gzip files as input."""
    windows = RunWindows.from_clock(now, hours, test_hours).ending(end_time, test_time)
    return RUN.run_from_files(spark, _log_files(spark, root), windows, out or run_dir(spark, "scheduled_build")).examples

def train_test_build(spark: SparkSession, root: str, windows: RunWindows = TWO_WEEK_RUN,
                     out: str | None = None) -> DataFrame:
    """The batch job: both splits built, counted and written as gzip CSV folders.

    Writes under ``out`` (a new folder in the shared work folder by default)
    and returns the typed examples of both splits with their split name.
    """
    o, s = _log_tables(spark, root)
    result = RUN.run_examples(spark, o, s, windows, out or run_dir(spark, "train_test_build"))
    return result.examples


def split_sizes(spark: SparkSession, root: str, windows: RunWindows = TWO_WEEK_RUN) -> DataFrame:
    """Examples and positives of each split of the batch job."""
    out = run_dir(spark, "split_sizes")
    train_test_build(spark, root, windows, out)
    return spark.read.parquet(f"{out}/split_sizes")


def example_funnel(spark: SparkSession, root: str, windows: RunWindows = TWO_WEEK_RUN) -> DataFrame:
    """Rows surviving each stage of example building, per split."""
    o, s = _logs(spark, root)
    return RUN.funnel(B.train_build(o, s, windows), B.test_build(o, s, windows))


def example_backfill(spark: SparkSession, root: str, first_day: str = "20250310", days: int = 7,
                     out: str | None = None) -> DataFrame:
    """A week of independent daily runs (test hour 23:00 UTC), with split sizes."""
    o, s = _log_tables(spark, root)
    start = HourRange(f"{first_day}23", 1).last
    hours = [format_hour(start + dt.timedelta(days=d)) for d in range(days)]
    return RUN.backfill(spark, o, s, hours, out or run_dir(spark, "example_backfill"))


def example_csv_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Training examples written as a gzip CSV folder and read back by the scan rules."""
    folder = out or run_dir(spark, "example_csv_sink")
    CSV.write_examples(_train_rows(spark, root), folder)
    back = CSV.example_csv_scan(CSV.read_example_folder(spark, folder))
    return back.select(*EXAMPLE_COLUMNS)


# ------------------------------------------------------------------ models


def encode_examples(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Encode the exported examples for the model and store them with the encoder settings.

    Writes ``<out>/encoded`` (Parquet: split, label, wide slots, dense part,
    id buckets, starting embeddings), ``<out>/encoder_settings`` (the spec as
    JSON) and ``<out>/rejects`` (lines that are not valid examples).
    """
    folder = out or run_dir(spark, "encode_examples")
    encoded = _encode_to(spark, root, folder)
    return encoded.select("file_name", "line_no", "split", "label", "wide_slots", "dense_part",
                          F.col("embedding_part"))


def _encode_to(spark: SparkSession, root: str, folder: str) -> DataFrame:
    rows = _parsed_examples(spark, root, folder)
    TR.encode_for_model(rows, _SPEC, keep=["split", "file_name", "line_no"]).write.mode(
        "overwrite").parquet(f"{folder}/encoded")
    return spark.read.parquet(f"{folder}/encoded")


def _parsed_examples(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The valid exported examples, from lines parsed once and stored; writes the encoder settings and the rejects to ``folder``."""
    parsed = RUN.stored(CSV.parse_lines(_example_lines(spark, root)), "parsed-examples")
    spark.createDataFrame([(_SPEC.to_json(),)], "spec string").coalesce(1).write.mode(
        "overwrite").text(f"{folder}/encoder_settings")
    CSV.rejected(parsed).write.mode("overwrite").parquet(f"{folder}/rejects")
    return CSV.valid(parsed)


def linear_fit_first_step(spark: SparkSession, root: str) -> DataFrame:
    """The exact first full-batch FTRL step of the linear part from zero weights.

    With zero weights every prediction is 0.5, so a slot's gradient is the
    sum of (0.5 - label) over its rows and its new weight
    ``-0.01 * g / sqrt(0.1 + g^2)``; the bias is slot -1, active in every row.
    """
    rows = E.indexed(example_csv_scan(spark, root).where(F.col("split") == "train"), _SPEC)
    slots = rows.select(F.explode(F.concat(F.array(F.lit(-1).cast("long")), E.wide_slots(_SPEC))).alias("slot"),
                        "label")
    per_slot = slots.groupBy("slot").agg(F.count("*").alias("examples"),
                                         F.sum(F.lit(0.5) - F.col("label")).alias("gradient"))
    rate = TR.FitSettings().linear_rate
    return per_slot.withColumn(
        "weight", -rate * F.col("gradient") / F.sqrt(F.lit(0.1) + F.col("gradient") * F.col("gradient")))


def _fit_and_score(spark: SparkSession, root: str, settings, name: str, stop_first: int | None = None):
    folder = run_dir(spark, name)
    rows = _parsed_examples(spark, root, folder)
    TR.encode_for_training(rows.where(F.col("split") == "train"), _SPEC).write.parquet(f"{folder}/encoded")
    train = spark.read.parquet(f"{folder}/encoded")
    if stop_first is not None:
        TR.fit(spark, train, f"{folder}/model", _SPEC, settings, stop_after=stop_first)
    model = TR.fit(spark, train, f"{folder}/model", _SPEC, settings)
    return model, TR.encode_for_model(rows.where(F.col("split") == "test"), _SPEC)


def linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """Test probabilities of the linear part trained alone with FTRL (10 passes)."""
    model, test = _fit_and_score(spark, root, TR.FitSettings(network=False), "linear_fit")
    return TR.score(spark, model, test)


def network_fit(spark: SparkSession, root: str) -> DataFrame:
    """Test probabilities of the embeddings and 256-128-64 network trained alone with Adam."""
    model, test = _fit_and_score(spark, root, TR.FitSettings(linear=False), "network_fit")
    return TR.score(spark, model, test)


def joint_fit(spark: SparkSession, root: str) -> DataFrame:
    """Test probabilities of the combined classifier trained on one summed logistic loss."""
    model, test = _fit_and_score(spark, root, TR.FitSettings(), "joint_fit")
    return TR.score(spark, model, test)


def joint_fit_resume(spark: SparkSession, root: str, stop_after: int = 5) -> DataFrame:
    """The joint fit stopped after ``stop_after`` epochs and resumed from its checkpoint."""
    model, test = _fit_and_score(spark, root, TR.FitSettings(), "joint_fit_resume", stop_first=stop_after)
    return TR.score(spark, model, test)


def score(spark: SparkSession, root: str, model_folder: str | None = None) -> DataFrame:
    """Test probabilities from a saved combined model, encoded with the model's own settings.

    Without ``model_folder`` a joint fit is trained first and saved.
    """
    if model_folder is None:
        model, _ = _fit_and_score(spark, root, TR.FitSettings(), "score")
        model_folder = model.folder
    model = TR.load(spark, model_folder)
    test = example_csv_scan(spark, root).where(F.col("split") == "test")
    encoded = TR.encode_for_model(test, model.spec)
    return TR.score(spark, model, encoded)


def test_auc(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives and ROC AUC of the saved model's test probabilities."""
    return TR.auc_frame(score(spark, root))


def model_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Predicted against observed positive rate of the test examples by tenth of the scores."""
    return TR.calibration_frame(score(spark, root))


# ------------------------------------------------------ ingest and merges


def outcome_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outcome lines loaded in the order of their hours into an hour-partitioned typed table with quarantine."""
    o, _ = _logs(spark, root)
    job = ING.HourlyIngest(spark, "outcomes", out or run_dir(spark, "outcome_ingest"))
    job.run(o, ING.present_hours(o))
    return job.records()


def snapshot_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Snapshot lines loaded in the order of their hours into an hour-partitioned typed table with quarantine."""
    _, s = _logs(spark, root)
    job = ING.HourlyIngest(spark, "snapshots", out or run_dir(spark, "snapshot_ingest"))
    job.run(s, ING.present_hours(s))
    return job.records()


def resolved_outcome_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One resolved outcome per user and item, maintained by merging one hour of outcomes after the other."""
    lines, _ = _logs(spark, root)
    table = ING.MaintainedTable(spark, out or run_dir(spark, "resolved_outcomes"), resolve.PAIR, "rank")
    table.merge_hours(lines, lambda some: labels.label_outcomes(extract.outcome_extract(some)).withColumn("rank", resolve.outcome_rank()))
    return table.current().select(*resolve.PAIR, "rank.label", "rank.timestamp", "rank.action")


def latest_snapshot_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The latest snapshot of each user and item, maintained by merging one hour of snapshots after the other."""
    _, lines = _logs(spark, root)
    keys = ["user_key", "item_key"]
    table = ING.MaintainedTable(spark, out or run_dir(spark, "latest_snapshots"), keys, "rank")

    def ranked(some: DataFrame) -> DataFrame:
        flat = X.flatten_snapshots(extract.snapshot_extract(some), keep=[*keys, "snapshot_ts", "log_hour"])
        return flat.withColumn("rank", F.struct("snapshot_ts", *X.FEATURE_COLUMNS, "complete"))

    table.merge_hours(lines, ranked)
    return table.current().select(*keys, "rank.snapshot_ts", "rank.complete", *[f"rank.{c}" for c in X.FEATURE_COLUMNS])


# --------------------------------------------------------------- streaming


def _stream_of(spark: SparkSession, root: str, log: str):
    _session(spark)
    return ST.line_stream(spark, f"{root.rstrip('/')}/{LOG_TABLES[log]}.parquet*")


def outcome_stream_resolve(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outcome resolution kept current by a stream over the outcome lines."""
    folder = out or run_dir(spark, "outcome_stream")
    for q in ST.resolve_outcome_stream(spark, _stream_of(spark, root, "outcomes"), folder):
        q.awaitTermination()
    return ST.resolved_outcomes(spark, folder)


def snapshot_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed snapshots appended by a stream over the snapshot lines (key and time columns)."""
    folder = out or run_dir(spark, "snapshot_stream")
    ST.snapshot_ingest_stream(spark, _stream_of(spark, root, "snapshots"), folder).awaitTermination()
    return ST.snapshot_table(spark, folder).select(
        "file_name", "line_no", "log_hour", "user_key", "item_key", "snapshot_ts")


def examples_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Examples kept current by one stream over both logs."""
    folder = out or run_dir(spark, "examples_stream")
    ST.examples_stream(spark, _stream_of(spark, root, "outcomes"), _stream_of(spark, root, "snapshots"),
                       folder).awaitTermination()
    return ST.current_examples(spark, folder)
