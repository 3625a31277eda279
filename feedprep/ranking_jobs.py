"""Jobs that take the hourly logs all the way to a trained ranking model, and jobs that use a trained model.

Like those in :mod:`feedprep.jobs`, every function takes ``(spark, root)``, a folder of line tables, and returns a
DataFrame. Outputs such as the model go to ``out``, a new folder in the shared work folder by default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedprep import jobs
from feedprep.models import train as TR
from feedprep.operators import asof, dictionaries, drift, encoders as E, extract, history
from feedprep.operators.batching import order_hash, positions
from feedprep.plans import build as B
from feedprep.plans import run as RUN
from feedprep.schema import EXAMPLE_COLUMNS, FEATURE_COLUMNS, LINE_KEY
from feedprep.session import path_exists, run_dir
from feedprep.sources.hourly import HourRange, RunWindows, format_hour, in_range

IDS = [h.column for h in E.SONG_FEED.hashed]
CATEGORICAL = [c for c in FEATURE_COLUMNS if c not in E.SONG_FEED.numeric]
WEEK = 7 * 24 * 3600
PAIR = ["key_user_id", "key_item_id"]


def split_drift(spark: SparkSession, root: str, windows: RunWindows = jobs.TWO_WEEK_RUN, out: str | None = None) -> DataFrame:
    """How far the label and each categorical feature shift between train and test examples of the batch job."""
    result = RUN.run_examples(spark, *jobs._log_tables(spark, root), windows, out or run_dir(spark, "split_drift"))
    return drift.split_drift(result.examples, ["label", *CATEGORICAL], *[result.split_sizes[s][0] for s in ("train", "test")])


_DEFAULTS = {"country_index": ("user_country", E.COUNTRIES, "IN"), "province_index": ("user_province", E.PROVINCES, "MH"),
             "lang_index": ("item_lang", E.LANGUAGES, "en"), "grade_index": ("grade", E.GRADES, "B"), "profile_index": ("has_profile", E.PROFILE_FLAGS, "False")}


def vocab_default_index(spark: SparkSession, root: str) -> DataFrame:
    """Positions of the five text features; an unknown value takes the place of the feature's most usual one."""
    return E.as_read_back(jobs.example_csv_scan(spark, root)).select(*LINE_KEY, *[
        E.vocab_index(E.Vocabulary(column, tuple(values), default=values.index(usual))).alias(name)
        for name, (column, values, usual) in _DEFAULTS.items()])


def id_dictionary_encode(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The five ids of every exported example by dictionaries of the training ids, which are kept under ``<out>/dictionaries``."""
    folder = out or run_dir(spark, "id_dictionaries")
    rows = jobs.example_csv_scan(spark, root)
    dictionaries.learn(rows.where("split = 'train'"), IDS).write.parquet(f"{folder}/dictionaries")
    found = dictionaries.encode(rows.select(*LINE_KEY, *IDS), spark.read.parquet(f"{folder}/dictionaries"), IDS)
    return found.select(*LINE_KEY, *[f"{c}_index" for c in IDS])


def event_examples(spark: SparkSession, root: str) -> DataFrame:
    """A labelled example for every outcome line, with the features known just before it."""
    build = jobs._whole_build(spark, root)
    outcomes = build.outcomes.select(*LINE_KEY, "label", "timestamp", *asof.OUTCOME_KEYS).dropDuplicates(LINE_KEY)
    found = asof.asof_events(outcomes, B.joinable_snapshots(build.snapshot_records), FEATURE_COLUMNS, ["complete"])
    return found.where("snapshot.complete").select(*LINE_KEY, "label", F.col("timestamp").alias("outcome_ts"), "snapshot.snapshot_ts",
                                                   *[f"snapshot.{c}" for c in FEATURE_COLUMNS])


def history_examples(spark: SparkSession, root: str) -> DataFrame:
    """Examples with how active and successful their user and item were in the week before serving."""
    build = jobs._whole_build(spark, root)
    path = run_dir(spark, "history_examples")
    build.complete.select(F.col("key_user_id").alias("user_key"), F.col("key_item_id").alias("item_key"), "snapshot_ts", *EXAMPLE_COLUMNS).write.parquet(path)
    found = spark.read.parquet(path)
    outcomes = build.outcomes.select(*LINE_KEY, F.col("user_id").alias("user_key"), F.col("item_id").alias("item_key"), F.col("timestamp").alias("time"), "label")
    outcomes.dropDuplicates(LINE_KEY).write.parquet(f"{path}-events")
    events = spark.read.parquet(f"{path}-events")
    for side in ("user", "item"):
        key = f"{side}_key"
        counts = history.counts_before(found.select(key, F.col("snapshot_ts").alias("time")), events, key, WEEK)
        found = found.join(counts.select(key, F.col("time").alias("snapshot_ts"), F.col("events").alias(f"{side}_events"),
                                         F.col("positives").alias(f"{side}_positives")), [key, "snapshot_ts"])
    return found.select("user_key", "item_key", "snapshot_ts", *EXAMPLE_COLUMNS, *[f"{s}_{c}" for s in ("user", "item") for c in ("events", "positives")])


def linear_fit_full_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The linear part after ten exact steps over all training examples, with the weights of every step stored."""
    folder = out or run_dir(spark, "linear_fit_full_batch")
    train = jobs.example_csv_scan(spark, root).where("split = 'train'")
    E.indexed(train).select("label", E.wide_slots().alias("wide_slots")).write.parquet(f"{folder}/rows")
    return TR.full_batch_linear_fit(spark, spark.read.parquet(f"{folder}/rows"), folder)


def _encode_splits(logs: tuple[DataFrame, DataFrame], parsed: tuple[DataFrame, DataFrame], windows: RunWindows, folder: str,
                   with_ranker: bool = False) -> list[DataFrame]:
    """The train and test examples of a run as model input, stored under ``folder`` with its rejects and missing hours."""
    RUN.store_reports(*parsed, dict(zip(("outcomes", "snapshots"), logs, strict=True)), windows, folder)
    keep = [*PAIR, *(extract.RANKER_COLUMNS if with_ranker else [])]
    for split, build, encode in (("train", B.train_build, TR.encode_for_training), ("test", B.test_build, TR.encode_for_model)):
        rows = build(*logs, windows, outcome_parsed=parsed[0], snapshot_parsed=parsed[1], with_ranker=with_ranker).final
        encode(rows, keep=keep).write.mode("overwrite").parquet(f"{folder}/examples/split={split}")
    return [logs[0].sparkSession.read.parquet(f"{folder}/examples/split={split}") for split in ("train", "test")]


def _train_and_score(spark: SparkSession, root: str, windows: RunWindows, folder: str, settings: TR.FitSettings, with_ranker: bool = False) -> DataFrame:
    windows.check()
    logs = jobs._log_tables(spark, root)
    parsed = RUN.parse_once(*logs, [windows.train, windows.test], windows.snapshot, with_ranker)
    train, test = _encode_splits(logs, parsed, windows, folder, with_ranker)
    model = TR.fit(spark, train, f"{folder}/model", settings=settings, key=PAIR)
    return TR.score(spark, model, test, [*PAIR, "label", *(extract.RANKER_COLUMNS if with_ranker else [])])


def train_from_logs(spark: SparkSession, root: str, windows: RunWindows = jobs.TWO_WEEK_RUN, out: str | None = None,
                    settings: TR.FitSettings = TR.FitSettings()) -> DataFrame:
    """From hourly logs to an evaluated model: probabilities of the test examples by a model trained on the train examples.

    Writes ``<out>/model``, ``<out>/examples`` (encoded), ``<out>/rejects`` and ``<out>/missing_hours``.
    """
    scored = _train_and_score(spark, root, windows, out or run_dir(spark, "train_from_logs"), settings)
    return scored.select(F.col("key_user_id").alias("user_id"), F.col("key_item_id").alias("item_id"), "label", "probability")


def live_ranker_comparison(spark: SparkSession, root: str, windows: RunWindows = jobs.TWO_WEEK_RUN, out: str | None = None,
                           settings: TR.FitSettings = TR.FitSettings()) -> DataFrame:
    """How well the live ranker's logged predictions and a newly trained model order the same test examples, per live model.

    Each test example has the prediction that its snapshot logged; examples without one are left out. Writes what
    :func:`train_from_logs` writes, and ``<out>/scores``.
    """
    folder = out or run_dir(spark, "live_ranker_comparison")
    scored = _train_and_score(spark, root, windows, folder, settings, with_ranker=True)
    scored.where("live_model is not null and live_ctr is not null").write.mode("overwrite").parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    new = TR.auc_frame(scores, "live_model").withColumnRenamed("auc", "new_auc")
    live = TR.auc_frame(scores.select("live_model", "label", F.col("live_ctr").alias("probability")), "live_model")
    return new.join(live.select("live_model", F.col("auc").alias("live_auc")), "live_model").select(
        F.col("live_model").alias("model"), "rows", "positives", "live_auc", "new_auc")


def daily_retrain(spark: SparkSession, root: str, first_day: str = "20250304", days: int = 13, out: str | None = None,
                  settings: TR.FitSettings = TR.FitSettings(epochs_per_job=10)) -> DataFrame:
    """A model kept current: each day it is trained further on the day before, then scores the examples of the new day.

    Each day has its folder ``<out>/<day>`` with the model and its optimisers' state, the encoded examples, rejects, missing
    hours and scores. Scores are written last, so a later call with the same ``out`` goes on after the last finished day,
    also to further ``days``. No day reads lines that were filed after it.
    """
    folder = out or run_dir(spark, "daily_retrain")
    logs = jobs._log_tables(spark, root)
    start = HourRange(f"{first_day}23", 1).last
    ends = [format_hour(start + dt.timedelta(days=n)) for n in range(-1, days)]
    runs = {test[:8]: RunWindows(train, 24, test, 24) for train, test in zip(ends, ends[1:])}
    todo = [day for day in runs if not path_exists(spark, f"{folder}/{day}/scores/_SUCCESS")]
    if todo:
        hours = HourRange(ends[-1], 24 * (len(todo) + 1))
        parsed = RUN.parse_once(*logs, [hours], hours)
        finished = len(runs) - len(todo)
        model = TR.load(spark, f"{folder}/{list(runs)[finished - 1]}/model") if finished else None
    for day in todo:
        windows = runs[day]
        of_day = tuple(in_range(rows, windows.snapshot) for rows in parsed)
        train, test = _encode_splits(logs, of_day, windows, f"{folder}/{day}")
        # a model that no day has trained yet starts anew, so that its inputs are scaled by the first rows there are
        model = TR.fit(spark, train, f"{folder}/{day}/model", settings=settings, key=PAIR, start=model if model and model.steps else None)
        scored = TR.score(spark, model, test, [*PAIR, "label"])
        scored.select(F.lit(day).alias("run"), F.col("key_user_id").alias("user_id"), F.col("key_item_id").alias("item_id"), "label",
                      "probability").write.mode("overwrite").parquet(f"{folder}/{day}/scores")
        model.release()
    return spark.read.parquet(*[f"{folder}/{day}/scores" for day in runs])


def _saved_model(spark: SparkSession, root: str, folder: str | None) -> TR.Model:
    """The model in ``folder``, or one trained now on the exported examples."""
    return TR.load(spark, folder or jobs._fit_and_score(spark, root, TR.FitSettings(), "joint_fit")[0].folder)


def trained_vectors(spark: SparkSession, root: str, model_folder: str | None = None) -> DataFrame:
    """The trained vectors of each exported example's ids, for use outside the model."""
    model = _saved_model(spark, root, model_folder)
    return TR.trained_vectors(spark, model, TR.encode_for_model(jobs.example_csv_scan(spark, root), model.spec))


def recommend_items(spark: SparkSession, root: str, model_folder: str | None = None, best: int = 10) -> DataFrame:
    """The recordings with the highest probability for each user, among those last served to them."""
    model = _saved_model(spark, root, model_folder)
    flat = B.joinable_snapshots(jobs._snapshots(spark, root))
    latest = flat.groupBy(*asof.SNAPSHOT_KEYS).agg(F.max(F.struct("snapshot_ts", *FEATURE_COLUMNS, "complete")).alias("s"))
    candidates = latest.where("s.complete").select(*asof.SNAPSHOT_KEYS, F.lit(0).alias("label"), *[f"s.{c}" for c in FEATURE_COLUMNS])
    scored = TR.score(spark, model, TR.encode_for_model(candidates, model.spec, keep=asof.SNAPSHOT_KEYS), asof.SNAPSHOT_KEYS)
    order = Window.partitionBy("user_key").orderBy(F.desc("probability"), "item_key")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(F.col("user_key").alias("user_id"), "rank", F.col("item_key").alias("item_id"), "probability")


def feature_importance(spark: SparkSession, root: str, model_folder: str | None = None, seed: int = 7) -> DataFrame:
    """How much worse the model ranks the test examples when one feature's values are exchanged among them.

    The examples stand in a random circle, and each takes the value of its neighbour; all features are tried in one pass.
    """
    model = _saved_model(spark, root, model_folder)
    test = E.as_read_back(jobs.example_csv_scan(spark, root).where("split = 'test'"))
    path = run_dir(spark, "shuffled_examples")
    positions(test.select(*LINE_KEY, *EXAMPLE_COLUMNS), [], order_hash(seed, 0)).write.parquet(path)
    rows = spark.read.parquet(path)
    count = rows.count()
    neighbours = rows.select((F.col("position") % max(count, 1) + 1).alias("position"), F.struct(*FEATURE_COLUMNS).alias("other"))
    variants = [F.struct(F.lit(changed).alias("feature"), *[F.col(f"other.{c}" if c == changed else c).alias(c) for c in FEATURE_COLUMNS])
                for changed in ["", *FEATURE_COLUMNS]]
    tried = rows.join(neighbours, "position").select("label", F.inline(F.array(*variants)))
    encoded = TR.encode_for_model(tried, model.spec, keep=["feature"])
    found = TR.auc_frame(TR.score(spark, model, encoded, ["feature", "label"]), "feature").select("feature", "auc").collect()
    auc = {r["feature"]: r["auc"] for r in found}  # one number per feature
    whole = auc.get("")
    return spark.createDataFrame([(c, auc.get(c), None if whole is None else whole - auc[c]) for c in FEATURE_COLUMNS], "feature string, auc double, auc_drop double")
