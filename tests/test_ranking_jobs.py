"""Jobs around the ranking model on small logs and example lines made up here, compared with plain loops."""

import collections
import datetime as dt
import functools
import json
import math
import random
import time

import pytest
from pyspark.sql import functions as F

from feedprep import jobs, ranking_jobs
from feedprep.models import train as T
from feedprep.operators import drift, history
from feedprep.session import run_dir
from feedprep.sources.hourly import RunWindows
from tests.lines import HOUR, line_table, outcome, snapshot

WEEK = 7 * 24 * 3600


@pytest.fixture(scope="module")
def log():
    """Invented events (user, item, action, time) and snapshots (user, item, time, number, complete); one pair is very busy."""
    rng = random.Random(5)
    pairs = [(1, 10)] * 10 + [(u, i) for u in range(1, 5) for i in (10, 11, 12)]
    events = [(*rng.choice(pairs), rng.choice(["show", "show", "like", "click", "unwanted"]), rng.randint(0, 3 * WEEK)) for _ in range(250)]
    events += [(1, 10, "show", t) for t in (1000, 1000, 1001)]
    served = [(*rng.choice(pairs), rng.randint(0, 3 * WEEK), n, rng.random() < 0.9) for n in range(1, 120)] + [(1, 10, 1000, 500, True)]
    return events, served


@pytest.fixture(scope="module")
def root(spark, log):
    events, served = log
    folder = run_dir(spark, "ranking-logs")
    half = len(events) // 2
    lines = [outcome(*e) for e in events]
    tables = [line_table(spark, lines[:half]), line_table(spark, lines[half:], hour=HOUR + dt.timedelta(hours=1))]
    tables[0].union(tables[0].limit(5)).union(tables[1]).write.parquet(f"{folder}/outcome_lines.parquet")  # some rows twice
    line_table(spark, [snapshot(u, i, t, n, recording=ok) for u, i, t, n, ok in served], "snapshots").write.parquet(f"{folder}/snapshot_lines.parquet")
    rng = random.Random(6)
    examples = []
    for n in range(90):
        grade, country = rng.choice(["A", "B", "D"]), rng.choice(["IN", "US", "in", "", "ZZ"])
        label = int(grade == "A") if rng.random() < 0.9 else rng.randint(0, 1)
        examples.append(("train" if n < 60 else "test", "f", n, f"{label},{rng.randint(1, 9)},{country},MH,7,0,{n % 6},False,{rng.randint(1, 120)},en,,1,{grade},0,50,70,20,13,0,2,44,5,50"))
    spark.createDataFrame(examples, "split string, file_name string, line_no bigint, line string").write.parquet(f"{folder}/example_lines.parquet")
    return folder


@pytest.fixture(scope="module")
def model(spark, root):
    folder = run_dir(spark, "small-model")
    train = T.encode_for_model(jobs.example_csv_scan(spark, root).where("split = 'train'"))
    return T.fit(spark, train, folder, settings=T.FitSettings(epochs=3, batch_size=20)).folder


def chosen(served, user, item, time):
    """The latest snapshot strictly before ``time``; of equal times the one with the greatest features."""
    found = [(t, ok, n) for u, i, t, n, ok in served if (u, i) == (user, item) and t < time]
    latest = [x for x in found if x[0] == max(found)[0]]
    # without a recording its features have their defaults, which are the smaller ones
    return max(latest) if latest else None


def test_every_event_gets_the_snapshot_before_it(spark, root, log):
    events, served = log
    expected = []
    for u, i, action, t in events:
        best = chosen(served, u, i, t) if action != "click" else None
        if best and best[1]:
            expected.append((u, i, int(action == "like"), t, best[0], best[2]))
    rows = ranking_jobs.event_examples(spark, root)
    assert sorted(map(tuple, rows.select("user_id", "item_id", "label", "outcome_ts", "snapshot_ts", "like_num").collect())) == sorted(expected)
    assert rows.select("file_name", "line_no").distinct().count() == len(expected)
    assert len(expected) > 100


def test_winners_among_the_events_are_the_examples(spark, root):
    events = ranking_jobs.event_examples(spark, root)
    pairs = jobs.resolve_outcomes(spark, root).select("user_id", "item_id", "label", F.col("timestamp").alias("outcome_ts"))
    winners = events.join(pairs, ["user_id", "item_id", "label", "outcome_ts"]).select("user_id", "item_id", "label", "like_num").distinct()
    examples = jobs.examples_from_logs(spark, root).select("user_id", "item_id", "label", "like_num")
    assert sorted(map(tuple, winners.collect())) == sorted(map(tuple, examples.collect()))


def test_history_counts_equal_a_loop(spark, root, log):
    events = [(u, i, t, int(action == "like")) for u, i, action, t in log[0] if action != "click"]
    rows = ranking_jobs.history_examples(spark, root).collect()
    assert len(rows) == jobs.examples_from_logs(spark, root).count() > 5
    for r in rows:
        recent = [e for e in events if r["snapshot_ts"] - WEEK <= e[2] < r["snapshot_ts"]]
        user, item = [e[3] for e in recent if e[0] == r["user_key"]], [e[3] for e in recent if e[1] == r["item_key"]]
        assert (r["user_events"], r["user_positives"], r["item_events"], r["item_positives"]) == (len(user), sum(user), len(item), sum(item))


def test_history_of_a_busy_key_takes_no_longer_for_a_long_stretch(spark):
    seconds = spark.range(200_000).select(F.lit(1).alias("k"), F.col("id").alias("time"), (F.col("id") % 2).alias("label"))  # an event every second
    began = time.monotonic()
    found = history.counts_before(seconds, seconds, "k", 100_000)
    row = found.agg(F.count("*"), F.sum((F.col("events") != F.least("time", F.lit(100_000))).cast("int")), F.sum((F.col("positives") != F.floor(F.col("events") / 2)).cast("int"))).first()
    assert tuple(row) == (200_000, 0, 0)
    assert time.monotonic() - began < 60  # summing each stretch anew takes many minutes


def test_drift_by_hand(spark):
    rows = spark.createDataFrame([("train", "a", 1), ("train", "a", 1), ("train", None, 1), ("train", "A", 1), ("test", "a", 1), ("test", " a", 1)],
                                 "split string, x string, y int")
    found = {r["feature"]: (r["distance"], r["unseen_share"]) for r in drift.split_drift(rows, ["x", "y"], 4, 2).collect()}
    assert found == {"x": (0.5, 0.5), "y": (0.0, 0.0)}  # a: 2/4 against 1/2; null and A: 1/4 against 0; ' a': 0 against 1/2
    only_train = drift.split_drift(rows.where("split = 'train'"), ["x"], 4, 0).collect()
    assert [tuple(r) for r in only_train] == [("x", None, None)]
    assert len(drift.split_drift(rows.limit(0), ["x", "y"], 0, 0).collect()) == 2


def test_unknown_text_takes_the_usual_position(spark, root):
    rows = ranking_jobs.vocab_default_index(spark, root).join(jobs.example_csv_scan(spark, root).select("line_no", "user_country"), "line_no")
    found = {r["user_country"]: (r["country_index"], r["province_index"], r["lang_index"], r["profile_index"]) for r in rows.collect()}
    assert found == {"IN": (64, 13, 6, 1), "US": (142, 13, 6, 1), "in": (64, 13, 6, 1), "ZZ": (64, 13, 6, 1), "": (-1, 13, 6, 1)}


def test_dictionaries_follow_the_text_of_the_training_ids(spark, root):
    rows = jobs.example_csv_scan(spark, root).collect()
    found = {r["line_no"]: r for r in ranking_jobs.id_dictionary_encode(spark, root).collect()}
    for column in ranking_jobs.IDS:
        known = sorted({str(r[column]) for r in rows if r["split"] == "train"})
        assert [found[r["line_no"]][f"{column}_index"] for r in rows] == [
            known.index(str(r[column])) if str(r[column]) in known else len(known) for r in rows]


def test_full_batch_steps_equal_a_loop(spark, root):
    rows = [(r["label"], [-1, *r["wide_slots"]]) for r in jobs.wide_features(spark, root).join(
        jobs.example_csv_scan(spark, root).select("line_no", "split"), "line_no").where("split = 'train'").collect()]
    table = {slot: [0.0, 0.0, 0.1] for _, slots in rows for slot in slots}
    for _ in range(10):
        gradient = collections.Counter()
        for label, slots in rows:
            p = 1 / (1 + math.exp(-sum(table[s][0] for s in slots)))
            for s in slots:
                gradient[s] += p - label
        for s, (w, z, n) in table.items():
            m = n + gradient[s] ** 2
            z += gradient[s] - w * (math.sqrt(m) - math.sqrt(n)) / 0.01
            table[s] = [-0.01 * z / math.sqrt(m), z, m]
    found = {r["slot"]: (r["examples"], r["weight"]) for r in ranking_jobs.linear_fit_full_batch(spark, root).collect()}
    assert found.keys() == table.keys()
    for s, (examples, weight) in found.items():
        assert examples == sum(s in slots for _, slots in rows) and weight == pytest.approx(table[s][0], rel=1e-9, abs=1e-12)


def test_one_full_batch_step_is_the_exact_first_step(spark, root):
    rows = jobs.wide_features(spark, root).join(jobs.example_csv_scan(spark, root).select("line_no", "split"), "line_no").where("split = 'train'")
    one = {r["slot"]: r["weight"] for r in T.full_batch_linear_fit(spark, rows, run_dir(spark, "one-step"), steps=1).collect()}
    first = {r["slot"]: r["weight"] for r in jobs.linear_fit_first_step(spark, root).collect()}
    assert one == pytest.approx(first)


def test_vectors_are_those_that_score(spark, root, model):
    saved = T.load(spark, model)
    rows = {r["line_no"]: r for r in ranking_jobs.trained_vectors(spark, root, model).collect()}
    encoded = T.encode_for_model(jobs.example_csv_scan(spark, root)).collect()
    assert len(rows) == len(encoded) == 90
    trained = {int(b) for b in saved.state["emb1"][0]}
    by_bucket = {}
    for r in encoded:
        vector, bucket = rows[r["line_no"]]["item_id_emb"], r["id_buckets"][1]
        assert by_bucket.setdefault(bucket, vector) == vector and len(vector) == 16
        if bucket not in trained:
            assert vector == pytest.approx([0.1 * x for x in r["embedding_part"][16:32]])
    assert set(by_bucket) - trained


def test_recommendations_are_the_best_of_the_latest_snapshots(spark, root, model, log):
    latest = {}
    for u, i, t, n, ok in log[1]:
        latest[u, i] = max(latest.get((u, i), (0, False, 0)), (t, ok, n))
    candidates = collections.Counter(u for (u, i), (t, ok, n) in latest.items() if ok)
    rows = ranking_jobs.recommend_items(spark, root, model, best=2).orderBy("user_id", "rank").collect()
    assert collections.Counter(r["user_id"] for r in rows) == {u: min(n, 2) for u, n in candidates.items()}
    every = ranking_jobs.recommend_items(spark, root, model).orderBy("user_id", "rank").collect()
    assert [r for r in every if r["rank"] <= 2] == rows
    for a, b in zip(every, every[1:]):
        assert a["user_id"] != b["user_id"] or (b["rank"] == a["rank"] + 1 and a["probability"] >= b["probability"])


def test_exchanged_features(spark, root, model):
    found = {r["feature"]: r for r in ranking_jobs.feature_importance(spark, root, model).collect()}
    assert list(found) == jobs.EXAMPLE_COLUMNS[1:]
    whole = T.auc_frame(jobs.score(spark, root, model)).first()["auc"]
    for r in found.values():
        assert r["auc"] + r["auc_drop"] == pytest.approx(whole)
    assert found["duration"]["auc_drop"] == 0  # the same everywhere
    assert found["grade"]["auc_drop"] > 0.05  # the labels follow it


def test_training_from_logs(spark, root):
    out = run_dir(spark, "from-logs")
    windows = RunWindows(end_time="2025030300", hours=1, test_time="2025030301", test_hours=1)
    rows = ranking_jobs.train_from_logs(spark, root, windows, out, T.FitSettings(epochs=1)).collect()
    expected = jobs.test_examples(spark, root, windows).select("user_id", "item_id", "label").collect()
    assert sorted((r["user_id"], r["item_id"], r["label"]) for r in rows) == sorted(map(tuple, expected))
    assert all(0 < r["probability"] < 1 for r in rows) and T.load(spark, f"{out}/model").state["adam_t"] == 1
    assert spark.read.parquet(f"{out}/rejects").count() == 0 and spark.read.parquet(f"{out}/missing_hours").count() == 1


def served_by(line, **fields):
    """The snapshot line with what the live ranker logged beside the features."""
    return json.dumps({**json.loads(line), **fields})


def auc(pairs):
    """Share of (positive, negative) pairs in which the positive has the higher score; ties count one half."""
    wins = [(p > n) + 0.5 * (p == n) for p, a in pairs if a for n, b in pairs if not b]
    return sum(wins) / len(wins) if wins else None


def test_live_and_new_ranker_on_the_same_examples(spark):
    # invented logs: users 1 to 24 in the train hour, 101 to 140 in the test hour, one recording each
    rng = random.Random(8)
    train = [outcome(u, u, rng.choice(["like", "show"]), 2000) for u in range(1, 25)] + [outcome(1, 1, "like", 2001)]
    test = {u: int(rng.random() < 0.5) for u in range(101, 141)}
    test[139], test[140] = 1, 1  # the only examples of model "c": no negative
    logged, expected = [], {}
    for u in test:
        model, ctr = ("c" if u > 138 else rng.choice("ab")), rng.choice([0.1, 0.25, 1])
        logged.append(served_by(snapshot(u, u, 1000, 3), model=model, scores={"ctr": ctr}))
        expected[u] = (model, ctr)
    for u, fields in [(101, {}), (102, {"model": "a"}), (103, {"model": 5, "scores": {"ctr": 0.5}}), (104, {"model": "a", "scores": {"ctr": "0.5"}}),
                      (105, {"model": None, "scores": {"ctr": 0.5}}), (106, {"model": "a", "scores": None})]:
        logged.append(served_by(snapshot(u, u, 1500, 3), **fields))  # later, and of no use
        del expected[u]
    # equal in time and features: the greatest model wins, then the greatest ctr
    logged += [served_by(snapshot(107, 107, 1500, 3), **f) for f in ({"model": "a", "scores": {"ctr": 9}}, {"model": "b", "scores": {"ctr": 2}},
                                                                    {"model": "b", "scores": {"ctr": 3}}, {"model": "b"}, {})]
    expected[107] = ("b", 3)
    folder = run_dir(spark, "ranker-logs")
    later = HOUR + dt.timedelta(hours=1)
    line_table(spark, train).union(line_table(spark, [outcome(u, u, "like" if y else "show", 2000) for u, y in test.items()], hour=later)).write.parquet(
        f"{folder}/outcome_lines.parquet")
    line_table(spark, [snapshot(u, u, 1000, u) for u in range(1, 25)] + logged, "snapshots").write.parquet(f"{folder}/snapshot_lines.parquet")
    windows, once = RunWindows(end_time="2025030300", hours=1, test_time="2025030301", test_hours=1), T.FitSettings(epochs=1)
    new = {r["user_id"]: r["probability"] for r in ranking_jobs.train_from_logs(spark, folder, windows, settings=once).collect()}
    assert new.keys() == test.keys()
    found = {r["model"]: r for r in ranking_jobs.live_ranker_comparison(spark, folder, windows, settings=once).collect()}
    assert found.keys() == {"a", "b", "c"}
    for name, r in found.items():
        users = [u for u, (model, _) in expected.items() if model == name]
        assert (r["rows"], r["positives"]) == (len(users), sum(test[u] for u in users))
        assert r["live_auc"] == pytest.approx(auc([(expected[u][1], test[u]) for u in users]))
        assert r["new_auc"] == pytest.approx(auc([(new[u], test[u]) for u in users]))
    assert found["c"]["live_auc"] is None and found["c"]["new_auc"] is None


def test_several_epochs_in_one_job_give_the_same_model(spark, root, model):
    train = T.encode_for_model(jobs.example_csv_scan(spark, root).where("split = 'train'"))
    together = T.fit(spark, train, run_dir(spark, "epochs-together"), settings=T.FitSettings(epochs=3, batch_size=20, epochs_per_job=2))
    apart = T.load(spark, model)
    assert together.state["adam_t"] == apart.state["adam_t"] == 9
    assert together.state["dense"]["W0"] == pytest.approx(apart.state["dense"]["W0"], abs=1e-12)
    assert together.state["linear"][1] == pytest.approx(apart.state["linear"][1], abs=1e-12)


@pytest.fixture(scope="module")
def days(spark):
    """Invented logs of 4, 5 and 7 March; no line was filed on the 3rd and the 6th."""
    folder = run_dir(spark, "daily-logs")
    outcomes, snapshots = [], []
    for day in (4, 5, 7):
        hour = dt.datetime(2025, 3, day, 9, tzinfo=dt.timezone.utc)
        outcomes.append(line_table(spark, [outcome(u, day, "like" if u % 3 else "show", 2000) for u in range(1, 13)] + ["{broken"], hour=hour))
        snapshots.append(line_table(spark, [snapshot(u, day, 1000, u) for u in range(1, 13)], "snapshots", hour))
    functools.reduce(lambda a, b: a.union(b), outcomes).write.parquet(f"{folder}/outcome_lines.parquet")
    functools.reduce(lambda a, b: a.union(b), snapshots).write.parquet(f"{folder}/snapshot_lines.parquet")
    return folder


def test_a_stopped_daily_run_goes_on_after_the_last_finished_day(spark, days):
    settings, out = T.FitSettings(epochs=2, epochs_per_job=2), run_dir(spark, "daily")
    whole = sorted(map(tuple, ranking_jobs.daily_retrain(spark, days, days=4, settings=settings).collect()))
    first = sorted(map(tuple, ranking_jobs.daily_retrain(spark, days, days=2, out=out, settings=settings).collect()))
    assert first == [r for r in whole if r[0] <= "20250305"]  # lines filed later change nothing
    assert sorted(map(tuple, ranking_jobs.daily_retrain(spark, days, days=4, out=out, settings=settings).collect())) == whole
    assert collections.Counter(r[0] for r in whole) == {"20250304": 12, "20250305": 12, "20250307": 12}
    assert all(r[3] == int(r[1] % 3 > 0) and 0 < r[4] < 1 for r in whole)
    # the days before the 4th, 5th, 6th and 7th had no, 12, 12 and no examples to train on
    assert [T.load(spark, f"{out}/2025030{d}/model").state["adam_t"] for d in (4, 5, 6, 7)] == [0, 2, 4, 4]
    assert [spark.read.parquet(f"{out}/2025030{d}/rejects").count() for d in (4, 5, 6, 7)] == [1, 2, 1, 1]
    assert spark.read.parquet(f"{out}/20250304/missing_hours").where("log = 'outcomes'").count() == 47
