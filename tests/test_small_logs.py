"""Whole jobs over two small hourly logs and a few example lines, with expected rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedprep import jobs
from feedprep.session import run_dir
from tests.lines import HOUR, line_table, outcome, snapshot

LAST_HOUR = HOUR + dt.timedelta(hours=335)
TRAIN_OUTCOMES = [
    outcome(1, 10, "show", 100), outcome(1, 10, "like", 200), outcome(1, 11, "show", 100), outcome(2, 10, "show", 100),
    outcome(3, 10, "click", 50),
    outcome(5, 10, "duration", 100, duration="220d"),  # made up: not a number
]
TEST_OUTCOMES = [outcome(4, 10, "show", 500), outcome(4, 11, "like", 500)]
SNAPSHOTS = [
    snapshot(1, 10, 150, 1, language="en-US"), snapshot(1, 10, 250, 4), snapshot(1, 11, 90, 5),
    snapshot(2, 10, 50, 13, recording=False), snapshot(4, 10, 110, 12),
]
EXAMPLE = "1,7,IN,MH,7,0,0,False,8,en,9,1,B,0,50,70,20,13,0,2,44,5,50"
EXAMPLES = [("train", EXAMPLE), ("test", EXAMPLE.replace("1,7,", "0,6,", 1).replace(",B,", ",no such grade,"))]


@pytest.fixture(scope="module")
def root(spark):
    folder = run_dir(spark, "small-logs")
    line_table(spark, TRAIN_OUTCOMES).union(line_table(spark, TEST_OUTCOMES, hour=LAST_HOUR)).write.parquet(f"{folder}/outcome_lines.parquet")
    line_table(spark, SNAPSHOTS, "snapshots").write.parquet(f"{folder}/snapshot_lines.parquet")
    lines = [(split, f"{split}/part-0.gz", 1, line) for split, line in EXAMPLES]
    spark.createDataFrame(lines, "split string, file_name string, line_no bigint, line string").write.parquet(f"{folder}/example_lines.parquet")
    return folder


def _rows(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def test_examples_of_each_split_leave_rejects_and_missing_hours(spark, root):
    for job, expected, rejected in ((jobs.train_examples, [(1, 10, 1, 1), (1, 11, 0, 5)], [("outcomes", 6, "bad_number")]),
                                    (jobs.test_examples, [(4, 10, 0, 12)], [])):
        out = run_dir(spark, "split")
        assert _rows(job(spark, root, out=out), "user_id", "item_id", "label", "like_num") == expected
        assert _rows(spark.read.parquet(f"{out}/rejects"), "log", "line_no", "reason") == rejected
        missing = {r["log"]: r["count"] for r in spark.read.parquet(f"{out}/missing_hours").groupBy("log").count().collect()}
        assert missing == {"outcomes": 334, "snapshots": 335}


def test_funnel_and_split_sizes(spark, root):
    funnel = {(r["split"], r["stage"]): r["rows"] for r in jobs.example_funnel(spark, root).collect()}
    stages = ["outcomes", "pairs", "matched", "complete", "final"]
    assert [funnel["train", s] for s in stages] == [4, 3, 3, 2, 2]
    assert [funnel["test", s] for s in stages] == [2, 2, 1, 1, 1]
    assert _rows(jobs.split_sizes(spark, root), "split", "rows", "positives") == [("test", 1, 0), ("train", 2, 1)]


def test_positives_and_preview(spark, root):
    assert _rows(jobs.positives_per_user(spark, root), "user_id", "positives") == [(1, 1)]
    assert _rows(jobs.preview(spark, root), "rank", "user_id", "item_id") == [(1, 1, 10), (2, 1, 11)]


def test_snapshot_joins(spark, root):
    every = [(1, 10, 150), (1, 10, 250), (1, 11, 90), (2, 10, 50), (4, 10, 110)]
    assert _rows(jobs.outcome_snapshot_join(spark, root), "user_id", "item_id", "snapshot_ts") == every
    assert _rows(jobs.prior_snapshot_join(spark, root), "user_id", "item_id", "snapshot_ts") == [r for r in every if r[2] != 250]


def test_snapshot_columns(spark, root):
    assert _rows(jobs.snapshot_project(spark, root), "line_no", "user_key", "item_key", "snapshot_ts", "like_num") == [
        (1, 1, 10, 150, 1), (2, 1, 10, 250, 4), (3, 1, 11, 90, 5), (4, 2, 10, 50, 13), (5, 4, 10, 110, 12)]
    assert _rows(jobs.language_subtag_job(spark, root), "line_no", "language", "subtag") == [(1, "en-US", "en")]


def test_snapshot_ingest_keeps_every_valid_line(spark, root):
    assert _rows(jobs.snapshot_ingest(spark, root), "line_no", "user_key") == [(1, 1), (2, 1), (3, 1), (4, 2), (5, 4)]


def test_files_of_each_hour_across_midnight(spark, root):
    rows = _rows(jobs.hour_partitions(spark, root, "2025030300", 2), "back", "dt", "hour", "outcome_files", "snapshot_files")
    assert rows == [(0, "20250303", "2025030300", 1, 1), (1, "20250302", "2025030223", 0, 0)]


def test_reports_over_example_lines(spark, root):
    split = jobs.label_feature_split(spark, root)
    assert _rows(split, "label", "user_id", "grade", "duration") == [(0, 6, "no such grade", 50), (1, 7, "B", 50)]
    counters = ["report_num", "share_num", "like_num", "comment_num", "duration"]
    assert _rows(jobs.numeric_features(spark, root), *counters) == [(0.0, 2.0, 44.0, 5.0, 50.0)] * 2
    rates = {r["feature"]: (r["rows"], r["no_slot"], r["share"]) for r in jobs.oov_rates(spark, root).collect()}
    assert len(rates) == 12 and rates["grade"] == (2, 1, 0.5) and rates["user_country"] == (2, 0, 0.0)
    load = {r["feature"]: (r["distinct_values"], r["buckets_used"], r["max_per_bucket"]) for r in jobs.hash_bucket_load(spark, root).collect()}
    assert load["user_id"] == (2, 2, 1) and load["item_id"] == (1, 1, 1)
    counts = dict(_rows(jobs.distinct_ids_approx(spark, root), "feature", F.round("estimate")))
    assert counts == {"user_id": 2, "item_id": 1, "pub_id": 1, "song_id": 1, "artist_id": 1}
