"""Hand-written cases of resolution, the as-of join, the guard and the user filter."""

import pytest
from pyspark.sql import functions as F

from feedprep.plans.build import ExampleBuild
from tests.lines import line_table, outcome, snapshot

BIG_USER, BIG_ITEM = 2251799814268211, 147306977

OUTCOMES = [
    outcome(1, 10, "show", 100), outcome(1, 10, "like", 200), outcome(1, 10, "click", 300),
    outcome(1, 11, "show", 100), outcome(1, 11, "duration", 300, 220, 21),
    outcome(1, 12, "duration", 100, 220, 22), outcome(1, 12, "unwanted", 400),
    outcome(1, 13, "click", 100),
    outcome(1, 14, "like", 100), outcome(1, 14, "show", 300),
    outcome(1, 15, "show", 100),
    outcome(2, 10, "show", 100), outcome(2, 10, "unwanted", 120),
    outcome(3, 10, "like", 100),
    outcome(3, 11, "show", 100),
    outcome(4, 10, "duration", 100, 220, 100), outcome(4, 10, "duration", 200, 220, 200),
    outcome(5, 10, "like", 100),
    outcome(BIG_USER, BIG_ITEM, "share", 100),
]
SNAPSHOTS = [
    snapshot(1, 10, 150, 1), snapshot(1, 10, 199, 2), snapshot(1, 10, 200, 3), snapshot(1, 10, 250, 4),
    snapshot(1, 11, 90, 5), snapshot(1, 11, 200, 6),
    snapshot(1, 12, 50, 7),
    snapshot(1, 13, 50, 8),
    snapshot(1, 14, 100, 9),
    snapshot(1, 15, 50, 10), snapshot(1, 15, 60, 11, recording=False),
    snapshot(2, 10, 110, 12),
    snapshot(3, 10, 50, 13, song=False),
    snapshot(3, 11, 50, 14),
    snapshot(4, 10, 50, 15), snapshot(4, 10, 150, 16),
    snapshot(BIG_USER, BIG_ITEM, 50, 17),
]
TEST = {(1, 10): (1, 2), (1, 11): (0, 5), (1, 12): (1, 7), (2, 10): (0, 12), (3, 11): (0, 14),
        (4, 10): (1, 16), (BIG_USER, BIG_ITEM): (1, 17)}
TRAIN = {k: v for k, v in TEST.items() if k[0] not in (2, 3)}


@pytest.fixture
def build(spark):
    def make(positive_users_only):
        o = line_table(spark, OUTCOMES, "outcomes")
        s = line_table(spark, SNAPSHOTS, "snapshots")
        return ExampleBuild(o, s, positive_users_only=positive_users_only)
    return make


@pytest.mark.parametrize("positive_users_only,expected", [(False, TEST), (True, TRAIN)])
def test_examples(build, positive_users_only, expected):
    rows = build(positive_users_only).examples.select("user_id", "item_id", "label", "like_num").collect()
    assert {(r.user_id, r.item_id): (r.label, r.like_num) for r in rows} == expected
    assert len(rows) == len(expected)


def test_salting_does_not_change_choice(spark):
    o = line_table(spark, OUTCOMES, "outcomes")
    s = line_table(spark, SNAPSHOTS, "snapshots")
    results = []
    for salt in (1, 3, 16):
        rows = ExampleBuild(o, s, salt_buckets=salt).examples.collect()
        results.append(sorted(tuple(r) for r in rows))
    assert results[0] == results[1] == results[2]


def test_defaults_of_smallest_snapshot(spark):
    o = line_table(spark, [outcome(1, 10, "like", 100)])
    s = line_table(spark, ['{"UserID": 1, "ItemID": 10, "TimeStamp": 50, "UserInfo": {"user_id": 1}, '
                           '"ItemInfo": {"sm_id": 10, "recording": {"song_info": {}}}}'], "snapshots")
    from feedprep.sources.example_csv import csv_line

    line = ExampleBuild(o, s).examples.select(csv_line()).collect()[0].line
    assert line == "1,1,,,0,0,0,False,10,,,0,,0,0,0,0,36,0,0,0,0,0"


def test_later_snapshot_changes_nothing(spark):
    o = line_table(spark, OUTCOMES, "outcomes")
    s = line_table(spark, SNAPSHOTS + [snapshot(1, 10, 10_000, 99)], "snapshots")
    rows = ExampleBuild(o, s).examples.select("user_id", "item_id", "label", "like_num").collect()
    assert {(r.user_id, r.item_id): (r.label, r.like_num) for r in rows} == TEST


def test_every_choice_precedes_its_outcome(spark, data_dir):
    from feedprep.sources.tables import read_log

    root = f"{data_dir}/sf0.01"
    b = ExampleBuild(read_log(spark, root, "outcomes"), read_log(spark, root, "snapshots"))
    assert b.matched.where(F.col("snapshot_ts") >= F.col("outcome_ts")).count() == 0
