"""The choice of snapshots by pair, against the whole join."""

import random

import pytest

from feedprep.operators import asof


@pytest.fixture(scope="module")
def logs(spark):
    """Invented pairs, some with outcomes only, some with snapshots only, negative ids among them."""
    rng = random.Random(6)
    pairs = [(rng.randint(-9, 30), rng.randint(-9, 30)) for _ in range(400)]
    outcomes = spark.createDataFrame([(u, i, 50) for u, i in sorted(set(pairs[:90]))], "user_id long, item_id long, timestamp long")
    snapshots = spark.createDataFrame([(u, i, rng.randint(0, 99), n) for n, (u, i) in enumerate(pairs)],
                                      "user_key long, item_key long, snapshot_ts long, line_no long")
    return outcomes, snapshots


@pytest.mark.parametrize("bits", [1, 64, 1000, 1 << 25])
def test_no_snapshot_of_a_pair_with_an_outcome_is_lost(logs, bits):
    outcomes, snapshots = logs
    pairs = {(o.user_id, o.item_id) for o in outcomes.collect()}
    kept = asof.with_outcome(snapshots, outcomes, bits)
    assert kept.columns == snapshots.columns
    lines = {r.line_no for r in kept.collect()}
    wanted = {r.line_no for r in snapshots.collect() if (r.user_key, r.item_key) in pairs}
    assert lines >= wanted and len(lines) == kept.count()
    if bits == 1 << 25:
        assert lines == wanted
    whole, fewer = (sorted(map(str, asof.asof_join(outcomes, s, ["line_no"]).collect())) for s in (snapshots, kept))
    assert whole == fewer


def test_without_outcomes_no_snapshot_is_kept(logs):
    outcomes, snapshots = logs
    assert asof.with_outcome(snapshots, outcomes.where("false")).count() == 0
