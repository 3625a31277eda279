"""Hourly ingest, hourly merges and streams give the batch results, across reruns and restarts."""

import tempfile

from pyspark.sql import functions as F

from feedprep import jobs
from feedprep.operators import extract, labels, resolve
from feedprep.plans import ingest as ING
from feedprep.sources.tables import read_log
from feedprep.streaming import jobs as ST
from tests.conftest import multiset
from tests.lines import line_table, outcome, snapshot


def _root(data_dir):
    return f"{data_dir}/sf0.001"


def test_ingest_rerun_and_resume(spark, data_dir):
    root = _root(data_dir)
    lines = read_log(spark, root, "outcomes")
    hours = ING.present_hours(lines)
    job = ING.HourlyIngest(spark, "outcomes", tempfile.mkdtemp(prefix="ingest-"))
    job.run(lines, hours, stop_after=9)  # stopped part-way
    assert job.done_hours() == set(hours[:9])
    job.run(lines, hours)                # resumed
    job.ingest(lines, hours[:5])         # hours processed again
    job.ingest(lines, hours[7:8])
    want = jobs.outcome_extract(spark, root)
    assert multiset(job.records().collect()) == multiset(want.collect())
    assert multiset(job.quarantine().collect()) == multiset(jobs.outcome_rejects(spark, root).collect())


def test_merged_tables_equal_batch_results(spark, data_dir):
    root = _root(data_dir)
    out = tempfile.mkdtemp(prefix="merge-")
    got = jobs.resolved_outcome_upsert(spark, root, out=out)
    assert multiset(got.collect()) == multiset(jobs.resolve_outcomes(spark, root).collect())
    again = jobs.resolved_outcome_upsert(spark, root, out=out)  # nothing new: unchanged
    assert multiset(again.collect()) == multiset(got.collect())
    latest = jobs.latest_snapshot_upsert(spark, root, out=tempfile.mkdtemp(prefix="merge-"))
    times = {(r.user_key, r.item_key): r.snapshot_ts for r in jobs.latest_snapshot(spark, root).collect()}
    assert {(r.user_key, r.item_key): r.snapshot_ts for r in latest.collect()} == times


def test_merges_in_small_parts(spark):
    # invented ranks; parts come together after every second merge
    table = ING.MaintainedTable(spark, tempfile.mkdtemp(prefix="merge-"), ["k"], "rank", parts_per_base=2)
    assert table.current() is None and table.merged() == set()
    best = {}
    for n, rows in enumerate([[(1, 5), (1, 7), (2, 1)], [(2, 3), (3, None)], [], [(1, 6), (2, 9)], [(4, 0)]]):
        frame = spark.createDataFrame(rows, "k int, v int").selectExpr("k", "struct(v) AS rank")
        for _ in range(1 + n % 2):  # some twice
            table.merge(frame, f"p{n}")
        for k, v in rows:
            best[k] = max(best.get(k, -1), -1 if v is None else v)
        found = {r["k"]: r["rank"]["v"] for r in table.current().collect()}
        assert found == {k: None if v == -1 else v for k, v in best.items()}
    assert table.merged() == {"p0", "p1", "p2", "p3", "p4"}


def test_merging_hours_goes_on_after_a_stop(spark, data_dir):
    lines = read_log(spark, _root(data_dir), "outcomes").where("log_hour < '2025-03-04'")
    table = ING.MaintainedTable(spark, tempfile.mkdtemp(prefix="merge-"), resolve.PAIR, "rank", parts_per_base=5)

    def ranked(some):
        return labels.label_outcomes(extract.outcome_extract(some)).withColumn("rank", resolve.outcome_rank())

    hours = ING.present_hours(lines)
    table.merge_hours(lines, ranked, stop_after=7)
    assert table.merged() == set(hours[:7])
    table.merge_hours(lines, ranked)
    assert table.merged() == set(hours)
    want = resolve.resolve_outcomes(labels.label_outcomes(extract.outcome_extract(lines)))
    found = table.current().select(*resolve.PAIR, "rank.label", "rank.timestamp", "rank.action")
    assert multiset(found.collect()) == multiset(want.select(found.columns).collect())


def _split_into_files(spark, root, table, parts):
    """Copy a line table into several files by hour, as a stream would receive it."""
    folder = tempfile.mkdtemp(prefix="lines-")
    df = spark.read.parquet(f"{root}/{table}.parquet")
    buckets = F.floor(F.dayofyear("log_hour") * parts / 400).alias("part")
    for part in sorted(r.part for r in df.select(buckets).distinct().collect()):
        df.where(buckets == part).coalesce(1).write.parquet(f"{folder}/part={part:03d}")
    return folder


def test_outcome_stream_over_batches_and_restart(spark, data_dir):
    root = _root(data_dir)
    src = _split_into_files(spark, root, "outcome_lines", 6)
    out = tempfile.mkdtemp(prefix="stream-")
    for q in ST.resolve_outcome_stream(spark, ST.line_stream(spark, f"{src}/*", files_per_batch=1), out):
        q.awaitTermination()
    for q in ST.resolve_outcome_stream(spark, ST.line_stream(spark, f"{src}/*", files_per_batch=1), out):
        q.awaitTermination()  # a restart with nothing new
    assert multiset(ST.resolved_outcomes(spark, out).collect()) == multiset(jobs.resolve_outcomes(spark, root).collect())
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert multiset(quarantine.collect()) == multiset(jobs.outcome_rejects(spark, root).collect())


def test_example_stream_over_batches(spark, data_dir):
    root = _root(data_dir)
    o = _split_into_files(spark, root, "outcome_lines", 4)
    s = _split_into_files(spark, root, "snapshot_lines", 4)
    out = tempfile.mkdtemp(prefix="stream-")
    ST.examples_stream(spark, ST.line_stream(spark, f"{o}/*", 1), ST.line_stream(spark, f"{s}/*", 1),
                       out).awaitTermination()
    assert multiset(ST.current_examples(spark, out).collect()) == multiset(jobs.examples_from_logs(spark, root).collect())


def test_a_later_incomplete_snapshot_takes_the_example_away(spark):
    # invented lines in three batches; the second one leaves the pair (1, 10) without a usable snapshot
    logs, out = {name: tempfile.mkdtemp(prefix=f"{name}-") for name in ("outcomes", "snapshots")}, tempfile.mkdtemp(prefix="stream-")
    batches = [([outcome(1, 10, "like", 200), outcome(2, 10, "like", 200)], [snapshot(1, 10, 100, 3), snapshot(2, 10, 100, 4)], {(1, 3), (2, 4)}),
               ([], [snapshot(1, 10, 150, 5, recording=False)], {(2, 4)}),
               ([outcome(1, 10, "like", 120)], [snapshot(1, 10, 160, 6), snapshot(2, 10, 250, 7)], {(1, 6), (2, 4)})]
    for n, (outcomes, snapshots, expected) in enumerate(batches):
        line_table(spark, outcomes, f"outcomes-{n}").write.parquet(f"{logs['outcomes']}/{n}")
        line_table(spark, snapshots, f"snapshots-{n}").write.parquet(f"{logs['snapshots']}/{n}")
        ST.examples_stream(spark, *(ST.line_stream(spark, f"{folder}/*") for folder in logs.values()), out).awaitTermination()
        assert {(r.user_id, r.like_num) for r in ST.current_examples(spark, out).collect()} == expected


def test_snapshot_stream(spark, data_dir):
    root = _root(data_dir)
    s = _split_into_files(spark, root, "snapshot_lines", 3)
    out = tempfile.mkdtemp(prefix="stream-")
    ST.snapshot_ingest_stream(spark, ST.line_stream(spark, f"{s}/*", 1), out).awaitTermination()
    assert multiset(ST.snapshot_table(spark, out).collect()) == multiset(jobs.snapshot_extract(spark, root).collect())
