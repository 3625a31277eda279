"""Model checks: exact first step, gradients, planted signal, resume and scoring laws."""

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedprep import jobs
from feedprep.models import train as T


def test_first_ftrl_step_matches_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {r.slot: (r.examples, r.gradient, r.weight) for r in jobs.linear_fit_first_step(spark, root).collect()}
    rows = jobs.wide_features(spark, root).join(
        jobs.example_csv_scan(spark, root).select("file_name", "line_no", "split"), ["file_name", "line_no"]
    ).where("split = 'train'").collect()
    want = {}
    for r in rows:
        for slot in [-1, *r.wide_slots]:
            n, g = want.get(slot, (0, 0.0))
            want[slot] = (n + 1, g + 0.5 - r.label)
    assert set(got) == set(want)
    for slot, (n, g) in want.items():
        assert got[slot][0] == n and got[slot][1] == pytest.approx(g)
        assert got[slot][2] == pytest.approx(-0.01 * g / math.sqrt(0.1 + g * g))


def _tiny_batch(rng, rows=6, dims=(2, 3)):
    return {
        "label": rng.integers(0, 2, rows).astype(float),
        "slots": rng.integers(0, 20, (rows, 3)), "mask": np.ones((rows, 3), dtype=bool),
        "dense": rng.normal(size=(rows, 4)),
        "buckets": rng.integers(0, 5, (rows, len(dims))),
        "initial": rng.normal(size=(rows, sum(dims))),
    }


def _planted(spark, n=6000):
    """Made-up examples: label is 1 exactly when the grade is 'A' or the song source is 12."""
    rng = np.random.default_rng(3)
    rows = []
    grades = ["A++", "A+", "A", "B", "C", "D"]
    for i in range(n):
        grade, src = grades[rng.integers(0, 6)], int(rng.choice([1, 12, 20, 99]))
        label = int(grade == "A" or src == 12)
        rows.append(("train" if i < n * 0.8 else "test", "f", i, label, int(rng.integers(1, 500)), "IN", "MH",
                     1, 1, 1, "True", int(rng.integers(1, 300)), "en", 0, 1, grade, 1, 5, 6, src, 3,
                     0, 0, int(rng.integers(0, 5000)), 0, 200))
    from feedprep.sources.example_csv import SCAN_COLUMNS_PREFIX
    from feedprep.schema import CSV_EXAMPLE_FIELDS

    schema = ", ".join(["split string", "file_name string", "line_no bigint"] +
                       [f"{n} {t.simpleString()}" for n, t in CSV_EXAMPLE_FIELDS])
    assert SCAN_COLUMNS_PREFIX == ["split", "file_name", "line_no"]
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("linear,network", [(True, True), (True, False), (False, True)])
def test_learns_a_planted_signal(spark, linear, network):
    encoded = T.encode_for_model(_planted(spark), keep=["split", "file_name", "line_no"])
    folder = tempfile.mkdtemp(prefix="fit-")
    encoded.write.parquet(f"{folder}/enc")
    encoded = spark.read.parquet(f"{folder}/enc")
    settings = T.FitSettings(linear=linear, network=network, epochs=10, batch_size=128)
    model = T.fit(spark, encoded.where("split = 'train'"), f"{folder}/model", settings=settings)
    scored = T.score(spark, model, encoded.where("split = 'test'"))
    auc = T.auc_frame(scored).first().auc
    assert auc > 0.9  # chance is 0.5
    assert scored.where((F.col("probability") <= 0) | (F.col("probability") >= 1) | F.isnan("probability")).count() == 0


def test_resume_matches_uninterrupted_run_and_scores_ignore_order(spark):
    encoded = T.encode_for_model(_planted(spark, 3000), keep=["split", "file_name", "line_no"])
    folder = tempfile.mkdtemp(prefix="resume-")
    encoded.write.parquet(f"{folder}/enc")
    encoded = spark.read.parquet(f"{folder}/enc")
    train, test = encoded.where("split = 'train'"), encoded.where("split = 'test'")
    settings = T.FitSettings(epochs=3, batch_size=256)
    whole = T.fit(spark, train, f"{folder}/a", settings=settings)
    T.fit(spark, train, f"{folder}/b", settings=settings, stop_after=1)
    resumed = T.fit(spark, train, f"{folder}/b", settings=settings)
    a = {r.line_no: r.probability for r in T.score(spark, whole, test).collect()}
    b = {r.line_no: r.probability for r in T.score(spark, resumed, test).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-6 * abs(a[k]) for k in a)
    shuffled = {r.line_no: r.probability for r in T.score(spark, T.load(spark, f"{folder}/a"),
                                                           test.repartition(3).orderBy(F.rand(5))).collect()}
    assert shuffled == a


def test_a_model_left_as_a_table_gives_the_same_results(spark):
    encoded = T.encode_for_model(_planted(spark, 3000), keep=["split", "file_name", "line_no"])
    folder = tempfile.mkdtemp(prefix="table-")
    encoded.write.parquet(f"{folder}/enc")
    encoded = spark.read.parquet(f"{folder}/enc")
    T.fit(spark, encoded.where("split = 'train' and line_no < 1000"), f"{folder}/m", settings=T.FitSettings(epochs=2, batch_size=256))
    whole, table = T.load(spark, f"{folder}/m"), T.load(spark, f"{folder}/m", most_values=1000)
    assert whole.table is None and table.table and len(table.state["linear"][0]) == 1 and "emb0" not in table.state
    for use in (T.score, T.trained_vectors):
        expected, got = ({r.line_no: r for r in use(spark, m, encoded).collect()} for m in (whole, table))
        assert len(got) == 3000 and got == expected  # also ids that training never met
        assert use(spark, table, encoded.where("false")).count() == 0
    with pytest.raises(ValueError):
        T.fit(spark, encoded, f"{folder}/further", start=table)


def test_steps_cover_whole_batches_whatever_the_number_of_tasks(spark):
    encoded = T.encode_for_model(_planted(spark, 1500))
    folder = tempfile.mkdtemp(prefix="tasks-")
    encoded.write.parquet(f"{folder}/enc")
    encoded = spark.read.parquet(f"{folder}/enc")
    models = {tasks: T.fit(spark, encoded, f"{folder}/{tasks}", settings=T.FitSettings(epochs=2, batch_size=400, rows_per_task=400 // tasks)) for tasks in (1, 4)}
    one, four = models[1].state, models[4].state
    assert one["adam_t"] == four["adam_t"] == 2 * 4  # 1500 rows make four batches, the last one short
    for name, weights in one["dense"].items():
        assert np.allclose(weights, four["dense"][name], rtol=1e-6, atol=1e-9)
    for block in ("linear", "emb0", "emb4"):
        assert np.array_equal(one[block][0], four[block][0]) and np.allclose(one[block][1], four[block][1], rtol=1e-5, atol=1e-9)


def test_parameters_are_averaged_over_the_trainers_that_met_them(spark):
    parts = spark.createDataFrame([
        (0, True, "linear", 5, [1.0, 2.0]), (1, True, "linear", 5, [3.0, 6.0]), (1, False, "linear", 6, [0.0, 0.0]), (0, True, "linear", 6, [7.0, 8.0]),
        (1, False, "linear", 7, [4.0, 4.0])], T.TRAINER_SCHEMA)
    assert {r["key"]: r["values"] for r in T._averaged(parts).collect()} == {5: [2.0, 4.0], 6: [7.0, 8.0], 7: [4.0, 4.0]}


def test_training_needs_only_the_compact_encoding(spark):
    examples = _planted(spark, 200)
    compact = T.encode_for_training(examples)
    assert not {"dense_part", "embedding_part"} & set(compact.columns)
    whole, small = ({r["position"]: r for r in T.training_rows(rows, 7, ["file_name", "line_no"]).collect()}
                    for rows in (T.encode_for_model(examples), compact))
    assert len(small) == 200 and small == whole


def test_parameters_sent_for_scores_are_shared_and_freed(spark):
    encoded = T.encode_for_model(_planted(spark, 300))
    model = T.fit(spark, encoded, f"{tempfile.mkdtemp(prefix='sent-')}/m", settings=T.FitSettings(epochs=1, batch_size=256))
    first = T.score(spark, model, encoded)
    sent = list(model.sent)
    assert sent and first.count() == T.score(spark, model, encoded).count() == 300 and model.sent == sent
    model.release()
    assert not model.sent and T.score(spark, model, encoded).count() == 300


def test_parameters_reach_the_tasks_in_pieces(spark, monkeypatch):
    rows = spark.range(-1, 99).select(F.lit("linear").alias("block"), F.col("id").alias("key"), F.array(F.col("id") * 1.0, F.lit(0.0), F.lit(0.1)).alias("values"))
    monkeypatch.setattr(T, "PIECE_VALUES", 70)
    pieces = T._broadcast(rows, 300)
    assert len(pieces) == 5 and max(len(p.value) for p in pieces) < 30
    keys, values = T._sent_state(pieces)["linear"]
    assert keys.tolist() == values[:, 0].tolist() == list(range(-1, 99))
    with pytest.raises(ValueError):
        T._broadcast(rows, 299)


def test_ranking_quality_on_exported_examples(spark, data_dir):
    """Whole trainings on some 23,000 examples: the network alone with three starts, and both parts together."""
    folder = tempfile.mkdtemp(prefix="quality-")
    T.encode_for_model(jobs.example_csv_scan(spark, f"{data_dir}/sf0.1"), keep=["split", "file_name", "line_no"]).write.parquet(f"{folder}/enc")
    encoded = spark.read.parquet(f"{folder}/enc")
    for linear, seed, least in [(False, 7, 0.66), (False, 11, 0.66), (False, 3, 0.66), (True, 7, 0.67)]:
        model = T.fit(spark, encoded.where("split = 'train'"), f"{folder}/{linear}-{seed}", settings=T.FitSettings(linear=linear, seed=seed))
        assert T.auc_frame(T.score(spark, model, encoded.where("split = 'test'"))).first().auc >= least, (linear, seed)


def test_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (0, 0.5)], "label int, probability double")
    row = T.auc_frame(df).first()
    # pairs (pos, neg): 0.9 vs 0.9 tie, 0.9 > 0.5, 0.9 > 0.1, 0.5 < 0.9, 0.5 = 0.5 tie, 0.5 > 0.1
    assert (row.rows, row.positives) == (5, 2)
    assert row.auc == pytest.approx((0.5 + 1 + 1 + 0 + 0.5 + 1) / 6)
