"""Values at the edge of the reading rules, overwrites that end up empty, and reports of a run; lines are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedprep import jobs
from feedprep.models.train import auc_frame
from feedprep.operators import extract
from feedprep.plans.ingest import HourlyIngest
from feedprep.schema import EXAMPLE_FIELDS
from feedprep.session import configure, path_exists, run_dir
from feedprep.sources import example_csv as CSV

LINE = "1,2251799814268211,IN,MH,7,0,0,False,1009505777,en,2251815105193833,1,B,0,50000178,700031,20,13,0,2,44,5,50"
HOUR = dt.datetime(2025, 3, 10, 5)


def _outcomes(spark, lines):
    return spark.createDataFrame([(HOUR, "f", i, text) for i, text in enumerate(lines)], "log_hour timestamp, file_name string, line_no long, line string")


def _event(**fields):
    return json.dumps({"user_id": 7, "item_id": 8, "action": "duration", "timestamp": 1741583000, "duration": 100, "play_time": 50} | fields)


def test_long_quoted_fields_and_many_quotes(spark):
    lines = [LINE.replace(",MH,", ',"' + "x" * 100_000 + '",'), LINE.replace(",MH,", ',"' + '""' * 5_000 + '",'), LINE + "\r"]
    rows = spark.createDataFrame([("train", "f", i, text) for i, text in enumerate(lines)], "split string, file_name string, line_no long, line string")
    valid = {r["line_no"]: r["user_province"] for r in CSV.example_csv_scan(rows).collect()}
    assert valid == {0: "x" * 100_000, 1: '"' * 5_000}
    assert [(r["line_no"], r["reason"]) for r in CSV.example_rejects(rows).collect()] == [(2, "bad_value")]


def test_sink_keeps_line_breaks_and_quotes(spark):
    values = [1, 5, 'a"b', "x\r\ny,\nz", 1, 2, 3, True, 9, "en", 4, 0, "", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]
    schema = ", ".join(f"{n} {'string' if isinstance(v, str) else t.simpleString()}" for (n, t), v in zip(EXAMPLE_FIELDS, values, strict=True))
    folder = run_dir(spark, "sink")
    CSV.write_examples(spark.createDataFrame([tuple(values), tuple(values)], schema), folder)
    back = CSV.example_csv_scan(CSV.read_example_folder(spark, folder)).collect()
    assert [list(r)[3:] for r in back] == [[str(v) if v is True else v for v in values]] * 2


def test_numbers_and_ids_are_whole_texts(spark):
    configure(spark)
    lines = [_event(), _event(duration="220d"), _event(duration="NaN"), _event(user_id="7\n"), _event(duration="1e2"),
             _event()[:-1] + ', "page": 1, "page": 2}']
    parsed = {r["line_no"]: r["reason"] for r in extract.parse_outcomes(_outcomes(spark, lines)).collect()}
    assert [parsed[i] is None for i in range(6)] == [True, False, False, False, True, True]


def test_an_extreme_time_does_not_stop_the_lag_report(spark):
    folder = run_dir(spark, "lags")
    _outcomes(spark, [_event(timestamp=-(2**63)), _event(timestamp=int(HOUR.replace(tzinfo=dt.timezone.utc).timestamp()) - 1)]).write.parquet(f"{folder}/outcome_lines.parquet")
    _outcomes(spark, ["noise"]).write.parquet(f"{folder}/snapshot_lines.parquet")
    lags = {r["lag_hours"]: r["rows"] for r in jobs.late_arrivals(spark, folder).collect()}
    assert lags[1] == 1 and len(lags) == 2


def test_an_hour_that_lands_again_with_noise_ends_up_empty(spark):
    job = HourlyIngest(spark, "outcomes", run_dir(spark, "ingest"))
    job.ingest(_outcomes(spark, [_event()]), ["2025031005"])
    assert job.records().count() == 1
    job.ingest(_outcomes(spark, ["heartbeat"]), ["2025031005"])
    assert job.records().count() == 0


def test_run_stores_split_sizes_and_backfill_has_every_folder(spark, data_dir):
    root, out = f"{data_dir}/sf0.001", run_dir(spark, "run")
    built = jobs.train_test_build(spark, root, out=out).groupBy("split").agg(F.count("*"), F.sum("label")).collect()
    assert {tuple(r) for r in built} == {tuple(r) for r in spark.read.parquet(f"{out}/split_sizes").collect() if r["rows"]}
    out = run_dir(spark, "backfill")
    for run, split, rows, _ in jobs.example_backfill(spark, root, out=out).collect():
        assert path_exists(spark, f"{out}/run={run}/split={split}")
        assert spark.read.text(f"{out}/run={run}/split={split}").count() == rows


def test_auc_of_one_class_is_null(spark):
    assert auc_frame(spark.createDataFrame([(0.5, 1), (0.6, 1)], "probability double, label int")).first()["auc"] is None
    assert auc_frame(spark.createDataFrame([(0.5, 1), (0.6, 0), (0.5, 0)], "probability double, label int")).first()["auc"] == pytest.approx(0.25)
