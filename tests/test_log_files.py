"""Raw gzip log files become line tables; damaged files are reported; the scheduled job gives the same examples."""

import datetime as dt
import gzip
import os
import tempfile

from feedprep import jobs
from feedprep.models import train as TR
from feedprep.operators import reports
from feedprep.sources import log_files as LF
from feedprep.sources.hourly import HourRange
from tests.conftest import multiset

HOUR = "dt=20250317/2025031705"


def test_lines_of_intact_files_and_report_of_damaged_ones(spark):
    # made-up files, some deliberately damaged
    whole = gzip.compress("a \r\n\nb\rü".encode()) + gzip.compress(b"c\n")
    files = spark.createDataFrame([
        (f"{HOUR}-outcomes-n0.log.gz", whole), (f"{HOUR}-outcomes-n0.log.gz", whole),
        (f"{HOUR}-outcomes-n1.log.gz", gzip.compress(b"lost\n" * 1000)[:-9]), (f"{HOUR}-outcomes-n2.log.gz", b""),
        (f"{HOUR}-outcomes-n3.log.gz", None), ("dt=20250317/2025031799-outcomes-n0.log.gz", whole),
        ("dt=20250317/latest.log.gz", whole)], "file_name string, content binary")
    got = sorted((r.file_name[-7], r.line_no, r.line) for r in LF.log_lines(files).collect())
    assert [(n, line) for _, n, line in got] == [(1, "a "), (2, ""), (3, "b"), (4, "üc")]
    hour = int(dt.datetime(2025, 3, 17, 5, tzinfo=dt.timezone.utc).timestamp())
    assert LF.log_lines(files).selectExpr("unix_timestamp(log_hour) = %d as right" % hour).distinct().collect() == [(True,)]
    assert sorted((r.file_name[-9:], r.reason) for r in LF.damaged_files(files).collect()) == [
        ("n0.log.gz", "no_hour"), ("n1.log.gz", "not_readable"), ("n3.log.gz", "not_readable"), ("st.log.gz", "no_hour")]


def test_scheduled_build_equals_explicit_hours_and_folder_of_files(spark, data_dir):
    root, out = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="build-")
    got = multiset(jobs.scheduled_build(spark, root, out=out).collect())
    given = jobs.train_test_build(spark, f"{out}/logs", jobs.RunWindows("2025031814", 24, "2025031815", 1))
    assert got == multiset(given.collect())
    assert spark.read.parquet(f"{out}/split_sizes").count() == 2
    assert spark.read.parquet(f"{out}/logs/damaged_files").columns == ["log", "file_name", "reason"]


def test_files_in_a_folder_skip_missing_hours(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    os.makedirs(f"{folder}/dt=20250317")
    with gzip.open(f"{folder}/{HOUR}-outcomes-n0.log.gz", "wb") as file:
        file.write(b"x\ny\n")
    files = LF.files_in_folder(spark, folder, "outcomes", HourRange("2025031706", 3))
    assert [(r.file_name, r.line_no, r.line) for r in LF.log_lines(files).orderBy("line_no").collect()] == [
        (f"{HOUR}-outcomes-n0.log.gz", 1, "x"), (f"{HOUR}-outcomes-n0.log.gz", 2, "y")]
    assert LF.files_in_folder(spark, folder, "snapshots", HourRange("2025031706", 3)).count() == 0


def test_largest_keys_and_shares(spark):
    hours = [dt.datetime(2025, 3, 1, h, tzinfo=dt.timezone.utc) for h in (1, 2)]
    rows = spark.createDataFrame([("o", hours[0], 1, 5, "f"), ("o", hours[0], 1, 6, "f"), ("o", hours[0], 2, 5, "f"), ("o", hours[1], 2, 5, "g")],
                                 "log string, log_hour timestamp, user_id long, item_id long, file_name string")
    top = reports.largest_keys(reports.rows_per_key(rows), top=1).collect()
    found = {(r.period, r.kind): (r.user_id, r.item_id, r.file_name, r.rows, r.share) for r in top}
    assert len(found) == 12
    assert found["all", "user"] == (1, None, None, 2, 0.5)  # a tie goes to the smaller id
    assert found["all", "pair"] == (2, 5, None, 2, 0.5)
    assert found["2025030101", "file"] == (None, None, "f", 3, 1.0)


def test_calibration_by_tenths(spark):
    scored = spark.createDataFrame([(i % 2, 0.01 + i / 25) for i in range(20)] + [(1, 0.97)] * 20, "label int, probability double")
    got = {r.decile: (r.rows, r.positives, round(r.predicted, 6)) for r in TR.calibration_frame(scored).collect()}
    assert got == {**{d: (4, 2, round(0.01 + (4 * d - 2.5) / 25, 6)) for d in range(1, 6)}, 6: (20, 20, 0.97)}
