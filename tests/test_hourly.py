"""Hour arithmetic, run windows and reading raw hourly log files."""

import gzip
import os
import tempfile
import warnings

from feedprep.sources.hourly import HourRange, RunWindows, read_log_files


def test_hours_count_back_across_days():
    assert HourRange("2019042201", 3).hour_names() == ["2019042201", "2019042200", "2019042123"]


def test_default_windows_and_warnings():
    import datetime as dt

    w = RunWindows.from_clock(dt.datetime(2019, 4, 22, 12, 5, tzinfo=dt.timezone.utc))
    assert (w.train.hour_names()[-1], w.train.end) == ("2019042110", "2019042209")
    assert (w.test.end, w.snapshot.hour_names()[-1], w.snapshot.end) == ("2019042210", "2019042110", "2019042210")
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        assert w.check() == []
    overlapping = RunWindows("2019042210", 24, "2019042210", 1)
    with warnings.catch_warnings(record=True):
        warnings.simplefilter("always")
        assert "train and test windows overlap" in overlapping.check()


def test_frame_has_day_and_hour_names(spark):
    rows = HourRange("2025030201", 3).frame(spark).orderBy("back").collect()
    assert [(r.back, r.dt, r.hour) for r in rows] == [
        (0, "20250302", "2025030201"), (1, "20250302", "2025030200"), (2, "20250301", "2025030123")]


def test_read_log_files_skips_missing_hours(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    for hour, lines in [("2025030300", ["a {", "b"]), ("2025030302", ["c", "", "d {"])]:
        folder = os.path.join(root, f"dt={hour[:8]}")
        os.makedirs(folder, exist_ok=True)
        with gzip.open(os.path.join(folder, f"{hour}-outcomes-n000.log.gz"), "wt") as f:
            f.write("\n".join(lines) + "\n")
    rows = read_log_files(spark, root, "outcomes", HourRange("2025030302", 3)).orderBy("file_name", "line_no").collect()
    assert [(r.file_name, r.line_no, r.line) for r in rows] == [
        ("dt=20250303/2025030300-outcomes-n000.log.gz", 1, "a {"),
        ("dt=20250303/2025030300-outcomes-n000.log.gz", 2, "b"),
        ("dt=20250303/2025030302-outcomes-n000.log.gz", 1, "c"),
        ("dt=20250303/2025030302-outcomes-n000.log.gz", 2, ""),
        ("dt=20250303/2025030302-outcomes-n000.log.gz", 3, "d {"),
    ]
    assert {r.log_hour.hour for r in rows} == {0, 2}
    assert read_log_files(spark, root, "outcomes", HourRange("2025030401", 2)).count() == 0
