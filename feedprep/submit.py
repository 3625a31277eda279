"""The scheduled batch job for ``spark-submit``: both example splits from a folder of raw hourly gzip logs.

    spark-submit --py-files feedprep.zip feedprep/submit.py LOGS OUT [END_TIME [HOURS [TEST_TIME [TEST_HOURS]]]]

Times are hours as YYYYMMDDHH (UTC). Without them the train window ends 130 minutes ago and the test window 70 minutes
ago, with 24 hours and one hour.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from feedprep.plans.run import run_from_files
from feedprep.session import configure
from feedprep.sources.hourly import RunWindows
from feedprep.sources.log_files import files_in_folder


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Build train and test examples from raw hourly logs.")
    parser.add_argument("logs", help="folder with dt=YYYYMMDD/YYYYMMDDHH-<log>-<node>.log.gz")
    parser.add_argument("out", help="folder of this run; a rerun replaces its contents")
    parser.add_argument("end_time", nargs="?", help="last train hour")
    parser.add_argument("hours", nargs="?", type=int, default=24)
    parser.add_argument("test_time", nargs="?", help="last test hour")
    parser.add_argument("test_hours", nargs="?", type=int, default=1)
    given = parser.parse_args(arguments)
    windows = RunWindows.from_clock(dt.datetime.now(dt.timezone.utc), given.hours, given.test_hours).ending(given.end_time, given.test_time)
    spark = configure(SparkSession.builder.appName("feedprep-examples").getOrCreate())
    files = {log: files_in_folder(spark, given.logs, log, hours)
             for log, hours in (("outcomes", windows.train), ("snapshots", windows.snapshot))}
    files["outcomes"] = files["outcomes"].union(files_in_folder(spark, given.logs, "outcomes", windows.test))
    run_from_files(spark, files, windows, given.out)


if __name__ == "__main__":
    main()
