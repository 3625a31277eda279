"""The example pipeline against its DuckDB statement, on the landed tables."""

import os

import pytest

from feedprep import jobs
from feedprep import jobs_sql as Q
from tests.conftest import multiset

CASES = [
    ("outcome_extract", Q.OUTCOME_EXTRACT_SQL),
    ("outcome_rejects", Q.OUTCOME_REJECTS_SQL),
    ("snapshot_rejects", Q.SNAPSHOT_REJECTS_SQL),
    ("snapshot_extract", Q.SNAPSHOT_EXTRACT_SQL),
    ("resolve_outcomes", Q.RESOLVE_OUTCOMES_SQL),
    ("asof_join", Q.ASOF_JOIN_SQL),
    ("completeness_guard", Q.COMPLETENESS_GUARD_SQL),
    ("examples_from_logs", Q.EXAMPLES_FROM_LOGS_SQL),
    ("train_examples", Q.TRAIN_EXAMPLES_SQL),
    ("test_examples", Q.TEST_EXAMPLES_SQL),
    ("log_scan", Q.LOG_SCAN_SQL),
    ("hourly_range_scan", Q.HOURLY_RANGE_SCAN_SQL),
    ("union_hours", Q.UNION_HOURS_SQL),
    ("drop_noise_lines", Q.DROP_NOISE_LINES_SQL),
    ("missing_hours", Q.MISSING_HOURS_SQL),
    ("time_split", Q.TIME_SPLIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, data_dir, folder, name, sql):
    root = os.path.join(data_dir, folder)
    if not os.path.exists(root):
        pytest.skip(f"no {folder} tables")
    got = getattr(jobs, name)(spark, root)
    con = duck(root)
    columns = ", ".join(f'"{c}"' for c in got.columns)
    want = con.sql(f"SELECT {columns} FROM ({sql})").fetchall()
    assert multiset(got.collect()) == multiset(want)
