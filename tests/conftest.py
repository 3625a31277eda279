import collections
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedprep-test-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float) and v != v:
        return "nan"
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    return v


def multiset(rows):
    """Rows as a multiset of plain tuples, for order-free comparison."""
    return collections.Counter(tuple(_plain(v) for v in r) for r in rows)


@pytest.fixture(scope="session")
def duck():
    import duckdb

    def connect(root):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in ["outcome_lines", "snapshot_lines", "example_lines"]:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
        return con

    return connect
