"""Session helpers: time zone, shared work folder, recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings the jobs are designed around. AQE re-plans joins at runtime
# (size-checked broadcast of small sides, skew splitting, partition
# coalescing); UTC keeps hour arithmetic free of daylight-saving jumps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # rows that hold whole files reach Python workers a few at a time
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # the default timestamp encoding has no statistics, so a filter on hours could not skip row groups
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # from_json returns the fields it could read when another field has the wrong type
    "spark.sql.json.enablePartialResults": "true",
    # an object that repeats a key is still well-formed; the last value counts
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Java never compiles a method of more bytecode than this, so a long select would run many times slower in one piece
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs assume (all are session-level)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and model files.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset and Spark
    runs in local mode (tests, a laptop), a fresh temporary folder is created
    and registered as the checkpoint folder; on a cluster an unset value is an
    error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) for job outputs"
        )
    folder = tempfile.mkdtemp(prefix="feedprep-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty output folder for one run of job ``name`` under the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop-compatible URI)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The existing paths that match the Hadoop glob ``pattern``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return [status.getPath().toString() for status in found or []]


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """True when the Hadoop glob ``pattern`` matches at least one path."""
    return bool(glob_paths(spark, pattern))
