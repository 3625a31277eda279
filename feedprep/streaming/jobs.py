"""Streaming jobs over log lines as they arrive.

Every job reads a stream of line rows (``file_name``, ``line_no``,
``log_hour``, ``line``) from any streaming source and keeps its outputs in a
folder ``out`` with checkpoints under ``out/_checkpoints``, so a stopped job
restarts where it left off. No line is dropped for lateness: there is no
watermark, and the state (one row per pair, or per line key for
de-duplication) is kept by the state store.

Outputs written from ``foreachBatch`` are keyed by the micro-batch id (a
folder ``batch=<id>`` or a part of a maintained table), so a batch replayed
after a failure overwrites its own output instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedprep.operators import asof, extract, labels, resolve
from feedprep.plans.build import joinable_snapshots
from feedprep.plans.ingest import MaintainedTable
from feedprep.schema import EXAMPLE_COLUMNS, FEATURE_COLUMNS, LINE_KEY

LINE_SCHEMA = T.StructType([
    T.StructField("log_hour", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of line rows from Parquet files at ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ------------------------------------------------------- outcome resolution


def _resolved_table(spark: SparkSession, out: str) -> MaintainedTable:
    return MaintainedTable(spark, f"{out}/resolved", resolve.PAIR, "rank")


def resolve_outcome_stream(spark: SparkSession, lines: DataFrame, out: str,
                           available_now: bool = True) -> list[StreamingQuery]:
    """Keep ``out/resolved`` equal to the resolution of every outcome line seen so far."""
    parsed = extract.parse_outcomes(lines)
    valid = labels.label_outcomes(parsed.where(F.col("reason").isNull()))
    winners = valid.groupBy(*resolve.PAIR).agg(F.max(resolve.outcome_rank()).alias("rank"))
    table = _resolved_table(spark, out)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, f"{batch_id:09d}")

    resolved = winners.writeStream.outputMode("update").foreachBatch(merge).option(
        "checkpointLocation", f"{out}/_checkpoints/resolved")
    rejects = (parsed.where(F.col("reason").isNotNull()).dropDuplicates(LINE_KEY)
               .select(*extract.REJECT_COLUMNS).writeStream.format("parquet")
               .option("path", f"{out}/quarantine")
               .option("checkpointLocation", f"{out}/_checkpoints/quarantine"))
    return [_run(resolved, available_now), _run(rejects, available_now)]


def resolved_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """The current resolved outcome table of a resolution stream."""
    rows = _resolved_table(spark, out).current()
    return rows.select(*resolve.PAIR, "rank.label", "rank.timestamp", "rank.action")


# ---------------------------------------------------------- snapshot ingest


def snapshot_ingest_stream(spark: SparkSession, lines: DataFrame, out: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append typed snapshots to ``out/table`` and rejects to ``out/quarantine``, once per line."""
    unique = lines.dropDuplicates(LINE_KEY)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = extract.parse_snapshots(batch).persist()
        parsed.where(F.col("reason").isNull()).select(*extract.SNAPSHOT_COLUMNS).write.mode(
            "overwrite").parquet(f"{out}/table/batch={batch_id}")
        parsed.where(F.col("reason").isNotNull()).select(*extract.REJECT_COLUMNS).write.mode(
            "overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        parsed.unpersist()

    writer = unique.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoints/ingest")
    return _run(writer, available_now)


# ---------------------------------------------------------------- examples


def _example_table(spark: SparkSession, out: str) -> MaintainedTable:
    """Per pair, the example that the latest micro-batch with one of its lines gave; null if it has none."""
    return MaintainedTable(spark, f"{out}/examples", ["key_user_id", "key_item_id"], "rank")


def examples_stream(spark: SparkSession, outcome_lines: DataFrame, snapshot_lines: DataFrame,
                    out: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``out/examples`` equal to the examples of every line seen so far.

    Each micro-batch stores its outcome candidates and flattened snapshots
    (``out/outcomes``, ``out/snapshots``, one folder per batch), then
    recomputes the example of every pair the batch touched from all stored
    rows of those pairs, and adds these examples to the table as a small part
    of it, in which they replace the pairs' earlier ones. A pair whose latest
    snapshot turns out incomplete has no example any more.
    """
    both = (outcome_lines.withColumn("log", F.lit("outcomes"))
            .unionByName(snapshot_lines.withColumn("log", F.lit("snapshots"))))
    table = _example_table(spark, out)
    pair_keys = ["key_user_id", "key_item_id"]

    def stored(name: str, batch_id: int) -> DataFrame:
        return spark.read.parquet(f"{out}/{name}").where(F.col("batch") <= batch_id).drop("batch")

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        o = extract.parse_outcomes(batch.where(F.col("log") == "outcomes").drop("log"))
        s = extract.parse_snapshots(batch.where(F.col("log") == "snapshots").drop("log"))
        cand = labels.label_outcomes(o.where(F.col("reason").isNull())).select(
            F.col("user_id").alias("key_user_id"), F.col("item_id").alias("key_item_id"),
            resolve.outcome_rank().alias("rank"))
        cand.write.mode("overwrite").parquet(f"{out}/outcomes/batch={batch_id}")
        snaps = joinable_snapshots(s.where(F.col("reason").isNull()).select(*extract.SNAPSHOT_COLUMNS))
        snaps.write.mode("overwrite").parquet(f"{out}/snapshots/batch={batch_id}")
        o.where(F.col("reason").isNotNull()).select(*extract.REJECT_COLUMNS).unionByName(
            s.where(F.col("reason").isNotNull()).select(*extract.REJECT_COLUMNS)).write.mode(
            "overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        batch.unpersist()

        touched = (spark.read.parquet(f"{out}/outcomes/batch={batch_id}").select(*pair_keys)
                   .unionByName(spark.read.parquet(f"{out}/snapshots/batch={batch_id}").select(
                       F.col("user_key").alias("key_user_id"), F.col("item_key").alias("key_item_id")))
                   .distinct())
        outcomes = stored("outcomes", batch_id).join(touched, pair_keys, "left_semi")
        pairs = outcomes.groupBy(*pair_keys).agg(F.max("rank").alias("rank")).select(
            F.col("key_user_id").alias("user_id"), F.col("key_item_id").alias("item_id"),
            "rank.label", "rank.timestamp", "rank.action")
        snapshots = stored("snapshots", batch_id).join(
            touched.select(F.col("key_user_id").alias("user_key"), F.col("key_item_id").alias("item_key")),
            ["user_key", "item_key"], "left_semi")
        chosen = asof.asof_join(pairs, snapshots, order_columns=FEATURE_COLUMNS,
                                carry_columns=["complete", "snapshot_like_num", "file_name", "line_no"])
        fresh = chosen.where(F.col("snapshot.complete")).select(
            F.col("user_id").alias("key_user_id"), F.col("item_id").alias("key_item_id"),
            F.struct("label", *[F.col(f"snapshot.{c}").alias(c) for c in FEATURE_COLUMNS]).alias("example"))
        replaced = touched.join(fresh, pair_keys, "left")
        table.merge(replaced.select(*pair_keys, F.struct(F.lit(batch_id).cast("long").alias("batch"), "example").alias("rank")), f"{batch_id:09d}")

    writer = both.writeStream.foreachBatch(update).option("checkpointLocation", f"{out}/_checkpoints/examples")
    return _run(writer, available_now)


def current_examples(spark: SparkSession, out: str) -> DataFrame:
    """The current example table of an example stream (label and 22 features)."""
    rows = _example_table(spark, out).current().where("rank.example is not null")
    return rows.select("rank.example.*").select(*EXAMPLE_COLUMNS)


def snapshot_table(spark: SparkSession, out: str) -> DataFrame:
    """The typed snapshot table of an ingest stream."""
    return spark.read.parquet(f"{out}/table").drop("batch")


def snapshot_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/quarantine").drop("batch")


__all__ = ["line_stream", "resolve_outcome_stream", "resolved_outcomes", "snapshot_ingest_stream",
           "examples_stream", "current_examples", "snapshot_table", "snapshot_quarantine"]
