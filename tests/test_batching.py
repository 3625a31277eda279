"""Shuffle, epochs and mini-batches: permutation and batch laws."""

from pyspark.sql import functions as F

from feedprep.operators import batching as BT


def _rows(spark, n):
    return spark.range(n).select(F.lit("f").alias("file_name"), F.col("id").alias("line_no"))


def test_shuffle_is_a_reproducible_permutation(spark):
    rows = _rows(spark, 5000)
    a = {r.line_no: r.position for r in BT.seeded_shuffle(rows, 7, 0, buckets=16).collect()}
    b = {r.line_no: r.position for r in BT.seeded_shuffle(rows.repartition(7).orderBy(F.rand(1)), 7, 0, buckets=16).collect()}
    c = {r.line_no: r.position for r in BT.seeded_shuffle(rows, 8, 0, buckets=16).collect()}
    assert sorted(a.values()) == list(range(1, 5001))
    assert a == b and a != c


def test_minibatch_laws(spark):
    rows = _rows(spark, 12_345)
    out = BT.minibatch_assign(rows, epochs=3, shards=4, batch_size=1000, seed=7, buckets=8)
    assert out.count() == 3 * 12_345
    shard_per_row = out.groupBy("line_no").agg(F.countDistinct("shard").alias("n"))
    assert shard_per_row.where("n != 1").count() == 0
    sizes = out.groupBy("epoch", "shard", "batch_id").count()
    last = sizes.groupBy("epoch", "shard").agg(F.max("batch_id").alias("last"))
    joined = sizes.join(last, ["epoch", "shard"])
    assert joined.where("batch_id < last AND count != 1000").count() == 0
    assert joined.where("batch_id = last AND (count < 1 OR count > 1000)").count() == 0
    ids = sizes.groupBy("epoch", "shard").agg(F.count("*").alias("n"), F.max("batch_id").alias("m"))
    assert ids.where("n != m + 1").count() == 0
