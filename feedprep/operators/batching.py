"""Shuffling, epochs and mini-batches of training examples, as columns.

Everything is a pure function of (seed, epoch, example key), so the same
inputs give the same order whatever the partitioning, and a restarted job
sees exactly the batches it saw before.

Consecutive positions inside a group (the whole set, or one epoch of one
shard) are assigned without a single-partition window: rows are spread over
``buckets`` hash buckets, each bucket is ranked on its own, and bucket
offsets come from a prefix sum over the (groups x buckets) counts, a table
whose size is set by the parameters, not by the data. A bucket is ranked in
one task, so ``buckets`` also limits how many tasks can share the work; raise
it on a cluster with more cores than that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedprep.schema import LINE_KEY

#: Hash buckets that a whole set is ranked in.
BUCKETS = 4096


def order_hash(seed: int, epoch: Column | int, key: list[str] = LINE_KEY) -> Column:
    """A reproducible pseudo-random sort key of a row in one epoch."""
    epoch_col = epoch if isinstance(epoch, Column) else F.lit(epoch)
    return F.xxhash64(F.lit(seed), epoch_col, *[F.col(k) for k in key])


def shard_of(seed: int, shards: int, key: list[str] = LINE_KEY) -> Column:
    """The shard of an example; the same in every epoch."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), *[F.col(k) for k in key]),
                  F.lit(shards)).cast("int")


def positions(rows: DataFrame, group: list[str], sort_key: Column, buckets: int = BUCKETS,
              name: str = "position", key: list[str] = LINE_KEY) -> DataFrame:
    """Add ``name``: 1..n within each ``group`` in a reproducible pseudo-random order."""
    b = F.pmod(F.xxhash64(F.lit("bucket"), sort_key), F.lit(buckets)).cast("int")
    tagged = rows.withColumns({"_b": b, "_h": sort_key})
    counts = tagged.groupBy(*group, "_b").agg(F.count("*").alias("_n"))
    by_bucket = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_b", F.coalesce(F.sum("_n").over(by_bucket), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*group, "_b").orderBy("_h", *key)
    ranked = tagged.withColumn("_r", F.row_number().over(within))
    # offsets has (groups x buckets) rows, a size fixed by the parameters.
    joined = ranked.join(F.broadcast(offsets), [*group, "_b"])
    return joined.withColumn(name, (F.col("_off") + F.col("_r")).cast("long")).drop("_b", "_h", "_r", "_off")


def seeded_shuffle(rows: DataFrame, seed: int, epoch: int = 0, buckets: int = BUCKETS) -> DataFrame:
    """Add ``position``, a permutation of 1..N over the whole set for (seed, epoch)."""
    return positions(rows, [], order_hash(seed, epoch), buckets)


def epoch_repeat(rows: DataFrame, epochs: int) -> DataFrame:
    """One copy of every row per epoch, with ``epoch`` 0..epochs-1."""
    return rows.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))


def minibatch_assign(rows: DataFrame, epochs: int, shards: int, batch_size: int, seed: int,
                     buckets: int = BUCKETS) -> DataFrame:
    """Repeat, shuffle per epoch, shard, and cut batches of ``batch_size`` per (epoch, shard).

    Adds ``epoch``, ``shard``, ``step`` (1-based position within the epoch
    and shard) and ``batch_id``; only the last batch of an (epoch, shard)
    may be short, and no batch spans two epochs.
    """
    repeated = epoch_repeat(rows, epochs).withColumn("shard", shard_of(seed, shards))
    ranked = positions(repeated, ["epoch", "shard"], order_hash(seed, F.col("epoch")), buckets, "step")
    return ranked.withColumn("batch_id", F.floor((F.col("step") - 1) / F.lit(batch_size)).cast("long"))
