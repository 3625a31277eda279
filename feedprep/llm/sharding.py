"""Cutting a corpus into shards of near equal size, with equal texts side by side in one shard.

Method: minimax contiguous partition over ordered atomic groups. Equal texts share a hash group; the number of groups is
a parameter, so the table that the search works on stays small at every corpus size. All of it is SQL expressions.

* A group at least as large as a fair share of what is left gets a shard of its own.
* The other groups are ordered so that each stretch holds large and small ones alike; a binary search finds the smallest
  shard capacity at which filling shards one after the other needs no more shards than there are; the order is cut there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedprep.llm.tables import read_documents, saved

# One row in: groups, an array of (bytes, part) with the largest first; shards, the number of shards.
_CUTS = (
    # groups that take a whole shard, largest first, while one holds a fair share of the rest
    ("total", "aggregate(groups, 0L, (t, g) -> t + g.bytes)"),
    ("alone", """aggregate(groups, named_struct('n', 0, 'rest', total), (a, g) ->
        if(a.n < shards - 1 and g.bytes * (shards - a.n) >= a.rest,
           named_struct('n', a.n + 1, 'rest', a.rest - g.bytes), a)).n"""),
    ("others", "slice(groups, alone + 1, greatest(size(groups) - alone, 0))"),
    ("free", "shards - alone"),
    # deal the others to and fro over the free shards, then read them shard by shard
    ("ordered", """array_sort(transform(others, (g, i) -> named_struct(
        'place', if(i % (2 * free) < free, i % (2 * free), 2 * free - 1 - i % (2 * free)),
        'turn', i, 'bytes', g.bytes, 'part', g.part)))"""),
    ("sizes", "transform(ordered, g -> g.bytes)"),
    # smallest capacity for which first-come filling needs at most the free shards
    ("capacity", """aggregate(sequence(1, 63), named_struct(
        'low', greatest(coalesce(array_max(sizes), 0L), aggregate(sizes, 0L, (t, s) -> t + s) div free),
        'high', aggregate(sizes, 0L, (t, s) -> t + s)), (b, step) ->
        if(b.low >= b.high, b,
           if(aggregate(sizes, named_struct('n', 1, 'load', 0L), (a, s) ->
                  if(a.load + s <= b.low + (b.high - b.low) div 2,
                     named_struct('n', a.n, 'load', a.load + s), named_struct('n', a.n + 1, 'load', s))).n <= free,
              named_struct('low', b.low, 'high', b.low + (b.high - b.low) div 2),
              named_struct('low', b.low + (b.high - b.low) div 2 + 1, 'high', b.high)))).low"""),
    # positions in the order at which a new shard begins
    ("cuts", """aggregate(sizes, named_struct('at', 0, 'load', 0L, 'cuts', cast(array() as array<int>)), (a, s) ->
        if(a.load + s <= capacity, named_struct('at', a.at + 1, 'load', a.load + s, 'cuts', a.cuts),
           named_struct('at', a.at + 1, 'load', s, 'cuts', concat(a.cuts, array(a.at))))).cuts"""),
    ("placed", """concat(
        transform(slice(groups, 1, alone), (g, i) -> named_struct('part', g.part, 'shard', i)),
        transform(ordered, (g, i) -> named_struct('part', g.part, 'shard', alone + size(filter(cuts, c -> c <= i)))))"""),
)


def shard_of_parts(sizes: DataFrame, shards: int) -> DataFrame:
    """``part``, ``shard`` for a bounded table of atomic parts (``part``, ``bytes``)."""
    table = sizes.agg(F.sort_array(F.collect_list(F.struct("bytes", "part")), asc=False).alias("groups")).withColumn("shards", F.lit(shards))
    for name, expression in _CUTS:
        # through a generator of one row, as the optimizer would repeat a plain column inside the next one's loops
        table = table.select("*", F.explode(F.array(F.expr(expression))).alias(name))
    return table.select(F.inline("placed"))


def shard_by_bytes(rows: DataFrame, group: str, size: str, shards: int, order: tuple[str, ...], parts: int = 16384, cells: int = 1024) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    Rows with equal ``group`` (a 64-bit hash) stay together; shards are near equal by the sum of ``size``, but for a
    group that alone exceeds a fair share. ``parts`` bounds the table that the search works on. ``order`` decides the
    slots; they are counted in ``cells`` cells of each shard, so that no shard is sorted by one task.
    """
    rows = rows.withColumn("_part", F.pmod(group, F.lit(parts)).cast("int"))
    placed = shard_of_parts(rows.groupBy(F.col("_part").alias("part")).agg(F.sum(size).alias("bytes")), shards)
    rows = rows.join(F.broadcast(placed.withColumnRenamed("part", "_part")), "_part").withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "_cell").agg(F.count("*").alias("_n"))
              .select("shard", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(*order)) - 1
    return (rows.withColumn("_place", place).join(F.broadcast(starts), ["shard", "_cell"])
            .withColumn("slot", F.col("_before") + F.col("_place")).drop("_part", "_cell", "_place", "_before"))


def balanced_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """All documents in 40 shards of near equal bytes (UTF-8 length plus 16 for each), equal texts together.

    A null text has no bytes and stands with the empty ones. ``grown_shard`` is null: this law moves rows when the number
    of shards changes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(read_documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_group")), "sizes")
    placed = shard_by_bytes(rows, "_group", "size", shards, ("doc_id", "_group"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
