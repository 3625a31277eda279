"""Mixing the sources of a corpus to target weights.

The words of each source are packed into blocks of a fixed length. The mix is a number of output shards of equally many
block slots. Each shard draws how many slots each source gets (multinomial, over what the source still has to give), and
the slots of a source run through its blocks in a pseudorandom order, a new one for each pass. Joining slots to blocks by
index tells how often each block is taken, and from that how many words of each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedprep.llm.hashing import scramble
from feedprep.llm.tables import WORD, document_key, join_results, read_documents, saved

WEIGHTS = (5, 2, 1)


def fill_targets(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Share ``total`` by weight; what would exceed ``most`` times a size goes to the others by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        weight = sum(weights[i] for i in open_)
        left = total - sum(targets[i] for i in range(len(sizes)) if i not in open_)
        full = {i for i in open_ if left * weights[i] / weight >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else left * weights[i] / weight
        if not full:
            break
        open_ -= full
    return targets


def draw_counts(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Slots of each source (column) in each output shard (row); columns add up to ``quotas`` exactly."""
    rng, left = np.random.default_rng(seed), quotas.astype(np.int64).copy()
    counts = np.zeros((shards, len(quotas)), dtype=np.int64)
    for shard in range(shards):
        slots = int(left.sum()) // (shards - shard)
        while slots:
            drawn = np.minimum(rng.multinomial(slots, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            slots -= int(drawn.sum())
    return counts


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Where ``index`` (below ``size``) lands in the pseudorandom permutation of 0 to size - 1 that ``seed`` names.

    Four Feistel rounds permute the next power of four; a result beyond the end is permuted again until it is inside.
    """
    half = np.array([(max(int(n) - 1, 1).bit_length() + 1) // 2 for n in np.unique(size)], dtype=np.uint64)[np.searchsorted(np.unique(size), size)]
    mask, x, out = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64), np.empty(len(index), dtype=np.int64)
    todo = np.arange(len(index))
    while len(todo):
        left, right, bits, low = x[todo] >> half[todo], x[todo] & mask[todo], half[todo], mask[todo]
        for step in range(4):
            left, right = right, left ^ (scramble(right ^ scramble(seed[todo].astype(np.uint64) * np.uint64(4) + np.uint64(step))) & low)
        x[todo] = (left << bits) | right
        inside = x[todo] < size[todo].astype(np.uint64)
        out[todo[inside]] = x[todo[inside]]
        todo = todo[~inside]
    return out


def _taken_blocks(seed: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for slots in frames:
            turn, size, number = (slots[c].to_numpy() for c in ("turn", "blocks", "source_no"))
            yield pd.DataFrame({"source_no": number, "block": permuted(turn % size, size, (seed * 1_000_003 + number) * 1_000_003 + turn // size)})
    return run


def mix_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, block: int = 64,
             shards: int = 64, seed: int = 7, cells: int = 256) -> tuple[DataFrame, DataFrame]:
    """How often the mix takes each stretch of each document.

    ``sized`` has ``doc`` (a key), ``source`` and ``size``; it should be a written table, as it is read several times.
    Sources in code-point order, null last, get ``weights`` in turn and share ``share`` times all words; a source gives at
    most ``most`` times its words. Returns the sources (``source_no``, ``source``, ``source_size``, ``target``), one row
    each, and the stretches (``doc``, ``from_word``, ``to_word``, ``uses``), where ``uses`` is at least 1.
    """
    spark = sized.sparkSession
    totals = sorted(((r["source"], int(r["n"] or 0)) for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [n for _, n in totals]
    targets = fill_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    sources = spark.createDataFrame([(i, s, n, float(t)) for i, ((s, n), t) in enumerate(zip(totals, targets, strict=True))], "source_no int, source string, source_size long, target double")
    blocks = np.array([-(-n // block) for n in sizes], dtype=np.int64)
    quotas = np.array([min(round(t * b / n), int(most * b)) if n else 0 for t, b, n in zip(targets, blocks, sizes, strict=True)], dtype=np.int64)
    counts = draw_counts(quotas, shards, seed)
    first = np.cumsum(counts, axis=0) - counts
    drawn = spark.createDataFrame([(i, int(blocks[i]), int(first[k, i]), int(first[k, i] + counts[k, i])) for k in range(shards) for i in range(len(sizes)) if counts[k, i]], "source_no int, blocks long, begin long, stop long")
    chunk = 1 << 16  # slots made by one row, so that large shards spread over tasks
    slots = (drawn.withColumn("at", F.explode(F.expr(f"sequence(begin, stop - 1, {chunk}L)"))).repartition(spark.sparkContext.defaultParallelism, "source_no", "at")
             .withColumn("turn", F.explode(F.expr(f"sequence(at, least(at + {chunk}L, stop) - 1)"))).select("source_no", "blocks", "turn"))
    uses = slots.mapInPandas(_taken_blocks(seed), "source_no int, block long").groupBy("source_no", "block").agg(F.count("*").cast("int").alias("uses"))

    placed = (sized.join(F.broadcast(sources.select("source_no", F.col("source").alias("_source"))), F.col("source").eqNullSafe(F.col("_source")))
              .where("size > 0").withColumn("cell", F.pmod(F.xxhash64("doc"), F.lit(cells)).cast("int")).select("doc", "size", "source_no", "cell"))
    up_to = Window.unboundedPreceding
    cell_starts = (placed.groupBy("source_no", "cell").agg(F.sum("size").alias("n")).select("source_no", "cell", F.coalesce(
        F.sum("n").over(Window.partitionBy("source_no").orderBy("cell").rowsBetween(up_to, -1)), F.lit(0)).alias("cell_start")))
    start = F.coalesce(F.sum("size").over(Window.partitionBy("source_no", "cell").orderBy("doc").rowsBetween(up_to, -1)), F.lit(0))
    stretches = (placed.withColumn("start", start).join(cell_starts, ["source_no", "cell"]).withColumn("start", F.col("start") + F.col("cell_start"))
                 .withColumn("block", F.explode(F.expr(f"sequence(start div {block}, (start + size - 1) div {block})")))
                 .select("doc", "source_no", "block", F.greatest(F.col("block") * block - F.col("start"), F.lit(0)).cast("int").alias("from_word"),
                         F.least((F.col("block") + 1) * block - F.col("start"), F.col("size")).cast("int").alias("to_word")))
    # the planner takes the exploded slots for a small table; they grow with the corpus and must not be broadcast
    return sources, stretches.join(uses.hint("merge"), ["source_no", "block"]).select("doc", "from_word", "to_word", "uses")


def document_sizes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """A written table with ``doc``, ``id``, ``source`` and ``size`` (words; a null text has none) of every document.

    Rows that repeat id and text share a key. They are one stretch of the source each, and share what is taken.
    """
    return saved(docs.select(document_key((id_column, text_column)).alias("doc"), F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                             F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "document-sizes")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents: words, the words and target of their source, and the words that the mix takes, repeats counted."""
    sized = document_sizes(read_documents(spark, folder))
    sources, stretches = mix_plan(sized)
    taken = stretches.groupBy("doc").agg(F.sum((F.col("to_word") - F.col("from_word")) * F.col("uses")).alias("taken"))
    copies = sized.groupBy("doc").agg(F.count("*").alias("copies"))
    named = sources.withColumnRenamed("source", "_source")
    return (sized.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("_source"))).join(taken, "doc", "left").join(copies, "doc")
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce((F.col("taken") / F.col("copies")).cast("long"), F.lit(0)).cast("long").alias("taken")))


def _cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import re

    word = re.compile(WORD)
    for frame in frames:
        texts = []
        for text, stretches in zip(frame["text"], frame["stretches"], strict=True):
            ends = [m.end() for m in word.finditer(text)]
            stretches = sorted((s["from_word"], s["to_word"], s["uses"]) for s in stretches)
            passes = []
            for turn in range(1, max(s[2] for s in stretches) + 1):
                kept = "".join(text[ends[a - 1] if a else 0:ends[b - 1] if b < len(ends) else len(text)] for a, b, uses in stretches if uses >= turn)
                passes.append(kept)
            texts.append("\n".join(passes))
        frame["text"] = texts
        yield frame.drop(columns="stretches")


def mix_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **options) -> DataFrame:
    """The mix as documents, with the columns of ``docs``: each text holds the words taken from it, in order.

    Words taken twice follow in a second pass after a line break. Documents of which the mix takes nothing are left out;
    so are those without words. ``options`` go to :func:`mix_plan`.
    """
    sized = document_sizes(docs, id_column, text_column, source_column).dropDuplicates(["doc"])
    _, stretches = mix_plan(sized, **options)
    lists = stretches.groupBy("doc").agg(F.collect_list(F.struct("from_word", "to_word", "uses")).alias("stretches"))
    others = [c for c in docs.columns if c != text_column]
    packed = docs.select(document_key((id_column, text_column)).alias("doc"), F.col(text_column).alias("text"), F.struct(*others).alias("others"))
    taken = join_results(packed, lists, "taken-stretches", "doc", "inner").select("others", "text", "stretches")
    schema = f"others {packed.schema['others'].dataType.simpleString()}, text string"
    return taken.mapInPandas(_cut, schema).select(*(F.col("text").alias(c) if c == text_column else F.col("others")[c].alias(c) for c in docs.columns))
