"""A manifest of a dataset as a tree of hashes, with a proof for each row.

Each row is hashed to a leaf. The leaves of a group (such as a source) stand in order; runs of ``fanout`` neighbours are
hashed to a node of the next level until one node, the group's subroot, is left. The subroots are hashed to the root in
the same way. Whoever knows the root can check one row with the hashes beside its way up, and needs no other row.

Method: slot pivot. Grouping a level by run spreads the run's nodes into ``fanout`` columns, one per slot. The columns
joined together are the input of the run's hash; without a node's own slot they are its siblings. Each level has a
``fanout``-th of the rows of the one below, so all levels together cost little more than the leaves.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.llm.tables import lower_ascii, read_documents, saved
from feedprep.operators.ordering import numbered

#: What stands beside a node in its run, as joined hashes; one entry per level, from the leaf up.
PATH = "array<struct<left:string,right:string>>"


def leaf_hash(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of the columns' texts, each as its number of UTF-8 bytes, a colon and the text; null as a hyphen."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def siblings(path: str | Column) -> Column:
    """All hashes of a proof joined together: level by level from the leaf, left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), "")


def fold(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf and its proof lead to; it is the dataset's root only if the row is unchanged."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def _grow(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The levels above ``leaves`` (``tree``, ``n`` nodes of the tree, position ``at``, ``hash``, ``row``), one table each.

    A node holds its run in the columns ``slot_0``, ``slot_1``, ... A tree leaves as soon as it has come down to one node.
    """
    levels, below = [], leaves
    while True:
        open_runs = below.where("n > 1")
        if open_runs.isEmpty():
            return levels
        slot = F.col("at") % fanout
        pivot = [F.max(F.when(slot == i, F.struct("hash", "row"))).alias(f"slot_{i}") for i in range(fanout)]
        runs = open_runs.groupBy("tree", "n", F.floor(F.col("at") / fanout).alias("at")).agg(*pivot)
        node = F.sha2(F.concat_ws("", *[F.col(f"slot_{i}.hash") for i in range(fanout)]), 256)
        below = saved(runs.select("tree", F.ceil(F.col("n") / fanout).alias("n"), "at", node.alias("hash"), F.lit(None).cast("int").alias("row"),
                                  *[f"slot_{i}" for i in range(fanout)]), "merkle-level")
        levels.append(below)


def _descend(parents: DataFrame, level: DataFrame, fanout: int) -> DataFrame:
    """The nodes in the runs of ``level``, each with its siblings put before its parent's path."""
    slots = F.array(*[F.col(f"slot_{i}") for i in range(fanout)])
    nodes = level.select("tree", "at", *[f"slot_{i}" for i in range(fanout)]).join(parents.drop("hash", "row"), ["tree", "at"])
    each = nodes.select("*", F.posexplode(slots).alias("slot", "node")).where("node is not null")
    hashes = F.array(*[F.col(f"slot_{i}.hash") for i in range(fanout)])
    beside = F.struct(F.array_join(F.slice(hashes, F.lit(1), F.col("slot")), "").alias("left"),
                      F.array_join(F.slice(hashes, F.col("slot") + 2, F.lit(fanout)), "").alias("right"))
    return each.select("tree", (F.col("at") * fanout + F.col("slot")).alias("at"), "node.hash", "node.row",
                       F.concat(F.array(beside), "path").alias("path"), "subroot", "root")


def _proofs(leaves: DataFrame, tops: DataFrame, levels: list[DataFrame], fanout: int) -> DataFrame:
    """Every leaf with its path, given the path above each tree (``tree``, ``path``, ``root``)."""
    nodes = None
    for depth in range(len(levels), -1, -1):
        here = levels[depth - 1] if depth else leaves
        done = here.where("n = 1").select("tree", "at", "hash", "row").join(tops, "tree").select(
            "tree", "at", "hash", "row", "path", F.col("hash").alias("subroot"), "root")
        nodes = done if nodes is None else done.unionByName(_descend(nodes, levels[depth], fanout))
    return nodes


def manifest(rows: DataFrame, leaf: Column, group: str = "source", order: str = "doc_id", keep: Sequence[Column] = (), fanout: int = 16) -> DataFrame:
    """One row per row of ``rows``: ``row`` (a struct of ``order`` and the ``keep`` columns), ``leaf``, ``path``, ``subroot``, ``root``.

    ``leaf`` is the hash of a row (see :func:`leaf_hash`). Leaves stand in ascending ``order`` within their ``group``, nulls
    first; rows that repeat a value of ``order`` stand by leaf, and whole rows that repeat are leaves of their own. Groups
    stand by their UTF-8 bytes, the null group first. A table without rows has no manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    hashed = saved(rows.select(tree.alias("tree"), F.col(order).alias("order"), leaf.alias("hash"), F.struct(F.col(order), *keep).alias("row")), "merkle-leaves")
    placed = numbered(hashed, "tree", ["order", "hash"])
    leaves = placed.select("tree", F.col("group_rows").alias("n"), F.col("position").alias("at"), "hash", "row")
    levels = _grow(leaves, fanout)
    subroots = functools.reduce(DataFrame.union, [level.where("n = 1").select("tree", "hash") for level in (leaves, *levels)])
    groups = numbered(saved(subroots.withColumn("all", F.lit("")), "merkle-subroots"), "all", ["tree"])
    upper = groups.select(F.col("all").alias("tree"), F.col("group_rows").alias("n"), F.col("position").alias("at"), "hash",
                          F.struct(F.col("tree").alias("group")).alias("row"))
    upper_levels = _grow(upper, fanout)
    no_path = F.array().cast(PATH)
    top = (upper_levels[-1] if upper_levels else upper).where("n = 1").select("tree", no_path.alias("path"), F.col("hash").alias("root"))
    above = _proofs(upper, top, upper_levels, fanout).select(F.col("row.group").alias("tree"), "path", "root")
    return _proofs(leaves, above, levels, fanout).select("row", F.col("hash").alias("leaf"), "path", "subroot", "root")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which every fifth text or so has lost its capitals.

    ``folded_root`` is what the copy's row leads to; ``verified`` says whether that is the dataset's root.
    """
    docs = read_documents(spark, folder)
    fields = ["doc_id", "source", "lang", "n_chars"]
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    copy = F.when(altered, leaf_hash([*fields, lower_ascii(F.col("text"))])).alias("copy")
    proofs = manifest(docs, leaf_hash([*fields, "text"]), keep=[copy])
    folded = fold(F.coalesce("row.copy", "leaf"), "path")
    return proofs.select("row.doc_id", "leaf", "subroot", "root", F.sha2(siblings("path"), 256).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
