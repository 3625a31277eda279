"""The dataset manifest, the removal of shared lines and the lexical search against brute force, on texts made up here."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from feedprep.llm import lexical_search, line_dedup, merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, id int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    """Invented documents: shared lines in other capitals and with blanks, a large and tiny sources, nulls, repeats, a long text."""
    rng = random.Random(3)
    words = ["Ab", "bEc", "dé", "É", "1", "x2", "zeta", "Omega", "--", "qua", "İx"]
    notice = "All rights reserved by Nobody"
    out = []
    for i in range(330):
        lines = [" ".join(rng.choices(words, k=rng.randint(0, 12))) for _ in range(rng.randint(1, 6))]
        lines.insert(rng.randint(0, len(lines)), rng.choice(["", "\t" + notice, notice.upper() + "\r", "short", "  "]))
        out.append((i, "\n".join(lines), "xx", None if i % 50 == 0 else "s1" if i % 31 == 0 else "hot", len(lines), "clash", 1))
    out += [(400, None, None, "é", None, None, None), (401, "", "", "", 0, "", 0), (402, "\n\n", "xx", "s2", 2, "", 0)]
    out += [(403, "\n".join(["again and again"] * 3000 + [notice]), "xx", "hot", 1, "", 0), out[7], out[7]]
    return out


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    items = [(1, "zeta omega OMEGA 1"), (2, "É qua"), (3, None), (4, "nowhere"), (5, "--"), (6, rows[9][1]), (6, rows[9][1])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, altered=False):
    doc_id, text, lang, source, n_chars = row[:5]
    text = text.translate(LOWER) if altered and text is not None else text
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(nodes):
    """The root of a list of hashes, and for each of them what stands left and right of its way up."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for at, run in enumerate(runs):
            for slot in range(len(run)):
                for i in below[at * 16 + slot]:
                    paths[i].append(("".join(run[:slot]), "".join(run[slot + 1:])))
        below = [sum(below[i:i + 16], []) for i in range(0, len(below), 16)]
        nodes = [sha(*run) for run in runs]
    return nodes[0], paths


def test_manifest_equals_brute_force(spark, rows, folder):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: (r[0], leaf(r))) for s in sources]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, tops = tree([t[0] for t in trees])
    expected = []
    for group, (subroot, paths), top in zip(groups, trees, tops, strict=True):
        for row, path in zip(group, paths, strict=True):
            node = leaf(row, zlib.crc32(str(row[0]).encode()) % 5 == 0)
            for left, right in path + top:
                node = sha(left, node, right)
            expected.append((row[0], leaf(row), subroot, root, sha(*[a + b for a, b in path + top]), node, node == root))
    found = [tuple(r) for r in merkle.dataset_manifest(spark, folder).collect()]
    assert sorted(found) == sorted(expected)
    assert {True, False} == {r[-1] for r in found}


def test_manifest_of_one_row_and_of_none(spark, rows):
    docs = spark.createDataFrame([(None, "a", None, None, None, None, None)], SCHEMA)
    only = merkle.manifest(docs, merkle.leaf_hash(["doc_id", "text"])).collect()
    assert [(r["leaf"], r["subroot"], r["root"], r["path"]) for r in only] == [(sha("-", "1:a"),) * 3 + ([],)]
    assert merkle.manifest(docs.limit(0), merkle.leaf_hash(["text"])).collect() == []


def line_key(line):
    return line.strip("\t\n\x0b\x0c\r ").translate(LOWER)


def test_shared_lines_equal_brute_force(spark, rows, folder):
    holders = collections.defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            holders[line_key(line)].add(r[0])
    expected = []
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if len(line_key(x)) < 10 or len(holders[line_key(x)]) < 2 or min(holders[line_key(x)]) == r[0]]
        expected.append((r[0], len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    found = [tuple(r) for r in line_dedup.shared_lines_dropped(spark, folder).collect()]
    assert sorted(found) == sorted(expected)
    assert sum(r[2] for r in found) > 50


def test_lines_of_more_documents_and_without_ids(spark):
    rows = [(None, "a common line\nx"), (None, "a common line"), (2, "a common line\ntwo only here"), (3, "two only here\nA COMMON LINE "), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = line_dedup.drop_repeated_lines(docs, documents=3).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in kept) == [(0, ""), (0, "x"), (2, "a common line\ntwo only here"), (3, "two only here"), (4, "")]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).collect() == []


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(docs, items, k):
    """Every document scored for every item in a plain loop."""
    counts = [(i, collections.Counter(t.translate(LOWER) for t in TERM.findall(text or ""))) for i, text in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held_by = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        asked, scores = collections.Counter(t.translate(LOWER) for t in TERM.findall(text or "")), []
        for i, c in counts:
            damping = 25 + (75 * sum(c.values()) * n_docs) // total
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1))) * ((10 ** 9 * c[t]) // (1000 * c[t] + 8 * damping))
                        for t, n in asked.items() if c[t])
            scores += [(-score, i)] if score else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_search_equals_brute_force(spark, rows, folder, monkeypatch):
    items = [(1, "zeta omega OMEGA 1"), (2, "É qua"), (6, rows[9][1])]
    expected = ranked([r[:2] for r in rows], items, 10)
    assert sorted(map(tuple, lexical_search.benchmark_matches(spark, folder).collect())) == expected
    # small buckets, few first documents and several passes change nothing
    monkeypatch.setattr(lexical_search, "FIRST_DOCUMENTS", 12)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 5)
    assert sorted(map(tuple, lexical_search.benchmark_matches(spark, folder).collect())) == expected


def test_search_without_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    assert lexical_search.best_documents(docs.limit(0), items).collect() == []
    assert lexical_search.best_documents(docs, items.limit(0)).collect() == []
    assert lexical_search.best_documents(docs.withColumn("doc_id", F.lit(None).cast("long")), items).collect() == []


def test_buckets_find_the_same_as_one_scan(spark):
    """Many documents of very different lengths in small buckets, so that pruning has work to do."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choices(words[:rng.randint(1, 60)], k=rng.randint(1, 80)))) for i in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 9)))) for i in range(25)]
    found = lexical_search.best_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), k=3)
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 3)
