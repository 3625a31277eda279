"""Jobs over a folder of documents at their real settings, against brute force on texts made up here."""

import collections
import hashlib
import random
import re

import pytest
import xxhash

from feedprep.llm import byte_repeats, sharding, simhash, word_repeats
from feedprep.llm.tables import WORD


@pytest.fixture(scope="module")
def rows():
    """Invented texts: passages of 20 to 90 words found in several places, copies, near copies, nulls and an empty text."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéfgh", k=rng.randint(2, 12))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passages = [prose(n) for n in (20, 34, 35, 36, 90)]
    texts = [prose(rng.randint(0, 40)) + "\n" + rng.choice(passages) + " " + prose(rng.randint(0, 90)) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1].upper(), texts[2] + " end", None, "", " ", prose(2), passages[-1] * 3]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{path}/documents.parquet")
    return path


def repeated(items, window):
    """For each sequence, which places lie in a window that also starts elsewhere."""
    seen = collections.Counter(tuple(x[i:i + window]) for x in items for i in range(len(x) - window + 1))
    out = []
    for x in items:
        hit = [False] * len(x)
        for i in range(len(x) - window + 1):
            if seen[tuple(x[i:i + window])] > 1:
                hit[i:i + window] = [True] * window
        out.append(hit)
    return out


def test_repeated_strings(spark, rows, folder):
    texts = [(t or "").encode() for _, t in rows]
    expected = []
    for (i, _), text, hit in zip(rows, texts, repeated(texts, 400), strict=True):
        runs = sum(h and not before for h, before in zip(hit, [False, *hit], strict=False))
        kept = bytes(b for b, h in zip(text, hit, strict=True) if not h)
        expected.append((i, len(text), sum(hit), runs, hashlib.sha256(kept).hexdigest()))
    assert sorted(tuple(r)[:5] for r in byte_repeats.repeated_strings_removed(spark, folder).collect()) == expected
    assert any(r[2] for r in expected)


def test_repeated_passages(spark, rows, folder):
    texts = [re.findall(WORD, t or "") for _, t in rows]
    expected = [(i, len(t), sum(hit), hashlib.sha256(" ".join(w for w, h in zip(t, hit, strict=True) if not h).encode()).hexdigest())
                for (i, _), t, hit in zip(rows, texts, repeated(texts, 35), strict=True)]
    assert sorted(tuple(r)[:4] for r in word_repeats.repeated_passages_removed(spark, folder).collect()) == expected
    assert any(r[2] for r in expected)


def test_fingerprint_groups(spark, rows, folder):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    prints = []
    for _, text in rows:
        words = re.findall(WORD, (text or "").translate(lower))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for _ in rows:  # smallest number reachable, one link further each time
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(rows))]
    expected = [(i, f"{p:016x}", g) for (i, _), p, g in zip(rows, prints, group, strict=True)]
    assert sorted(tuple(r)[:3] for r in simhash.simhash_groups(spark, folder).collect()) == expected


def test_shard_capacity_is_the_smallest(spark):
    """Every way to cut a few groups into shards, tried one by one."""
    rng = random.Random(4)
    for _ in range(3):
        sizes = [rng.randint(1, 9) for _ in range(9)]
        parts = spark.createDataFrame(list(enumerate(sizes)), "part int, bytes long")
        placed = {r["part"]: r["shard"] for r in sharding.shard_of_parts(parts, 3).collect()}
        loads = collections.Counter()
        for part, shard in placed.items():
            loads[shard] += sizes[part]
        order = [sizes[p] for p in sorted(placed, key=lambda p: placed[p])]
        best = min(max(sum(order[:i]), sum(order[i:j]), sum(order[j:])) for i in range(10) for j in range(i, 10))
        assert sorted(placed) == list(range(9)) and max(loads.values()) == best
