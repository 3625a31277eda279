"""Corpus operators against brute force, exact round trips and known answers, on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from feedprep.llm import (binary_codes, byte_repeats, language, mixing, pieces, prefix_forest, quality, sharding, simhash,
                          word_repeats)
from feedprep.llm.tables import WORD

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, others string"
LANGS = {"xx": ["ba", "bo", "bu", "ib"], "yy": ["ke", "ki", "ska", "ok"]}


@pytest.fixture(scope="module")
def texts():
    """Invented texts with shared passages, copies, a null, an empty one, signs only, and long runs of one word."""
    rng = random.Random(4)

    def prose(lang, n):
        return " ".join("".join(rng.choices(LANGS[lang], k=rng.randint(1, 4))) for _ in range(n))

    shared = prose("xx", 60)
    out = [prose(rng.choice(["xx", "yy"]), rng.randint(1, 150)) for _ in range(60)]
    out += [prose("xx", 20) + " \n" + shared + "\t" + prose("xx", 15), shared, "é " + shared, out[3], out[3], out[4] + " end"]
    out += [None, "", "  ", "12 !! 34", "ba " * 300, "ké\x0bke " * 80, prose("yy", 3000)]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    langs = ["yy" if t and "k" in t else "xx" if t else None for t in texts]
    rows = [(i, t, lang, None if i % 7 == 0 else f"s{i % 3}", None, "clash") for i, (t, lang) in enumerate(zip(texts, langs, strict=True))]
    rows += [rows[5], rows[5]]  # whole rows that repeat
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def covered(items, window):
    """Which positions of each sequence lie in a window that also starts elsewhere, by brute force."""
    seen = collections.Counter(tuple(x[i:i + window]) for x in items for i in range(len(x) - window + 1))
    out = []
    for x in items:
        hit = [False] * len(x)
        for i in range(len(x) - window + 1):
            if seen[tuple(x[i:i + window])] > 1:
                hit[i:i + window] = [True] * window
        out.append(hit)
    return out


def test_repeated_bytes_equal_brute_force(docs):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    hits = covered([t for _, t in rows], 60)
    expected = sorted((i, bytes(b for b, h in zip(t, hit, strict=True) if not h)) for (i, t), hit in zip(rows, hits, strict=True))
    found = byte_repeats.remove_repeated_bytes(docs, window=60).collect()
    assert sorted((r["doc_id"], bytes(r["kept"])) for r in found) == expected
    assert any(r["removed"] for r in found)


def test_repeated_words_equal_brute_force(docs):
    rows = [(r["doc_id"], re.findall(WORD, r["text"] or "")) for r in docs.collect()]
    hits = covered([t for _, t in rows], 25)
    expected = sorted((i, len(t), sum(hit), " ".join(w for w, h in zip(t, hit, strict=True) if not h)) for (i, t), hit in zip(rows, hits, strict=True))
    found = word_repeats.remove_repeated_words(docs, window=25).collect()
    assert sorted(tuple(r) for r in found) == expected


def test_simhash_groups_equal_brute_force(docs):
    rows = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    prints = {}
    for i, text in rows.items():
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42) for k in range(max(len(words) - 2, 1))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in rows}
    for _ in rows:
        group = {i: min(group[j] for j in rows if (prints[i] ^ prints[j]).bit_count() <= 3) for i in rows}
    found = simhash.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    assert {(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in found} == {(i, prints[i], group[i]) for i in rows}
    kept = simhash.one_of_each_group(docs).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(group.values()))


def test_different_texts_under_one_id_are_each_judged_in_their_own_group(spark):
    one, two, three = ("ba bo bu ib babo", "ke ki ska ok keki", "um am im om umam")
    rows = [(1, one), (5, two), (5, three), (5, three), (5, one), (7, two), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.one_of_each_group(docs).collect()]
    assert collections.Counter(kept) == collections.Counter([(1, one), (5, two), (5, three), (None, one)])


def test_pieces_equal_the_library(docs):
    model = pieces.read_model()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    odd = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(900, " a ▁▁ b "), (901, "\n"), (902, "🙂\x00 \t"), (903, "0" * 500)], "doc_id long, text string"))
    for row, want in zip(pieces.encode(odd, model, keep=("doc_id", "text"), decoded=True).collect(), odd.collect(), strict=True):
        ids = processor.encode(want["text"] or "")
        assert (list(row["ids"]), row["decoded"]) == (ids, processor.decode(ids))
    again = pieces.decode(pieces.encode(docs, model), model).collect()
    assert collections.Counter(r["text"] for r in again) == collections.Counter(r["text"] or "" for r in docs.collect())


def test_shards_are_balanced_gapless_and_keep_groups(spark):
    sizes = [int(x) for x in np.random.default_rng(1).integers(10, 400, 3000)] + [90_000]  # one group outweighs a fair share
    rows = spark.createDataFrame([(i, i // 2 if i < 3000 else 9999, s) for i, s in enumerate(sizes)], "id long, grp long, size long")
    found = sharding.shard_by_bytes(rows.withColumn("h", F.xxhash64("grp")), "h", "size", 10, ("id",)).toPandas()
    assert len(found) == len(sizes)
    assert found.groupby("grp")["shard"].nunique().max() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    loads = sorted(found.groupby("shard")["size"].sum())
    assert len(loads) == 10 and loads[-2] - loads[0] < 0.1 * loads[0]


def test_mix_meets_its_targets(docs):
    sized = mixing.document_sizes(docs)
    sources, stretches = mixing.mix_plan(sized, block=4)
    total = sized.agg(F.sum("size")).first()[0]
    rows = {r["source"]: r for r in sources.collect()}
    assert list(rows) == ["s0", "s1", "s2", None]
    assert sum(r["target"] for r in rows.values()) == pytest.approx(min(1.5 * total, sum(2 * r["source_size"] for r in rows.values())))
    taken = dict(stretches.join(sized, "doc").groupBy("source").agg(F.sum((F.col("to_word") - F.col("from_word")) * F.col("uses"))).collect())
    for name, row in rows.items():
        assert taken[name] == pytest.approx(row["target"], rel=0.1) or name == "s2"
    mixed = mixing.mix_documents(docs, block=4)
    assert mixed.columns == docs.columns and sorted(mixed.collect()) == sorted(mixing.mix_documents(docs, block=4).collect())


def test_targets_are_filled_up_to_their_limit():
    assert mixing.fill_targets([100, 100, 10], [5, 2, 1], 300) == [200, 80, 20]
    assert mixing.fill_targets([0, 4], [1, 1], 100) == [0, 8]


def test_permutation_visits_every_index_once():
    for n in (1, 2, 17, 1000):
        found = mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 3))
        assert sorted(found.tolist()) == list(range(n))


def test_languages_of_documents_and_of_switching_words(spark, docs):
    model = language.fit_on_sample(docs)
    found = {r["doc_id"]: r for r in language.label_languages(docs, model, keep=("doc_id", "lang", "text")).collect()}
    lettered = [r for r in found.values() if re.search("[a-z]", r["text"] or "")]
    assert np.mean([r["lang_pred"] == r["lang"] for r in lettered]) > 0.95
    assert all((r["lang_pred"], r["score"]) == ("und", 0.0) for r in found.values() if r not in lettered)
    mixed = spark.createDataFrame([(1, "babo bubo ibba bobu babu boba keki skake kiki okke skaki keke")], "doc_id long, text string")
    assert [tuple(r) for r in language.label_languages(mixed, model).first()["runs"]] == [(0, "xx"), (6, "yy")]


def test_texts_in_an_unknown_language_are_dropped(spark, docs):
    rng = random.Random(6)
    other = [" ".join("".join(rng.choices(["mu", "lor", "ten", "fa"], k=3)) for _ in range(80)) for _ in range(20)]  # made up
    strange = spark.createDataFrame([(1000 + i, t, None, "s1", None, "") for i, t in enumerate(other)], SCHEMA)
    kept = {r["doc_id"] for r in corpus_pipeline.identify_language(spark, docs.union(strange), "").collect()}
    assert kept == {r["doc_id"] for r in docs.collect() if re.search("[a-z]", r["text"] or "")}


def test_quality_votes_on_held_out_texts(spark):
    rng = random.Random(2)
    def good():
        return " ".join(rng.choices(["ba", "keki", "Ska", "bobu,", "ibba."], k=rng.randint(20, 90)))

    rows = [(i, good() if i % 2 else good().upper().replace(" ", "!! "), i % 2) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:300]], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.fit_on_sample(docs, labels)).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == bool(q) for i, _, q in rows[300:]]) > 0.95


def test_quality_that_shows_only_in_wording_is_learned(spark):
    rng = random.Random(5)
    words = [["mu", "lolo", "tre", "fafu,", "onna."], ["ba", "keki", "ska", "bobu,", "ibba."]]  # made up, of the same form
    rows = [(i, " ".join(rng.choices(words[i % 2], k=rng.randint(20, 90))), i % 2) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:300]], "doc_id long, quality int")
    scores = dict(quality.score_quality(docs, quality.fit_on_sample(docs, labels)).select("doc_id", "score").collect())
    assert np.mean([(scores[i] >= 0.5) == bool(q) for i, _, q in rows[300:]]) > 0.95


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((900, 64))
    x = np.concatenate([centres, centres[:60] + 0.1 * rng.standard_normal((60, 64)), np.repeat(centres[:1], 90, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 64), (2002, [float("nan")] * 64), (2003, [None] + [1.0] * 63), (2004, [1.0])]
    return x, spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>")


def test_vector_links_equal_brute_force(vectors):
    x, table = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    found = {r["vec_id"]: r for r in binary_codes.similar_groups(table, tile=32).collect()}
    assert [found[i]["n_links"] for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[i]["component_id"] == np.flatnonzero(linked[i])[0] for i in range(len(x)))
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True) for i in range(2000, 2005))


@pytest.mark.parametrize(("width", "common"), [(64, 0.9), (16, 0.0)])
def test_vector_links_are_found_off_centre_and_with_few_components(spark, width, common):
    rng = np.random.default_rng(3)

    def directions():
        x = rng.standard_normal((700, width))
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    one, turned = directions(), 1 - 0.045 / (1 - common ** 2)  # the two of a pair have a cosine of about 0.955
    x = np.sqrt(1 - common ** 2) * np.concatenate([one, turned * one + np.sqrt(1 - turned ** 2) * directions()])
    x[:, 0] += common
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum() - len(x)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = binary_codes.similar_groups(table).agg(F.sum("n_links")).first()[0]
    assert links > 600 and 0.98 * links <= found <= links


def test_nearest_vectors_reach_nine_tenths_recall(vectors):
    x, table = vectors
    found = prefix_forest.nearest(table, F.col("id") % 20 == 0, k=10, block=300, query_block=20).toPandas()
    hits = total = 0
    for query, rows in found.groupby("query_id"):
        score = x @ x[query]
        score[query] = -np.inf
        assert rows.sort_values("rank")["rank"].tolist() == list(range(1, 11)) and np.allclose(rows["score"], score[rows["vec_id"]])
        hits += (rows["score"] >= np.sort(score)[-10] - 1e-9).sum()
        total += 10
    assert hits / total >= 0.9


def test_pipeline_stages_keep_the_columns(spark, docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, ""), "stage")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert corpus_pipeline.encode_pieces(spark, docs, "").count() == docs.count() > 0


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    docs = none
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
        docs = none
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert byte_repeats.remove_repeated_bytes(none).count() == 0
    assert binary_codes.similar_groups(vectors).count() == 0
    assert prefix_forest.nearest(vectors, F.col("id") % 20 == 0).count() == 0
    assert sharding.shard_by_bytes(none.select("doc_id", F.xxhash64("text").alias("h"), F.lit(1).alias("size")), "h", "size", 4, ("doc_id",)).count() == 0


def test_model_file_comes_from_the_named_folder():
    assert hashlib.sha256(pieces.read_model()).digest() == hashlib.sha256(pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))).digest()
