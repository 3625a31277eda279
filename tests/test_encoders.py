"""Encoder values from hand cases and the widths of the model inputs."""

import pytest
from pyspark.sql import functions as F

from feedprep.functions.hashing import cross_bucket, md5_bucket
from feedprep.operators import encoders as E


def test_widths():
    spec = E.SONG_FEED
    assert spec.dense_width == 331
    assert spec.deep_width == 404
    assert spec.wide_width == 1_290_357


def test_md5_hash_and_cross(spark):
    df = spark.createDataFrame([("2251799814268211", 1, 147306977)], "s string, a long, b long")
    row = df.select(md5_bucket(F.col("s"), 200000).alias("h"),
                    cross_bucket(F.col("a"), F.col("b"), 50000).alias("x")).first()
    assert (row.h, row.x) == (76413, 42251)


def test_md5_rule_matches_python(spark):
    import hashlib

    values = ["0", "7", "", "hi-IN", "2251799814268211", "ZZ\x1f0"]
    got = spark.createDataFrame([(v,) for v in values], "s string").select(
        "s", md5_bucket(F.col("s"), 100000).alias("h")).collect()
    for r in got:
        assert r.h == int(hashlib.md5(r.s.encode()).hexdigest()[:15], 16) % 100000


@pytest.mark.parametrize("vocab,values,expected", [
    (E.Vocabulary("x", ("cat", "dog", "rabbit", "pig"), 1), ["rabbit", "pig", "dog", "mouse", "cat", ""], [2, 3, 1, 4, 0, -1]),
    (E.Vocabulary("x", tuple(E.COUNTRIES)), ["AD", "IN", "US", "ZM", "ZZ", "in", " IN", ""], [0, 64, 142, 150, -1, -1, -1, -1]),
    (E.Vocabulary("x", tuple(E.LANGUAGES)), ["ar", "en", "hi", "zh"], [0, 6, 10, 29]),
    (E.Vocabulary("x", tuple(E.PROVINCES)), ["AP", "MH", "WB"], [0, 13, 28]),
    (E.Vocabulary("x", tuple(E.GRADES)), ["A++", "A+", "A", "B", "C", "D"], [0, 1, 2, 3, 4, 5]),
    (E.Vocabulary("x", tuple(E.PROFILE_FLAGS)), ["True", "False"], [0, 1]),
])
def test_text_vocabularies(spark, vocab, values, expected):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    got = [r[0] for r in df.orderBy("i").select(E.vocab_index(vocab)).collect()]
    assert got == expected


def test_integer_vocabularies(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([-1, 100, 12, 5, 99, 2, 0, 1, 7])], "i int, x long")
    got = [r[0] for r in df.orderBy("i").select(E.vocab_index(E.Vocabulary("x", tuple(E.SONG_SOURCES)))).collect()]
    assert got == [0, 3, 4, 39, 44, -1, 1, 2, -1]
    small = E.Vocabulary("x", (-1, 0, 1, 7))
    got = [r[0] for r in df.orderBy("i").select(E.vocab_index(small)).collect()]
    assert got[:2] == [0, -1] and got[6:] == [1, 2, 3]


def test_identity_and_one_hot(spark):
    df = spark.createDataFrame([(0, 2), (1, 3), (2, 7), (3, 8), (4, -1)], "i int, x long")
    rows = df.orderBy("i").select(E.identity_index(E.Identity("x", 8)).alias("k")).select(
        "k", E.one_hot(F.col("k"), 8).alias("v")).collect()
    assert [r.k for r in rows] == [2, 3, 7, -1, -1]
    for r in rows:
        assert len(r.v) == 8 and sum(r.v) == (1.0 if r.k >= 0 else 0.0)
        if r.k >= 0:
            assert r.v[r.k] == 1.0


def test_encoded_rows_keep_their_laws(spark, data_dir):
    from feedprep import jobs

    root = f"{data_dir}/sf0.01"
    wide = jobs.wide_features(spark, root)
    bad = wide.where((F.size("wide_slots") > 39) | F.exists("wide_slots", lambda x: (x < 0) | (x >= 1_290_357)))
    assert bad.count() == 0
    assert wide.where(~F.expr("array_sort(wide_slots) = wide_slots")).count() == 0
    deep = jobs.deep_features(spark, root)
    assert deep.where((F.size("dense_part") != 336) | (F.size("embedding_part") != 68)).count() == 0
    dense = jobs.dense_assemble(spark, root)
    ones = dense.select(F.aggregate("dense", F.lit(0.0), lambda a, x: a + x).alias("n"))
    assert ones.where((F.col("n") > 12) | (F.col("n") < 0)).count() == 0


def test_starting_embeddings(spark, data_dir):
    from feedprep import jobs

    emb = jobs.embedding_lookup(spark, f"{data_dir}/sf0.01")
    first = emb.select("file_name", "line_no", "user_id_emb").collect()
    again = {(r.file_name, r.line_no): r.user_id_emb for r in
             jobs.embedding_lookup(spark, f"{data_dir}/sf0.01").select("file_name", "line_no", "user_id_emb").collect()}
    assert all(again[(r.file_name, r.line_no)] == r.user_id_emb for r in first)
    buckets = spark.range(20000).select(E.initial_embedding(E.Hashed("song_id", 20000, 10), F.col("id")).alias("v"))
    stats = buckets.select(F.explode("v").alias("x")).agg(F.mean("x").alias("m"), F.stddev("x").alias("s")).first()
    assert abs(stats.m) < 0.01 and abs(stats.s - 10 ** -0.5) < 0.01
