"""Positions and running totals in a given order, compared with a plain loop."""

import random

from feedprep.operators.ordering import numbered, with_sums_before


def test_positions_are_gapless_in_each_group(spark):
    rng = random.Random(1)
    rows = [("big", i if i % 9 else None) for i in rng.sample(range(3000), 3000)] + [("small", 5), ("", 1), ("", 0)]
    found = numbered(spark.createDataFrame(rows, "g string, x int").repartition(6), "g", ["x"]).collect()
    by_group = {}
    for r in sorted(found, key=lambda r: (r["g"], r["position"])):
        by_group.setdefault(r["g"], []).append(r)
    assert {g: len(rs) for g, rs in by_group.items()} == {"big": 3000, "small": 1, "": 2}
    for rs in by_group.values():
        assert [r["position"] for r in rs] == list(range(len(rs))) and {r["group_rows"] for r in rs} == {len(rs)}
        assert [-1 if r["x"] is None else r["x"] for r in rs] == sorted(-1 if r["x"] is None else r["x"] for r in rs)


def test_sums_before_equal_a_loop(spark):
    rng = random.Random(2)
    rows = [(0.5 + i * 1e-15, rng.randint(0, 5), 1) for i in range(2000)]
    found = with_sums_before(spark.createDataFrame(rows, "p double, a int, b int").repartition(5), "p", ["a", "b"]).orderBy("p").collect()
    seen = [0, 0]
    for r, (p, a, b) in zip(found, sorted(rows), strict=True):
        assert (r["p"], r["a_below"], r["b_below"]) == (p, *seen)
        seen = [seen[0] + a, seen[1] + b]
    assert {(r["a_total"], r["b_total"]) for r in found} == {tuple(seen)}


def test_no_rows(spark):
    assert numbered(spark.createDataFrame([], "g string, x int"), "g", ["x"]).collect() == []
    assert with_sums_before(spark.createDataFrame([], "p double, a int"), "p", ["a"]).collect() == []
