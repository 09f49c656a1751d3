"""Sums over pairs of items against a plain count."""

from collections import Counter
from itertools import combinations

import numpy as np
from tessera.operators.pairs import frequent_pairs


def test_frequent_pairs_match_a_plain_count(spark):
    draw = np.random.default_rng(3)
    groups = {g: [i for i in range(30) if draw.random() < (0.6 if g < 12 else 0.08) + 0.3 * (i < 3)] for g in range(90)}
    df = spark.createDataFrame([(g, i, len(held)) for g, held in groups.items() for i in held], "g long, item long, size long")
    count = Counter(p for held in groups.values() for p in combinations(held, 2))
    for low in (1, 6, 9, 20):
        got = [((r.item_a, r.item_b), r.n) for r in frequent_pairs(df, ["g"], "item", "size", low, small=7).collect()]
        assert sorted(got) == sorted((p, n) for p, n in count.items() if n >= low)


def test_big_groups_are_not_paired_in_full(spark):
    big = spark.range(3).selectExpr("id AS g", "explode(sequence(id * 10000, id * 10000 + 39999)) AS item", "40000L AS size")
    small = spark.range(10, 15).selectExpr("id AS g", "explode(array(5L, 20005L)) AS item", "2L AS size")
    assert [tuple(r) for r in frequent_pairs(big.union(small), ["g"], "item", "size", 6).collect()] == [(5, 20005, 6)]
