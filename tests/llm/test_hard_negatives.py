"""Hard negatives against a comparison of every pair of rows, with odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmarts.llm import hard_negatives


def by_hand(rows, positives=5, negatives=5):
    usable = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor in (i for i in usable if i % 10 == 0):
        a, own = usable[anchor]
        scores = sorted((-sum(x * y for x, y in zip(a, v)), i) for i, (v, _) in usable.items() if i != anchor)
        for p, positive in [(-s, i) for s, i in scores if usable[i][1] == own][:positives]:
            hard = [(-s, i) for s, i in scores if usable[i][1] != own and 80 * p <= -100 * s <= 100 * p][:negatives]
            found += [(anchor, positive, k, i, p, s) for k, (s, i) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("sample_rows, block_rows", [(4096, 8192), (200, 40)])
def test_negatives_equal_a_comparison_of_all_pairs(spark, sample_rows, block_rows):
    # Made-up vectors: loose clusters, many equal rows, short, empty, NULL and unusable ones.
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + draw.normal(size=8) * 0.4).tolist(), random.Random(i).randrange(4)) for i in range(900)]
    rows += [(i, rows[0][1], i % 3) for i in range(900, 1100)]
    rows += [(1100, None, 1), (1110, [1.0, None], 1), (1120, [float("nan")] * 8, 1), (1130, [float("inf")] * 8, 1), (1140, [1.0] * 8, None)]
    rows += [(1150, [], 1), (1160, [3.0], 9), (1170, [-1.0, 0.5], 2), (-10, [1.0] * 8, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumns({"score": F.lit("x"), "leaf": F.lit("y")})
    index = hard_negatives.build_index(table, sample_rows=sample_rows, leaf_rows=16)
    found = hard_negatives.mine_hard_negatives(index, F.col("id") % 10 == 0, block_rows=block_rows)
    assert sorted(map(tuple, found.collect())) == by_hand(rows)


def test_parts_out_of_reach_are_passed_over():
    draw = np.random.default_rng(4)
    rows = np.floor(draw.normal(size=(20, 1, 6)) * 900 + draw.normal(size=(20, 50, 6)) * 9).reshape(-1, 6)
    nodes, leaves = [], []
    tree = hard_negatives._grow(rows, 8, 60, nodes, leaves)
    leaf, seen = hard_negatives._place(tree, rows)
    for node in nodes:
        distance, part, at = seen[node.number]
        inside = [part == j for j in range(len(node.points))]
        node.near, node.far = (np.array([f(distance[i], axis=0) for i in inside]).T for f in (np.min, np.max))
        node.short, node.long = (np.array([f((rows[at[i]] ** 2).sum(1)) for i in inside]) for f in (np.min, np.max))
    scores = rows[:10] @ rows.T
    low = np.sort(scores, axis=1)[:, -20]
    query, reached = hard_negatives._reached(tree, rows[:10], low, np.full(10, np.inf))
    needed = {(q, leaf[r]) for q, r in zip(*np.nonzero(scores >= low[:, None]))}
    assert needed <= set(zip(query, reached)) and len(query) < 10 * len(leaves) / 2


def test_tables_without_usable_rows_have_no_negatives(spark):
    rows = [[], [(0, [1.0], 1)], [(0, None, 1), (10, [1.0], None)], [(0, [1.0], 1), (10, [1.0], 2)]]
    for some in rows:
        table = spark.createDataFrame(some, "vec_id long, embedding array<float>, label int")
        index = hard_negatives.build_index(table)
        assert hard_negatives.mine_hard_negatives(index, F.col("id") % 10 == 0).count() == 0
