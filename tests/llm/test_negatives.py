"""Hard negatives against a plain search of all pairs. All vectors here are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import negatives
from cartwheel.llm.negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string, planes int, score double, id string"  # the last four clash with names that the operator uses


def plain(rows, positives=5, negatives=3, band=(50, 95)):
    usable = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label in rows
              if i is not None and v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max((len(v) for _, v, _ in usable), default=0)
    usable = [(i, np.pad(v, (0, width - len(v))), label) for i, v, label in usable]
    found = []
    for i, v, label in usable:
        if i % 5:
            continue
        ranked = sorted((-int(v @ w), j, other) for j, w, other in usable if j != i)
        for score, j in [(-s, j) for s, j, other in ranked if other == label][:positives]:
            fits = [(-s, k) for s, k, other in ranked if other != label and band[0] * score <= -100 * s <= band[1] * score]
            found += [(i, j, rank + 1, k, score, s) for rank, (s, k) in enumerate(fits[:negatives])]
    return sorted(found)


def mined(spark, rows, **options):
    table = spark.createDataFrame([(*r, "x", 1, 0.5, "y") for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, mine_negatives(table, F.col("vec_id") % 5 == 0, **options).collect()))


def some_vectors(n, dims=11, seed=3):
    rng = random.Random(seed)
    centers = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(6)]
    return [(i, [float(np.float32(x + rng.gauss(0, 0.7))) for x in rng.choice(centers)], rng.randrange(4) if rng.random() > 0.4 else 1) for i in range(n)]


@pytest.fixture
def small_groups(monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 16)
    monkeypatch.setattr(negatives, "CANDIDATES", 60)


def test_same_as_comparing_all_pairs(spark, small_groups):
    rows = some_vectors(400)
    assert mined(spark, rows) == plain(rows)
    assert mined(spark, rows, positives=2, negatives=7, band=(10, 80)) == plain(rows, 2, 7, (10, 80))


def test_ties_and_odd_vectors(spark, small_groups):
    same = [0.5, -0.25, 1.0]
    rows = [(i, same, i % 2) for i in range(30)] + [(i, [0.4, -0.2, 0.7], i % 3) for i in range(30, 60)]
    rows += [(60, None, 1), (65, [None, 1.0], 1), (70, [float("nan")], 0), (75, [float("inf"), 1.0], 0), (80, same, None), (None, same, 1), (85, [], 1), (90, [0.0] * 3, 0), (95, [1.0], 0), (100, [-3.0e3, 2.0e3, 1.0], 1)]
    assert mined(spark, rows) == plain(rows)


def test_repeated_ids_count_once_and_nothing_gives_nothing(spark):
    rows = some_vectors(60)
    assert mined(spark, rows + rows[:25]) == plain(rows)
    assert mined(spark, []) == []


def test_scores_by_tables_are_inner_products():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-500, 500, (40, 16))
    planes = np.stack([np.packbits((vectors >> bit & 1).astype(np.uint8), axis=1, bitorder="little") for bit in range(9, -1, -1)], axis=1)
    assert (negatives.scores(negatives.subset_sums(planes[:7], np.int64), planes) == vectors[:7] @ vectors.T).all()
