"""Mined negatives against scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from careatlas.llm import hard_negatives
from careatlas.llm.hard_negatives import SortedLists

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string"


def plain_negatives(rows, is_anchor):
    rows = [r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1])]
    rows = [(i, [math.floor(256 * x) for x in np.float32(v).astype(float)], label) for i, v, label, _ in rows]
    out = []
    for a, vector, label in (r for r in rows if is_anchor(r[0])):
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, n) for i, v, n in rows)
        for p, positive, _ in [s for s in scores if s[2] == label and s[1] != a][:5]:
            fits = [(s, i) for s, i, n in scores if n != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, start=1)]
    return sorted(out)


@pytest.mark.parametrize("group_rows", [7, 4096])
def test_equals_scores_of_all_pairs(spark, monkeypatch, group_rows):
    """Few distinct values give many equal scores; small groups spread them over many tasks."""
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", group_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", group_rows)
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.3, 1.0]) for _ in range(4)], rng.randrange(3), "x") for i in range(60)]
    rows += [
        (60, None, 1, "x"), (61, [1.0, None], 1, "x"), (62, [float("nan")], 1, "x"), (63, [float("inf")], 1, "x"),
        (64, [1.0, 1.0], None, "x"), (None, [1.0], 1, "x"), (65, [], 1, "x"), (66, [2.0], 2, "x"), (70, [0.0] * 4, 0, "x"),
        (80, [1.0, 1.0, 1.0, 1.0], 9, "x"),
    ]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    want = plain_negatives(rows, lambda i: i % 10 == 0)
    assert len(want) > 50
    assert sorted(map(tuple, got.collect())) == want


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") > 0).collect() == []


def test_search_stops_before_reading_all():
    vectors = np.zeros((10_000, 2))
    vectors[:, 0] = np.arange(10_000)
    met = 0
    lists = SortedLists(np.arange(10_000), vectors)
    for rows, _, threshold in lists.best_first(np.array([1.0, 0.0])):
        met += len(rows)
        if threshold < 9_990:
            break
    assert met < 50
    ((ids, scores),) = lists.search(np.array([1.0, 0.0]), [(-math.inf, 500)], 2, np.zeros(10_000, bool))
    assert ids.tolist() == [500, 499] and scores.tolist() == [500, 499]


def test_large_components_stay_exact(spark):
    big = 2.0**20
    rows = [(0, [big, 1.0], 0, ""), (1, [big, 1.0], 0, ""), (2, [big * 0.75, 0.5], 1, "")]
    (row,) = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert (row.positive_score, row.negative_score) == (2**56 + 2**16, 3 * 2**54 + 2**15)
