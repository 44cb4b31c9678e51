"""Hard negatives against a search that compares all pairs. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roost.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, curve int"


def brute_force(rows):
    """Every anchor's negatives by sorting all scores."""
    used = [
        (i, [int(np.floor(256 * float(np.float32(x)))) for x in vector], label)
        for i, vector, label, *_ in rows
        if label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector)
    ]
    found = []
    for a, (anchor, left, label) in enumerate(used):
        if anchor % 10:
            continue
        scores = [(-sum(x * y for x, y in zip(left, right, strict=False)), i, other) for i, right, other in used]
        same = sorted(s[:2] for j, s in enumerate(scores) if s[2] == label and j != a)[:5]
        for minus, positive in same:
            fits = sorted((s, i) for s, i, other in scores if other != label and -30 * minus <= -100 * s <= -90 * minus)
            found += [(anchor, positive, r, i, -minus, -s) for r, (s, i) in enumerate(fits[:10], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 7))
    rows = [(i, (centres[i % 6] + rng.normal(size=7)).round(1).tolist(), i % 4, "x", 1) for i in range(400)]
    rows += [(i, [0.5] * 7, i % 2, "x", 1) for i in range(400, 500)]  # many equal vectors
    rows += [(10, rows[10][1], 2, "x", 1), (20, rows[7][1], 0, "x", 1)]  # repeated vec_ids
    odd = [None, [], [float("nan")] * 7, [float("inf")] + [0.0] * 6, [None] + [1.0] * 6, [1.0, 2.0], [3000.0] * 7, [-1e5] * 7]
    rows += [(1000 + 10 * i, vector, 1, "x", 1) for i, vector in enumerate(odd)]
    return [*rows, (2000, [1.0] * 7, None, "x", 1), (2010, [1.0] * 7, 99, "x", 1)]


@pytest.mark.parametrize(("block_rows", "anchors_at_once"), [(1024, 16_384), (16, 20)])
def test_negatives_equal_a_search_of_all_pairs(spark, rows, monkeypatch, block_rows, anchors_at_once):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", anchors_at_once)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0)
    expected = brute_force(rows)
    assert len(expected) > 1000
    assert sorted(map(tuple, found.collect())) == expected


def test_an_empty_table_has_no_negatives(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_the_curve_steps_to_a_neighbour_and_visits_every_point():
    bits, dimensions = 3, 3
    points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
    keys = [key.tobytes() for key in hard_negatives.hilbert_keys(points, bits)]
    assert len(set(keys)) == len(points)
    path = points[np.argsort(np.array([int.from_bytes(key) for key in keys]))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
