"""Hard negatives against a ranking of all rows, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketbars.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, block int"


def ranked(rows, anchors):
    rows = [(i, l, np.floor(256 * np.array(v, float)).astype(int)) for i, l, v, _ in rows
            if None not in (i, l, v) and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, label, vector in rows:
        if i not in anchors:
            continue
        others = sorted((-int(v @ vector), j, l) for j, l, v in rows if j != i)
        for positive, p, _ in [x for x in others if x[2] == label][:5]:
            window = [x for x in others if x[2] != label and 30 * -positive <= 100 * -x[0] <= 90 * -positive]
            out += [(i, p, k, n, -positive, -score) for k, (score, n, _) in enumerate(window[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [4096, 16])
def test_negatives_equal_a_full_ranking(spark, block_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(4)), (centres[i % 6] + rng.normal(size=8) / 2).astype("f4").tolist(), 0) for i in range(150)]
    rows += [(200 + i, i % 4, rows[0][2], 0) for i in range(60)]  # equal vectors
    rows += [(300, None, rows[0][2], 0), (301, 1, None, 0), (302, 1, [None] * 8, 0), (303, 1, [float("nan")] * 8, 0),
             (304, 1, [float("inf")] * 8, 0), (305, 9, rows[1][2], 0), (306, 2, [0.0] * 8, 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0, block_rows=block_rows)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == ranked(rows, set(range(0, 400, 10)))


def test_no_rows_and_no_anchors(spark):
    vectors = spark.createDataFrame([(1, 1, [0.5], 0), (2, 2, [0.5], 0)], SCHEMA)
    assert hard_negatives.mine(vectors.limit(0), F.col("vec_id") == 1).collect() == []
    assert hard_negatives.mine(vectors, F.col("vec_id") == 7).collect() == []


def test_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    place = hard_negatives.hilbert_index(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_for_all_vectors_of_a_zone():
    rng = np.random.default_rng(5)
    anchors, zone = rng.integers(-256, 256, (20, 8)).astype(float), rng.integers(-99, 200, (50, 8)).astype(float)
    low, high = hard_negatives.score_bounds(anchors, zone.min(axis=0)[None], zone.max(axis=0)[None])
    scores = hard_negatives.inner_products(anchors, zone)
    assert (low <= scores).all() and (scores <= high).all()
    large = np.array([[2.0 ** 30, 1.0]])
    assert hard_negatives.inner_products(large, large)[0, 0] == 2 ** 60 + 1
