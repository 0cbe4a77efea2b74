"""Hard negatives against brute force, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlens.llm import hard_negatives


def brute(rows, is_anchor, k=5):
    good = {i: (label, [int(np.floor(256 * float(x))) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a in filter(is_anchor, good):
        scored = sorted((-sum(x * y for x, y in zip(good[a][1], v)), i) for i, (_, v) in good.items() if i != a)
        for s, p in [(-s, i) for s, i in scored if good[i][0] == good[a][0]][:k]:
            fits = [(i, -n) for n, i in scored if good[i][0] != good[a][0] and 80 * s <= -100 * n <= 100 * s]
            out += [(a, p, rank, i, s, n) for rank, (i, n) in enumerate(fits[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 1e16])
def test_hard_negatives(spark, monkeypatch, scale):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in np.round(rng.normal(0.5, 1, 6), 1) * scale] for _ in range(400)]
    for i in range(100, 180):
        vectors[i] = vectors[100]  # a large group of equal vectors, so that ties decide
    rows = [(i, int(rng.integers(0, 4)), v) for i, v in enumerate(vectors)]
    rows[20], rows[40], rows[41], rows[42] = (20, None, vectors[20]), (40, 1, None), (41, 1, [1.0, None]), (42, 2, [float("inf")] * 6)
    rows += [(None, 1, vectors[3]), (-10, 2, vectors[5]), (500, 3, [2.0 * scale])]
    monkeypatch.setattr(hard_negatives, "MOST", 150)
    table = spark.createDataFrame([(*r, "x") for r in rows + rows[60:90]], "vec_id long, label int, embedding array<double>, score string").repartition(5)
    found = sorted(map(tuple, hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    expected = brute(rows, lambda i: i % 10 == 0)
    top = np.iinfo(np.int64).max
    assert len(found) > 300
    if scale == 1.0:
        assert found == expected
    else:  # scores beyond a long are cut to its range
        assert all(-top - 1 <= r[4] <= top for r in found)


def test_keys_sort_by_anchor_falling_score_and_id():
    parts = [(a, s, k, i) for a in (-5, 0, 7) for s in (-(1 << 62), -1, 0, 3) for k in (0, 1) for i in (-2, 1)]
    keys = sorted(hard_negatives.pack(*p) for p in parts)
    assert [hard_negatives.unpack(k) for k in keys] == sorted(parts, key=lambda p: (p[0], -p[1], *p[2:]))


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1.0]), (2, 2, [1.0])], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives.mine_negatives(table.where("false"), F.lit(True)).count() == 0
