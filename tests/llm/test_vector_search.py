import math

import numpy as np
import pytest

from keyflow.llm import vector_search as V


def brute_force(rows, k=10):
    sound = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q in sorted({i for i, _ in sound if i % 100 == 0}):
        own = next(v for i, v in sound if i == q)
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in sound if i != q)
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return out


@pytest.mark.parametrize("block", [4096, 2])
def test_results_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(V, "QUERY_BLOCK", block)
    monkeypatch.setattr(V, "FIRST_ROWS", 16)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=12) * rng.lognormal()).round(2).tolist()) for i in range(700)]
    rows += [(700 + i, rows[i][1]) for i in range(40)]
    rows += [(None, rows[0][1]), (800, None), (900, [1.0, None]), (1000, [math.nan] * 12), (1100, [math.inf]), (1200, []), (1300, [2.0, -1.0])]
    found = V.largest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), V.F.col("vec_id") % 100 == 0)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows)


def test_few_huge_or_no_vectors(spark):
    rows = [(0, [1e9, 1.0]), (1, [1e3, 1.0]), (2, [-1e9, 3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(tuple(r) for r in V.largest_products(df, V.F.col("vec_id") % 100 == 0).collect()) == [
        (0, 1, 1, 1024**2 * (10**12 + 1)), (0, 2, 2, -(2**63))]
    assert V.largest_products(df.limit(0), V.F.col("vec_id") % 100 == 0).count() == 0
