"""Neighbours found by the index agree with brute force."""

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import neighbours
from starmart.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int, file string"


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 300)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 10)
    data = np.random.default_rng(1).normal(size=(1500, 24)).astype(np.float32)
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(data)]
    out = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        found = sorted((r for r in out if r.query_id == q), key=lambda r: r.rank)
        scores = unit @ unit[q]
        scores[q] = -2
        assert [r.rank for r in found] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - scores[r.vec_id]) < 1e-12 for r in found)
        hits += len({r.vec_id for r in found} & set(np.argsort(-scores)[:5].tolist()))
    assert hits / 150 >= 0.9


def test_odd_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.0], 1, "x"), (3, [2.0, 0.0], 1, "x"), (2, [3.0, 0.0], 1, "x"), (1, [0.0, 1.0], 1, "x"),
            (4, None, 1, "x"), (5, [0.0, 0.0], 1, "x"), (6, [None, 1.0], 1, "x"), (7, [float("nan"), 1.0], 1, "x"),
            (8, [float("inf"), 1.0], 1, "x"), (9, [1.0], 1, "x"), (None, [1.0, 1.0], 1, "x"), (3, [2.0, 0.0], 1, "x")]
    out = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in sorted(out, key=lambda r: r.rank)] == [
        (0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 9, 1.0), (0, 4, 1, 0.0)]
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
