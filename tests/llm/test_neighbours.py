"""Nearest neighbours against all pairs, on every stored table of vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.llm import neighbours
from lectern.tables import read_table


@pytest.mark.parametrize("which", ["odd", "sf01", "sf1"])
def test_recall_and_scores(spark, request, which):
    vectors = read_table(spark, request.getfixturevalue(which), "embeddings")
    rows = [r for r in vectors.collect() if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    points = np.array([r.embedding for r in rows], float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    ids = np.array([r.vec_id for r in rows])
    got: dict = {}
    for r in neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    true = held = 0
    for i in np.flatnonzero(ids % 50 == 0):
        score = points @ points[i]
        order = [j for j in np.lexsort((ids, -score.round(12))) if ids[j] != ids[i]][:5]
        found = sorted(got[ids[i]])
        assert [rank for rank, _, _ in found] == [1, 2, 3, 4, 5]
        assert all(abs(score[np.flatnonzero(ids == key)[0]] - s) < 1e-12 for _, key, s in found)
        true += 5
        held += len({ids[j] for j in order} & {key for _, key, _ in found})
    assert held >= 0.95 * true
