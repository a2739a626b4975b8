"""Near copies among vectors against all pairs."""

import numpy as np
import pytest

from lectern.llm import vector_copies
from lectern.tables import read_table


def plain(rows, least=0.98):
    """Every row's links and component, from all pairs of usable vectors with equal labels."""
    good = [i for i, (key, v, label) in enumerate(rows)
            if key is not None and label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(rows[i][1], float) / np.linalg.norm(np.array(rows[i][1], float)) for i in good}
    links, root = {i: 0 for i in range(len(rows))}, list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, i in enumerate(good):
        for j in good[:n]:
            if rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= least:
                links[i] += 1
                links[j] += 1
                root[top(i)] = top(j)
    least_id = {}
    for i, (key, _, _) in enumerate(rows):
        if key is not None:
            least_id[top(i)] = min(least_id.get(top(i), key), key)
    return sorted(((key, links[i], least_id.get(top(i)), key is None or key == least_id[top(i)]) for i, (key, _, _) in enumerate(rows)), key=repr)


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def clustered(seed=3, groups=12, width=16):
    """Random vectors in two labels, with groups of near copies that chain and straddle cells."""
    random = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        v = random.normal(size=width)
        for _ in range(25):
            rows.append((len(rows), [float(x) for x in v], g % 2))
            v = v + random.normal(size=width) * random.choice([0.02, 0.08, 0.12])
    return rows + [(len(rows) + i, [float(x) for x in random.normal(size=width)], i % 3) for i in range(200)]


@pytest.mark.parametrize("cell,block", [(1000, 2048), (20, 2048), (10, 7)])
def test_links_equal_all_pairs(spark, cell, block):
    rows = clustered()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = vector_copies.near_groups(df, cell_vectors=cell, block=block)
    want = plain(rows)
    assert collected(got) == want
    assert max(r[1] for r in want) > 5


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [1.0, 0.0], 1), (3, [1.0, 0.0], 1), (4, [2.0, 0.1], 1), (9, [1.0, 0.0], 2), (1, [1.0, 0.0], None), (2, None, 1), (6, [], 1),
            (7, [0.0, 0.0], 1), (8, [nan, 1.0], 1), (10, [inf, 1.0], 1), (11, [None, 1.0], 1), (None, [1.0, 0.0], 1), (12, [-1.0, 0.0], 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, n_links string")
    assert collected(vector_copies.near_groups(df)) == plain(rows)
    kept = vector_copies.representatives(df)
    assert kept.columns == df.columns
    assert {r.vec_id for r in kept.collect()} == {None, 1, 2, 3, 6, 7, 8, 9, 10, 11, 12}
    assert vector_copies.near_groups(df.limit(0)).count() == 0


def test_stored_tables_equal_all_pairs(spark, odd):
    df = read_table(spark, odd, "embeddings").select("vec_id", "embedding", "label")
    assert collected(vector_copies.near_groups(df)) == plain([tuple(r) for r in df.collect()])
