"""Near copies among embeddings, and which vector of each group to keep.

A spherical k-means files every vector in the cell of its nearest centroid.
Vectors within half the linking distance of the border to another cell visit
that cell too: of two linked vectors in different cells at least one lies that
close, so no link is lost at a border.  Within a cell, blocks of vectors are
multiplied with each other.  A block reports how many links each vector has and
a forest that connects them, never the pairs themselves.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.components import components
from lectern.llm.neighbours import matrix, unit, usable
from lectern.session import bounded_broadcast, materialize

LEAST_COSINE = 0.98
# Centroids are fitted on at most this many vectors, those with the smallest hashes; all vectors are filed.
SAMPLE = 20_000
CELL_VECTORS = 1000
MOST_CELLS = 1024
ROUNDS = 8
BLOCK_VECTORS = 2048
SEED = 11


def centroids_of(points: np.ndarray, cells: int) -> np.ndarray:
    """Unit centroids of a spherical k-means over unit vectors."""
    centroids = points[np.random.default_rng(SEED).permutation(len(points))[:cells]]
    for _ in range(ROUNDS):
        sums = np.zeros_like(centroids)
        for some in np.array_split(points, len(points) // 2000 + 1):
            np.add.at(sums, (some @ centroids.T).argmax(axis=1), some)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centroids)
    return centroids


def visited(points: np.ndarray, centroids: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each point's own cell, and whether it lies within ``reach`` of the border to each cell."""
    near = points @ centroids.T
    own = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))
    gap = near[np.arange(len(points)), own][:, None] - near
    return own, gap <= reach * apart[own] + 1e-7


def forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The least number that each of ``size`` nodes reaches over links a-b."""
    least = np.arange(size)
    while True:
        low = np.minimum(least[a], least[b])
        after = least.copy()
        # Roots take the least root that a link of theirs meets; then all nodes follow their roots.
        np.minimum.at(after, least[a], low)
        np.minimum.at(after, least[b], low)
        while (further := after[after]).tobytes() != after.tobytes():
            after = further
        if (after == least).all():
            return least
        least = after


def near_groups(vectors: DataFrame, least: float = LEAST_COSINE, key: str = "vec_id", vector: str = "embedding",
                label: str = "label", cell_vectors: int = CELL_VECTORS, block: int = BLOCK_VECTORS) -> DataFrame:
    """Links between vectors of equal labels whose cosine is at least ``least``.

    Returns for every row: key, n_links (other rows linked directly),
    component_id (the smallest id reachable by links, its own included) and
    kept (whether it represents its group).  Rows without a label or an id, and
    vectors that are null, zero, not finite or not of the most common length,
    link with nothing.  Rows that repeat an id and a vector are linked like any
    two equal vectors.  Other columns are not read.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("v"))
    valid = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("v")))
    # Equal vectors are compared once; what is found holds for all copies.
    distinct = materialize(valid.groupBy("label", "v").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    usual = distinct.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    width = usual.width
    distinct = distinct.where(F.size("v") == width)
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    sample = distinct.orderBy(F.xxhash64("v")).limit(SAMPLE).select("v").toArrow()["v"]
    centroids = centroids_of(unit(matrix(sample, width)), max(1, min(MOST_CELLS, largest // cell_vectors)))
    reach = sqrt(max(2 - 2 * least, 0)) / 2

    def file(batches):
        for batch in batches:
            own, near = visited(unit(matrix(batch.column(1), width)), centroids, reach)
            row, cell = np.nonzero(near)
            visits = np.split(cell, np.searchsorted(row, np.arange(1, len(own))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own), pa.array(visits, pa.list_(pa.int64()))],
                                             ["label", "v", "node", "copies", "own", "visits"])

    types = {f.name: f.dataType.simpleString() for f in distinct.schema}
    filed = distinct.select("label", "v", "node", "copies").mapInArrow(
        file, f"label {types['label']}, v {types['v']}, node long, copies long, own long, visits array<long>")
    filed = materialize(filed.select("*", F.explode("visits").alias("cell")))
    # A crowded cell is split into blocks, and every two blocks meet in a task of their own.
    blocks = filed.groupBy("label", "cell").agg(F.ceil(F.count("*") / block).alias("blocks"), F.max(F.col("own") == F.col("cell")).alias("lived"))
    placed = filed.join(bounded_broadcast(blocks.where("lived")), ["label", "cell"]).withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def link(group: pa.Table) -> pa.Table:
        points = unit(matrix(group["v"], width))
        node, copies, own, cell, part = (group[c].to_numpy() for c in ("node", "copies", "own", "cell", "block"))
        goes = np.zeros((len(node), len(centroids)), bool)
        lengths = np.array([len(v) for v in group["visits"].to_pylist()])
        goes[np.repeat(np.arange(len(node)), lengths), group["visits"].combine_chunks().flatten().to_numpy()] = True
        low, high, here = group["low"][0].as_py(), group["high"][0].as_py(), cell[0]
        first, second = np.flatnonzero(part == low), np.flatnonzero(part == high)
        count, root = np.zeros(len(node), np.int64), np.arange(len(node))
        for some in np.array_split(first, len(first) // 512 + 1):
            a, b = np.nonzero(points[some] @ points[second].T >= least)
            a, b = some[a], second[b]
            kept = (a < b) if low == high else np.ones(len(a), bool)
            # Two visitors meet where one of them lives; two that visit each other, in the lower cell.
            home_a, home_b = own[a] == here, own[b] == here
            kept &= home_a | home_b
            kept &= ~(home_a & (own[b] < here) & goes[a, own[b]]) & ~(home_b & (own[a] < here) & goes[b, own[a]])
            a, b = a[kept], b[kept]
            np.add.at(count, a, copies[b])
            np.add.at(count, b, copies[a])
            root = forest(np.concatenate([a, np.arange(len(node))]), np.concatenate([b, root]), len(node))
        some = np.flatnonzero(count)
        return pa.table({"node": node[some], "root": node[root[some]], "n": count[some]})

    found = materialize(placed.groupBy("label", "cell", "low", "high").applyInArrow(link, "node long, root long, n long"))
    links = found.groupBy("node").agg(F.sum("n").alias("n"))
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    # Only vectors with copies or links differ from the default.
    marks = distinct.join(links, "node", "left").join(groups, "node", "left").where("copies > 1 OR n IS NOT NULL").select(
        "label", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return rows.withColumn("v", F.when(F.col("id").isNotNull(), F.col("v"))).join(marks, ["label", "v"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def representatives(vectors: DataFrame, key: str = "vec_id", **settings) -> DataFrame:
    """The vectors that stay, with all their columns: one of each group, and all that link with nothing."""
    gone = near_groups(vectors, key=key, **settings).where("NOT kept").select(key)
    return vectors.join(gone.distinct(), key, "left_anti")
