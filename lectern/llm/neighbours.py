"""Approximate nearest neighbours by cosine, with an adaptive dimension scan.

Vectors are filed in lists around centroids.  A query probes the nearest
lists.  In each, rotated vectors are read in blocks of columns: after every
block a hypothesis test on the partial distances drops candidates that are too
far already.  What survives is compared exactly on the original vectors.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.session import bounded_broadcast, materialize

# Centroids are fitted on at most this many vectors, those with the smallest hashes; all vectors are filed.
SAMPLE = 20_000
LIST_VECTORS = 200
MOST_LISTS = 2048
# A query probes as many lists as it takes to meet this part of the true neighbours
# of TRIED sample vectors. Vectors without clusters need most lists, clustered ones few.
RECALL = 0.98
TRIED = 512
ROUNDS = 8
# Rows of a list that one task reads at a time; longer lists are split.
PART_VECTORS = 4096
BLOCK_COLUMNS = 16
# Allowance of the test: a candidate is dropped when its distance, scaled up from
# the columns seen, exceeds the limit by this many deviations.
ALLOWANCE = 2.1
SEED = 5


def usable(vector: Column) -> Column:
    """Not null, and all components finite numbers that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # no overflow in the squares
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit(sample: np.ndarray, lists: int) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation and the rotated centroids of a spherical k-means."""
    random = np.random.default_rng(SEED)
    rotation = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0]
    points = unit(sample) @ rotation
    centroids = points[random.permutation(len(points))[:lists]]
    for _ in range(ROUNDS):
        nearest = np.concatenate([(p @ centroids.T).argmax(axis=1) for p in np.array_split(points, len(points) // 2000 + 1)])
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        held = np.linalg.norm(sums, axis=1) > 1e-9
        centroids[held] = sums[held] / np.linalg.norm(sums[held], axis=1, keepdims=True)
    return rotation, centroids


def lists_needed(sample: np.ndarray, rotation: np.ndarray, centroids: np.ndarray, k: int) -> int:
    """How many lists hold the wanted part of the k nearest neighbours within the sample.

    In all rows neighbours lie closer than in a sample of them, so it takes no more lists there.
    """
    points = unit(sample) @ rotation
    order = np.argsort(-(points[:TRIED] @ centroids.T), axis=1)
    place = np.argsort(order, axis=1)  # of each list in the order that a vector probes them
    home = np.concatenate([(p @ centroids.T).argmax(axis=1) for p in np.array_split(points, len(points) // 2000 + 1)])
    near = points[:TRIED] @ points.T
    near[np.arange(len(near)), np.arange(len(near))] = -np.inf
    k = min(k, len(points) - 1)
    if not k:
        return 1
    nearest = np.argpartition(-near, k - 1, axis=1)[:, :k]
    found = np.sort(np.take_along_axis(place, home[nearest], axis=1), axis=None)
    return int(found[ceil(RECALL * len(found)) - 1]) + 1


def matrix(column: pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def scan(queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) that may be among each query's k nearest, from rotated unit vectors."""
    width, first = rows.shape[1], min(BLOCK_COLUMNS, rows.shape[1])

    def gaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)

    part = gaps(queries[:, :first], rows[:, :first])
    if len(rows) <= k:
        return tuple(np.indices(part.shape).reshape(2, -1))
    # The nearest so far, measured fully, set each query's limit.
    some = min(len(rows), 8 * k)
    close = np.argpartition(part, some - 1, axis=1)[:, :some]
    limit = np.partition(((queries[:, None] - rows[close]) ** 2).sum(2), k - 1, axis=1)[:, k - 1]

    def passes(distance: np.ndarray, seen: int, limits: np.ndarray) -> np.ndarray:
        spare = (1 + ALLOWANCE / sqrt(seen)) ** 2 if seen < width else 1 + 1e-9
        return distance * (width / seen) <= limits * spare + 1e-12

    q, r = np.nonzero(passes(part, first, limit[:, None]))
    distance = part[q, r]
    for start in range(first, width, BLOCK_COLUMNS):
        end = min(start + BLOCK_COLUMNS, width)
        distance = distance + ((queries[q, start:end] - rows[r, start:end]) ** 2).sum(1)
        kept = passes(distance, end, limit[q])
        q, r, distance = q[kept], r[kept], distance[kept]
    return q, r


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's k nearest other rows: query_id, rank, key and score (cosine).

    Ties go to the smaller id; with fewer than k others found, all of them are
    returned.  Rows without an id, and vectors that are null, zero, not finite
    or not of the most common length, take no part.  Rows with one id and equal
    vectors count once.  Other columns are not read.
    """
    valid = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), is_query.alias("asks")).where(
        F.col("id").isNotNull() & usable(F.col("v")))
    usual = valid.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return valid.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(key), F.lit(0.0).alias("score"))
    width = usual.width
    valid = valid.where(F.size("v") == width)
    # Equal vectors are searched once; of many copies only the smallest ids can be among the nearest.
    copies = Window.partitionBy("v").orderBy("id")
    few = valid.select("id", "v").distinct().withColumn("at", F.row_number().over(copies)).where(F.col("at") <= k + 1)
    asked = valid.where("asks").select("id", "v").distinct()
    distinct = few.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    distinct = materialize(distinct.join(asked.select("v").distinct().withColumn("asks", F.lit(True)), "v", "left")
                           .withColumn("asks", F.coalesce("asks", F.lit(False))))
    count = distinct.count()
    lists = max(1, min(MOST_LISTS, count // LIST_VECTORS))
    sample = distinct.orderBy(F.xxhash64("v")).limit(SAMPLE).select("v").toArrow()["v"]
    rotation, centroids = fit(matrix(sample, width), lists)
    probes = lists_needed(matrix(sample, width), rotation, centroids, k)

    def file(batches):
        for batch in batches:
            found = unit(matrix(batch.column(0), width)) @ rotation @ centroids.T
            order = np.argpartition(-found, probes - 1, axis=1)[:, :probes]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found.argmax(1)), pa.array(order.tolist(), pa.list_(pa.int64()))],
                ["v", "ids", "asks", "list", "probes"])

    kind = distinct.schema["v"].dataType.simpleString()
    filed = materialize(distinct.select("v", "ids", "asks").mapInArrow(
        file, f"v {kind}, ids array<long>, asks boolean, list long, probes array<long>"))
    parts = bounded_broadcast(filed.groupBy("list").agg(F.ceil(F.count("*") / PART_VECTORS).alias("parts")))
    rows = filed.join(parts, "list").select("list", F.pmod(F.xxhash64("v"), "parts").alias("part"), "v", "ids", F.lit(False).alias("asks"))
    queries = filed.where("asks").select("v", "ids", F.explode("probes").alias("list")).join(parts, "list").select(
        "list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "v", "ids", F.lit(True).alias("asks"))

    def search(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        own, original, ids = group["ids"].to_pylist(), matrix(group["v"], width), np.arange(len(asks))
        turned, plain = unit(original) @ rotation, unit(original)
        q_rows, c_rows = ids[asks], ids[~asks]
        out: list[tuple[int, int, float]] = []
        for some in np.array_split(q_rows, len(q_rows) // 256 + 1) if len(q_rows) and len(c_rows) else ():
            q, c = scan(turned[some], turned[c_rows], k + 1)
            score = np.einsum("ij,ij->i", plain[some[q]], plain[c_rows[c]])
            order = np.lexsort((-score, q))
            q, c, score = q[order], c[order], score[order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            # Equal scores at the end all stay: ids decide between them later.
            last = np.full(len(some), -np.inf)
            last[q[place == k]] = score[place == k]
            for i in np.flatnonzero(score >= last[q]):
                out += ((own[some[q[i]]][0], other, float(score[i])) for other in own[c_rows[c[i]]])
        first, other, score = zip(*out) if out else ((), (), ())
        return pa.table({"query": pa.array(first, pa.int64()), "id": pa.array(other, pa.int64()), "score": pa.array(score, pa.float64())})

    found = rows.unionByName(queries).groupBy("list", "part").applyInArrow(search, "query long, id long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.withColumn("at", F.row_number().over(best)).where(F.col("at") <= k + 1).drop("at")
    # Back from distinct vectors to the queries that hold them, without the query itself.
    named = asked.withColumnRenamed("id", "query_id").join(distinct.select("v", F.get("ids", F.lit(0)).alias("query")), "v").drop("v")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return named.join(found, "query").where("id != query_id").withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")
