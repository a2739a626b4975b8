"""Importance resampling: draw the documents whose words look most like a target's.

Every run of words falls into a bucket by its checksum.  How much more common a
bucket is in the target than in the corpus is its gain; a document's weight is
the mean gain of its runs.  Gumbel noise on the weights turns taking the
highest scores into sampling without replacement.

The lowest score that is still drawn is found by selection, not by sorting:
every partition reports the median of its open keys, and the median of these
medians, weighted by how many keys each partition has left, rules out at least
a quarter of the keys per turn.  Only the drawn documents are sorted.
"""

from __future__ import annotations

from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.terms import checksums, letters, word_slices
from lectern.session import materialize

BUCKETS = 10_000
# Words in the longest run that counts as a feature.
LONGEST = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = "2024"
# So few open keys are fetched and sorted, in place of further turns.
FEW = 10_000
SCALE = 1000


def features(texts: pa.Array, longest: int, buckets: int):
    """For every slice of texts: first row, words and features of each text, and all features' buckets.

    The buckets of runs of one word come first, then those of two, and so on;
    each comes with the text that it belongs to.
    """
    for row, found in word_slices(texts, letters(digits=True)):
        owners, ends = found.owners(), found.starts[1:] - 1
        texts_of, sums = [], []
        for n in range(1, longest + 1):
            last = np.arange(n - 1, len(owners))
            start = last - (n - 1)
            whole = owners[start] == owners[last]
            start, last = start[whole], last[whole]
            texts_of.append(owners[start])
            sums.append(checksums(found.data, found.starts[start], ends[last] - found.starts[start]))
        yield row, np.diff(found.first), np.concatenate(texts_of), np.concatenate(sums) % buckets


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches):
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, found in features(batch.column(0), longest, buckets):
                totals += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    counted = texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        totals[bucket] = n
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    corpus_total, target_total, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([floor(SCALE * log((t + 1) * (corpus_total + buckets) / ((s + 1) * (target_total + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(key: Column, seed: str) -> Column:
    """Gumbel noise that depends on the seed and the key only."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-float(SCALE)) * F.log(-F.log(share)))


def weigh(docs: DataFrame, gain: np.ndarray, key: str = "doc_id", text: str = "text",
          longest: int = LONGEST) -> DataFrame:
    """Each document's id, n_words, n_features and weight: the mean gain of its features, rounded down."""
    buckets = len(gain)

    def weights(batches):
        for batch in batches:
            out = np.zeros((3, len(batch)), np.int64)
            for row, words, owners, found in features(batch.column(1), longest, buckets):
                place = slice(row, row + len(words))
                n = np.bincount(owners, minlength=len(words))
                total = np.zeros(len(words), np.int64)
                np.add.at(total, owners, gain[found])
                out[:, place] = words, n, total // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, out)], ["id", "n_words", "n_features", "weight"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        weights, "id long, n_words long, n_features long, weight long")


def _above(than: tuple[int, int]) -> tuple[Column, Column]:
    """Whether a key (score, turned) is above the given one, and whether it equals it."""
    score, turned = F.col("score"), F.col("turned")
    same = (score == than[0]) & (turned == than[1])
    return (score > than[0]) | ((score == than[0]) & (turned > than[1])), same


def weighted_median(medians: list[tuple[int, int, int]]) -> tuple[int, int]:
    """The key at which half of the weight of rows (score, turned, weight) is reached."""
    half, seen = sum(n for *_, n in medians) / 2, 0
    for score, turned, n in sorted(medians):
        seen += n
        if seen >= half:
            return score, turned
    raise ValueError("no keys")


def nth_highest(keys: DataFrame, n: int, few: int = FEW) -> tuple[int, int]:
    """The n-th highest (n from 1) of all keys (score, turned), which must be at least n."""

    def middle(batches):
        columns = [np.concatenate(c) for c in zip(*((b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches))]
        if columns and len(columns[0]):
            at = np.lexsort(columns[::-1])[len(columns[0]) // 2]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(c[at])]) for c in columns] + [pa.array([len(columns[0])])], ["score", "turned", "n"])

    left = keys.select("score", "turned")
    while True:
        medians = [tuple(m) for m in left.mapInArrow(middle, "score long, turned long, n long").collect()]
        if sum(size for *_, size in medians) <= few:
            return tuple(sorted(left.collect(), reverse=True)[n - 1])
        pivot = weighted_median(medians)
        above, same = _above(pivot)
        higher, equal = left.agg(F.count_if(above), F.count_if(same)).first()
        if n <= higher:
            left = left.where(above)
        elif n <= higher + equal:
            return pivot
        else:
            left, n = left.where(~above & ~same), n - higher - equal


def numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add each row's rank from 1, counted within ranges of the order and added up over them."""
    placed = materialize(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    before, seen = [], 0
    for part, n in sorted(placed.groupBy("part").count().collect()):
        before.append((part, seen))
        seen += n
    offsets = rows.sparkSession.createDataFrame(before, "part int, before long")
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return placed.join(F.broadcast(offsets), "part").withColumn("rank", place + F.col("before")).drop("part", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, key: str = "doc_id",
             text: str = "text", longest: int = LONGEST, buckets: int = BUCKETS, seed: str = SEED, few: int = FEW) -> DataFrame:
    """Score every document by its likeness to the target texts and draw a share of them.

    Returns key, n_features, weight, score and rank: 1, 2, 3... for the drawn
    documents, null for the others.  Of the documents with at least
    ``least_words`` words, ``percent`` in a hundred are drawn, ties to the
    smaller id.  A missing text has no words, and a document without words
    weight 0.  A document without an id counts as part of the corpus, but gets
    no score and is never drawn.  Rows that repeat an id are judged each by its
    own text.  Other columns are not read.
    """
    gain = gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    scored = materialize(weigh(docs, gain, key, text, longest).withColumn("score", F.col("weight") + noise(F.col("id"), seed))
                         .withColumn("turned", F.bitwise_not("id")))  # the smaller id is the higher key
    may = (F.col("n_words") >= least_words) & F.col("id").isNotNull()
    draw = scored.where(may).count() * percent // 100
    columns = [F.col("id").alias(key), "n_features", "weight", "score", F.col("rank").cast("long").alias("rank")]
    if not draw:
        return scored.withColumn("rank", F.lit(None)).select(*columns)
    above, same = _above(nth_highest(scored.where(may), draw, few))
    drawn = F.coalesce(may & (above | same), F.lit(False))
    ranked = numbered(scored.where(drawn), [F.desc("score"), F.asc("id")])
    # Equal rows may share the last place; no more than the share are drawn.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank")))
    return ranked.select(*columns).unionByName(scored.where(~drawn).withColumn("rank", F.lit(None)).select(*columns))


def resampled_documents(docs: DataFrame, target: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The drawn documents themselves, with all their columns."""
    drawn = resample(docs, target, key=key, **settings).where("rank IS NOT NULL")
    return docs.join(drawn.select(key), key, "left_semi")
