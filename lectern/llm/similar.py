"""Near copies: an exact similarity join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
the threshold.  Such sets share a shingle among the first few of each in any
common order (popular shingles last), so documents meet in tiles by shingle and
size band.  Sizes and hashed bitmaps then bound the overlap from above, and
what remains is intersected exactly.  Copies are not expanded into all pairs:
members of a tile are first compared with its smallest member, and only
documents that are still in different components after that meet each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from lectern.llm.components import components
from lectern.llm.segments import mix, text_slices, words
from lectern.session import bounded_broadcast, materialize

SHINGLE_WORDS = 5
PERCENT = 80
# Signature: so many 64-bit words per document.
BIT_WORDS = 8
# The most frequent shingles, put last in the common order. The bound changes speed, never the result.
POPULAR = 1 << 18
COUNTED_TOGETHER = 4_000_000
FACTORS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
BITS = [f"b{i}" for i in range(BIT_WORDS)]


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles of consecutive texts, and the text of each.

    A text with fewer words than a shingle gives its whole sequence as one.
    """
    found = words(data, bounds)
    owners, last = found.owners(), SHINGLE_WORDS - 1
    size = max(0, len(owners) - last)
    inside = owners[:size] == owners[last:]
    values = reduce(np.add, (found.hashes[i:i + size] * FACTORS[i] for i in range(SHINGLE_WORDS)))[inside]
    lengths = np.diff(found.first)
    short = np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS))
    whole = np.array([(found.hashes[found.first[i]:found.first[i + 1]] * FACTORS[:lengths[i]]).sum() + np.uint64(lengths[i])
                      for i in short], np.uint64)
    return mix(np.append(values, whole)), np.append(owners[:size][inside], short)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, popular: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in the common order, and where each text's set begins.

    The top bit marks popular shingles, so they come last.
    """
    values, owners = shingles(data, bounds)
    late = np.zeros(len(values), bool)
    if len(popular):
        late = popular[np.minimum(np.searchsorted(popular, values), len(popular) - 1)] == values
    values = (values >> np.uint64(1)) | (late.astype(np.uint64) << np.uint64(63))
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    values, owners = values[new], owners[new]
    return values, np.searchsorted(owners, np.arange(len(bounds)))


def per_text(docs: DataFrame, key: str, text: str, make: Callable, schema: str) -> DataFrame:
    """Run ``make(keys, bytes, bounds)``, which gives record batches, over slices of whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column(1)):
                yield from make(batch.column(0).slice(row, len(bounds) - 1), data, bounds)

    return docs.select(key, text).mapInArrow(run, schema)


def popular_shingles(docs: DataFrame, text: str) -> np.ndarray:
    """Shingles that many texts share, counted where a few thousand texts hold them more than twice."""

    def often(values: list[np.ndarray]) -> pa.RecordBatch:
        distinct, counts = np.unique(np.concatenate(values), return_counts=True)
        shared = counts > 2
        return pa.RecordBatch.from_arrays([pa.array(distinct[shared].view(np.int64)), pa.array(counts[shared])], ["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, data, bounds in text_slices(batch.column(0)):
                held.append(shingles(data, bounds)[0])
                if sum(map(len, held)) > COUNTED_TOGETHER:
                    yield often(held)
                    held = []
        if held:
            yield often(held)

    found = docs.select(text).mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = found.orderBy(F.desc("n"), "shingle").limit(POPULAR).select("shingle").toArrow()["shingle"]
    return np.sort(top.to_numpy().view(np.uint64))


def ragged(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def profiles(docs: DataFrame, key: str, text: str, percent: int, popular: np.ndarray) -> DataFrame:
    """Per document: set size, fingerprint, bitmap and the shingles by which similar sets must meet."""

    def describe(keys, data, bounds):
        values, first = shingle_sets(data, bounds, popular)
        sizes = np.diff(first)
        owners = np.repeat(np.arange(len(sizes)), sizes)
        marks = np.zeros((len(sizes), 64 * BIT_WORDS), bool)
        # A bit tells whether an odd number of shingles fell on it, so the bitmaps of large sets differ too.
        cells, fallen = np.unique(owners * marks.shape[1] + (mix(values) % np.uint64(marks.shape[1])).astype(np.int64), return_counts=True)
        marks.reshape(-1)[cells[fallen % 2 == 1]] = True
        bits = np.packbits(marks, axis=1).view(np.int64)
        sums = [np.diff(np.append(np.uint64(0), np.cumsum(mix(values + np.uint64(k)), dtype=np.uint64))[first]) for k in (3, 5)]
        # Similar sets share at least percent of either, so they meet before the rest of it is left.
        heads = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
        chosen = np.arange(len(values)) - np.repeat(first[:-1], sizes) < np.repeat(heads, sizes)
        yield pa.RecordBatch.from_arrays(
            [keys, pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), *(pa.array(bits[:, i]) for i in range(BIT_WORDS)),
             ragged(values[chosen], np.append(0, np.cumsum(heads)))],
            ["doc", "n", "f0", "f1", *BITS, "heads"])

    return per_text(docs, key, text, describe, "doc long, n long, f0 long, f1 long, "
                    + "".join(f"{b} long, " for b in BITS) + "heads array<long>")


def may_link(a: str, b: str, percent: int) -> Column:
    """False where sizes or bitmaps prove that two sets are not similar enough.

    Shingles of both sets cancel out, so every bit that differs comes from a
    shingle of one set only, and half of what both sets hold beyond such bits
    bounds the overlap.
    """
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = reduce(lambda x, y: x + y, (F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}"))) for w in BITS))
    # overlap / (na + nb - overlap) >= percent / 100, with overlap <= (na + nb - apart) / 2
    return (100 * F.least(na, nb) >= percent * F.greatest(na, nb)) & (
        (100 + percent) * (na + nb - apart) >= 2 * percent * (na + nb))


def enough_in_common(percent: int) -> Column:
    """False where the shingles by which two sets (na, nb) meet, c in all, prove too small an overlap.

    Those are all that the sets share up to where the shorter list of meeting
    shingles ends; beyond it, one set has less than percent of itself left.
    """
    rest = F.ceil(percent * F.greatest("na", "nb") / 100) - 1
    return (100 + percent) * (F.col("c") + rest) >= percent * (F.col("na") + F.col("nb"))


def verified(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The pairs (a, b) whose sets really overlap enough; ``sets_of`` gives the sets of the wanted ids."""

    def side(name: str, items: str) -> DataFrame:
        return sets_of(pairs.select(F.col(name).alias("doc")).distinct()).select(F.col("doc").alias(name), F.col("items").alias(items))

    both = pairs.join(side("a", "left"), "a").join(side("b", "right"), "b")
    shared = both.select("a", "b", (F.size("left") + F.size("right")).alias("total"),
                         F.size(F.array_intersect("left", "right")).alias("overlap"))
    return shared.where(100 * F.col("overlap") >= percent * (F.col("total") - F.col("overlap"))).select("a", "b")


def similar_groups(docs: DataFrame, percent: int = PERCENT, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Set size and component of every document: doc_id, n_shingles, component_id.

    The component is the smallest id reachable over links of similar documents.
    Texts that are null, empty or blank have empty sets and stay alone.  Rows
    without an id belong to no component (null) and link nothing; rows with
    the same id are joined through it.  Other columns are not read.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    popular = popular_shingles(docs, "text")
    found = materialize(profiles(docs, "doc", "text", percent, popular))
    # Equal sets are one: the smallest id speaks for them.
    print_of = ["n", "f0", "f1"]
    owners = found.where("n > 0 and doc is not null").groupBy(*print_of).agg(F.min("doc").alias("rep"))
    members = materialize(found.select("doc", *print_of).join(owners, print_of, "left"))
    reps = found.withColumnRenamed("doc", "rep").join(owners, [*print_of, "rep"], "left_semi").dropDuplicates(["rep", *print_of])
    tokens = reps.select("rep", F.explode("heads").alias("token"))
    tile = Window.partitionBy("token")
    tokens = materialize(tokens.withColumn("least", F.min("rep").over(tile)).withColumn("most", F.max("rep").over(tile))
                         .where("least != most").drop("most"))
    traits = reps.select("rep", F.struct("n", *BITS).alias("t"))

    def with_traits(pairs: DataFrame) -> DataFrame:
        return pairs.join(traits.select(F.col("rep").alias("a"), F.col("t").alias("ta")), "a").join(
            traits.select(F.col("rep").alias("b"), F.col("t").alias("tb")), "b")

    # A pair that meets its smallest member in few tiles is left for the full comparison.
    pairs = with_traits(tokens.select(F.col("least").alias("a"), F.col("rep").alias("b")).where("a != b")
                        .groupBy("a", "b").agg(F.count("*").alias("c")))
    pairs = materialize(pairs.withColumns({"na": F.col("ta.n"), "nb": F.col("tb.n")})
                        .where(may_link("ta", "tb", percent) & enough_in_common(percent)).select("a", "b"))

    def sets_of(wanted: DataFrame) -> DataFrame:
        """Whole sets of the wanted documents, made again from their texts."""

        def items(keys, data, bounds):
            values, first = shingle_sets(data, bounds, popular)
            yield pa.RecordBatch.from_arrays([keys, ragged(values, first)], ["doc", "items"])

        # With few ids the texts are filtered where they are read, and not shuffled.
        return per_text(docs.join(bounded_broadcast(wanted), "doc", "left_semi"), "doc", "text", items, "doc long, items array<long>")

    links = materialize(verified(pairs, sets_of, percent))
    joined = components(links)
    # Documents that share a tile but no component yet, by neighbouring size bands.
    placed = tokens.select("rep", "token").join(joined.withColumnRenamed("node", "rep"), "rep", "left").withColumn(
        "component", F.coalesce("component", "rep"))
    mixed = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    band = F.floor(F.log(F.col("t.n")) / F.log(F.lit(100 / percent)))
    placed = placed.join(mixed.select("token"), "token", "left_semi").join(traits, "rep").withColumn("band", band)
    other = placed.select("token", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"),
                          F.col("rep").alias("b"), F.col("component").alias("cb"), F.col("t").alias("tb"))
    rest = materialize(placed.withColumnsRenamed({"rep": "a", "component": "ca", "t": "ta"}).join(other, ["token", "band"])
                       .where((F.col("a") < F.col("b")) & (F.col("ca") != F.col("cb")) & may_link("ta", "tb", percent))
                       .groupBy("a", "b", F.col("ta.n").alias("na"), F.col("tb.n").alias("nb")).agg(F.count("*").alias("c"))
                       .where(enough_in_common(percent)).select("a", "b").join(pairs, ["a", "b"], "left_anti"))
    more = verified(rest, sets_of, percent)
    same_id = members.where("rep is not null and rep != doc").select(F.col("doc").alias("a"), F.col("rep").alias("b"))
    final = components(links.unionByName(more).unionByName(same_id))
    return members.join(final, members.doc == final.node, "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def one_of_each(docs: DataFrame, percent: int = PERCENT, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays.

    Documents without an id take part and give way to those with one.  Of equal
    texts with the same id, or without any, one row stays; texts that are null,
    empty or blank have no copies.
    """
    # A text without an id gets one that is larger than any in use and the same for equal texts.
    made = F.shiftrightunsigned(F.xxhash64(text), 2).bitwiseOR(F.lit(1 << 62))
    named = docs.select(F.struct("*").alias("document"), F.coalesce(F.col(key).cast("long"), made).alias("id"), F.col(text).alias("text"))
    groups = similar_groups(named, percent, "text", "id")
    # Only ids are broadcast or shuffled where they fit, not the texts.
    gone = materialize(groups.where("component_id != id").select("id").distinct())
    kept = named.join(bounded_broadcast(gone), "id", "left_anti")
    alike = ["id", "hash"]
    kept = kept.select("document", "id", F.when(F.trim("text") != "", F.xxhash64("text")).alias("hash"))
    again = bounded_broadcast(materialize(kept.where("hash IS NOT NULL").groupBy(*alike).count().where("count > 1").select(*alike)))
    once = kept.join(again, alike, "left_semi").dropDuplicates(alike)
    return kept.join(again, alike, "left_anti").unionByName(once).select("document.*")
