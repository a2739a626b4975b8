"""Katz backoff language model over runs of three words.

Every distinct run of the corpus gets a probability from its count in the
training texts.  Good-Turing discounts take a part of the rare runs' probability,
and each context spreads exactly that part over the words it was not seen with,
in proportion to the model of the next shorter runs.

Each token travels once, with the two words before it, to the share of the
corpus that holds its middle word.  All runs with that middle word, and so all
pairs that begin with it, meet there and can be counted and scored in place; only
the sums of each document travel on, in one row for each share and block of
documents.  A very frequent middle word has several
shares, by the word before it, and the counts of its pairs are added up between
them.  Frequent words travel as short numbers, all others as their hash.
"""

from __future__ import annotations

from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.segments import mix, text_slices, words
from lectern.session import keep

# Counts above this are not discounted.
RELIABLE = 5
BASE_EXTRA = 0.1
END = int(mix(np.array([2], np.uint64)).view(np.int64)[0])
# Tokens that one share holds on average, and that are dealt out at once.
SHARE_TOKENS = 1 << 19
# Frequent words that have a number, at most.
NUMBERED = 1 << 19
# Runs with one middle word stay in one share up to this part of all tokens, and up to this many.
SPREAD_PART = 1 / 256
SPREAD_TOKENS = 1 << 22
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# Kinds of counts that shares add up: of words without a number, of pairs of a spread word, and of pairs and runs by their count.
WORD, PAIR, PAIRS_SEEN, RUNS_SEEN = range(4)


class Numbered(NamedTuple):
    """The frequent words by number, most frequent first; number 0 stands for all others."""

    hashes: np.ndarray
    taught: np.ndarray  # count in training texts
    ways: np.ndarray  # shares that runs with this middle word are spread over


class Tokens(NamedTuple):
    """The tokens of one share, each with the two words before it."""

    row: np.ndarray
    taught: np.ndarray
    numbers: np.ndarray  # three rows: of the oldest word, the middle and the last
    words: np.ndarray


class Runs(NamedTuple):
    """Distinct runs of a share and the distinct pairs that end them."""

    run_of: np.ndarray  # of each token
    context: np.ndarray
    n: np.ndarray
    pair_of: np.ndarray  # of each run
    pair: np.ndarray
    pair_n: np.ndarray
    token: np.ndarray  # one token that ends in the pair


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of consecutive texts, each closed by an end token, and where each text begins."""
    found = words(data, bounds)
    return np.insert(found.hashes.view(np.int64), found.first[1:], END), found.first + np.arange(len(found.first))


def held_out(key: str) -> Column:
    """True for a tenth of the documents, by a checksum of their id; null counts as empty."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 10 == 0


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of a run from those of its beginning and its last word."""
    return mix(a.view(np.uint64) * GOLDEN + b.view(np.uint64)).view(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """All distinct words of texts (taught, text): word, n, the count in taught texts, and times, the count in all."""

    def run(batches):
        for batch in batches:
            taught = batch.column(0).fill_null(False).to_numpy(zero_copy_only=False)
            for row, data, bounds in text_slices(batch.column(1)):
                found, first = tokens(data, bounds)
                word, which, times = np.unique(found, return_inverse=True, return_counts=True)
                n = np.bincount(which, np.repeat(taught[row:row + len(first) - 1], np.diff(first)), len(word))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (word, n.astype(np.int64), times)], ["word", "n", "times"])

    return docs.mapInArrow(run, "word long, n long, times long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("times").alias("times"))


def number_words(single: DataFrame, total: int) -> Numbered:
    """Number the most frequent words, as many as fit."""
    size = F.floor(F.log2("times") * 8)
    least, held = None, 0
    for r in sorted(single.groupBy(size.alias("size")).count().collect(), reverse=True):
        held += r["count"]
        if held > NUMBERED:
            break
        least = r.size
    found = single.where(size >= least).toArrow() if least is not None else single.limit(0).toArrow()
    word, n, times = (found.column(c).to_numpy() for c in ("word", "n", "times"))
    order = np.lexsort((word, -times))
    most = max(1, min(SPREAD_TOKENS, total * SPREAD_PART))
    return Numbered(*(np.concatenate([[first], x[order]]).astype(kind) for first, x, kind in (
        (0, word, np.int64), (0, n, np.int64), (1, np.ceil(times / most), np.int16))))


def deal(docs: DataFrame, numbered: Numbered, shares: int) -> DataFrame:
    """Deal the tokens of (row, key, taught, text) to shares by their middle word.

    A row holds the tokens that one share gets from a block of texts: their
    number n, the numbers of their words, and the hashes of words that have none.
    ``first`` is the first text's row.  The first share of each block also gets
    the keys and sizes of its texts, and what their words with a number add to
    ``known`` (words seen in training) and ``logs`` (of the single words' counts).
    """
    log_of = single_logs(numbered.taught)
    log_of[0] = 0
    order = np.argsort(numbered.hashes)
    ordered = numbered.hashes[order]

    def block(held):
        found, sizes, taught = (np.concatenate([x[i] for x in held]) for i in range(3))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        near = order[np.minimum(np.searchsorted(ordered, found), len(order) - 1)]
        number = np.where(numbered.hashes[near] == found, near, 0).astype(np.uint32)
        end = number[-1]
        hashes = [np.where(place >= back, np.roll(found, back), END) for back in (2, 1)] + [found]
        numbers = [np.where(place >= back, np.roll(number, back), end) for back in (2, 1)] + [number]
        way = mix(hashes[0].view(np.uint64)) % numbered.ways[numbers[1]].astype(np.uint64)
        share = (mix(hashes[1].view(np.uint64) + way * GOLDEN) % np.uint64(shares)).astype(np.min_scalar_type(shares))
        by_share = np.argsort(share, kind="stable")
        used, starts = np.unique(share[by_share], return_index=True)
        packed, others, counts = [], [], []
        for at in np.split(by_share, starts[1:]):
            steps = np.diff(owner[at], prepend=0) * 2 + taught[owner[at]]
            columns = np.array([steps, *(x[at] for x in numbers)], np.uint32)
            # Three bytes hold every number; equal places of the numbers lie together, which packs better.
            packed.append(pa.compress(columns.view(np.uint8).reshape(4, -1, 4)[:, :, :3].transpose(0, 2, 1).tobytes(), "zstd", asbytes=True))
            others.append(np.concatenate([h[at][x[at] == 0] for h, x in zip(hashes, numbers)]).tobytes())
            counts.append(len(at))
        ends = pa.array([0] + [len(sizes)] * len(used), pa.int32())
        keys = pa.concat_arrays([x[4] for x in held])
        known, logs = (np.add.reduceat(x[number], np.cumsum(sizes) - sizes) for x in ((numbered.taught > 0).astype(np.int64), log_of))
        return pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array([held[0][3]] * len(used), pa.int64()), pa.array(counts, pa.int32()), pa.array(packed, pa.binary()),
             pa.array(others, pa.binary()), pa.ListArray.from_arrays(ends, keys),
             *(pa.ListArray.from_arrays(ends, pa.array(x)) for x in (sizes.astype(np.int64), known, logs))],
            ["share", "first", "n", "numbers", "others", "keys", "sizes", "known", "logs"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            taught = batch.column(2).fill_null(False).to_numpy(zero_copy_only=False)
            for row, data, bounds in text_slices(batch.column(3)):
                found, first = tokens(data, bounds)
                end = row + len(first) - 1
                held.append((found, np.diff(first), taught[row:end], batch.column(0)[row].as_py(), batch.column(1)[row:end]))
                size += len(found)
                if size >= SHARE_TOKENS:
                    yield block(held)
                    held, size = [], 0
        if held:
            yield block(held)

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"share int, first long, n int, numbers binary, others binary, keys array<{kind}>, "
                           "sizes array<long>, known array<long>, logs array<double>")


def opened(table: pa.Table, numbered: Numbered) -> Tokens:
    """The tokens in a share's rows."""
    size = pc.sum(table.column("n")).as_py()
    held = Tokens(np.empty(size, np.int64), np.empty(size, bool), np.empty((3, size), np.uint32), np.empty((3, size), np.int64))
    at = 0
    for first, n, packed, others in zip(*(table.column(c) for c in ("first", "n", "numbers", "others"))):
        n = n.as_py()
        places = np.frombuffer(pa.decompress(packed.as_buffer(), 12 * n, "zstd"), np.uint8).reshape(4, 3, n).astype(np.uint32)
        steps, *numbers = places[:, 0] | places[:, 1] << 8 | places[:, 2] << 16
        now = slice(at, at + n)
        held.row[now] = first.as_py() + np.cumsum(steps >> 1, dtype=np.int64)
        held.taught[now] = steps & 1
        held.numbers[:, now] = numbers
        hashes = numbered.hashes[held.numbers[:, now]]
        hashes[held.numbers[:, now] == 0] = np.frombuffer(others.as_buffer(), np.int64)
        held.words[:, now] = hashes
        at += n
    return held


def distinct_runs(held: Tokens) -> Runs:
    """Count a share's runs and pairs in training texts."""
    oldest, middle, last = held.words
    context = joined(oldest, middle)
    _, at, run_of = np.unique(joined(context, last), return_index=True, return_inverse=True)
    n = np.bincount(run_of, held.taught, len(at)).astype(np.int64)
    pair, pair_at, pair_of = np.unique(joined(middle[at], last[at]), return_index=True, return_inverse=True)
    return Runs(run_of, context[at], n, pair_of, pair, np.bincount(pair_of, n, len(pair)).astype(np.int64), at[pair_at])


def counts_between_shares(dealt: DataFrame, numbered: Numbered) -> DataFrame:
    """Counts that no share knows alone: share, kind, key, the total over all shares, and ``once``, true in one share of each key.

    Pairs also have their words.
    """

    def run(table):
        held = opened(table, numbered)
        runs = distinct_runs(held)
        _, middle, last = held.words[:, runs.token]
        spread = numbered.ways[held.numbers[1, runs.token]] > 1
        rare = held.numbers[2, runs.token] == 0
        word, which = np.unique(last[rare], return_inverse=True)
        seen = [np.bincount(np.minimum(n, RELIABLE + 2), minlength=RELIABLE + 3)[1:RELIABLE + 2] for n in (runs.pair_n[~spread], runs.n)]
        parts = [(WORD, word, np.bincount(which, runs.pair_n[rare], len(word))), (PAIR, runs.pair[spread], runs.pair_n[spread]),
                 (PAIRS_SEEN, np.arange(1, RELIABLE + 2), seen[0]), (RUNS_SEEN, np.arange(1, RELIABLE + 2), seen[1])]
        kinds = np.repeat(np.array([p[0] for p in parts], np.int32), [len(p[1]) for p in parts])
        of_pair = lambda x: pa.concat_arrays([pa.nulls(len(word), pa.int64()), pa.array(x[spread]), pa.nulls(2 * RELIABLE + 2, pa.int64())])
        return pa.table({"share": pa.array(np.full(len(kinds), table.column("share")[0].as_py(), np.int32)), "kind": kinds,
                         "key": np.concatenate([p[1] for p in parts]).astype(np.int64), "n": np.concatenate([p[2] for p in parts]).astype(np.int64),
                         "middle": of_pair(middle), "last": of_pair(last)})

    found = dealt.select("share", "first", "n", "numbers", "others").groupBy("share").applyInArrow(
        run, "share int, kind int, key long, n long, middle long, last long")
    same = Window.partitionBy("kind", "key")
    return found.select("share", "kind", "key", "middle", "last", F.sum("n").over(same).alias("total"),
                        (F.col("share") == F.min("share").over(same)).alias("once"))


def discounts(times: dict[int, int]) -> list[float]:
    """Good-Turing factors for counts from 0 to RELIABLE, by Katz's formula, from the number of n-grams with each count.

    Where the counts of counts are too few or too uneven for it, half an
    occurrence is taken off instead.
    """
    out = [1.0]
    for r in range(1, RELIABLE + 1):
        value = 0.0
        if times.get(1) and times.get(r):
            share = (RELIABLE + 1) * times.get(RELIABLE + 1, 0) / times[1]
            value = ((r + 1) * times.get(r + 1, 0) / (r * times[r]) - share) / (1 - share) if share < 1 else 0.0
        out.append(value if 0 < value < 1 else (r - 0.5) / r)
    return out


def kept_counts(n: np.ndarray, factors: list[float]) -> np.ndarray:
    """Counts after their discount."""
    return n * np.array([*factors, 1.0])[np.minimum(n, RELIABLE + 1)]


def weights(total: np.ndarray, kept: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What contexts multiply discounted counts and the shorter runs' probabilities with.

    ``covered`` is the shorter runs' probability of all words seen in the context.
    """
    some = np.maximum(total, 1)
    # Where nothing was discounted, half an occurrence is left for other words.
    left = np.minimum(kept, total - 0.5)
    return np.where(total > 0, left / np.where(total > 0, kept, 1) / some, 0), np.where(total > 0, (1 - left / some) / (1 - covered), 1)


def probabilities(n: np.ndarray, kept: np.ndarray, lower: np.ndarray, scale: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    return np.where(n > 0, kept * scale, backoff * lower)


def context_weights(context: np.ndarray, n: np.ndarray, kept: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weights of each run's context, all of whose runs are here."""
    _, of = np.unique(context, return_inverse=True)
    scale, backoff = weights(*(np.bincount(of, x) for x in (n, kept, lower * (n > 0))))
    return scale[of], backoff[of]


def single_logs(taught: np.ndarray) -> np.ndarray:
    return np.log10(taught + BASE_EXTRA)


def packed_sums(table: pa.Table, row: np.ndarray, at: np.ndarray, values: list[np.ndarray]) -> tuple[list[bytes], list[bytes]]:
    """Sums over each text of what its tokens ``at`` have, packed for every row of a share's table.

    The first list has the steps from text to text, in as few bytes as they need, the second the sums.
    """
    starts = np.flatnonzero(np.diff(row[at], prepend=-1))
    texts, sums = row[at[starts]], np.array([np.add.reduceat(x, starts) if len(starts) else x for x in values], np.float64)
    edges = np.searchsorted(at[starts], np.append(0, np.cumsum(table.column("n").to_numpy())))
    steps = []
    for first, begin, end in zip(table.column("first").to_numpy(), edges, edges[1:]):
        apart = np.diff(texts[begin:end], prepend=first)
        steps.append(apart.astype(np.min_scalar_type(apart.max(initial=0))).tobytes())
    return steps, [sums[:, begin:end].tobytes() for begin, end in zip(edges, edges[1:])]


def added_up(steps: pa.ChunkedArray, sums: pa.ChunkedArray, kinds: int, size: int) -> np.ndarray:
    """The totals of a block's texts, a row for each kind of value, from what :func:`packed_sums` made of it in all shares."""
    total = np.zeros((kinds, size))
    for apart, values in zip(steps, sums):
        values = np.frombuffer(values.as_buffer(), np.float64).reshape(kinds, -1)
        if values.size:
            apart = apart.as_buffer()
            total[:, np.cumsum(np.frombuffer(apart, f"u{apart.size // values.shape[1]}"), dtype=np.int64)] += values
    return total


def score(docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Learn from the documents where ``training`` holds and score all.

    Returns the key, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (single words with a small constant added) and score, both the
    log10 probability of the text.  A null or empty text is its end token;
    repeated rows are learnt and scored once each; other columns are not read.
    """
    single = keep(word_counts(docs.select(training.alias("taught"), F.col(text).alias("text"))))
    totals = single.agg(F.sum("n").alias("n"), F.sum("times").alias("times"), F.count_if(F.col("n") > 0).alias("types"),
                        F.count_if(F.col("n") == 1).alias("once")).first()
    n, types = totals.n or 0, totals.types
    # Words seen once stand for those never seen.
    unknown = min(0.5, max(totals.once, 1) / (n + 1)) if n else 1.0
    numbered = number_words(single, totals.times or 0)
    shares = ceil((totals.times or 1) / SHARE_TOKENS)
    # A task takes several shares of a large corpus, so that it adds up more of each document.
    dealt = keep(deal(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), training.alias("taught"),
                                  F.col(text).alias("text")), numbered, shares).repartition(ceil(4 * sqrt(shares)), "share"))
    between = keep(counts_between_shares(dealt, numbered))
    once = between.where("once")
    seen = {kind: {} for kind in (PAIRS_SEEN, RUNS_SEEN)}
    spread_pairs = once.where(F.col("kind") == PAIR)
    for r in once.where(F.col("kind") > PAIR).select("kind", "key", "total").collect():
        seen[r.kind][r.key] = r.total
    for r in spread_pairs.where(F.col("total").between(1, RELIABLE + 1)).groupBy("total").count().collect():
        seen[PAIRS_SEEN][r.total] = seen[PAIRS_SEEN].get(r.total, 0) + r["count"]
    pair_factors, run_factors = discounts(seen[PAIRS_SEEN]), discounts(seen[RUNS_SEEN])

    factor = F.coalesce(F.get(F.array(*map(F.lit, pair_factors)), F.least("total", F.lit(RELIABLE + 1)).cast("int")), F.lit(1.0))
    single_p = F.when(F.col("n") > 0, F.col("n") * ((1 - unknown) / max(n, 1))).otherwise(unknown)
    spread = spread_pairs.where("total > 0").join(single.select(F.col("word").alias("last"), single_p.alias("p")), "last").groupBy("middle").agg(
        F.sum("total").alias("total"), F.sum(factor * F.col("total")).alias("kept"), F.sum("p").alias("covered")).orderBy("middle").toArrow()
    single.unpersist()
    spread_words = spread.column("middle").to_numpy()
    spread_weights = weights(*(spread.column(c).to_numpy() for c in ("total", "kept", "covered")))

    def run(table, answers):
        held = opened(table, numbered)
        runs = distinct_runs(held)
        totals = {}
        for kind in (WORD, PAIR):
            own = answers.filter(pc.equal(answers.column("kind"), kind)).sort_by("key")
            totals[kind] = own.column("key").to_numpy(), own.column("total").to_numpy()
        look = lambda kind, keys: totals[kind][1][np.searchsorted(totals[kind][0], keys)]
        _, middle, last = held.words[:, runs.token]
        _, middle_number, number = held.numbers[:, runs.token]
        taught = numbered.taught[number]
        taught[number == 0] = look(WORD, last[number == 0])
        word_p = np.where(taught > 0, taught * ((1 - unknown) / max(n, 1)), unknown)
        spread = numbered.ways[middle_number] > 1
        runs.pair_n[spread] = look(PAIR, runs.pair[spread])
        kept = kept_counts(runs.pair_n, pair_factors)
        scale, backoff = context_weights(middle, runs.pair_n, kept, word_p)
        if spread.any():
            at = np.minimum(np.searchsorted(spread_words, middle[spread]), max(len(spread_words) - 1, 0))
            known = spread_words[at] == middle[spread] if len(spread_words) else np.zeros(len(at), bool)
            for own, given, none in ((scale, spread_weights[0], 0), (backoff, spread_weights[1], 1)):
                own[spread] = np.where(known, given[at], none) if len(spread_words) else none
        pair_p = probabilities(runs.pair_n, kept, word_p, scale, backoff)[runs.pair_of]
        kept = kept_counts(runs.n, run_factors)
        run_p = probabilities(runs.n, kept, pair_p, *context_weights(runs.context, runs.n, kept, pair_p))
        texts, scores = packed_sums(table, held.row, np.arange(len(held.row)), [np.log10(run_p)[runs.run_of]])
        rare = np.flatnonzero(held.numbers[2] == 0)
        seen = taught[runs.pair_of[runs.run_of[rare]]]
        rare_texts, rare_sums = packed_sums(table, held.row, rare, [seen > 0, single_logs(seen)])
        return pa.table({"first": table.column("first"), "texts": pa.array(texts, pa.binary()), "scores": pa.array(scores, pa.binary()),
                         "rare_texts": pa.array(rare_texts, pa.binary()), "rare_sums": pa.array(rare_sums, pa.binary())})

    def total(block, sums):
        sizes, known, logs = (pc.list_flatten(block.column(c)).to_numpy() for c in ("sizes", "known", "logs"))
        rare_known, rare_logs = added_up(sums.column("rare_texts"), sums.column("rare_sums"), 2, len(sizes))
        return pa.table({key: pc.list_flatten(block.column("keys")), "n_tokens": sizes, "n_known": known + rare_known.astype(np.int64),
                         "train_tokens": np.full(len(sizes), n, np.int64),
                         "base_score": logs + rare_logs - sizes * np.log10(n + BASE_EXTRA * (types + 1)),
                         "score": added_up(sums.column("texts"), sums.column("scores"), 1, len(sizes))[0]})

    asked = between.where(F.col("kind") <= PAIR).select("share", "kind", "key", "total")
    sums = dealt.select("share", "first", "n", "numbers", "others").groupBy("share").cogroup(asked.groupBy("share")).applyInArrow(
        run, "first long, texts binary, scores binary, rare_texts binary, rare_sums binary")
    # Each block of texts is added up by itself, so no row is made for a text in every share that has one of its words.
    blocks = dealt.where(F.size("keys") > 0).select("first", "keys", "sizes", "known", "logs")
    scored = keep(blocks.groupBy("first").cogroup(sums.groupBy("first")).applyInArrow(
        total, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
    # With the few numbers of each text at hand, the dealt tokens need no memory any more.
    scored.count()
    dealt.unpersist()
    between.unpersist()
    return scored
