"""How the words of each source differ from those of the other sources of its language.

The first pass finds the terms that enough documents of a language use.  They
are dealt into shards, and each shard gets a minimal perfect hash: levels of bits
in which every term has a bit of its own, whose rank is the term's slot.  The
second pass looks up every distinct term of a slice in the broadcast shards,
compares it with the term stored in its slot, and counts the slots that each
group uses.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.segments import mix, segment_hashes
from lectern.llm.terms import letters, word_slices
from lectern.session import materialize

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Terms of a shard, about; a language has as many shards as its terms need.
SHARD_TERMS = 65_536
# Shards are broadcast in turns of at most about so many bytes; each turn reads the texts once.
TURN_BYTES = 128 << 20
# Counts of used slots are added up, and then passed on, when they take so many bytes.
COUNTER_BYTES = 64 << 20
LEVELS = 32
# Slots whose counts are compared in one task.
SPAN = 4096
SCALE = 1000  # three steps make a share out of 1,000,000,000


def term_hashes(terms: pa.Array) -> np.ndarray:
    """64-bit hashes of an array of non-empty strings."""
    terms = terms.cast(pa.large_string())
    bounds = np.frombuffer(terms.buffers()[1], np.int64)[terms.offset:terms.offset + len(terms) + 1]
    if not len(terms):
        return np.empty(0, np.uint64)
    data = np.frombuffer(terms.buffers()[2], np.uint8)[:bounds[-1]]
    return segment_hashes(mix(np.arange(1, 257, dtype=np.uint64))[data], bounds[:-1])


class PerfectHash:
    """Slots of a fixed set of terms; other terms have none."""

    def __init__(self, terms: pa.Array, levels: list[np.ndarray]):
        self.terms, self.levels = terms, levels  # terms in the order of their slots
        self.ranks, placed = [], 0
        for bits in levels:
            self.ranks.append(np.cumsum(bits, dtype=np.int32) - 1 + placed)
            placed += int(bits.sum())
        # Terms with equal hashes never part; they follow after the others.
        self.spare = {t: placed + i for i, t in enumerate(terms[placed:].to_pylist())}

    @staticmethod
    def place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(hashes + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, terms: pa.Array) -> PerfectHash:
        hashes, left, order, levels = term_hashes(terms), np.arange(len(terms)), [], []
        while len(left) and len(levels) < LEVELS:
            at = cls.place(hashes[left], len(levels), 2 * len(left) + 1)
            bits = np.bincount(at, minlength=2 * len(left) + 1) == 1
            alone = bits[at]
            order.append(left[alone][np.argsort(at[alone])])
            levels.append(bits)
            left = left[~alone]
        return cls(terms.take(pa.array(np.concatenate([*order, left]).astype(np.int64))), levels)

    def slots(self, terms: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The slot of each term, -1 for those that are not held."""
        out, left = np.full(len(terms), -1), np.arange(len(terms))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = self.place(hashes[left], level, len(bits))
            hit = bits[at]
            out[left[hit]] = ranks[at[hit]]
            left = left[~hit]
        if self.spare:
            out[left] = [self.spare.get(t, -1) for t in terms.take(pa.array(left)).to_pylist()]
        some = np.flatnonzero(out >= 0)
        same = pc.equal(self.terms.take(pa.array(out[some])), terms.take(pa.array(some))).to_numpy(zero_copy_only=False)
        out[some[~same]] = -1
        return out


def term_documents(docs: DataFrame) -> DataFrame:
    """In how many documents of its language each term occurs: lang, term, n."""

    def count(batches):
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            lang = langs.indices.to_numpy()
            for row, words in word_slices(batch.column(1), letters()):
                code, terms = words.encoded()
                if not len(code):
                    continue
                size = len(terms)
                once = np.unique(words.owners() * size + code)  # a document counts once
                found, n = np.unique(lang[row + once // size].astype(np.int64) * size + once % size, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(found // size)).cast(pa.string()),
                     terms.take(pa.array(found % size)).cast(pa.string()), pa.array(n)], ["lang", "term", "n"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, term string, n long").groupBy("lang", "term").agg(
        F.sum("n").alias("n"))


def shard_hashes(kept: DataFrame, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """One row per shard of the kept terms: lang, shard, shards, terms by slot, bits, sizes of the levels."""
    shards = kept.groupBy("lang").agg(F.ceil(F.count("*") / shard_terms).alias("shards"))

    def deal(batches):
        for batch in batches:
            shard = term_hashes(batch.column(1)) % batch.column(2).to_numpy().astype(np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard.astype(np.int64))], ["lang", "term", "shards", "shard"])

    def build(group: pa.Table) -> pa.Table:
        built = PerfectHash.build(group["term"].combine_chunks())
        bits = np.packbits(np.concatenate([np.zeros(0, bool), *built.levels])).tobytes()
        return pa.table({"lang": group["lang"][:1], "shard": group["shard"][:1], "shards": group["shards"][:1],
                         "terms": pa.array([built.terms.to_pylist()], pa.list_(pa.string())),
                         "bits": pa.array([bits], pa.binary()), "sizes": pa.array([[len(b) for b in built.levels]], pa.list_(pa.int64()))})

    dealt = kept.select("lang", "term").join(shards, "lang").select("lang", "term", "shards").mapInArrow(
        deal, "lang string, term string, shards long, shard long")
    return dealt.groupBy("lang", "shard").applyInArrow(
        build, "lang string, shard long, shards long, terms array<string>, bits binary, sizes array<long>")


def _opened(shards: pa.Table) -> dict[str, tuple[int, dict[int, PerfectHash]]]:
    """Number of shards and the held ones' hashes for every language of a broadcast table."""
    out: dict = {}
    for lang, shard, number, terms, bits, sizes in zip(*(shards[c] for c in ("lang", "shard", "shards", "terms", "bits", "sizes"))):
        flat = np.unpackbits(np.frombuffer(bits.as_py(), np.uint8)).astype(bool)
        levels = np.split(flat[:sum(sizes.as_py())], np.cumsum(sizes.as_py())[:-1]) if sizes.as_py() else []
        out.setdefault(lang.as_py(), (number.as_py(), {}))[1][shard.as_py()] = PerfectHash(terms.values.cast(pa.large_string()), levels)
    return out


def added_up(places: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places in order, each with the sum of its counts."""
    place, n = np.concatenate([np.zeros(0, np.int64), *places]), np.concatenate([np.zeros(0, np.int64), *counts])
    order = np.argsort(place, kind="stable")
    place, n = place[order], n[order]
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return place[first], np.add.reduceat(n, first) if len(first) else n


def count_slots(docs: DataFrame, shards: pa.Table) -> DataFrame:
    """Occurrences of the shards' terms in every group: lang, source, shard, slot, n."""
    held = docs.sparkSession.sparkContext.broadcast(shards)

    def count(batches):
        hashes = _opened(held.value)
        # Every language has its shards' slots in a row; every group numbers such a row of places.
        starts = {lang: np.cumsum([0] + [len(h.terms) for h in own.values()]) for lang, (_, own) in hashes.items()}
        base: dict[tuple[str, str], int] = {}
        end, size = 0, 0
        places: list[np.ndarray] = []
        counts: list[np.ndarray] = []

        def passed_on():
            place, n = added_up(places, counts)
            for (lang, source), at in base.items():
                bounds = starts[lang]
                own = slice(*np.searchsorted(place, [at, at + bounds[-1]]))
                used = place[own] - at
                part = np.searchsorted(bounds, used, "right") - 1
                names = np.array(list(hashes[lang][1]), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(used), pa.string()), pa.array([source] * len(used), pa.string()), pa.array(names[part]),
                     pa.array(used - bounds[part]), pa.array(n[own])], ["lang", "source", "shard", "slot", "n"])

        for batch in batches:
            groups = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], ["lang", "source"]).to_pylist()
            groups = [(g["lang"], g["source"]) for g in groups]
            for row, words in word_slices(batch.column(2), letters()):
                code, terms = words.encoded()
                term_hash, owners = term_hashes(terms), words.owners()
                inside = groups[row:row + len(words.first) - 1]
                number = {g: i for i, g in enumerate(dict.fromkeys(inside))}
                group = np.array([number[g] for g in inside], np.int64)[owners]
                for lang in {g[0] for g in number} & hashes.keys():
                    shards_of, own = hashes[lang]
                    slot = np.full(len(terms), -1)
                    shard = term_hash % np.uint64(shards_of)
                    for start, (name, table) in zip(starts[lang], own.items()):
                        asked = np.flatnonzero(shard == name)
                        found = table.slots(terms.take(pa.array(asked)), term_hash[asked])
                        slot[asked] = np.where(found < 0, -1, found + start)
                    mine = {g: i for g, i in number.items() if g[0] == lang}
                    for g in mine:
                        if g not in base:
                            base[g] = end
                            end += int(starts[lang][-1])
                    at = np.full(len(number), -1)
                    at[list(mine.values())] = [base[g] for g in mine]
                    place, offset = slot[code], at[group]
                    hit = (place >= 0) & (offset >= 0)
                    used, n = np.unique(place[hit] + offset[hit], return_counts=True)
                    places.append(used)
                    counts.append(n)
                    size += used.nbytes + n.nbytes
                if size > COUNTER_BYTES:
                    place, n = added_up(places, counts)
                    places, counts, size = [place], [n], place.nbytes + n.nbytes
                    if size > COUNTER_BYTES // 2:
                        yield from passed_on()
                        places, counts, size = [], [], 0
        yield from passed_on()

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, shard long, slot long, n long")


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(1,000,000,000 * counts / total), exact also where the product would overflow."""
    left, out = counts, np.zeros_like(counts)
    for _ in range(3):
        left = left * SCALE
        digit = left // total
        out, left = out * SCALE + digit, left - digit * total
    return out + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, text: str = "text",
               lang: str = "lang", source: str = "source", shard_terms: int = SHARD_TERMS, turn_bytes: int = TURN_BYTES) -> DataFrame:
    """Compare the terms of each (lang, source) group with the language's other sources.

    A language keeps the terms that at least ``least_documents`` of its
    documents use.  Part ``pair`` gives the distance to each other source over
    all kept terms; part ``term`` the ``top`` terms that the group uses more
    than its language does.  Returns lang, source, part, item, value and rank.
    Missing texts, languages and sources are read as empty; a group without
    words takes part with zero counts.  Repeated rows count each time.  Other
    columns are not read.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    kept = term_documents(docs).where(F.col("n") >= least_documents)
    shards = materialize(shard_hashes(kept, shard_terms))
    turns, filled = [[]], 0
    sizes = shards.select("lang", "shard", (F.aggregate("terms", F.lit(0).cast("long"), lambda n, t: n + F.length(t) + 12)).alias("bytes"))
    for row in sorted(sizes.collect()):
        if filled and filled + row.bytes > turn_bytes:
            turns, filled = [*turns, []], 0
        turns[-1].append((row.lang, row.shard))
        filled += row.bytes
    spark, counted = docs.sparkSession, None
    for turn in turns:
        wanted = spark.createDataFrame(turn, "lang string, shard long")
        some = count_slots(docs, shards.join(F.broadcast(wanted), ["lang", "shard"], "left_semi").toArrow())
        counted = some if counted is None else counted.unionByName(some)
    counted = materialize(counted.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n")).select(
        "lang", "source", "shard", F.floor(F.col("slot") / SPAN).alias("span"), F.pmod("slot", F.lit(SPAN)).alias("slot"), "n"))

    # The result has a row for every two sources of a language, so a list of its sources is small beside it.
    totals = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources"))
    terms = shards.groupBy("lang").agg(F.sum(F.size("terms")).alias("kept"))
    spans = shards.select("lang", "shard", "terms", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.size("terms") - 1) / SPAN))).alias("span"))
    spans = spans.withColumn("terms", F.slice("terms", (F.col("span") * SPAN + 1).cast("int"), F.lit(SPAN)))
    frames = sources.join(terms, "lang", "left").join(spans, "lang", "left").select(
        "lang", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("shard", "span")), "terms", "sources", F.coalesce("kept", F.lit(0)).alias("kept"))

    def compare(counts: pa.Table, frame: pa.Table) -> pa.Table:
        name, names = frame["lang"][0].as_py(), [s["source"] for s in frame["sources"][0].as_py()]
        total = np.array([s["total"] for s in frame["sources"][0].as_py()], np.int64)
        vocabulary, kept_terms = frame["terms"][0].values, frame["kept"][0].as_py()
        apart = np.zeros((len(names),) * 2, np.int64)
        best: list[tuple[str, str, str, int]] = []
        if vocabulary is not None and len(vocabulary):
            number = {s: i for i, s in enumerate(names)}
            of = np.array([number[s] for s in counts["source"].to_pylist()], np.int64)
            slot, n = counts["slot"].to_numpy(), counts["n"].to_numpy()
            alphabet = np.empty(len(vocabulary), np.int64)
            alphabet[pc.sort_indices(vocabulary).to_numpy()] = np.arange(len(vocabulary))
            grid = np.zeros((len(names), len(vocabulary)), np.int64)
            grid[of, slot] = n
            p = shares(grid + 2, total[:, None] + 2 * kept_terms)
            q = shares(grid.sum(axis=0) + 2, np.int64(total.sum() + 2 * kept_terms))
            for i, source_name in enumerate(names):
                apart[i, i + 1:] = gap(p[i], p[i + 1:]).sum(axis=1)
                more = np.flatnonzero((grid[i] > 0) & (p[i] > q))
                value = gap(p[i, more], q[more])
                first = np.lexsort((alphabet[more], -value))[:top]
                best += [(source_name, "term", vocabulary[int(more[f])].as_py(), int(value[f])) for f in first]
        apart += apart.T
        pairs = [(a, "pair", b, int(apart[i, j])) for i, a in enumerate(names) for j, b in enumerate(names) if i != j]
        columns = list(zip(*pairs, *best)) or [()] * 4
        return pa.table({"lang": pa.array([name] * len(columns[0]), pa.string()), "source": pa.array(columns[0], pa.string()),
                         "part": pa.array(columns[1], pa.string()), "item": pa.array(columns[2], pa.string()),
                         "value": pa.array(columns[3], pa.int64())})

    found = counted.groupBy("lang", "shard", "span").cogroup(frames.groupBy("lang", "shard", "span")).applyInArrow(
        compare, "lang string, source string, part string, item string, value long")
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
