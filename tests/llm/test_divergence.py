"""Source divergence against exact integer arithmetic in plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lectern.llm import divergence
from lectern.tables import read_table

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, least=10, top=10):
    used, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        lang, source, terms = lang or "", source or "", TERM.findall((text or "").translate(LOWER))
        used[lang].update(set(terms))
        counts[lang, source].update(terms)
        sources[lang].add(source)
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in used[lang].items() if n >= least]

        def share(group):
            total = sum(group[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (group[t] + 2) // total for t in kept}

        whole = share(sum((counts[lang, s] for s in names), Counter()))
        p = {s: share(counts[lang, s]) for s in names}
        for s in names:
            f = lambda q: {t: (p[s][t] - q[t]) ** 2 // (p[s][t] + q[t]) for t in kept}
            pairs = [(-sum(f(p[o]).values()), o.encode()) for o in names if o != s]
            terms = [(-v, t.encode()) for t, v in f(whole).items() if counts[lang, s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)]
    return sorted(out)


def collected(df):
    return sorted(tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect())


@pytest.mark.parametrize("which,settings", [("sf01", {}), ("odd", {"shard_terms": 50, "turn_bytes": 2000})])
def test_equals_plain_arithmetic(spark, request, which, settings):
    docs = read_table(spark, request.getfixturevalue(which), "documents")
    got = divergence.divergence(docs, **settings)
    assert collected(got) == plain([tuple(r) for r in docs.select("text", "lang", "source").collect()])


def test_odd_rows(spark):
    rows = ([("Été été x1y", "fr", None)] * 12 + [(None, "fr", "a"), ("", None, None), ("b " * 5000, None, "b"), (" ", "xx", "a")]
            + [("rare words only", "de", s) for s in ("a", "b")])
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int")
    assert collected(divergence.divergence(df)) == plain(rows)
    assert divergence.divergence(df.limit(0)).count() == 0


def test_counting_takes_room_for_used_terms_only(spark, monkeypatch):
    # 40 sources with 50 terms each: 2,000 used counts, where a place for every source and term would make 80,000.
    rows = [(" ".join(f"{'abcdefghij'[i // 10]}{'abcdefghij'[i % 10]}{'klmnopqrst'[s // 10]}{'klmnopqrst'[s % 10]}" for i in range(50)), "fr", f"s{s}")
            for _ in range(25) for s in range(40)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").coalesce(1)
    shards = divergence.shard_hashes(divergence.term_documents(docs)).toArrow()
    monkeypatch.setattr(divergence, "COUNTER_BYTES", 100_000)
    counted = divergence.count_slots(docs, shards).collect()
    assert len(counted) == 2000 and {r.n for r in counted} == {25}


def test_perfect_hash_is_minimal_and_knows_its_terms():
    terms = pa.array([f"term{i}" for i in range(5000)], pa.large_string())
    built = divergence.PerfectHash.build(terms)
    slots = built.slots(terms, divergence.term_hashes(terms))
    assert sorted(slots) == list(range(5000))
    others = pa.array([f"other{i}" for i in range(5000)], pa.large_string())
    assert (built.slots(others, divergence.term_hashes(others)) == -1).all()
    # Terms whose hashes never part still get slots of their own.
    few = pa.array(["a", "b", "c"], pa.large_string())
    spare = divergence.PerfectHash(few, [])
    assert list(spare.slots(pa.array(["c", "x", "a"], pa.large_string()), divergence.term_hashes(few))) == [2, -1, 0]


def test_shares_are_exact_beyond_64_bits():
    counts, total = 10**14 + 7, 3 * 10**14
    assert divergence.shares(np.array([counts]), np.array([total]))[0] == 1 + 10**9 * counts // total
