"""Corpus operators on small made-up rows, against brute force, round trips and the library itself."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.llm import katz, licences, mixing, neighbours, packing, personal, pieces, quality, similar, urls

DOCS = "doc_id long, text string, lang string, source string"
FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
RANDOM = random.Random(4)
VOCABULARY = ["".join(RANDOM.choices("abcdeéß", k=RANDOM.randint(1, 8))) for _ in range(400)]


def sentence(n: int) -> str:
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


LONG = sentence(3000)
# Null, empty, blank and very long texts, a special token's name, repeated rows and null keys.
ODD = [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", "a"), (4, LONG, "en", "a"), (4, LONG, "en", "a"),
       (5, "end <|endoftext|> it's  12\u00b2\n\n x", "fr", "b"), (None, "no id", "fr", "b"), (6, "one two", None, "b")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS).withColumn("n_tokens", F.lit("clashing name"))


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


def test_token_counts_equal_the_library(spark, odd, library):
    got = Counter(map(tuple, pieces.count_tokens(odd, FILE).collect()))
    assert got == Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in ODD)
    assert pieces.count_tokens(odd.limit(0), FILE).count() == 0


def test_packing_places_every_token_once(spark, odd, library):
    rows = packing.pack_texts(odd, FILE, capacity=64).collect()
    want = Counter()
    for i, t, *_ in ODD:
        ids = np.array(library.encode(t or "", add_special_tokens=False).ids + [packing.TERMINATOR], "<u4")
        at = 0
        for k, n in enumerate(packing.cut_lengths(len(ids), 64)):
            want[i, k, at, n, zlib.crc32(ids[at:at + n])] += 1
            at += n
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for parts in held.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert packing.pack_texts(odd.limit(0), FILE).count() == 0


def test_packing_is_nearly_full(spark):
    lengths = [RANDOM.randint(1, 100) for _ in range(400)]
    items = spark.createDataFrame(list(enumerate(lengths)), "item long, length int")
    placed = packing.assign(items, 100).select("item", "sequence").collect()
    assert sorted(p.item for p in placed) == list(range(400))
    assert len({p.sequence for p in placed}) <= 1.08 * sum(lengths) / 100


def test_personal_data(spark, odd):
    text = "mail a.b@c.example.org, +1 (200) 555-0100, 10.0.0.255, 999.1.1.1 and 4111 1111-1111 1111"
    found = [(s.kind, text[s.start:s.end]) for s in personal.find_spans(text)]
    assert found == [("email", "a.b@c.example.org"), ("phone", "+1 (200) 555-0100"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111")]
    assert personal.redact(text, personal.find_spans(text)) == "mail <email>, <phone>, <ip>, 999.1.1.1 and <card>"
    assert personal.span_digest(odd).where("spans = ''").count() == len(ODD)
    assert personal.redact_documents(odd).exceptAll(odd).count() == 0


def test_quality_rejects_outliers_and_keeps_the_rest(spark, odd):
    normal = [(i, sentence(RANDOM.randint(40, 400)), "en", "a") for i in range(400)]
    # Made up for the test: tables of symbols, and one passage again and again.
    junk = [(1000 + i, " | ".join(RANDOM.choices(VOCABULARY, k=60)), "en", "a") for i in range(20)]
    junk += [(2000, sentence(12) + "\n" + "\n".join([sentence(9)] * 20), "en", "a")]
    got = {r.doc_id: r for r in quality.document_quality(spark.createDataFrame(normal + junk, DOCS)).collect()}
    assert not any(got[i].kept for i, *_ in junk)
    assert sum(got[i].kept for i, *_ in normal) >= 398
    assert (got[2000].n_dup_lines, got[2000].n_repeat_words, got[2000].base_failed) == (19, 180, True)
    odd_rows = quality.document_quality(odd).collect()
    assert len(odd_rows) == len(ODD) and sum(r.kept for r in odd_rows) == 2
    assert sorted(r.doc_id for r in quality.keep_good(odd).collect()) == sorted(r.doc_id for r in odd_rows if r.kept)
    assert quality.keep_good(odd).columns == odd.columns and quality.keep_good(odd.limit(0)).count() == 0


def brute_groups(rows, percent=80):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {(i, len(sets[i]), group[i]) for i in sets}


def test_near_copies_equal_brute_force(spark, odd):
    passage, rows = sentence(60), []
    for start in range(12):
        text = sentence(80).split()
        for copy in range(12):
            rows.append((len(rows), " ".join(text)))
            text[RANDOM.randrange(len(text))] = f"new{start}x{copy}"  # a chain that drifts apart
    rows += [(500 + i, f"{sentence(30)} {passage} {sentence(30)}") for i in range(40)]
    rows += [(600, "two words"), (601, "Two  words"), (602, ""), (603, None)]
    got = similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == brute_groups(rows) and len(got) == len(rows)
    assert similar.similar_groups(odd).count() == len(ODD)
    assert similar.similar_groups(odd.limit(0)).count() == 0


def test_mixture_is_balanced_and_complete(spark, odd):
    sizes = {"a": 300, "b": 100, "c": 30}
    docs = spark.createDataFrame([(i, sentence(20), "en", s) for s, n in sizes.items() for i in range(n)], DOCS)
    plan = mixing.mixture_plan(docs).toPandas()
    used = plan.groupby(["source", "doc_id"]).size()
    assert len(used) == 430 and used.max() <= 2 and used["c"].mean() > 1.9 and used["a"].max() == 1
    share = plan.groupby("source").tokens.sum() / plan.tokens.sum()
    assert np.allclose(share, plan.groupby("source").weight.first(), atol=0.02)
    assert mixing.mixed_documents(odd).count() >= len(ODD)
    assert mixing.mixture_plan(odd.limit(0)).count() == 0


@pytest.mark.parametrize("url, rule, verdict", [
    ("http://A.net/x", "net/", "block"), ("http://net", None, "allow"), ("x://www.example.net/en/1?q", "example.net/en/", "allow"),
    ("x://notexample.net/en/", "net/", "block"), ("x://example.com/de", None, "allow"), (None, None, "allow"), ("no scheme", None, "allow"),
    ("http://spam-farm.example.com/", None, "block"), ("http://cheap-pill.example/", None, "block"),
    ("http://buy-pills.example/", None, "block")])
def test_url_rules(spark, url, rule, verdict):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    row = urls.judge_urls(pages, urls.default_rules(spark)).first()
    assert (row.rule, row.verdict) == (rule, verdict)


def test_licences(spark, odd):
    text = "Good text. Licensed under the Apache License, Version 2.0.\nAll rights reserved.  The licence is discussed here."
    row = licences.find_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.licences == ["Apache-2.0", "LicenseRef-all-rights-reserved"]
    assert licences.find_licences(odd).where("size(licences) = 0 and size(notices) = 0").count() == len(ODD)


def test_neighbours_find_nine_tenths(spark):
    random = np.random.default_rng(1)
    points = random.normal(size=(1500, 16))
    points[100:130] = points[7]
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    rows += [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [1.0]), (2200, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(dict)
    for r in neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).collect():
        got[r.query_id][r.rank] = r.vec_id
    unit, hits = neighbours.unit(points), 0
    for q in range(0, 1500, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -9
        want = np.lexsort((np.arange(1500), -near))[:5].tolist()
        hits += len(set(want) & set(got[q].values()))
    assert sorted(got) == list(range(0, 1500, 50)) and hits >= 0.9 * 150
    assert [got[100][k] for k in range(1, 6)] == [7, 101, 102, 103, 104]
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_language_model_predicts(spark, odd):
    # Texts in which every word decides the next one.
    docs = [(i, " ".join(VOCABULARY[(i + 7 * k) % 100] for k in range(60))) for i in range(300)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    scored = katz.score(frame, ~katz.held_out("doc_id")).where(katz.held_out("doc_id")).agg(F.sum("score"), F.sum("base_score")).first()
    assert scored[0] > 0.5 * scored[1]
    assert katz.score(odd, F.lit(True)).count() == len(ODD)
    assert katz.score(odd, F.lit(False)).where("n_known = 0").count() == len(ODD)
    assert katz.score(odd.limit(0), F.lit(True)).count() == 0
