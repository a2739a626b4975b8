"""Importance draws against a plain computation over the same rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lectern.llm import resampling
from lectern.tables import read_table

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def buckets(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % resampling.BUCKETS for r in runs]


def plain_draw(docs, target, longest=1, least_words=20, percent=10):
    found = [(doc, *buckets(text, longest)) for doc, text in docs]
    corpus = Counter(b for _, _, bs in found for b in bs)
    wanted = Counter(b for text in target for b in buckets(text, longest)[1])
    s_all, t_all, n = corpus.total(), wanted.total(), resampling.BUCKETS
    rows = []
    for doc, words, bs in found:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + n) / ((corpus[b] + 1) * (t_all + n)))) for b in bs]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        score = None if doc is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc, len(bs), weight, score, words))
    may = sorted((-r[3], r[0]) for r in rows if r[0] is not None and r[4] >= least_words)
    rank = {key: i + 1 for i, key in reversed(list(enumerate(may[:len(may) * percent // 100])))}
    return sorted((r[:4] + (rank.get((-r[3], r[0])) if r[3] is not None and r[4] >= least_words else None,) for r in rows), key=repr)


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("which,few", [("sf01", 10_000), ("odd", 20)])
def test_draw_equals_plain_computation(spark, request, which, few):
    base = request.getfixturevalue(which)
    docs, target = read_table(spark, base, "documents"), read_table(spark, base, "benchmark")
    got = resampling.resample(docs, target, few=few)
    want = plain_draw([tuple(r) for r in docs.select("doc_id", "text").collect()], [r.text for r in target.collect()])
    assert collected(got) == want
    assert any(r[4] == 1 for r in want)


def test_longer_runs_and_odd_texts(spark):
    texts = [None, "", "  ", "one", "One two", "É À one-two 3 4", "w" * 200 + " x", "a b c " * 3000, "ONE two one TWO"]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, "one two"), (4, "one two")]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).withColumn("rank", F.lit(0))
    target = spark.createDataFrame([("one two three",), (None,)], "text string")
    got = resampling.resample(df, target, longest=3, least_words=2, percent=50)
    ranks = sorted(r.rank for r in got.collect() if r.rank)
    want = plain_draw(docs, ["one two three", None], 3, 2, 50)
    assert [r[:4] for r in collected(got)] == [r[:4] for r in want]
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) == 3  # six documents have two words


def test_selection_finds_every_place(spark):
    keys = [(i % 7, i // 14) for i in range(200)]  # every key twice
    df = spark.createDataFrame(keys, "score long, turned long").repartition(5)
    ordered = sorted(keys, reverse=True)
    for n in (1, 2, 3, 77, 128, 199, 200):
        assert resampling.nth_highest(df, n, few=1) == ordered[n - 1]


def test_empty_tables_and_whole_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).count() == 0
    docs = spark.createDataFrame([(i, "word " * 30, i) for i in range(20)], "doc_id long, text string, weight int")
    drawn = resampling.resampled_documents(docs, empty)
    assert drawn.columns == docs.columns and drawn.count() == 2
