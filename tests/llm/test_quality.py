"""Every document is judged, also where its source or language has few."""

import random

from lectern.llm import quality


def test_small_sources_and_languages_are_judged(spark):
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(300)]
    # 15 English sources of 20 documents, and a language with 10 documents in all.
    groups = [("en", f"source{i % 15}") for i in range(300)] + [("fr", "news")] * 10
    good = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(60, 300))), *g) for i, g in enumerate(groups)]
    # Made up for the test: tables of symbols.
    junk = [(1000 + i, " | ".join(draw.choices(vocabulary, k=60)), *g)
            for i, g in enumerate([("en", "source1"), ("en", "source2"), ("fr", "news"), (None, None)])]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string, lang string, source string")
    rows = quality.document_quality(docs).collect()
    assert len(rows) == len(good) + len(junk) and all(r.distance is not None for r in rows)
    assert not [r.doc_id for r in rows if r.kept and r.doc_id >= 1000]
    assert sum(r.kept for r in rows) >= len(good) - 2
