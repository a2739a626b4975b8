"""Stages that keep documents: clashing column names, repeated and missing ids, and all five in a row."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from lectern.llm import mixing, personal, quality, similar
from lectern.tables import read_table

CLASHING = ("weight", "total", "scale", "m0", "s", "blocks", "mix", "text hash", "document", "id", "node", "hash", "stats")


def crowded(docs):
    """The documents with extra columns named like those that the operators use."""
    return docs.withColumns({name: F.lit(name) for name in CLASHING})


def test_stages_keep_columns_of_any_name(spark, odd):
    docs = read_table(spark, odd, "documents").limit(200)
    for stage in (quality.keep_good, similar.one_of_each, personal.redact_documents, mixing.mixed_documents):
        kept, plain = stage(crowded(docs)), stage(docs)
        assert kept.columns == crowded(docs).columns
        assert all(row[name] == name for row in kept.select(*CLASHING).distinct().collect() for name in CLASHING)
        assert Counter(r.doc_id for r in kept.collect()) == Counter(r.doc_id for r in plain.collect())


def test_one_copy_stays_whatever_its_id(spark):
    text = " ".join(f"w{i}" for i in range(40))
    other = " ".join(f"x{i}" for i in range(40))
    rows = [(1, text), (1, text), (None, text), (2, text + " end"), (3, None), (3, None), (None, ""), (None, other), (None, other), (4, "one two")]
    kept = similar.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted(
        [(1, text), (3, None), (3, None), (None, ""), (None, other), (4, "one two")], key=repr)


def test_very_many_spans_in_one_text():
    # Made-up credentials for the test.
    text = " ".join(f"password=Zx{i:06d}qq" for i in range(20_000))
    spans = personal.find_spans(text)
    assert len(spans) == 20_000 and all(a.end <= b.start for a, b in zip(spans, spans[1:]))


def test_all_stages_in_a_row(spark, odd):
    docs = read_table(spark, odd, "documents")
    packed = corpus_pipeline.run(spark, odd)
    assert {"doc_id", "piece", "sequence_id", "offset", "length"} <= set(packed.columns)
    filled = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert filled.where("n > 2048 OR n != end").count() == 0
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
