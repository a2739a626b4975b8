"""The report on a chain of stages equals counts in plain Python."""

import os
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from lectern.llm import flow
from lectern.tables import read_table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, source string"


def test_stages_are_followed_by_source(spark):
    first = [(1, "one two", "en", "a"), (1, "one two", "en", "a"), (2, None, "en", "a"), (None, "three", None, None), (3, "", "fr", "b")]
    second = [first[0], first[0], first[0], first[0], first[3]]
    packed = [(1, 0, 2048), (1, 1, 7), (1, 0, 3), (None, 0, 2)]
    frames = [spark.createDataFrame(rows, DOCS) for rows in (first, second)]
    counts = [flow.stage_counts(frame, FILE) for frame in frames]
    counts.append(flow.packed_counts(spark.createDataFrame(packed, "doc_id long, piece int, length long"), frames[1]))
    library = Tokenizer.from_file(FILE)
    two, three = (len(library.encode(t, add_special_tokens=False).ids) for t in ("one two", "three"))
    got = {(r.number, r.source, r.lang): tuple(r)[4:] for r in flow.follow(["read", "mix", "pack"], counts).collect()}
    assert got == {
        (0, "a", "en"): (3, 2 * two, 0, 0, 1.0), (1, "a", "en"): (4, 4 * two, 0, 1, 2.0), (2, "a", "en"): (2, 2058, 2, 0, 2058 / (2 * two)),
        (0, None, None): (1, three, 0, 0, 1.0), (1, None, None): (1, three, 0, 0, 1.0), (2, None, None): (1, 2, 0, 0, 2 / three),
        (0, "b", "fr"): (1, 0, 0, 0, None), (1, "b", "fr"): (0, 0, 1, 0, None), (2, "b", "fr"): (0, 0, 0, 0, None)}


def test_no_documents(spark):
    none = flow.stage_counts(spark.createDataFrame([], DOCS), FILE)
    assert flow.follow(["read", "kept"], [none, none]).count() == 0


def test_report_of_the_pipeline(spark, odd):
    docs = read_table(spark, odd, "documents").collect()
    rows = corpus_pipeline.source_report(spark, odd).collect()
    groups = Counter((d.source, d.lang) for d in docs)
    assert {(r.source, r.lang): r.documents for r in rows if r.number == 0} == groups
    assert len(rows) == len(groups) * 6 and {r.stage for r in rows} == {"documents", *(name for name, _ in corpus_pipeline.STAGES)}
    by_stage = [sum(r.documents for r in rows if r.number == n) for n in range(6)]
    # Filters only take away, redaction keeps all, the mixture repeats, and packing keeps all.
    assert by_stage[0] > by_stage[1] >= by_stage[2] == by_stage[3] <= by_stage[4] == by_stage[5]
