"""Copied passages, key words, repaired postal codes and reconciled exports, on rows built for each case."""

import csv
import io
from collections import defaultdict

from lectern.operators.postal_repair import repair_postal_codes
from lectern.operators.reconcile import COMPARED, reconcile
from lectern.operators.wording import copied_passages, district_key_words
from lectern.plans import inputs

RESPONSES = "responses array<struct<question_title:string,formatted_value:string>>"


def documents(spark, rows):
    """Made-up contributions (id, author, postal code, answers)."""
    return spark.createDataFrame([(i, f"1-{i}", author, code, None if answers is None else [("q", a) for a in answers]) for i, author, code, answers in rows],
                                 f"id string, reference string, author_id string, author_zip_code string, {RESPONSES}")


def test_passages_need_twenty_words_and_two_authors(spark):
    words = [f"é{i}" for i in range(40)]
    rows = [("a", "A", None, [" ".join(words[:20])]), ("b", "B", None, ["Avant " + " - ".join(words[:20]).upper() + "!"]),
            ("c", "C", None, [" ".join(words[21:40])]), ("d", "D", None, [" ".join(words[21:40])]),  # 19 words in common
            ("e", "E", None, ["x " * 25]), ("f", "E", None, ["x " * 25]),  # one author only
            ("g", "G", None, [" ".join(words[:10]), " ".join(words[10:20])]),  # cut by an answer's end
            ("h", "H", None, None), ("i", "I", None, [None, ""]), ("j", None, None, [" ".join(words[:20]), "z"]),
            ("k", "K", None, ["y " * 45]), ("l", "L", None, ["y " * 30])]
    got = {r.id: tuple(r)[2:] for r in copied_passages(documents(spark, rows)).collect()}
    assert got == {"a": (20, 20, 2), "b": (21, 20, 2), "j": (21, 20, 2), "k": (45, 45, 2), "l": (30, 30, 2)}


def test_passages_are_shuffled_once(spark):
    found = copied_passages(documents(spark, [("a", "A", None, ["x " * 25]), ("b", "B", None, ["x " * 25])]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(h1") == 1


def test_key_words_count_documents_once(spark):
    rows = [("a", "A", "01000", ["Pont pont PONT route"]), ("b", "B", "01000", ["pont", "route"]), ("c", "C", "02000", ["route"]),
            ("d", "D", None, ["route"]), ("e", "E", "02000", None)]
    links = spark.createDataFrame([("01", "01", "01000"), ("01", "01", "01000"), ("02", "01", "02000")], "dep string, circo string, code_postal string")
    got = [tuple(r)[:6] for r in district_key_words(documents(spark, rows), links).orderBy("dep", "rank").collect()]
    # 'route' is expected 4 * 2 / 5 times in each district.
    assert got == [("01", "01", 1, "pont", 2, 2), ("01", "01", 2, "route", 2, 4)]


def test_postal_codes_are_read_again_then_taken_from_the_author(spark):
    rows = [("a", "A", " 69003", []), ("b", "B", "75O11", []), ("c", "C", "1000", []), ("d", "D", None, []), ("e", "D", "69003", []),
            ("f", "F", "", []), ("g", "F", "69003", []), ("h", "F", "01000", []), ("i", None, "x", []), ("j", None, "69003", []), ("k", "K", "99999", [])]
    known = spark.createDataFrame([("69003",), ("69003",), ("75011",), ("01000",), (None,)], "code_postal string")
    got = {r.id: (r.repaired, r.rule) for r in repair_postal_codes(documents(spark, rows), known).collect()}
    assert got == {"a": ("69003", "spelling"), "b": ("75011", "spelling"), "c": ("01000", "spelling"), "d": ("69003", "author"),
                   "f": (None, None), "i": (None, None)}


def test_reconciled_exports_equal_a_plain_comparison(spark, sf01, odd):
    names = {"reference": "reference", "title": "title", "published_at": "publishedAt", "author_id": "authorId", "author_type": "authorType",
             "author_zip_code": "authorZipCode"}
    other = {"id", "createdAt", "updatedAt", "trashed", "trashedStatus", *names.values()}
    for base in (sf01, odd):
        records, contributions = inputs.table(spark, base, "export_records"), inputs.contributions(spark, base)
        parsed = [(r.file_name, r.record_no, next(csv.reader(io.StringIO(r.record, newline="")), [])) for r in records.collect()]
        headers = {name: fields for name, number, fields in parsed if number == 1}
        left, right = defaultdict(lambda: defaultdict(set)), defaultdict(lambda: defaultdict(set))
        for name, number, fields in parsed:
            row = dict(zip(headers[name], fields))
            if number > 1 and row.get("id"):
                values = left[row["id"]]
                for out, header in names.items():
                    if header in headers[name]:
                        values[out].add(row.get(header, ""))
                values["answers"].add(tuple((h, v) for h, v in zip(headers[name], fields) if h not in other and v))
        for r in contributions.collect():
            for out in names:
                right[r.id][out].add(r[out] or "")
            right[r.id]["answers"].add(tuple((a.question_title or "", a.formatted_value) for a in r.responses if a.formatted_value))
        want = {}
        for key in {*left, *right}:
            fields = [f for f in COMPARED if key in left and key in right and left[key][f] and not left[key][f] & right[key][f]]
            want[key] = ("json_only" if key not in left else "csv_only" if key not in right else "different" if fields else "same", fields)
        assert {r.id: (r.status, r.fields) for r in reconcile(records, contributions).collect()} == want
        assert {status for status, _ in want.values()} >= {"same", "json_only"}


def test_fields_without_a_column_are_not_compared(spark):
    # Made-up exports: the second file has no title and no question.
    records = [("f", 1, "id,title,q"), ("f", 2, "a,T,yes"), ("f", 3, "b,T,yes"), ("f", 4, ",T,no"), ("g", 1, "id"), ("g", 2, "c"), ("g", 3, "x")]
    rows = [("a", "T", [("q", "yes"), ("r", None)]), ("a", "U", []), ("b", "U", [("q", "ye")]), ("c", "T", [("q", "yes")]), ("d", None, None)]
    stored = spark.createDataFrame([(i, None, t, None, None, None, None, a) for i, t, a in rows],
                                   "id string, reference string, title string, published_at string, author_id string, author_type string, "
                                   f"author_zip_code string, {RESPONSES}")
    got = {r.id: (r.status, r.fields) for r in reconcile(spark.createDataFrame(records, "file_name string, record_no long, record string"), stored).collect()}
    assert got == {"a": ("same", []), "b": ("different", ["title", "answers"]), "c": ("same", []), "d": ("json_only", []), "x": ("csv_only", [])}
