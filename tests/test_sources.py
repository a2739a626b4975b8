"""Parsers checked against brute-force Python over the same stored rows."""

import csv
import io
import json

import pytest
from pyspark.sql import functions as F

from lectern.plans import loading
from lectern.sources import feed, listing
from lectern.tables import read_table

BASES = ["sf01", "odd"]


def python_feed(rows):
    """Line statuses and documents computed with the json module."""
    statuses, documents = [], []
    for file_name, line_no, body in rows:
        if not body.strip():
            statuses.append((file_name, line_no, "empty"))
            continue
        try:
            value = json.loads(body)
        except ValueError:
            statuses.append((file_name, line_no, "invalid_json"))
            continue
        if isinstance(value, dict):
            docs = [value]
        elif isinstance(value, list) and all(isinstance(d, dict) for d in value):
            docs = value
        else:
            statuses.append((file_name, line_no, "not_document"))
            continue
        for position, doc in enumerate(docs):
            if not isinstance(doc.get("id"), str):
                status = "missing_id"
            elif not isinstance(doc.get("reference"), str):
                status = "missing_reference"
            else:
                status = "ok"
            statuses.append((file_name, line_no, status))
            if status == "ok":
                answers = tuple((r.get("questionTitle"), r.get("formattedValue"))
                                for r in (doc.get("responses") or []))
                documents.append((file_name, line_no, position, doc["id"], doc["reference"], doc.get("title"),
                                  doc.get("authorZipCode"), answers))
    return statuses, documents


@pytest.mark.parametrize("which", BASES)
def test_feed_matches_json_module(spark, request, which):
    base = request.getfixturevalue(which)
    lines = read_table(spark, base, "contribution_feed")
    rows = [tuple(r) for r in lines.select("file_name", "line_no", "body").collect()]
    statuses, documents = python_feed(rows)
    got_docs = sorted(
        (r.file_name, r.line_no, r.position, r.id, r.reference, r.title, r.author_zip_code,
         tuple((a.question_title, a.formatted_value) for a in (r.responses or [])))
        for r in feed.parsed_documents(lines).collect())
    assert got_docs == sorted(documents)
    report = {(r.file_name, r.status): (r.lines, r.documents) for r in feed.validation_report(lines).collect()}
    want = {}
    for file_name, line_no, status in statuses:
        entry = want.setdefault((file_name, status), [set(), 0])
        entry[0].add(line_no)
        entry[1] += status not in feed.LINE_STATUSES
    assert report == {k: (len(v[0]), v[1]) for k, v in want.items()}


def python_authors(records):
    headers, triples = {}, set()
    for file_name, record_no, record in sorted(records):
        fields = [f if f != "" else None for f in next(csv.reader(io.StringIO(record, newline="")))]
        if record_no == 1:
            headers[file_name] = fields
            continue
        header = headers[file_name]

        def pick(name):
            if name not in header:
                return None
            i = header.index(name)
            return fields[i] if i < len(fields) else None

        triples.add((pick("authorId"), pick("authorType"), pick("authorZipCode")))
    return triples


@pytest.mark.parametrize("which", BASES)
def test_author_list_matches_csv_module(spark, request, which):
    base = request.getfixturevalue(which)
    records = [tuple(r) for r in read_table(spark, base, "export_records")
               .select("file_name", "record_no", "record").collect()]
    got = loading.build_author_list(spark, base).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == python_authors(records)


# Made-up listing page for the test: odd spacing, entities, an anchor
# without href, a row without links and a row listed twice.
PAGE = """<html><body><div class="liste">
<div class="ligne"><div class="cellule">75011</div><div class="cellule">05/03/2019</div>
<div class="cellule"><a href="  https://x/a.pdf
">Compte&nbsp;rendu</a><a>sans lien</a><a href="https://x/b.pdf"></a></div>
<div class="cellule">Asso &amp; co</div><div class="cellule-uppercase">PARIS</div></div>
<div class="ligne"><div class="cellule">13001</div><div class="cellule"></div><div class="cellule"></div>
<div class="cellule">Mairie</div><div class="cellule-uppercase">MARSEILLE</div></div>
<div class="ligne autre"><div class="cellule">69001</div><div class="cellule">01/02/2019</div>
<div class="cellule"><a href="https://x/c.pdf">CR</a></div><div class="cellule">Comité</div>
<div class="cellule-uppercase">LYON</div></div>
<div class="ligne autre"><div class="cellule">69001</div><div class="cellule">01/02/2019</div>
<div class="cellule"><a href="https://x/c.pdf">CR</a></div><div class="cellule">Comité</div>
<div class="cellule-uppercase">LYON</div></div>
</div></body></html>"""


def test_listing_links(spark):
    pages = spark.createDataFrame([(7, "u", PAGE)], "page_id bigint, url string, html string")
    got = sorted(tuple(r) for r in listing.meeting_links(pages).collect())
    assert got == sorted([
        (7, "75011", "PARIS", "05/03/2019", "Asso & co", "https://x/a.pdf", "Compte rendu"),
        (7, "75011", "PARIS", "05/03/2019", "Asso & co", "https://x/b.pdf", None),
        (7, "69001", "LYON", "01/02/2019", "Comité", "https://x/c.pdf", "CR"),
        (7, "69001", "LYON", "01/02/2019", "Comité", "https://x/c.pdf", "CR"),
    ])


def test_listing_on_stored_pages(spark, sf01):
    pages = read_table(spark, sf01, "meeting_listing")
    got = listing.meeting_links(pages).collect()
    expected = sum(len(listing.page_links(r.page_id, r.html)) for r in pages.collect())
    assert len(got) == expected > 0
    assert all(r.url == r.url.strip() for r in got)


def test_every_line_and_document_status(spark):
    # Made-up feed lines for the test, one per kind of damage.
    bodies = [
        ("f1", 1, ""),
        ("f1", 2, "   \n"),
        ("f1", 3, '{"id": "a", "reference": "1-1"'),
        ("f1", 4, "null"),
        ("f1", 5, "[1, 2]"),
        ("f1", 6, '{"reference": "1-2"}'),
        ("f1", 7, '{"id": 7, "reference": "1-3"}'),
        ("f1", 8, '{"id": "b"}'),
        ("f2", 1, '[{"id": "c", "reference": "2-1", "responses": [{"value": {"k": 1}, "formattedValue": "oui"}]},'
                  ' {"id": "d", "reference": null}]'),
        ("f2", 2, '{\n  "id": "e",\n  "reference": "3-\\u00e9",\n  "authorZipCode": "75011"\n}'),
    ]
    lines = spark.createDataFrame([(f, n, b) for f, n, b in bodies], "file_name string, line_no bigint, body string") \
        .withColumn("received_at", F.current_timestamp())
    report = {(r.file_name, r.status): (r.lines, r.documents) for r in feed.validation_report(lines).collect()}
    assert report == {("f1", "empty"): (2, 0), ("f1", "invalid_json"): (1, 0), ("f1", "not_document"): (2, 0),
                      ("f1", "missing_id"): (2, 2), ("f1", "missing_reference"): (1, 1),
                      ("f2", "ok"): (2, 2), ("f2", "missing_reference"): (1, 1)}
    docs = sorted((r.file_name, r.line_no, r.position, r.id, r.reference, r.author_zip_code,
                   [tuple(a) for a in r.responses] if r.responses else None)
                  for r in feed.parsed_documents(lines).collect())
    assert docs == [("f2", 1, 0, "c", "2-1", None, [(None, "oui")]), ("f2", 2, 0, "e", "3-é", "75011", None)]
    quarantined = sorted((r.file_name, r.line_no, r.position, r.reason) for r in feed.quarantine(lines).collect())
    assert quarantined == sorted([("f1", 1, None, "empty"), ("f1", 2, None, "empty"), ("f1", 3, None, "invalid_json"),
                                  ("f1", 4, None, "not_document"), ("f1", 5, None, "not_document"),
                                  ("f1", 6, 0, "missing_id"), ("f1", 7, 0, "missing_id"),
                                  ("f1", 8, 0, "missing_reference"), ("f2", 1, 1, "missing_reference")])
