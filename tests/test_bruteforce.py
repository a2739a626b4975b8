"""Jobs without reference SQL, checked against plain Python over the same rows."""

import json
import re
from collections import defaultdict

import pytest

from lectern.plans import loading, reports
from lectern.sources import listing
from lectern.tables import read_table

BASES = ["sf01", "odd"]
WHITE = re.compile(r"\S")


def nulls_low(v):
    return (v is not None, v if v is not None else "")


def latest(rows):
    """Latest version per id: update time (NULL lowest), answers, then tie-break fields."""
    best = {}
    for r in rows:
        key = (nulls_low(r["updated_at"]), len(r["responses"]), nulls_low(r["reference"]), nulls_low(r["id"]),
               nulls_low(r["published_at"]), nulls_low(r["title"]), nulls_low(r["author_zip_code"]))
        if r["id"] not in best or key > best[r["id"]][0]:
            best[r["id"]] = (key, r)
    return {k: v[1] for k, v in best.items()}


def stored_rows(spark, base):
    return [r.asDict(recursive=True) for r in read_table(spark, base, "contributions").collect()]


@pytest.mark.parametrize("which", BASES)
def test_answer_layout(spark, request, which):
    base = request.getfixturevalue(which)
    want = []
    for doc in latest(stored_rows(spark, base)).values():
        for pos, r in enumerate(doc["responses"]):
            value, question = r["formatted_value"], r["question_title"]
            if value is None or not WHITE.search(value):
                continue
            if question is None or len(question) < 25 or question == "Si oui, de quelle manière ?":
                kind = "bare"
            elif value.lower() in ("oui", "non"):
                kind = "yes_no"
            else:
                kind = "free_text"
            want.append((doc["id"], pos, kind))
    # The cleaned texts themselves are checked with worked examples in test_expressions.py.
    got = [tuple(r)[:3] for r in reports.answer_layout(spark, base).collect()]
    assert sorted(got) == sorted(want)


def python_feed_docs(spark, base):
    docs = []
    for r in read_table(spark, base, "contribution_feed").collect():
        try:
            value = json.loads(r.body)
        except ValueError:
            continue
        items = [value] if isinstance(value, dict) else value
        if not isinstance(items, list) or not all(isinstance(d, dict) for d in items):
            continue
        for pos, d in enumerate(items):
            if isinstance(d.get("id"), str) and isinstance(d.get("reference"), str):
                docs.append((r.received_at, r.file_name, r.line_no, pos, d))
    return docs


@pytest.mark.parametrize("which", BASES)
def test_upsert(spark, request, which):
    base = request.getfixturevalue(which)
    best = {}
    for row in stored_rows(spark, base):
        responses = tuple((a["question_id"], a["question_title"], a["formatted_value"]) for a in row["responses"])
        key = (nulls_low(row["updated_at"]), 0, (len(responses),) + tuple(
            nulls_low(row[c]) for c in ("reference", "id", "published_at", "title", "author_zip_code")))
        full = (row["id"], row["reference"], row["title"], row["created_at"], row["published_at"],
                row["updated_at"], row["trashed"], row["trashed_status"], row["author_id"], row["author_type"],
                row["author_zip_code"], responses)
        if row["id"] not in best or key > best[row["id"]][0]:
            best[row["id"]] = (key, full)
    for received, file_name, line_no, pos, d in python_feed_docs(spark, base):
        responses = tuple((a.get("questionId"), a.get("questionTitle"), a.get("formattedValue"))
                          for a in (d.get("responses") or []))
        key = (nulls_low(d.get("updatedAt")), 1, (received, file_name, line_no, pos))
        full = (d["id"], d["reference"], d.get("title"), d.get("createdAt"), d.get("publishedAt"), d.get("updatedAt"),
                bool(d.get("trashed")) if d.get("trashed") is not None else False, d.get("trashedStatus"),
                d.get("authorId"), d.get("authorType"), d.get("authorZipCode"), responses)
        current = best.get(d["id"])
        if current is None or key > current[0]:
            best[d["id"]] = (key, full)
    got = {r.id: (r.id, r.reference, r.title, r.created_at, r.published_at, r.updated_at, r.trashed,
                  r.trashed_status, r.author_id, r.author_type, r.author_zip_code,
                  tuple(tuple(a) for a in (r.responses or [])))
           for r in loading.upsert_contribution_feed(spark, base).collect()}
    assert got == {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("which", BASES)
def test_approx_counts_within_five_percent(spark, request, which):
    base = request.getfixturevalue(which)
    exact = {(r.dep, r.circo): (r.authors, r.contribs)
             for r in reports.district_participation_ranks(spark, base).collect()}
    approx = {(r.dep, r.circo): (r.authors_estimate, r.contribs_estimate)
              for r in reports.approx_distinct_authors_by_district(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for key, (authors, contribs) in exact.items():
        assert abs(approx[key][0] - authors) <= 0.05 * authors
        assert abs(approx[key][1] - contribs) <= 0.05 * contribs


@pytest.mark.parametrize("which", BASES)
def test_meeting_aggregates(spark, request, which):
    base = request.getfixturevalue(which)
    links = []
    for page in read_table(spark, base, "meeting_listing").collect():
        links.extend(listing.page_links(page.page_id, page.html))
    codes = defaultdict(set)
    for r in loading.build_representative_bridge(spark, base).collect():
        codes[(r.nom, r.prenom)].add(r.code_postal)
    docs = defaultdict(int)
    meetings = defaultdict(set)
    for name, name_codes in codes.items():
        for page_id, code_postal, ville, date, qui, url, doc in links:
            if code_postal in name_codes:
                docs[name] += 1
                if None not in (date, code_postal, ville):
                    meetings[name].add(date + code_postal + ville)
    got = {(r.nom, r.prenom): (r.documents, r.meetings) for r in reports.meeting_counts(spark, base).collect()}
    assert all(got[name] == (docs.get(name, 0), len(meetings.get(name, ()))) for name in got)
    assert sum(d for d, _ in got.values()) == sum(docs.values())
    by_dep = defaultdict(lambda: [0, set(), set()])
    for page_id, code_postal, ville, date, qui, url, doc in links:
        dep = None if code_postal is None else (code_postal[:2] if code_postal < "97" else code_postal[:3])
        by_dep[dep][0] += 1
        by_dep[dep][2].add(page_id)
        if None not in (date, code_postal, ville):
            by_dep[dep][1].add(date + code_postal + ville)
    got_dep = {r.dep: (r.documents, r.meetings, r.pages) for r in reports.meeting_docs_by_department(spark, base).collect()}
    assert got_dep == {k: (v[0], len(v[1]), len(v[2])) for k, v in by_dep.items()}


def test_participation_page(spark, sf01):
    from lectern.plans import packs

    stats = {(r.nom, r.prenom): r.authors for r in reports.representative_stats(spark, sf01).collect()}
    meetings = {(r.nom, r.prenom): (r.documents, r.meetings) for r in reports.meeting_counts(spark, sf01).collect()}
    ranks = {}
    for r in sorted(reports.representative_ranks(spark, sf01).collect(), key=lambda r: (r.dep, r.circo)):
        ranks.setdefault((r.nom, r.prenom), (r.rank_fr, r.rank_dep))

    def suffix(rank):
        return None if rank is None else ("ère" if rank == 1 else "e")

    want = set()
    for name, authors in stats.items():
        documents, count = meetings.get(name, (0, 0))
        if authors > 0 or documents > 0:
            rank_fr, rank_dep = ranks.get(name, (None, None))
            want.add((*name, authors, rank_fr, rank_dep, suffix(rank_fr), suffix(rank_dep), documents, count,
                      documents > 1, count > 1))
    got = {tuple(r) for r in packs.render_participation(spark, sf01).collect()}
    assert got == want
