"""Export files: any JSON layout, CSV records over several lines, blocks that cut values, damaged files."""

import csv
import gzip
import io
import json
import random
import tempfile
from contextlib import contextmanager

import pytest

from lectern.plans import loading, store
from lectern.sources import csv_records, exports, feed

# Made-up contributions for the test, with characters that a careless reader would take for structure.
TEXTS = ["oui", "", None, 'a "quoted" } word', "[x], {y}", "back\\\\slash\\\"", "line\nbreak\ttab\u0001", "été 😀 \u2028", "," * 50]


def documents(n: int) -> list[dict]:
    return [{"id": f"d{i}", "reference": f"1-{i}", "title": TEXTS[i % len(TEXTS)], "trashed": False,
             "responses": [{"questionId": "q", "questionTitle": "t", "value": {"a": [1, {}]}, "formattedValue": TEXTS[(i + j) % len(TEXTS)]}
                           for j in range(i % 4)]} for i in range(n)]


LAYOUTS = {
    "lines": lambda docs: "\n".join(json.dumps(d) for d in docs),
    "windows lines": lambda docs: "\r\n".join(json.dumps(d) for d in docs) + "\r\n",
    "pretty": lambda docs: "\n".join(json.dumps(d, indent=2, ensure_ascii=False) for d in docs),
    "no indentation": lambda docs: "\n".join(json.dumps(d, indent=0) for d in docs),
    "array": lambda docs: json.dumps(docs, indent=4, ensure_ascii=False),
    "array on one line": lambda docs: json.dumps(docs),
    "run together": lambda docs: "".join(json.dumps(d, indent=1) for d in docs),
    "two arrays": lambda docs: "\ufeff" + json.dumps(docs[:5], indent=1) + json.dumps(docs[5:]) + "\n[]\n",
}


@contextmanager
def small_blocks(spark, size: int):
    """Let Spark split files into blocks of so many bytes."""
    names = {"spark.sql.files.maxPartitionBytes": size, "spark.sql.files.openCostInBytes": 1}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def write(name: str, text: str, compress: bool = False) -> str:
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/{name}"
    with (gzip.open if compress else open)(path, "wb") as handle:
        handle.write(text.encode())
    return path


def seen(spark, path: str) -> list[tuple]:
    docs = feed.feed_documents(exports.read_json_values(spark, path)).collect()
    return sorted((d.id, d.title, tuple(r.formatted_value for r in d.responses)) for d in docs)


def wanted(docs: list[dict]) -> list[tuple]:
    return sorted((d["id"], d["title"], tuple(r["formattedValue"] for r in d["responses"])) for d in docs)


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("block", [1 << 20, 700, 90])
def test_layout_and_blocks_never_matter(spark, layout, block):
    docs = documents(23)
    path = write("export.json", LAYOUTS[layout](docs))
    with small_blocks(spark, block):
        assert seen(spark, path) == wanted(docs)


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_damaged_files_lose_only_what_is_damaged(spark, block):
    docs = documents(12)
    lines = [json.dumps(d) for d in docs]
    cut = [*lines[:4], lines[4][:len(lines[4]) // 2].rstrip("\\"), *lines[5:]]
    path = write("export.json", "\n".join(cut))
    with small_blocks(spark, block):
        assert seen(spark, path) == wanted(docs[:4] + docs[5:])
        bad = feed.quarantine(exports.read_json_values(spark, path)).collect()
        assert [(r.line_no, r.reason) for r in bad] == [(5, "invalid_json")]
        assert bad[0].file_name.endswith("/export.json")


def test_other_values_are_set_aside(spark):
    path = write("export.json", '[{"id": "a", "reference": "1-1"}, 3, [{"id": "b", "reference": "1-2"}]]\nnull\n"text"\n{"id": "c"}\n')
    assert [d[0] for d in seen_ids(spark, path)] == ["a"]
    reasons = sorted(r.reason for r in feed.quarantine(exports.read_json_values(spark, path)).collect())
    assert reasons == ["missing_reference", "not_document", "not_document", "not_document", "not_document"]


def seen_ids(spark, path):
    return sorted((d.id,) for d in feed.feed_documents(exports.read_json_values(spark, path)).select("id").collect())


def test_json_exports_are_stored_with_their_rejects(spark):
    docs = documents(9)
    path = write("export.json", LAYOUTS["pretty"](docs) + "\nnot json\n")
    out = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/loaded"
    assert loading.load_json_exports(spark, path, out).count() == 9
    assert store.read_stored(spark, f"{out}/quarantine").count() == 1


@pytest.mark.parametrize("compress,block", [(True, 1 << 20), (False, 1 << 20), (False, 150)])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_records_equal_the_csv_module(spark, compress, block, ending):
    values = ["", "plain", 'with "quotes"', "two\nlines", "windows\r\nlines", "a,b", " spaces ", "\n\n", '"']
    draw = random.Random(4)
    rows = [["id", "authorId", "Une question, longue ?", "id2", "reference", "createdAt"]] + [
        [f"d{i}", *(draw.choice(values) for _ in range(5))] for i in range(60)]
    text = io.StringIO()
    csv.writer(text, lineterminator=ending).writerows(rows)
    path = write("export.csv.gz" if compress else "export.csv", text.getvalue() + ending, compress)
    with small_blocks(spark, block):
        records = exports.read_csv_records(spark, path)
        split = sorted(records.select("record_no", csv_records.split_record(records.record)).collect())
        assert [[v or "" for v in r[1]] for r in split] == rows
        got = sorted(csv_records.contribution_documents(records).collect(), key=lambda r: int(r.id[1:]))
    assert [(r.id, r.author_id, r.reference, r.title) for r in got] == [(r[0], r[1] or None, r[4] or None, None) for r in rows[1:]]
    assert [[tuple(a) for a in r.answers] for r in got] == [[("Une question, longue ?", r[2] or None), ("id2", r[3] or None)] for r in rows[1:]]


def test_json_files_are_cut_once(spark, tmp_path, monkeypatch):
    (tmp_path / "a.json").write_text(json.dumps(documents(2), indent=1) + "\nnone")
    plans = []
    for name in ("quarantine", "feed_documents"):
        def read(values, job=getattr(loading.feed, name)):
            plans.append(values._jdf.queryExecution().executedPlan().toString())
            return job(values)
        monkeypatch.setattr(loading.feed, name, read)
    loaded = loading.load_json_exports(spark, str(tmp_path / "a.json"), str(tmp_path / "out"))
    assert sorted(r.id for r in loaded.collect()) == ["d0", "d1"]
    assert plans and not any("MapInArrow" in plan for plan in plans)
