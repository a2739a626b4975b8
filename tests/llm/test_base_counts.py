"""Counts and spans of whole texts, and URL rules, equal plain Python on every stored row."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lectern.llm import personal, quality, urls
from lectern.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Numbers and addresses that are made up for the test.
TEXTS = [None, "", " \n ", "a@b.c 1.2.3.4 999.1.1.1 1.2.3.4.5", "4111 1111 1111 1111 and 4111 1111 1111 1112", "+33 (0)1 23.45.67.89 +12 3 +1234567890123456",
         "x.y@host x@-.- me@a.b.c.", "one two three four five six seven eight\n" * 3, "é\u00a0é\u2003b\x0bc #*<|>", "+33 1 23 45 67 89@a.b"]


@pytest.fixture(scope="module")
def docs(spark, sf01):
    made = spark.createDataFrame([(-1 - i, t, "en", "made") for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, source string")
    stored = read_table(spark, sf01, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", "source")
    return stored.unionByName(made).cache()


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, order of kind, written form) by plain expressions."""
    def digits(found: str) -> str:
        return re.sub("[^0-9]", "", found)

    kinds = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15))
    return sorted((m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern, fits) in enumerate(kinds)
                  for m in re.finditer(pattern, text) if fits(m[0]))


def test_base_spans(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = 0
    for r in personal.span_digest(docs).collect():
        spans = base_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(s for _, _, s in spans).encode()).hexdigest()
        every = r.spans.split(",") if r.spans else []
        assert not {s for _, _, s in spans} - set(every)
        found += len(spans)
    assert found > 50


def test_quality_counts(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rejected = 0
    for r in quality.document_quality(docs).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r.kept)
        rejected += failed
    assert rejected


def test_url_rules_equal_trying_every_rule(spark, sf01):
    made = [None, "", "no scheme", "http://", "HTTP://A.Example.NET/en/x?y#z", "x://example.net", "x://example.com/de", "x://example.com/de/", "x://notexample.com/de/",
            "x://a.org/fr/b", "x://org/fr/", "x://my.adult-friend-dating.com/", "x://adult.com/dating", "x://a.com/b/wp-login.php", "x://a.com/wp-login.phpx",
            "x://a.com/user/login/", "x://a.com/login/user", "x://net.com/", "x://a.com/cgi-bin/x", "x://big-casino.com", "x://net", "x://b.net/", "a://b://c.net/"]
    pages = read_table(spark, sf01, "pages").select("page_id", "url").unionByName(
        spark.createDataFrame([(-1 - i, u) for i, u in enumerate(made)], "page_id long, url string"))
    given = {r.page_id: r.url or "" for r in pages.collect()}
    seen = Counter()
    for r in urls.judge_urls(pages, urls.default_rules(spark)).collect():
        rest = given[r.page_id].partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [(len(rule), rule, action) for action, rule in urls.DOMAIN_RULES for name, _, start in [rule.partition("/")]
                   if (host == name or host.endswith("." + name)) and path.startswith("/" + start)]
        rule, verdict = max(fitting)[1:] if fitting else (None, "block" if any(
            re.search(pattern, host + path) for _, pattern, _ in urls.PATTERN_RULES) else "allow")
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict), given[r.page_id]
        seen[rule, verdict] += 1
    assert len(seen) == 6
