"""Personal data in texts, found from anchors.

An Aho-Corasick automaton reports anchors: at-signs, plus signs, digits, URL
schemes and words that announce an identifier.  A small parser for each kind
expands an anchor to the whole address or number and checks it.
"""

from __future__ import annotations

import re
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The order of spans that start at the same place.
BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("login", "account", "secret")
KINDS = BASE_KINDS + ADDED_KINDS
SPANS = "array<struct<kind:string,start:int,end:int>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# User name and password before the host of a URL.
LOGIN = re.compile(r"://([^\s/?#@:]+:[^\s/?#@]+)@")
# What follows a word for an account: an international account number or 8 to 20 digits.
ACCOUNT = re.compile(r"(?:[ .:#=-]|no|nr|number)*([A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?|[0-9]{8,20})(?![0-9A-Za-z])")
ACCOUNT_WORDS = ("iban", "account", "konto", "compte", "cuenta")
# What follows a word for a credential: a value of at least 8 characters that holds a digit.
SECRET = re.compile(r"\s?[=:]\s?[\"']?((?=[^\s\"']*[0-9])[^\s\"',;]{8,})")
SECRET_WORDS = ("password", "passwd", "token", "api_key", "secret")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@cache
def anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for sign in ("@", "+", "://", *"0123456789"):
        found.add_word(sign, (sign if len(sign) == 3 or not sign.isdigit() else "digit", len(sign)))
    for kind, spoken in (("account", ACCOUNT_WORDS), ("secret", SECRET_WORDS)):
        for word in spoken:
            for written in {word, word.upper(), word.capitalize()}:
                found.add_word(written, (kind, len(word)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def valid_iban(number: str) -> bool:
    compact = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def find_spans(text: str) -> list[Span]:
    """All spans of a text by start, then kind; kinds may overlap, spans of one kind don't."""
    spans: list[Span] = []
    done = dict.fromkeys(KINDS, 0)  # each kind goes on where its last match ended

    def match(kind: str, pattern: re.Pattern, at: int) -> str | None:
        if at < done[kind] or not (m := pattern.match(text, at)):
            return None
        done[kind] = m.end()
        return m[0]

    def keep(kind: str, at: int, found: str) -> None:
        spans.append(Span(kind, at, at + len(found)))

    late: list[Span] = []
    for last, (kind, length) in anchors().iter(text):
        at = last - length + 1
        if kind == "digit":
            if (not at or not "0" <= text[at - 1] <= "9") and (found := match("ip", IP, at)):
                if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in found.split(".")):
                    keep("ip", at, found)
            if found := match("card", CARD, at):
                digits = found.replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    keep("card", at, found)
        elif kind == "@":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (found := match("email", EMAIL, start)):
                keep("email", start, found)
        elif kind == "+":
            if found := match("phone", PHONE, at):
                if 10 <= sum("0" <= c <= "9" for c in found) <= 15:
                    keep("phone", at, found)
        else:
            pattern, start = {"://": (LOGIN, at), "account": (ACCOUNT, last + 1), "secret": (SECRET, last + 1)}[kind]
            if (m := pattern.match(text, start)) and (kind != "account" or m[1][0].isdigit() or valid_iban(m[1])):
                late.append(Span("login" if kind == "://" else kind, *m.span(1)))
    covered = bytearray(len(text) if late else 0)
    for span in spans[:] + late if late else ():  # what a base kind or an earlier find covers is known already
        if span.kind in BASE_KINDS or covered.find(1, span.start, span.end) < 0:
            covered[span.start:span.end] = b"\1" * (span.end - span.start)
            if span.kind not in BASE_KINDS:
                spans.append(span)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span (overlapping ones together) replaced by its kind."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += text[at:start], f"<{kind}>"
        at = max(at, end)
    return "".join([*out, text[at:]])


def _spans(texts: pa.Array) -> pa.Array:
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[s._asdict() for s in find_spans(t.as_py() or "")] for t in texts], kinds)


def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array([None if (x := t.as_py()) is None else redact(x, find_spans(x)) for t in texts], pa.string())


def personal_spans(text: Column) -> Column:
    """Spans of personal data in a text column: kind, start and end in characters; null: none."""
    return F.arrow_udf(_spans, SPANS)(text)


def redact_documents(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """Documents with personal data replaced by the name of its kind.

    All rows and columns stay; a null text stays null; ``n_chars``, where
    present, follows the new text.
    """
    out = docs.withColumn(text, F.arrow_udf(_redacted, "string")(F.col(text)))
    return out.withColumn(n_chars, F.length(text).cast(docs.schema[n_chars].dataType)) if n_chars in docs.columns else out


def span_digest(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document: spans of each base kind counted, their digest, and all spans written out.

    A null or empty text has no spans: counts of 0, the digest of an empty
    string and an empty list.  Repeated rows give repeated results.
    """
    found = docs.select(F.col(key), personal_spans(F.col(text)).alias("found"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        key,
        *(counted(k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(written(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"))
