"""Stored HTML pages listing local meeting reports.

Spark's XML functions reject ordinary HTML, so this is the one step that runs
Python on the executors: ``mapInPandas`` hands each task Arrow batches of
pages, and the standard library's HTML parser builds a small element tree
per page.  Each page is independent, so the work spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

LINK_SCHEMA = ("page_id bigint, code_postal string, ville string, date string, "
               "qui string, url string, doc string")
LINK_COLUMNS = ("page_id", "code_postal", "ville", "date", "qui", "url", "doc")

# Class names marking a meeting row, its cells and its town.
ROW_CLASS = "ligne"
CELL_CLASS = "cellule"
TOWN_CLASS = "cellule-uppercase"
# Cell positions within a meeting row.
POSTAL_CELL, DATE_CELL, LINKS_CELL, ORGANISER_CELL = 0, 1, 2, 3

# Elements that never have content or a closing tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())


class _Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str | None, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def descendants(self):
        waiting = self.children[::-1]  # a stack of our own: pages may nest deeply
        while waiting:
            child = waiting.pop()
            if isinstance(child, _Element):
                yield child
                waiting.extend(reversed(child.children))

    def text(self) -> str:
        found, waiting = [], self.children[::-1]
        while waiting:
            child = waiting.pop()
            if isinstance(child, str):
                found.append(child)
            else:
                waiting.extend(reversed(child.children))
        return "".join(found)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Element(None, {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        element = _Element(tag, dict(attrs))
        self.stack[-1].children.append(element)
        if tag not in VOID_ELEMENTS:
            self.stack.append(element)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Element(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                del self.stack[depth:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _or_none(value: str | None) -> str | None:
    return value if value else None


def page_links(page_id: int, html: str | None) -> list[tuple]:
    """Report links of one page: one tuple per anchor with an href in the links cell."""
    if not html:
        return []
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    rows = []
    for row in builder.root.descendants():
        if ROW_CLASS not in row.classes():
            continue
        cells = [e for e in row.descendants() if CELL_CLASS in e.classes()]
        town = next((e for e in row.descendants() if TOWN_CLASS in e.classes()), None)

        def cell_text(i: int) -> str | None:
            return _or_none(cells[i].text()) if i < len(cells) else None

        if len(cells) <= LINKS_CELL:
            continue
        fields = (cell_text(POSTAL_CELL), _or_none(town.text()) if town else None,
                  cell_text(DATE_CELL), cell_text(ORGANISER_CELL))
        for anchor in cells[LINKS_CELL].descendants():
            if anchor.tag == "a" and "href" in anchor.attrs:
                url = (anchor.attrs["href"] or "").strip()
                rows.append((page_id, *fields, url, _or_none(anchor.text())))
    return rows


def _links_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page_id, html in zip(batch["page_id"], batch["html"]):
            rows.extend(page_links(int(page_id), html))
        yield pd.DataFrame(rows, columns=list(LINK_COLUMNS))


def meeting_links(pages: DataFrame) -> DataFrame:
    """One row per report link of every stored listing page."""
    return pages.select("page_id", "html").mapInPandas(_links_of_batches, LINK_SCHEMA)
