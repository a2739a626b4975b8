"""Export files cut into values: JSON documents of any layout, CSV records with line breaks inside quotes.

Files are read as lines, block by block, as Spark splits them.  Where a value
begins and ends depends on what came before: open braces, or an open quote.  So
the blocks of large files are first summed up, one short text each, which tells
every block how it starts.  Then each task cuts its own blocks; only values that
cross the border between two blocks are put together in a second step.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Up to the next character that opens or closes a value, or to the end, over whole strings.  Strings never span lines.
STRUCTURE = re.compile(r'(?:[^"{}\[\]]++|"(?:[^"\\]++|\\.)*+"|")*+(?:([{}\[\]])|\Z)')
BROKEN = "!"
Piece = tuple[int, bool, bool, str]  # line, begins in an earlier block, goes on in the next, text


def marks(text: str) -> Iterator[tuple[str, int]]:
    """The braces and brackets outside of strings, with their places."""
    return ((found[1], found.start(1)) for found in STRUCTURE.finditer(text) if found[1])


class JsonValues:
    """Documents: objects that stand alone or in an array that stands alone.

    The state is the open braces and brackets.  In a file that never closes
    them all, every line that begins with a brace or bracket starts a new value.
    """

    # Inside a value, lines without any of these belong to it as they are.
    turns = r"[{}\[\]]"

    def __init__(self, state: str, first: bool):
        self.by_line = state == BROKEN
        self.open = [] if self.by_line else list(state)
        self.held: list[str] = []
        self.line: int | None = None
        self.continues = not first and (self.by_line or self.inside())

    @staticmethod
    def change(lines: Iterator[str], before: str) -> str:
        """What the lines and those before them close (one - each) and then leave open."""
        closed = before.count("-")
        opened = list(before[closed:])
        for text in lines:
            for mark, _ in marks(text):
                if mark in "{[":
                    opened.append(mark)
                elif opened:
                    opened.pop()
                else:
                    closed += 1
        return "-" * closed + "".join(opened)

    @staticmethod
    def states(changes: list[str]) -> list[str]:
        """The state at the start of each block of a file."""
        out = [""]
        for change in changes:
            closed = change.count("-")
            out.append(out[-1][:max(len(out[-1]) - closed, 0)] + change[closed:])
        return [BROKEN] * len(changes) if out[-1] else out[:-1]

    def inside(self) -> bool:
        return len(self.open) > (self.open[:1] == ["["])

    def done(self, goes_on: bool = False) -> Piece:
        piece = (self.line, self.continues, goes_on, "\n".join(self.held))
        self.held, self.line, self.continues = [], None, False
        return piece

    def stray(self, text: str, line: int) -> Iterator[Piece]:
        """What lies between documents, unless it only separates them."""
        if text := text.strip(" \t\r\ufeff,[]"):
            yield line, False, False, text

    def take(self, text: str, line: int) -> Iterator[Piece]:
        if self.by_line:
            if text[:1] in ("{", "[", "]"):
                if self.held:
                    yield self.done()
                self.continues = False
            self.line = line if self.line is None else self.line
            self.held.append(text)
            return
        if self.line is None:
            self.line = line
        at = 0
        for mark, place in marks(text):
            if mark in ("{", "["):
                if not self.inside() and (mark == "{" or self.open):
                    yield from self.stray(text[at:place], line)
                    at, self.line = place, line
                    if mark == "[":  # an array in an array is no list of documents: it stays one value
                        self.held.append("[")
                self.open.append(mark)
            elif mark in ("}", "]") and self.open:
                was_inside = self.inside()
                self.open.pop()
                if was_inside and not self.inside():
                    self.held.append(text[at:place + 1] + "]" * (mark == "]"))
                    yield self.done()
                    at = place + 1
        if self.inside():
            self.held.append(text[at:])
        else:
            yield from self.stray(text[at:], line)
            self.line = None

    def finish(self, more: bool) -> Iterator[Piece]:
        if not self.held:
            return
        if more or self.by_line:
            yield self.done(more)
            return
        rest = JsonValues(BROKEN, True)  # the file ends inside a document
        for i, text in enumerate("\n".join(self.held).split("\n")):
            yield from rest.take(text, self.line + i)
        yield from rest.finish(False)


class CsvRecords:
    """Records: lines up to one that leaves no quote open.  The state is an open quote."""

    turns = '"'

    def __init__(self, state: str, first: bool):
        self.quoted = self.continues = state == '"'
        self.held: list[str] = []
        self.line: int | None = None

    @staticmethod
    def change(lines: Iterator[str], before: str) -> str:
        return '"' if (len(before) + sum(text.count('"') for text in lines)) % 2 else ""

    @staticmethod
    def states(changes: list[str]) -> list[str]:
        out = [""]
        for change in changes:
            out.append('"' if out[-1] != change else "")
        return out[:-1]

    def take(self, text: str, line: int) -> Iterator[Piece]:
        self.line = line if self.line is None else self.line
        self.held.append(text)
        if text.count('"') % 2:
            self.quoted = not self.quoted
        if not self.quoted:
            yield from self.finish(False)

    def finish(self, more: bool) -> Iterator[Piece]:
        if self.held:
            yield self.line, self.continues, more, "\n".join(self.held)
            self.held, self.line, self.continues = [], None, False


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines with their file, the start of their block, and whether the file goes on after it."""
    start, length = F.col("_metadata.file_block_start"), F.col("_metadata.file_block_length")
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), start.alias("block"),
        (start + length < F.col("_metadata.file_size")).alias("more"),
        F.col("_metadata.file_modification_time").alias("received_at"), "value")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Slices of batches that lie in one block each, and whether that block is a new one."""
    before = None
    for batch in batches:
        if not len(batch):
            continue
        names = batch.column(0).dictionary_encode()
        name, block = names.indices.to_numpy(), batch.column(1).to_numpy()
        edges = np.flatnonzero((name[1:] != name[:-1]) | (block[1:] != block[:-1])) + 1
        for start, end in zip([0, *edges], [*edges, len(batch)]):
            key = (batch.column(0)[start].as_py(), int(block[start]))
            yield batch.slice(start, end - start), key != before
            before = key


def _stretches(lines: pa.Array, turns: str) -> Iterator[tuple[str, int, bool]]:
    """Lines that ``turns`` matches, one by one, and those between them put together: text, lines, whether it matches."""
    match = pc.match_substring_regex(lines, turns).to_numpy(zero_copy_only=False)
    edges = np.flatnonzero(np.concatenate([[True], match[1:] | match[:-1], [True]]))
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), lines), "\n")
    return zip(texts.to_pylist(), np.diff(edges).tolist(), match[edges[:-1]].tolist())


def block_starts(lines: DataFrame, kind: type) -> DataFrame:
    """How each block starts: file_name, block, state, and first_line, the lines before it."""

    def sum_up(batches):
        row: dict = {}
        for run, new in _runs(batches):
            if new:
                if row:
                    yield pa.RecordBatch.from_pylist([row])
                row = {"file_name": run.column(0)[0].as_py(), "block": run.column(1)[0].as_py(), "change": "", "lines": 0}
            row["change"] = kind.change((text for text, _, turns in _stretches(run.column(2), kind.turns) if turns), row["change"])
            row["lines"] += len(run)
        if row:
            yield pa.RecordBatch.from_pylist([row])

    def follow(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("block")
        count = blocks["lines"].to_numpy()
        return pa.table({"file_name": blocks["file_name"], "block": blocks["block"],
                         "state": pa.array(kind.states(blocks["change"].to_pylist()), pa.string()),
                         "first_line": pa.array(np.cumsum(count) - count)})

    summed = lines.select("file_name", "block", "value").mapInArrow(sum_up, "file_name string, block long, change string, lines long")
    return summed.groupBy("file_name").applyInArrow(follow, "file_name string, block long, state string, first_line long")


def read_values(spark: SparkSession, path: str | list[str], kind: type, stored: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Every value of the files: file_name, line_no (from 1, where it begins), body, received_at.

    ``stored`` writes a table and reads it back.  With it, files are cut once,
    however often the values are read; without it, large files are cut twice.
    """
    lines = read_lines(spark, path)
    several = (F.col("block") > 0) | F.col("more")
    # One short row for each block of a large file: 800,000 rows for 100 TB.
    lines = lines.join(F.broadcast(block_starts(lines.where(several), kind)), ["file_name", "block"], "left")
    schema = "file_name string, block long, received_at timestamp, line_no long, continues boolean, goes_on boolean, body string"

    def cut(batches):
        cutter, last, line = None, None, 0

        def pieces(found) -> pa.RecordBatch:
            line_no, continues, goes_on, body = zip(*found)
            same = [pa.array([last.column(c)[0].as_py()] * len(found), last.column(c).type) for c in ("file_name", "block", "received_at")]
            return pa.RecordBatch.from_arrays(
                [*same, pa.array(line_no, pa.int64()), pa.array(continues), pa.array(goes_on), pa.array(body, pa.string())],
                ["file_name", "block", "received_at", "line_no", "continues", "goes_on", "body"])

        for run, new in _runs(batches):
            if new:
                if cutter and (found := list(cutter.finish(last.column("more")[0].as_py()))):
                    yield pieces(found)
                cutter = kind(run.column("state")[0].as_py() or "", run.column("block")[0].as_py() == 0)
                line = run.column("first_line")[0].as_py() or 0
            last, found = run.slice(0, 1), []
            for text, count, turns in _stretches(run.column("value"), kind.turns):
                if cutter.held and not turns:
                    cutter.held.append(text)
                    line += count
                    continue
                for one in text.split("\n"):
                    line += 1
                    found += cutter.take(one, line)
            if found:
                yield pieces(found)
        if cutter and (found := list(cutter.finish(last.column("more")[0].as_py()))):
            yield pieces(found)

    if stored:
        whole = parts = stored(lines.mapInArrow(cut, schema))
    else:
        whole, parts = lines.mapInArrow(cut, schema), lines.where(several).mapInArrow(cut, schema)
    whole, parts = whole.where("NOT continues AND NOT goes_on"), parts.where("continues OR goes_on")
    # A part that begins in its own block starts a value; those that continue one follow it.
    order = Window.partitionBy("file_name").orderBy("block", "line_no", F.desc("continues"))
    joined = parts.withColumn("value", F.sum(F.when(F.col("continues"), 0).otherwise(1)).over(order)).groupBy("file_name", "value").agg(
        F.min("line_no").alias("line_no"), F.max("received_at").alias("received_at"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "body"))), lambda p: p["body"]), "\n").alias("body"))
    columns = ["file_name", "line_no", "body", "received_at"]
    return whole.select(*columns).unionByName(joined.select(*columns))


def read_json_values(spark: SparkSession, path: str | list[str], stored: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """JSON documents of files in any layout, as lines of the feed.

    A file holds JSON values one after another, whatever their spacing and line
    breaks; arrays hold documents.  Anything else comes out as a body that the
    feed's checks reject.  ``stored`` is as for ``read_values``.
    """
    body = F.rtrim("body", F.lit(", \t\r\n"))
    return read_values(spark, path, JsonValues, stored).withColumn("body", body).where(~F.col("body").isin("", "[", "]"))


def read_csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Records of CSV files, compressed or not: file_name, record_no (1: the header) and record.

    ``record_no`` is the line where the record begins.  Empty lines between records give none.
    """
    record = F.regexp_replace("body", "\r\\z", "")
    first = F.when(F.col("line_no") == 1, F.ltrim(record, F.lit("\ufeff"))).otherwise(record)
    return read_values(spark, path, CsvRecords).select("file_name", F.col("line_no").alias("record_no"), first.alias("record")).where(
        "record != ''")
