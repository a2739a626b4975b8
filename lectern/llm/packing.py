"""Best-fit packing of documents into training sequences.

Documents are placed longest first, each into the smallest gap that still holds
it; a new sequence is opened only when no gap does.  Lengths are whole numbers up
to the capacity, so documents of one length are alike, and so are sequences with
equal gaps: how many documents have each length decides the whole plan, whose
size does not depend on the number of documents.  A document finds its sequence
by its rank among those of its length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.pieces import piece_table, read_definition
from lectern.session import materialize

SEQUENCE_TOKENS = 2048
TERMINATOR = 0
# Parts in which the documents of one length are ranked.
PARTS = 64
PIECES = "array<struct<start:long,length:int,ids_crc32:long>>"


def cut_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces; only the first may be shorter than the capacity."""
    first = total % capacity
    return [first] * (first > 0) + [capacity] * (total // capacity)


def token_pieces(tokenizer_file: str, capacity: int = SEQUENCE_TOKENS):
    """A column function: the pieces of a text's ids with a terminator, each with a checksum."""
    definition = read_definition(tokenizer_file)

    def pieces(ids: np.ndarray) -> list[tuple[int, int, int]]:
        out, start = [], 0
        for length in cut_lengths(len(ids), capacity):
            out.append((start, length, zlib.crc32(ids[start:start + length])))
            start += length
        return out

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        table = piece_table(definition)
        rows: list = [None] * len(texts)
        for row, slots, first in table.texts(texts):
            lengths = table.lengths[slots]
            ends = np.append(0, np.cumsum(lengths, dtype=np.int64))
            # The ids of all pre-tokens in a row: each starts where the table holds it.
            place = np.arange(ends[-1]) + np.repeat(table.starts[slots] - ends[:-1], lengths)
            ids, bounds = table.ids[place].astype("<u4"), ends[first]
            for i in range(len(first) - 1):
                rows[row + i] = pieces(np.append(ids[bounds[i]:bounds[i + 1]], np.array([TERMINATOR], "<u4")))
        for row in table.with_special(texts):
            rows[row] = pieces(np.append(table.encode(texts[row].as_py()), [TERMINATOR]).astype("<u4"))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64())]))
        return pa.array([[dict(zip(("start", "length", "ids_crc32"), p)) for p in r] for r in rows], kind)

    return cut


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for so many documents of each length.

    Returns rows (length, rank, sequence, each), ordered: from this rank on,
    documents of this length fill sequences from this one on, so many in each.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free tokens: first sequence, number
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        for free in range(length, capacity + 1):
            each = free // length
            if free == capacity and left:
                new = -(-left // each)
                gaps[free].append((opened, new))
                opened += new
            while left and gaps[free]:
                first, number = gaps[free].pop()
                full = min(number, left // each)
                # The last documents may fill a sequence only in part.
                for used, held in ((full, each), (int(full < number and left > full * each), left - full * each)):
                    if used:
                        runs.append((length, rank, first, held))
                        gaps[free - held * length].append((first, used))
                        first, number, rank = first + used, number - used, rank + used * held
                left = counts[length] - rank
                if number:
                    gaps[free].append((first, number))
            if not left:
                break
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def assign(items: DataFrame, capacity: int) -> DataFrame:
    """Give every item (item, length up to the capacity) a sequence."""
    # A common length is ranked in parts and is no single task's work.
    items = items.select("item", "length", F.pmod(F.xxhash64("item"), F.lit(PARTS)).cast("int").alias("part"))
    whole = items.where(F.col("length") == capacity)
    shorter = items.where(F.col("length") < capacity)
    sizes = np.zeros((capacity, PARTS), np.int64)
    for length, part, n in shorter.groupBy("length", "part").count().collect():
        sizes[length, part] = n
    before = np.cumsum(sizes, axis=1) - sizes
    runs = plan({int(n): int(sizes[n].sum()) for n in np.flatnonzero(sizes.any(axis=1))}, capacity)
    # Length and rank as one number, in the order of the runs.
    begins = (runs[:, 0] << 48) + runs[:, 1]

    @F.arrow_udf("long")
    def sequence(length: pa.Array, part: pa.Array, place: pa.Array) -> pa.Array:
        size = length.to_numpy(zero_copy_only=False).astype(np.int64)
        rank = before[size, part.to_numpy(zero_copy_only=False)] + place.to_numpy(zero_copy_only=False) - 1
        run = runs[np.searchsorted(begins, (size << 48) + rank, "right") - 1]
        return pa.array(run[:, 2] + (rank - run[:, 1]) // run[:, 3])

    place = F.row_number().over(Window.partitionBy("length", "part").orderBy("item"))
    # Whole sequences are named after their item, the others by negative numbers.
    return whole.select("item", F.col("item").alias("sequence"), "length").unionByName(
        shorter.withColumn("place", place).select("item", (-1 - sequence("length", "part", "place")).alias("sequence"), "length"))


def pack(docs: DataFrame, cut, capacity: int = SEQUENCE_TOKENS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Pack every document's tokens into sequences: one row per piece.

    Only documents longer than a sequence are cut.  A null or empty text is
    its terminator alone; repeated rows are packed once each; columns other
    than the key and the text are not read.
    """
    cut_up = docs.select(F.col(key), cut(F.col(text)).alias("pieces"))
    # No text is without pieces. A plain explode would filter on that, and so tokenize everything twice.
    pieces = cut_up.select(key, F.posexplode_outer("pieces").alias("piece", "p")).select(key, "piece", "p.*")
    # Numbers are taken after the checkpoint, so they stay when a task runs again.
    pieces = materialize(pieces).withColumn("item", F.monotonically_increasing_id())
    found = assign(pieces.select("item", "length"), capacity).select("item", "sequence")
    before = Window.partitionBy("sequence").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.join(found, "item").select(
        key, "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
        F.col("sequence").alias("sequence_id"), F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def pack_texts(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
               text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokenize and pack documents; see :func:`pack`."""
    return pack(docs, token_pieces(tokenizer_file, capacity), capacity, text, key)
