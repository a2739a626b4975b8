"""Token pieces of distinct pre-tokens, and token counts of whole texts.

The tokenizer runs once per distinct pre-token of a task's texts; every text is
then the sum (or the concatenation) of what its pre-tokens gave.  Nothing is
shuffled: a corpus-wide table of pre-tokens would have to be joined back to a
row for every pre-token of every document.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.segments import pre_tokens, text_slices

# Distinct pre-tokens that a Python worker remembers before it starts afresh.
REMEMBERED = 2_000_000
# Texts are cut into pre-tokens in slices of this size: a slice takes many times its size in memory.
SLICE_BYTES = 256 << 10


class PieceTable:
    """Remembers the ids of each pre-token by its 64-bit hash."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        if (json.loads(definition).get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level tokenizers split texts into the pre-tokens used here")
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.runs: list[tuple[np.ndarray, np.ndarray]] = []  # sorted hashes and their slots
        self.lengths = np.empty(0, np.int32)
        self.starts = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def slots(self, hashes: np.ndarray, spell) -> np.ndarray:
        """The slot of each distinct hash; ``spell(i)`` gives the text of a new one."""
        if len(self.lengths) > REMEMBERED:
            self.clear()
        slots = np.full(len(hashes), -1, np.int64)
        for keys, held in self.runs:
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            slots = np.where(keys[at] == hashes, held[at], slots)
        new = np.flatnonzero(slots < 0)
        if len(new):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(
                [spell(i) for i in new], add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int32, len(found))
            slots[new] = len(self.lengths) + np.arange(len(new))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.append(self.lengths, lengths)
            self.ids = np.append(self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(lengths.sum())))
            self._remember(hashes[new], slots[new])
        return slots

    def _remember(self, keys: np.ndarray, slots: np.ndarray) -> None:
        while self.runs and len(self.runs[-1][0]) < 2 * len(keys):
            more, held = self.runs.pop()
            keys, slots = np.append(more, keys), np.append(held, slots)
        order = np.argsort(keys, kind="stable")
        self.runs.append((keys[order], slots[order]))

    def texts(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per slice: its first row, the slot of every pre-token, and each text's first one."""
        for row, data, bounds in text_slices(texts, SLICE_BYTES):
            found, starts, text = pre_tokens(data, bounds)
            distinct, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
            ends = np.append(starts[1:], len(text))
            yield row, self.slots(distinct, lambda i: text[starts[first[i]]:ends[first[i]]])[which], found.first

    def with_special(self, texts: pa.Array) -> list[int]:
        """Rows whose text spells a special token, which the tokenizer cuts out first."""
        rows: set[int] = set()
        for token in self.special:
            rows.update(np.flatnonzero(pc.fill_null(pc.match_substring(texts, token), False)
                                       .to_numpy(zero_copy_only=False)).tolist())
        return sorted(rows)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@cache
def piece_table(definition: str) -> PieceTable:
    """One table per Python worker and tokenizer."""
    return PieceTable(definition)


def read_definition(tokenizer_file: str) -> str:
    """The tokenizer's definition; tasks get its text, so executors need no copy of the file."""
    return Path(tokenizer_file).read_text(encoding="utf-8")


def token_counter(tokenizer_file: str):
    """A column function: tokens of a text, without added special tokens; null counts as empty."""
    definition = read_definition(tokenizer_file)

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        table = piece_table(definition)
        counts = np.zeros(len(texts), np.int64)
        for row, slots, first in table.texts(texts):
            totals = np.append(0, np.cumsum(table.lengths[slots], dtype=np.int64))[first]
            counts[row:row + len(first) - 1] = np.diff(totals)
        for row in table.with_special(texts):
            counts[row] = len(table.encode(texts[row].as_py()))
        return pa.array(counts)

    return n_tokens


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Bytes and tokens of every document.

    A null text counts as empty (0 bytes, 0 tokens); a null key and repeated
    rows are kept, one output row per input row; other columns are not read.
    """
    return docs.select(
        F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_counter(tokenizer_file)(F.col(text)).alias("n_tokens"))
