"""Words of whole texts as bytes, in numpy arrays over Arrow batches.

Which bytes belong to words is a table of 256 entries, so that one pass finds,
lower-cases and lists the words of a slice of texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lectern.llm.segments import text_slices

SLICE_BYTES = 1 << 20
BLANK = 32
# Longer runs of bytes are summed one by one.
SHORT = 64


@cache
def letters(digits: bool = False) -> np.ndarray:
    """Word bytes: ASCII letters, with A-Z lower-cased, all bytes beyond ASCII and, if wanted, digits."""
    table = np.full(256, BLANK, np.uint8)
    table[128:] = np.arange(128, 256)
    table[ord("a"):ord("z") + 1] = table[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    if digits:
        table[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
    return table


class Words(NamedTuple):
    """Words of consecutive texts, each followed by one blank."""

    data: np.ndarray
    starts: np.ndarray  # one entry per word and a last one: the end of the data
    first: np.ndarray  # one entry per text and a last one: the number of words

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's number among the distinct ones, and the distinct words."""
        joined = pa.LargeStringArray.from_buffers(
            len(self.starts) - 1, pa.py_buffer(self.starts.astype(np.int64)), pa.py_buffer(self.data))
        found = joined.dictionary_encode()
        return found.indices.to_numpy(), pc.utf8_slice_codeunits(found.dictionary, 0, -1)


def words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> Words:
    """Words of the texts that lie between ``bounds`` in ``data``."""
    plain = table[data]
    inside = plain != BLANK
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[heads] = inside[heads]  # no word reaches from one text into the next
    starts = np.flatnonzero(begins)
    word = np.cumsum(begins)[inside] - 1
    out = np.full(len(word) + len(starts), BLANK, np.uint8)
    out[np.arange(len(word)) + word] = plain[inside]
    places = np.cumsum(inside)[starts] - 1 + np.arange(len(starts))
    return Words(out, np.append(places, len(out)), np.searchsorted(starts, bounds))


def word_slices(texts: pa.Array, table: np.ndarray) -> Iterator[tuple[int, Words]]:
    """Words of an array of texts (null: empty) in slices, each with its first row."""
    for row, data, bounds in text_slices(texts, SLICE_BYTES):
        yield row, words(data, bounds, table)


@cache
def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of many runs of bytes, all of them one byte further in each step."""
    order = np.argsort(-lengths, kind="stable")
    at, left = starts[order], lengths[order]
    sums = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for place in range(min(int(left[0]), SHORT) if len(left) else 0):
        reach = np.searchsorted(-left, -place)  # runs longer than this place
        now = sums[:reach]
        sums[:reach] = _crc_table()[(now ^ data[at[:reach] + place]) & 255] ^ (now >> 8)
    out = np.empty_like(sums)
    out[order] = ~sums
    for i in np.flatnonzero(lengths > SHORT):
        out[i] = zlib.crc32(data[starts[i]:starts[i] + lengths[i]])
    return out
