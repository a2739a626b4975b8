"""Vectorised word and pre-token boundaries over Arrow batches of whole texts.

A batch is handled in slices of half a megabyte, cut between texts, so memory
stays bounded however many rows a batch holds; one very long text is a slice
of its own.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 512 << 10
WORD_SPACE = np.frombuffer(b" \t\n\v\f\r", np.uint8)
# Suffixes that the byte-level pre-tokenizer keeps together with their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
SPACE, LETTER, NUMBER, OTHER = range(4)


class Segments(NamedTuple):
    """Segments of consecutive texts: 64-bit hashes, and the first segment of each text."""

    hashes: np.ndarray
    first: np.ndarray  # one entry per text and a last one: the number of segments

    def owners(self) -> np.ndarray:
        """The text that each segment belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def _powers() -> np.ndarray:
    """Odd multipliers for the first 65,536 places in a segment."""
    return mix(np.arange(1, 65537, dtype=np.uint64)) | np.uint64(1)


@cache
def _byte_values() -> np.ndarray:
    """One 64-bit value per byte; A-Z share those of a-z, white space adds nothing."""
    values = mix(np.arange(1000, 1256, dtype=np.uint64))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[WORD_SPACE] = 0
    return values


def segment_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash the runs of ``values`` that begin at ``starts`` by value and place."""
    if not len(starts):
        return np.empty(0, np.uint64)
    values = values[starts[0]:]
    starts = starts - starts[0]
    lengths = np.diff(starts, append=len(values))
    place = np.arange(len(values), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
    longest = int(lengths.max())
    weights = _powers()[place if longest <= 65536 else place & 65535]
    if longest > 65536:
        weights = weights + (place >> 16).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C16)
    return mix(np.add.reduceat(values * weights, starts))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an array of texts (null: empty) into slices: first row, bytes, bounds of each text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end
    # Arrow keeps the memory of earlier batches, and a Python worker outlives its tasks.
    pa.default_memory_pool().release_unused()


def words(data: np.ndarray, bounds: np.ndarray) -> Segments:
    """Words between ASCII white space, hashed with A-Z lower-cased."""
    spaces = np.ones(256, bool)
    spaces[:] = False
    spaces[WORD_SPACE] = True
    inside = ~spaces[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    return Segments(segment_hashes(_byte_values()[data], starts), np.searchsorted(starts, bounds))


@cache
def _classes() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    import regex
    from tokenizers import pre_tokenizers

    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    kinds = [(kind, regex.compile(pattern)) for kind, pattern in (
        (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+"))]
    new = []
    for start in range(0, sys.maxunicode + 1, 2048):  # in blocks, of which surrogates fill one: every worker builds this
        if start == 0xD800:
            continue
        text = "".join(map(chr, range(start, start + 2048)))
        for kind, pattern in kinds:
            for run in pattern.finditer(text):
                table[start + run.start():start + run.end()] = kind
        # Newer letters and numbers count as such only if the tokenizer knows them.
        new += [c for c in range(start, start + 2048) if table[c] in (LETTER, NUMBER) and unicodedata.category(chr(c)) == "Cn"]
    splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
    starts = {a for _, (a, _) in splitter.pre_tokenize_str("".join(f"a{chr(c)}1{chr(c)}" for c in new))}
    for i, c in enumerate(new):
        if {4 * i + 1, 4 * i + 3} <= starts:
            table[c] = OTHER
    return table


_CONTRACTION = re.compile("'(?:" + "|".join(CONTRACTIONS) + ")")


def pre_tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[Segments, np.ndarray, str]:
    """Pre-tokens of the byte-level tokenizer; also their first characters and the joined text.

    A pre-token is a run of letters, numbers or other characters with the one
    blank before it, a contraction suffix, or white space up to the last
    character before the next run.
    """
    text = data.tobytes().decode("utf-8", "surrogatepass")
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(points) == len(data):
        edges = bounds
    else:  # from bytes to characters
        edges = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    kinds = _classes()[points]
    blank = points == 32
    head = np.zeros(len(points) + 1, bool)
    head[edges] = True
    tail, head = head[1:], head[:-1]
    before, after = np.empty_like(kinds), np.empty_like(kinds)
    before[:1], before[1:] = SPACE, kinds[:-1]
    after[-1:], after[:-1] = SPACE, kinds[1:]
    blank_before = np.zeros_like(blank)
    blank_before[1:] = blank[:-1]
    solid = kinds != SPACE
    begins = head | np.where(solid, (kinds != before) & ~blank_before,
                             (before != SPACE) | ((after != SPACE) & ~tail))
    if "'" in text:
        for found in _CONTRACTION.finditer(text):
            i, end = found.span()
            if begins[i] and points[i] == 39 and not head[i + 1:end].any():
                begins[i + 1] = False
                if end < len(points) and kinds[end] == LETTER:
                    begins[end] = True
    starts = np.flatnonzero(begins)
    hashes = segment_hashes(mix(points.astype(np.uint64) + np.uint64(7)), starts)
    return Segments(hashes, np.searchsorted(starts, edges)), starts, text
