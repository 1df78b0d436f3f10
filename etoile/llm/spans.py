"""Split text columns into words or pre-tokens with array operations.

Python tasks receive text as Arrow columns.  These helpers cut a column into
slices that fit the processor's cache, find all word boundaries of a slice at once and
give every span a 64-bit hash, so that no Python code runs per word.  Two
different spans share a hash with a probability of about 2**-56.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 18
#: Rows handed to Python at a time; texts can be long.
BATCH_ROWS = 1000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD95  # odd, so that it has an inverse modulo 2**64


def map_texts(docs: DataFrame, function: Callable, schema: str) -> DataFrame:
    """mapInArrow in batches small enough for long texts."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return docs.mapInArrow(function, schema)


def batched(items: Iterable, count: int) -> Iterator[list]:
    """Lists of ``count`` items, the last one shorter."""
    items = iter(items)
    while group := list(islice(items, count)):
        yield group


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, from 0 to ``size``."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size + 1, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``symbols[start:end]`` for every span."""
    size = 1 << max(18, int(len(symbols)).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    values = mixed(np.arange(256, dtype=np.uint64) + _MULTIPLIER)[symbols] if symbols.dtype == np.uint8 else mixed(symbols.astype(np.uint64) + _MULTIPLIER)
    np.cumsum(values * powers[: len(symbols)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


class TextSlice(NamedTuple):
    """Rows ``first`` to ``last`` of a column: their joined UTF-8 bytes and row offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Whole rows of a column of texts or bytes in slices of about ``size`` bytes; NULL reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a slice, A-Z lower-cased, and each row's first word.

    Words are separated by ASCII white space.  Row ``i`` of the slice holds the
    words ``firsts[i]`` to ``firsts[i + 1]``.
    """
    data, offsets = part.data, part.offsets
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~_SPACE[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] |= solid[inner]
    ends[inner - 1] |= solid[inner - 1]
    starts = np.flatnonzero(begins)
    return span_hashes(_LOWER[data], starts, np.flatnonzero(ends) + 1), np.searchsorted(starts, offsets)


_OTHER, _LETTER, _NUMBER, _WHITE = 0, 1, 2, 3


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    out = np.zeros(0x110000, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_WHITE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            gap = 0x800 if found.start() >= 0xD800 else 0
            out[found.start() + gap : found.end() + (0x800 if found.end() > 0xD800 else 0)] = kind
    return out


class PreTokens(NamedTuple):
    """Pre-tokens of a slice: code-point spans of ``text``, hashes, each row's first one."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray

    def word(self, i: int) -> str:
        return self.text[self.starts[i] : self.ends[i]]


def pre_tokens(part: TextSlice) -> PreTokens:
    """Split as the usual byte-level BPE pattern does.

    The pattern takes, in this order: the endings 's 't 're 've 'm 'll 'd, runs
    of letters, of numbers or of other signs with one space before them, and
    white space, of which the last sign stays with what follows.
    """
    text = part.data.tobytes().decode("utf-8")
    if not text:
        none = np.zeros(0, np.int64)
        return PreTokens("", none, none, none.astype(np.uint64), np.zeros(len(part.offsets), np.int64))
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    # Row offsets count bytes; code points start at every byte that is no continuation.
    heads = np.concatenate(([0], np.cumsum((part.data & 0xC0) != 0x80)))
    rows = heads[part.offsets]
    kind = _classes()[points]
    size = len(points)
    row_start = np.zeros(size + 1, dtype=bool)
    row_start[rows] = True
    row_start[0] = row_start[size] = True
    run_start = row_start.copy()
    run_start[1:size] |= kind[1:] != kind[:-1]
    white = kind == _WHITE
    after_space = np.zeros(size, dtype=bool)
    after_space[1:] = (points[:-1] == 32) & ~row_start[1:size]
    begin = np.zeros(size + 1, dtype=bool)
    begin[:size] = run_start[:size] & (white | ~after_space)
    # The last white-space sign before a word starts a token of its own or the word's.
    begin[:size] |= white & run_start[1:] & ~row_start[1:]
    begin[size] = True
    quotes = np.flatnonzero((points == 39) & begin[:size] & run_start[:size] & run_start[1:] & ~row_start[1:])
    if len(quotes):
        padded = np.concatenate((points, np.zeros(2, np.uint32)))
        one, two = padded[quotes + 1], padded[quotes + 2]
        single = np.isin(one, [ord(c) for c in "stmd"])
        double = np.zeros(len(quotes), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            double |= (one == ord(a)) & (two == ord(b))
        double &= ~row_start[np.minimum(quotes + 2, size)]
        begin[quotes[single | double] + 1] = False
        begin[quotes[single] + 2] = True
        begin[quotes[double] + 3] = True
    edges = np.flatnonzero(begin)
    starts, ends = edges[:-1], edges[1:]
    return PreTokens(text, starts, ends, span_hashes(points, starts, ends), np.searchsorted(starts, rows))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the concatenated ranges ``start`` to ``start + length``."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


class HashIndex:
    """Finds 64-bit hashes among ``keys`` by open addressing, all at once."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = max(8, int(2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.slots = np.full(1 << bits, -1, np.int32)
        left, place = np.arange(len(keys), dtype=np.int32), (keys >> self.shift).astype(np.int64)
        while len(left):
            free = self.slots[place] < 0
            self.slots[place[free]] = left[free]
            lost = self.slots[place] != left
            left, place = left[lost], (place[lost] + 1) & self.mask

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash in ``keys``, -1 where absent."""
        place = (hashes >> self.shift).astype(np.int64)
        found = self.slots[place].astype(np.int64)
        if not len(self.keys):
            return found
        open_ones = np.flatnonzero((found >= 0) & (self.keys[found] != hashes))
        while len(open_ones):
            place[open_ones] = (place[open_ones] + 1) & self.mask
            at = self.slots[place[open_ones]]
            found[open_ones] = at
            open_ones = open_ones[(at >= 0) & (self.keys[at] != hashes[open_ones])]
        return found
