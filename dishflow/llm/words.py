"""Word hashes of whole texts, computed over Arrow string columns with numpy.

A word is a run of characters other than the space and the control characters
from tab to carriage return. Its hash is a polynomial of its UTF-8 bytes
modulo 2**64, taken from running sums, so a batch of texts costs a handful of
passes over its bytes and no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from dishflow.llm.lattice import mix64

BASE = 0x5851F42D4C957F2D
BASE_INVERSE = pow(BASE, -1, 1 << 64)
CHUNK_BYTES = 1 << 21


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, np.uint64), np.full(n, BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its rows; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), bounds


def chunks(bounds: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer text is a range of its own."""
    start, n = 0, len(bounds) - 1
    while start < n:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
        yield start, stop
        start = stop


def cuts(data: np.ndarray, start: int, stop: int, limit: int = CHUNK_BYTES) -> list[int]:
    """Where to cut bytes ``start`` to ``stop`` into pieces of about ``limit`` bytes, between words only."""
    ends = [start]
    while stop - ends[-1] > limit:
        at, width, found = ends[-1] + limit, 4096, np.zeros(0, np.int64)
        while at < stop and not len(found):
            found = np.flatnonzero(WORDS[data[at: min(at + width, stop)]] == 0)
            at, width = (at + int(found[0]) if len(found) else at + width), 2 * width
        ends.append(min(at, stop))
    return ends[1:] if ends[-1] == stop and len(ends) > 1 else [*ends[1:], stop]


def kinds_of(*groups: bytes | range) -> np.ndarray:
    """Lookup table from byte to the number (from 1) of the group that holds it, else 0."""
    table = np.zeros(256, np.uint8)
    for number, group in enumerate(groups, 1):
        table[list(group)] = number
    return table


WORDS = kinds_of(bytes(b for b in range(256) if b not in b" \t\n\x0b\x0c\r"))


def word_spans(data: np.ndarray, row_starts: np.ndarray, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every longest run of bytes of one kind; kind 0
    separates, and no run crosses a row start."""
    kind = kinds[data]
    change = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[row_starts] = True
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1]] > 0
    return edges[:-1][inside], edges[1:][inside]


class SpanHasher:
    """64-bit hashes of any byte ranges of one text buffer."""

    def __init__(self, data: np.ndarray):
        self.up, self.down = _powers(max(CHUNK_BYTES * 2, 1 << int(len(data)).bit_length()))
        self.running = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=self.running[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self.running[ends] - self.running[starts]) * self.down[starts])


def folded(data: np.ndarray) -> np.ndarray:
    """The letters A to Z in lower case, other bytes as they are."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def hashed_words(column: pa.Array, lower: bool = False,
                 kinds: np.ndarray = WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each chunk of rows: its first row, the hashes of its words in order and,
    per row, the offset of its first word (with the end appended).

    ``lower`` folds the letters A to Z to lower case first. A long text is hashed in pieces.
    """
    data, bounds = text_bytes(column)
    for first, last in chunks(bounds):
        hashes, offsets, start = [], np.zeros(last - first + 1, np.int64), int(bounds[first])
        for end in cuts(data, start, int(bounds[last])) if last == first + 1 else [int(bounds[last])]:
            piece = folded(data[start:end]) if lower else data[start:end]
            rows = np.clip(bounds[first: last + 1], start, end) - start
            starts, ends = word_spans(piece, rows, kinds)
            hashes.append(SpanHasher(piece)(starts, ends))
            offsets += np.searchsorted(starts, rows)
            start = end
        yield first, np.concatenate(hashes), offsets


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, in order."""
    total = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        total *= np.uint64(BASE)
        total += words[k: k + len(total)]
    return mix64(total)
