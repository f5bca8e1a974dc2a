"""Stretches of words that repeat themselves over and over, found by block convolution.

A run with a period between ``B`` and ``2 B`` words holds a block of ``B`` words that
occurs again one period later. For ``B`` = 1, 2, 4, ... each block is laid against all
places of the window behind it at once: the sum of squared differences of the word
numbers is a convolution, taken exactly by a number-theoretic transform, and is
zero where the block occurs. Such a distance is then extended, word by word, to both sides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A prime with roots of unity of every order up to 2**27, and a generator of its residues.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
SPACE = re.compile(rb"[\t-\r ]")
# Words searched together, numbers transformed together, and words or bytes handled as Python objects at a time.
CHUNK_WORDS, TRANSFORMED, SLICE = 1 << 17, 1 << 20, 1 << 20


@lru_cache(maxsize=128)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, PRIME - 2, PRIME) if inverse else root
    powers = np.ones(half, np.uint64)
    done = 1
    while done < half:
        powers[done: 2 * done] = powers[:done] * np.uint64(pow(root, done, PRIME)) % np.uint64(PRIME)
        done *= 2
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    prime, half, rows = np.uint64(PRIME), rows.shape[1] // 2, rows.copy()
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0].copy(), pairs[:, :, 1].copy()
        pairs[:, :, 0] = (low + high) % prime
        pairs[:, :, 1] = (low + prime - high) * _roots(half, False) % prime
        half //= 2
    return rows


def restore(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``."""
    prime, size, half, rows = np.uint64(PRIME), rows.shape[1], 1, rows.copy()
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0].copy(), pairs[:, :, 1] * _roots(half, True) % prime
        pairs[:, :, 0] = (low + high) % prime
        pairs[:, :, 1] = (low + prime - high) % prime
        half *= 2
    return rows * np.uint64(pow(size, PRIME - 2, PRIME)) % prime


def occurrences(words: np.ndarray, starts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each block of ``block`` words occurs again ``block`` to ``2 * block - 1`` words later.

    ``words`` ends with a number found nowhere else. Returns starts and distances.
    Differences are summed modulo a prime, so a rare false pair is possible, a missed one is not.
    """
    prime, found = np.uint64(PRIME), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    residues = (words % PRIME).astype(np.uint64)
    for first in range(0, len(starts), max(TRANSFORMED // (2 * block), 1)):
        at = starts[first: first + max(TRANSFORMED // (2 * block), 1), None]
        pattern, window = np.zeros((2, len(at), 2 * block), np.uint64)
        pattern[:, :block] = residues[at + np.arange(block - 1, -1, -1)]
        window[:, :-1] = residues[np.minimum(at + np.arange(block, 3 * block - 1), len(words) - 1)]
        product = restore(transform(pattern) * transform(window) % prime)[:, block - 1: 2 * block - 1]
        squares = np.zeros((len(at), 2 * block), np.uint64)
        np.cumsum(window[:, :-1] * window[:, :-1] % prime, axis=1, out=squares[:, 1:])
        own = (pattern * pattern % prime).sum(axis=1, keepdims=True)
        both = own + squares[:, block:] - squares[:, :block]
        row, shift = np.nonzero(both % prime == 2 * product % prime)
        found.append((at[row, 0], shift + block))
    return tuple(np.concatenate(part) for part in zip(*found))


def stretch(words: np.ndarray, at: int, distance: int) -> tuple[int, int]:
    """The longest range around ``at`` whose words all come again ``distance`` words later."""
    start, end, size = at, at, 64
    while True:
        later = words[end + distance: end + distance + size]
        unlike = np.flatnonzero(words[end: end + len(later)] != later)
        if len(unlike) or len(later) < size:
            end += int(unlike[0]) if len(unlike) else len(later)
            break
        end, size = end + size, 2 * size
    size = 64
    while start and end > at:
        low = max(start - size, 0)
        unlike = np.flatnonzero(words[low:start] != words[low + distance: start + distance])
        if len(unlike):
            start = low + int(unlike[-1]) + 1
            break
        start, size = low, 2 * size
    return start, end


def find_runs(words: np.ndarray, longest: int, copies: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """All ``(start, end, period)`` whose words repeat with that smallest period at least
    ``copies`` times over at least ``least`` words, and that no neighbouring word continues.

    ``words`` holds numbers and ends with one found nowhere else; ``longest`` bounds a run.
    """
    n = len(words) - 1
    order = np.argsort(words, kind="stable")
    again = np.full(n + 1, np.iinfo(np.int64).max)
    equal = words[order[1:]] == words[order[:-1]]
    again[order[:-1][equal]] = (order[1:] - order[:-1])[equal]
    runs, covered, block = [], np.zeros(n + 1, np.int64), 1
    while copies * block <= longest:
        # A block can only occur again where each of its words does; the rest need no convolution.
        whole = n // block
        starts = np.flatnonzero((again[: whole * block] < 2 * block).reshape(whole, block).all(axis=1)) * block
        # Two periods never share as many words as both have together, so what a run of a
        # shorter period covers tells nothing new.
        starts = starts[covered[starts] < starts + 3 * block - 1]
        at, distance = occurrences(words, starts, block)
        new = covered[at] < at + distance + block
        at, distance = at[new], distance[new]
        found, seen = [], {}
        for k in np.lexsort((at, distance)):
            x, d = int(at[k]), int(distance[k])
            if x < seen.get(d, 0):
                continue
            start, end = stretch(words, x, d)
            seen[d] = end
            if end + d - start >= max(least, copies * d):
                found.append((start, end + d, d))
        for start, end, _ in found:
            np.maximum(covered[start:end], end, out=covered[start:end])
        runs += found
        block *= 2
    return sorted(runs)


def _numbered(text: bytes, numbers: dict[bytes, int]) -> np.ndarray:
    """The words of a text as numbers, new ones being added to ``numbers``."""
    parts, start = [np.zeros(0, np.int64)], 0
    while start < len(text):
        space = SPACE.search(text, start + SLICE)
        end = space.start() if space else len(text)
        parts.append(np.fromiter(map(numbers.__getitem__, text[start:end].split()), np.int64))
        start = end
    return np.concatenate(parts)


def _collapsed(words: np.ndarray, runs: list[tuple[int, int, int]], known: list[bytes]) -> bytes:
    """The words without those that repeat a run's first period."""
    repeats = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        repeats[start + period] += 1
        repeats[start + length] -= 1
    kept = words[np.cumsum(repeats[:-1]) == 0]
    return b" ".join(b" ".join(map(known.__getitem__, kept[k: k + SLICE].tolist())) for k in range(0, len(kept), SLICE))


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _searched(texts: Iterator[bytes], copies: int, least: int) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs and collapsed text of each text, many short ones being searched at once."""
    def search(group: list[np.ndarray], known: list[bytes]):
        # Behind every text stands a number found nowhere else, which no run can cross.
        ends = np.cumsum([len(words) + 1 for words in group])
        joined = np.concatenate([np.append(words, -k - 1) for k, words in enumerate(group)])
        runs = find_runs(joined, max(map(len, group)), copies, least)
        owner = np.searchsorted(ends, [start for start, _, _ in runs], "right")
        own = [[] for _ in group]
        for k, (start, end, period) in zip(owner.tolist(), runs):
            own[k].append((start - int(ends[k]) + len(group[k]) + 1, end - start, period))
        return ((found, _collapsed(words, found, known)) for words, found in zip(group, own))

    def table() -> defaultdict:
        numbers = defaultdict()
        numbers.default_factory = numbers.__len__
        return numbers

    group, size, numbers = [], 0, table()
    for text in texts:
        group.append(_numbered(text, numbers))
        size += len(group[-1])
        if size >= CHUNK_WORDS:
            yield from search(group, list(numbers))
            group, size, numbers = [], 0, table()
    if group:
        yield from search(group, list(numbers))


def periodic_runs(docs: DataFrame, text_col: str = "text", *carried: Column | str, copies: int = 4, least: int = 6) -> DataFrame:
    """Find every stretch of words that repeats itself, and the text without the repeats.

    Adds to the ``carried`` columns (by default all others):

    * ``runs``: an array of ``start`` (word number from 0), ``length`` and ``period``, by start and
      period. A run is a stretch of consecutive words with that smallest period, at
      least ``copies`` periods and ``least`` words long, which no neighbouring word continues.
    * ``strongest``: the run with most periods (ties: the first), null without any.
    * ``collapsed``: the words joined by single spaces, without those that any run
      holds after its first period.

    Words are runs of characters other than the space and the control characters from tab to
    carriage return, compared exactly. A null, empty or blank text has no runs and collapses to an empty one. Repeated rows stay
    repeated; an empty table gives an empty one. ``copies`` is at least 3.
    """
    if copies < 3:
        raise ValueError("a run needs at least three copies to be found")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() or b"" for text in batch.column(0))
            runs, strongest, collapsed = [], [], []
            for found, text in _searched(texts, copies, least):
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                strongest.append(max(runs[-1], key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None))
                collapsed.append(text)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(runs, pa.list_(RUN)), pa.array(strongest, RUN), pa.array(collapsed, pa.binary()).cast(pa.string())],
                [*batch.schema.names[1:], "runs", "strongest", "collapsed"])

    kept = carried or tuple(F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "runs", "strongest", "collapsed"))
    given = docs.select(F.col(text_col).cast("binary").alias("__text"), *kept)
    names = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in given.schema.fields[1:])
    one = "struct<start: long, length: long, period: long>"
    return given.mapInArrow(run, f"{names}runs array<{one}>, strongest {one}, collapsed string")
