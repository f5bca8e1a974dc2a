"""Stupid-backoff language model scores from the corpus's own n-gram counts.

The texts are written in chunks of a few megabytes. Every chunk sends each of its different
words, pairs and triples once, as a hash, to the part of the count table that holds it. There
the chunks' numbers are added up, and each chunk gets the totals of its n-grams back, in order of their hashes.
With these it scores its documents.

A frequent n-gram is sent once per chunk however often it occurs, so no part grows
by it. The hashes of a large corpus take several times the disk of its texts; they are therefore
counted in ``SLICES`` rounds, and the shuffled files of each are removed before the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishflow.llm.lattice import mix64
from dishflow.llm.words import BASE, chunks, hashed_words, text_bytes, word_spans
from dishflow.llm.written import written

BACKOFF = log(0.4)
LONGEST = 3
# Totals from this number on are sent back apart, so that all others fit into 16 bits.
OFTEN = 1000
# A power of two.
SLICES = 4
PART_NGRAMS = 1 << 20


def _ngrams(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each word, and whether the text has that many words up to there: a row per length."""
    place = np.arange(len(words)) - np.repeat(rows[:-1], np.diff(rows))
    grams = [words]
    for _ in range(1, LONGEST):
        grams.append(mix64(np.r_[grams[-1][:1], grams[-1][:-1]] * np.uint64(BASE) + words + np.uint64(1)))
    return np.stack(grams), np.stack([place >= size for size in range(LONGEST)])


def _slice_of(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(32)) * np.uint64(SLICES) >> np.uint64(32)


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for the numbers between each two bounds."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all binary values in a row, and their bounds."""
    parts = [np.frombuffer(value.as_buffer(), kind) for value in column]
    return np.concatenate([np.zeros(0, kind), *parts]), np.cumsum([0, *map(len, parts)])


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each chunk of documents."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).fill_null("")
        data, bounds = text_bytes(texts)
        for start, stop in chunks(bounds):
            rows = bounds[start: stop + 1] - bounds[start]
            n_words = len(word_spans(data[bounds[start]: bounds[stop]], rows)[0])
            whole = pa.array([0, stop - start], pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array([chunk]), pa.ListArray.from_arrays(whole, ids[start:stop]),
                pa.ListArray.from_arrays(whole, texts[start:stop]), pa.array([n_words])], ["chunk", "ids", "texts", "n_words"])
            chunk += 1


def _asked(number: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The different n-grams of each chunk in one slice, in order, and how often they occur there: a row for each part."""
    first = [((number * parts + k) << 64) // (SLICES * parts) for k in range(parts)]

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.array(first, np.uint64)
        for batch in batches:
            for chunk, texts in zip(batch.column(0), batch.column(1)):
                for _, words, rows in hashed_words(texts.values, lower=True):
                    grams, there = _ngrams(words, rows)
                    found, n = np.unique(grams[there & (_slice_of(grams) == number)], return_counts=True)
                    bounds = np.r_[np.searchsorted(found, starts), len(found)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.arange(parts) + number * parts), pa.array(np.full(parts, chunk.as_py())),
                        _packed(found, bounds), _packed(n.astype(np.int32), bounds)], ["part", "chunk", "grams", "n"])

    return asked


def _counted(often: int) -> Callable[[pa.Table], pa.Table]:
    """Add up one part of the count table, and look up the n-grams of each chunk in it."""

    def counted(asked: pa.Table) -> pa.Table:
        grams, bounds = _unpacked(asked["grams"], np.uint64)
        _, at = np.unique(grams, return_inverse=True)
        totals = np.bincount(at, _unpacked(asked["n"], np.int32)[0]).astype(np.int64)[at]
        high = totals >= often
        return pa.table({"part": asked["part"], "chunk": asked["chunk"], "n": _packed(np.minimum(totals, often).astype(np.uint16), bounds),
                         "often": _packed(totals[high], np.r_[0, np.cumsum(high)][bounds])})

    return counted


def _scored(total: int, least: int, often: int, names: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score the documents of a chunk with the totals of its n-grams."""

    def scored(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("part")
        known = _unpacked(totals["n"], np.uint16)[0].astype(np.int64)
        known[known == often] = _unpacked(totals["often"], np.int64)[0]
        (_, words, rows), = hashed_words(chunk["texts"][0].values, lower=True)
        grams, there = _ngrams(words, rows)
        n, slices, start = np.ones(grams.shape), _slice_of(grams), 0
        for number in range(SLICES):
            mine = there & (slices == number)
            found, at = np.unique(grams[mine], return_inverse=True)
            n[mine] = known[start: start + len(found)][at]
            start += len(found)
        score = np.log(n[0] / total)
        for size in range(1, LONGEST):
            share = np.log(n[size] / np.r_[n[size - 1][:1], n[size - 1][:-1]])
            score = np.where(there[size], np.where(n[size] >= least, share, BACKOFF + score), score)
        n_words = np.diff(rows)
        sums = np.bincount(np.repeat(np.arange(len(n_words)), n_words), score, len(n_words))
        return pa.table([chunk["ids"][0].values, pa.array(n_words), pa.array(sums), pa.array(sums / np.maximum(n_words, 1))], names)

    return scored


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 2) -> DataFrame:
    """Score every document with a trigram model counted over all of them.

    A word after two others scores the share of the triple among the pair's occurrences; if the
    triple occurs fewer than ``least`` times, 0.4 times the pair's share; failing that, 0.16 times the
    word's share of all words. The first words of a text have shorter histories. The letters
    A to Z are folded to lower case. As the scored documents are counted themselves, an n-gram
    that occurs once is known from its own place only; with ``least=1`` it counts as seen all the same.

    Returns one row per input row: ``<id_col>, n_words, log_score`` (sum of the natural
    logarithms) and ``mean_log_score`` (per word). Null and empty texts have 0 words and
    scores of 0. Null and repeated ids are scored like any other row; an empty table
    gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = written(docs.select(id_col, text_col).mapInArrow(_chunked, f"chunk long, ids array<{kind}>, texts array<string>, n_words long"), "texts")
    total = texts.agg(F.sum("n_words")).first()[0] or 1
    parts = -(-LONGEST * total // (SLICES * PART_NGRAMS))
    totals = reduce(DataFrame.unionAll, [
        written(texts.select("chunk", "texts").mapInArrow(_asked(number, parts), "part long, chunk long, grams binary, n binary")
                .groupBy("part").applyInArrow(_counted(OFTEN), "part long, chunk long, n binary, often binary"), "totals", free=True)
        for number in range(SLICES)])
    names = [id_col, "n_words", "log_score", "mean_log_score"]
    return texts.select("chunk", "ids", "texts").groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(
        _scored(total, least, OFTEN, names), f"`{id_col}` {kind}, n_words long, log_score double, mean_log_score double")
