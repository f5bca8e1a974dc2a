"""Packing of tokenised documents into sequences of fixed capacity.

Lengths take few values, so the number of pieces of each length describes a
corpus of any size. The packing is planned on these counts and then applied to
the pieces by their rank among the pieces of equal length.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishflow.llm.written import written

END = "<|endoftext|>"
# Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_level_encoding(folder: str):
    """The 50k byte-level vocabulary of ``folder`` as a tiktoken encoding."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END: len(ranks)})


@lru_cache(maxsize=2)
def _slower_encoding(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> np.ndarray:
    """Token ids of a text of any length.

    The faster library gives up on very long runs of white space; the other one reads them.
    """
    try:
        return byte_level_encoding(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_slower_encoding(folder).encode(text, add_special_tokens=False).ids, np.uint32)


def _pieces(folder: str, capacity: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ranks = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            docs, texts = batch.columns
            for at in range(0, len(batch), 500):
                out = []
                for k in range(at, min(at + 500, len(batch))):
                    ids = np.append(token_ids(texts[k].as_py() or "", folder), end_id).astype("<u4")
                    start, stop = 0, len(ids) % capacity or capacity
                    for piece in range(-(-len(ids) // capacity)):
                        cut = ids[start:stop]
                        out.append((k, piece, start, len(cut), zlib.crc32(cut), part, ranks[len(cut)], *([cut] * with_ids)))
                        ranks[len(cut)] += 1
                        start, stop = stop, stop + capacity
                rows, *columns = zip(*out)
                types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([docs.take(pa.array(rows))] + [pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["id", "piece", "start", "length", "crc", "part", "rank", "ids"][: 7 + with_ids])
    return run


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Pack ``counts[length]`` items of each length into bins of ``capacity``.

    Returns slots ``(length, first rank, first bin, items per bin, offset)``,
    ordered by length and rank, and the number of bins. Items above a third of the
    capacity go at most two to a bin: from the largest down, each takes the largest
    partner that still fits. The rest go, largest first, into the smallest gap that
    holds them, and open new bins when none does. Equal items and bins are handled
    together, so the work depends on the capacity and not on the number of items.
    """
    left = {n: c for n, c in counts.items() if c}
    slots, used, bins = [], dict.fromkeys(left, 0), 0
    gaps: list[tuple[int, int, int]] = []  # (gap, first bin, number of bins)

    def place(length: int, first: int, each: int, number: int, offset: int) -> None:
        slots.append((length, used[length], first, each, offset))
        used[length] += number
        left[length] -= number

    large = sorted(n for n in left if 3 * n > capacity)
    for n in reversed(large):
        while left[n]:
            partner = next((m for m in reversed(large) if m <= capacity - n and left[m] > (m == n)), None)
            number = left[n] if partner is None else left[n] // 2 if partner == n else min(left[n], left[partner])
            place(n, bins, 1, number, 0)
            if partner:
                place(partner, bins, 1, number, n)
            if gap := capacity - n - (partner or 0):
                insort(gaps, (gap, bins, number))
            bins += number
    for n in sorted((m for m in left if 3 * m <= capacity), reverse=True):
        while left[n]:
            at = bisect_left(gaps, (n, -1, -1))
            if at < len(gaps):
                gap, first, number = gaps.pop(at)
            else:
                gap, first, number = capacity, bins, -(-left[n] // (capacity // n))
                bins += number
            each = min(gap // n, left[n])
            taken = min(number, left[n] // each)
            place(n, first, each, taken * each, capacity - gap)
            if gap - n * each:
                insort(gaps, (gap - n * each, first, taken))
            if number > taken:
                insort(gaps, (gap, first + taken, number - taken))
    return sorted(slots), bins


def _placed(slots: list[tuple[int, int, int, int, int]]):
    length, first, sequence, each, offset = np.array(slots, np.int64).reshape(-1, 5).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = length * (1 << 48) + first
        for batch in batches:
            n, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            slot = np.searchsorted(order, n * (1 << 48) + rank, "right") - 1
            within = rank - first[slot]
            columns = [c for c, name in zip(batch.columns, batch.schema.names) if name != "rank"]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(sequence[slot] + within // each[slot]), pa.array(offset[slot] + within % each[slot] * n)],
                [name for name in batch.schema.names if name != "rank"] + ["sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Tokenise documents and pack them into as few sequences as the method can.

    A document is its byte-level token ids followed by ``end_id``. One longer than
    ``capacity`` is cut into full pieces after a first piece that takes the
    remainder. Returns one row per piece: ``<id_col>, piece, start`` (ids of the
    document before it), ``length, ids_crc32`` (of the little-endian 32-bit ids),
    ``ids`` (unless ``with_ids`` is false), ``sequence_id, offset`` (its place there).

    Null and empty texts are a single end id. Repeated and null document ids are
    packed like any other row. An empty table gives an empty result.
    ``tokenizer_dir`` holds the vocabulary on every worker and defaults to the
    environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    id_type = docs.schema[id_col].dataType.simpleString()
    ids = ", ids array<int>" if with_ids else ""
    pieces = written(docs.select(id_col, text_col).mapInArrow(
        _pieces(folder, capacity, end_id, with_ids),
        f"id {id_type}, piece int, start long, length long, crc long, part int, rank long{ids}"), "pieces")
    # Ranks within a task become ranks within the corpus by adding what earlier tasks hold.
    counts = written(pieces.groupBy("length", "part").agg(F.count("*").alias("number")), "lengths")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("number").over(earlier), F.lit(0)).alias("before"))
    slots, _ = plan_sequences({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("number")).collect()}, capacity)
    kept = ["ids"] if with_ids else []
    ranked = pieces.join(before, ["length", "part"]).select(
        F.col("id").alias(id_col), "piece", "start", "length", F.col("crc").alias("ids_crc32"), *kept,
        (F.col("rank") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(_placed(slots), f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long{ids}"
                                             ", sequence_id long, offset long")
