"""Incremental loads past a cursor.

A capped batch never funnels whole rows through one task: only the cursor
columns go through a top-n (``TakeOrderedAndProject``) to find the batch's
upper bound, and the batch itself is a range filter that reaches the Parquet
scan as pushed filters.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INITIAL_ID_CURSOR = -1
INITIAL_TIME_CURSOR = _dt.datetime(2022, 1, 1)

# A merge takes so many times the batches of all merges before it.
GROWTH = 8
# Bits of ``monotonically_increasing_id`` that number the rows of a partition.
PLACE_BITS = 33


class Batch(NamedTuple):
    """A capped batch: distinct keys, rows, and its first and last key."""

    keys: int
    rows: int
    first: tuple
    last: tuple


def id_batch(df: DataFrame, cursor: int = INITIAL_ID_CURSOR, limit: int | None = None,
             id_col: str = "id") -> tuple[DataFrame, int | None]:
    """Rows with ``id_col > cursor`` (the ``limit`` smallest when capped) and
    the batch's largest id (None for an empty batch)."""
    past = df.where(F.col(id_col) > F.lit(cursor))
    ids = past.select(id_col)
    if limit is not None:
        ids = ids.orderBy(id_col).limit(int(limit))
    top = ids.agg(F.max(id_col)).first()[0]
    if top is None:
        return past.limit(0), None
    return past.where(F.col(id_col) <= F.lit(top)), int(top)


def after_pair(ts: Column, key: Column, cursor_ts, cursor_key: str) -> Column:
    """(ts, key) > (cursor_ts, cursor_key) in lexicographic order."""
    t = F.lit(cursor_ts).cast("timestamp_ntz")
    return (ts > t) | ((ts == t) & (key > F.lit(cursor_key)))


def not_after_pair(ts: Column, key: Column, cursor_ts, cursor_key: str) -> Column:
    t = F.lit(cursor_ts).cast("timestamp_ntz")
    return (ts < t) | ((ts == t) & (key <= F.lit(cursor_key)))


def time_batch(df: DataFrame, cursor_ts=INITIAL_TIME_CURSOR, cursor_key: str = "",
               limit: int | None = None, ts_col: str = "update_ts",
               key_col: str = "_id") -> tuple[DataFrame, tuple | None]:
    """Versions past a full-precision (time, key) cursor.

    With a ``limit`` the batch holds the ``limit`` smallest distinct
    (time, key) pairs, so ties on time across a batch boundary are split by
    key: none is lost and none is read twice. Returns the batch rows and the
    greatest pair in it (None when empty).
    """
    ts, key = F.col(ts_col), F.col(key_col)
    past = df.where(after_pair(ts, key, cursor_ts, cursor_key))
    pairs = past.select(ts_col, key_col).distinct()
    if limit is not None:
        pairs = pairs.orderBy(ts_col, key_col).limit(int(limit))
    top = pairs.orderBy(F.desc(ts_col), F.desc(key_col)).limit(1).first()
    if top is None:
        return past.limit(0), None
    batch = past.where(not_after_pair(ts, key, top[0], top[1]))
    return batch, (top[0], top[1])


def time_batch_with_stats(df: DataFrame, cursor_ts=INITIAL_TIME_CURSOR, cursor_key: str = "",
                          limit: int | None = None, ts_col: str = "update_ts",
                          key_col: str = "_id") -> tuple[DataFrame, tuple | None]:
    """Like ``time_batch``, also returning (distinct pairs, first pair, last pair)
    of the batch, computed in one aggregation."""
    ts, key = F.col(ts_col), F.col(key_col)
    past = df.where(after_pair(ts, key, cursor_ts, cursor_key))
    if limit is not None:
        pairs = past.select(ts_col, key_col).distinct().orderBy(ts_col, key_col).limit(int(limit))
        top = pairs.orderBy(F.desc(ts_col), F.desc(key_col)).limit(1).first()
        if top is None:
            return past.limit(0), None
        past = past.where(not_after_pair(ts, key, top[0], top[1]))
    pair = F.struct(ts.alias("t"), key.alias("k"))
    row = past.agg(F.count_distinct(ts, key).alias("n"), F.min(pair).alias("lo"), F.max(pair).alias("hi")).first()
    if not row["n"]:
        return past.limit(0), None
    return past, (int(row["n"]), (row["lo"]["t"], row["lo"]["k"]), (row["hi"]["t"], row["hi"]["k"]))


def in_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct ``keys`` with their number of ``rows`` and a ``place`` that grows with them.
    Write the result before it is cut: another run may sort it into other partitions."""
    found = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return found.orderBy(*keys).withColumn("place", F.monotonically_increasing_id())


def cut_batches(ordered: DataFrame, keys: Sequence[str], limit: int) -> list[Batch]:
    """Cut the keys of ``in_order`` into batches of ``limit``, the last one smaller.

    All batches are found at once, whatever their number. One row per partition and one
    per batch reach the driver.
    """
    part = F.shiftright("place", PLACE_BITS).alias("part")
    sizes = ordered.groupBy(part).count().orderBy("part").collect()
    if not sizes:
        return []
    before = accumulate((r["count"] for r in sizes[:-1]), initial=0)
    starts = ordered.sparkSession.createDataFrame([(r["part"], n) for r, n in zip(sizes, before)], "part long, before long")
    number = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    key = F.struct(*keys)
    batches = ordered.withColumn("part", part).join(F.broadcast(starts), "part").groupBy(
        F.floor(number / F.lit(int(limit))).alias("batch")).agg(
        F.count(F.lit(1)).alias("keys"), F.sum("rows").alias("rows"), F.min(key).alias("first"), F.max(key).alias("last"))
    return [Batch(r["keys"], r["rows"], tuple(r["first"]), tuple(r["last"])) for r in batches.orderBy("batch").collect()]


def merge_groups(batches: Sequence[Batch]) -> Iterator[Sequence[Batch]]:
    """Batches to merge together. A merge rewrites much of its table, so one for every batch would
    copy the table as often as there are batches; growing groups copy it about once in all."""
    done = 0
    while done < len(batches):
        size = max(1, GROWTH * done)
        yield batches[done: done + size]
        done += size
