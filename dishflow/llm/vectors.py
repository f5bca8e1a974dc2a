"""Near-duplicate vectors by lattice hashing.

Every vector is put into E8 lattice cells of several random projections, its
own and neighbouring ones (see ``lattice``). Vectors that meet in a cell are
compared by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishflow.llm.components import connected_components
from dishflow.llm.lattice import table_keys
from dishflow.llm.written import written

# Largest number of members of one cell that a task compares with each other;
# a fuller cell is cut into blocks, and each pair of blocks is a group of its own.
BLOCK = 1000


def _rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat values and row starts of a list column without nulls."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values, np.r_[0, np.cumsum(pa.compute.list_value_length(column).to_numpy(zero_copy_only=False))]


def _unit(values: np.ndarray, width: int) -> np.ndarray:
    x = values.reshape(-1, width)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _keys(tables: int, blocks: int, scale: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, starts = _rows(batch.column(1))
            width = np.diff(starts)
            for w in np.unique(width):
                rows = np.flatnonzero(width == w)
                flat = values[(starts[rows][:, None] + np.arange(w)).ravel()]
                keys = table_keys(_unit(flat, w), tables, blocks, scale, seed).reshape(len(rows), -1).view(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], np.int32), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), lists], ["id", "keys"])
    return run


def _groups(batches: Iterator[pa.RecordBatch], rows: int = 4 * BLOCK) -> Iterator[pa.Table]:
    """Cut a stream sorted by its first three columns into tables of whole groups."""
    held: pa.Table | None = None

    def label(t: pa.Table) -> np.ndarray:
        k = [t.column(i).to_numpy() for i in range(3)]
        return np.flatnonzero(np.r_[True, (k[0][1:] != k[0][:-1]) | (k[1][1:] != k[1][:-1]) | (k[2][1:] != k[2][:-1])])

    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        while held.num_rows > rows:
            starts = label(held)
            full = starts[(starts > 0) & (starts <= rows)]
            cut = int(full[-1]) if len(full) else int(starts[1]) if len(starts) > 1 else 0
            if not cut:
                break
            yield held.slice(0, cut)
            held = held.slice(cut)
    if held is not None and held.num_rows:
        yield held


def _linked(cosine: float, tables: int, blocks: int, scale: float, seed: int):
    def compare(t: pa.Table, width: int) -> pa.RecordBatch | None:
        key, low, high, block, ids, weight = (t.column(i).to_numpy() for i in range(6))
        unit = _unit(_rows(t.column(6).combine_chunks())[0], width)
        start = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
        place = np.arange(len(key)) - np.repeat(start, np.diff(np.r_[start, len(key)]))
        found = [np.zeros((2, 0), np.int64)]
        for back in range(1, int(place.max()) + 1):
            i = np.flatnonzero(place >= back)
            j = i - back
            near = (np.einsum("ij,ij->i", unit[i], unit[j]) >= cosine) & ((low[i] == high[i]) | (block[i] != block[j]))
            found.append(np.stack([i[near], j[near]]))
        i, j = np.concatenate(found, axis=1)
        if not len(i):
            return None
        # A pair that meets in several cells counts in the one with the smallest key.
        used, at = np.unique(np.concatenate([i, j]), return_inverse=True)
        keys = table_keys(unit[used], tables, blocks, scale, seed).view(np.int64)
        first = np.empty(len(i), bool)
        for a in range(0, len(i), 20_000):
            x, y = keys[at[: len(i)][a: a + 20_000]], keys[at[len(i):][a: a + 20_000]]
            shared = (x[:, :, :, None] == y[:, :, None, :]).any(-1)
            first[a: a + 20_000] = np.where(shared, x, np.iinfo(np.int64).max).min((1, 2)) >= key[i[a: a + 20_000]]
        count = np.bincount(i[first], weight[j[first]], len(key)) + np.bincount(j[first], weight[i[first]], len(key))
        lowest = ids.copy()
        while True:
            least = lowest.copy()
            np.minimum.at(least, i, lowest[j])
            np.minimum.at(least, j, lowest[i])
            if (least == lowest).all():
                break
            lowest = least
        return pa.RecordBatch.from_arrays([pa.array(ids[used]), pa.array(count[used].astype(np.int64)), pa.array(lowest[used])],
                                          ["id", "links", "low"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            width = pa.compute.list_value_length(table.column(6)).to_numpy()
            for w in np.unique(width):
                out = compare(table.filter(pa.array(width == w)), int(w))
                if out is not None:
                    yield out
    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9,
                           tables: int = 12, blocks: int = 2, scale: float = 0.5, seed: int = 7) -> DataFrame:
    """Link vectors of at least the given cosine and name their groups.

    Returns one row per input row: ``<id_col>, n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links) and ``kept``
    (true for one vector of each component). Vectors that are null, empty, zero or
    hold null or non-finite components, and rows with a null id, link with nothing;
    a null id has no component and is kept. Vectors of unlike length do not link. An
    id that repeats with other vectors is one node with all their links.

    With the defaults, two vectors at cosine 0.9 meet in a cell with probability
    0.97, nearer ones more often. Equal vectors are folded into one before hashing.
    A pair counts once, in the cell with its smallest key, so no list of all pairs
    is kept or shuffled: each cell returns counts and the smallest id it reaches.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = (F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
             & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("id").isNotNull())
    classes = written(rows.where(sound).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("size")), "vectors")
    cells = written(classes.select("id", "vector").mapInArrow(_keys(tables, blocks, scale, seed), "id long, keys array<long>")
                    .select("id", F.explode("keys").alias("key")), "cells")
    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    shared = cells.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key", parts.alias("parts"))
    placed = cells.join(shared, "key").withColumn("block", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id")
    found = written(placed.join(classes, "id").select("key", "low", "high", "block", "id", "size", "vector")
                    .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
                    .mapInArrow(_linked(cosine, tables, blocks, scale, seed), "id long, links long, low long"), "found")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "low")).withColumnRenamed("node", "id")
    known = classes.join(links, "id", "left").join(groups, "id", "left").select(
        "vector", F.col("size") - 1 + F.coalesce("links", F.lit(0)), F.coalesce("component", "id")).toDF("vector", "links", "component")
    joined = rows.withColumn("vector", F.when(sound, F.col("vector"))).join(known, "vector", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return joined.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
