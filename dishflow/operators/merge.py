"""Keyed merges over immutable tables.

Parquet has no ``MERGE INTO``: each merge computes the new table as a
DataFrame, which the caller writes to a new location. Only keys present in
the batch are compared; the rest of the target passes through an anti join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishflow.operators.ids import DEFAULT_BUCKETS, next_base, number_rows
from dishflow.operators.latest import latest_per_key


def _align(df: DataFrame, like: DataFrame) -> DataFrame:
    return df.select(*[F.col(c) for c in like.columns])


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
           order: Sequence[Column | str] | None = None,
           keep_newer_target: bool = False) -> DataFrame:
    """Insert new keys and overwrite known ones (single or composite key).

    Within the batch the row sorting first by ``order`` wins (the last row of
    the batch when ``order`` sorts latest-first). With ``keep_newer_target``
    a target row that sorts before the incoming one by ``order`` is kept, so
    a late older version never replaces a newer one.
    """
    keys = list(keys)
    if order:
        batch = latest_per_key(batch, keys, order)
    if target is None:
        return batch
    batch = _align(batch, target)
    batch_keys = batch.select(*keys).distinct()
    untouched = target.join(batch_keys, keys, "left_anti").select(*target.columns)
    if keep_newer_target and order:
        touched = target.join(batch_keys, keys, "left_semi").select(*target.columns)
        both = touched.withColumn("__src", F.lit(0)).unionByName(batch.withColumn("__src", F.lit(1)))
        winners = latest_per_key(both, keys, list(order) + [F.desc("__src")]).drop("__src")
        return untouched.unionByName(winners)
    return untouched.unionByName(batch)


def replace_keys(target: DataFrame | None, rows: DataFrame, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Put ``rows`` in place of everything the target holds for the ``changed`` keys.

    A changed key without a row leaves the table: its newest version no longer
    qualifies. ``changed`` covers the keys of ``rows``.
    """
    if target is None:
        return rows
    return target.join(changed, list(keys), "left_anti").select(*target.columns).unionByName(_align(rows, target))


def upsert_partial(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                   update_columns: Sequence[str]) -> DataFrame:
    """Merge where only ``update_columns`` take the incoming value.

    The other columns keep the value of the key's first row. An incoming NULL
    overwrites (a ``coalesce`` would wrongly keep the old value).
    """
    keys = list(keys)
    if target is None:
        return batch
    batch = _align(batch, target)
    old = target.withColumn("__old", F.lit(True)).alias("o")
    new = batch.withColumn("__new", F.lit(True)).alias("n")
    joined = old.join(new, keys, "full_outer")
    has_new = F.coalesce(F.col("n.__new"), F.lit(False))
    has_old = F.coalesce(F.col("o.__old"), F.lit(False))
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in update_columns:
            cols.append(F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
        else:
            cols.append(F.when(has_old, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c))
    return joined.select(*cols)


def assign_ids(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], id_col: str = "id",
               buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Put ``id_col`` before the columns of ``batch``: the target's id of a known key, and for
    a new one an id larger than every existing one. ``batch`` holds each key once."""
    base = next_base(target, id_col)
    if target is None:
        return number_rows(batch, keys, base, id_col, buckets).select(id_col, *batch.columns)
    with_ids = batch.join(target.select(*keys, id_col), list(keys), "left")
    old = with_ids.where(F.col(id_col).isNotNull())
    fresh = number_rows(with_ids.where(F.col(id_col).isNull()).drop(id_col), keys, base, id_col, buckets)
    return old.unionByName(fresh).select(id_col, *batch.columns)


def upsert_with_ids(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                    id_col: str = "id", order: Sequence[Column | str] | None = None,
                    keep_newer_target: bool = False, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge on the natural key; known keys keep their id, new keys get ids
    larger than every existing one. ``batch`` carries no id column."""
    keys = list(keys)
    if order:
        batch = latest_per_key(batch, keys, order)
    return upsert(target, assign_ids(target, batch, keys, id_col, buckets), keys, order, keep_newer_target)
