"""Keyed merges whose cost follows the batch.

A table is kept in hash buckets of its key, each a versioned folder of its own. A merge reads and
rewrites the buckets that hold a key of the batch; the files of all others stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishflow.operators.merge import upsert
from dishflow.operators.store import PartitionedTableStore, TableStore

# Buckets of a new table, for some gigabytes; a table keeps the number that it was made with.
DEFAULT_BUCKETS = 16


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    """Name of a key's bucket. It holds the number of buckets, so that the folders tell how to hash.
    Keys are hashed as text, so that an int and a bigint key meet."""
    number = F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in keys]), F.lit(buckets))
    return F.concat(number.cast("string"), F.lit(f"-of-{buckets}"))


def merge_into_buckets(store: TableStore, table: str, rows: DataFrame, keys: Sequence[str], gone: DataFrame | None = None,
                       order: Sequence[Column | str] | None = None, keep_newer_target: bool = False,
                       buckets: int = DEFAULT_BUCKETS, placed: bool = False) -> None:
    """Insert and overwrite ``rows`` by ``keys`` (see ``upsert``) and remove the keys in ``gone``.

    Buckets change one after another. A merge stopped in between leaves some of them merged,
    and repeating it completes the rest. A table that was written whole stays whole.

    ``placed`` rows were read from a table in buckets of the same keys. A new table is then written
    from where they are, as each task holds rows of few buckets.
    """
    parts = PartitionedTableStore(store)
    gone = None if gone is None else gone.select(*keys)

    def merged(target: DataFrame | None) -> DataFrame:
        if target is not None and gone is not None:
            target = target.join(gone, list(keys), "left_anti").select(*target.columns)
        return upsert(target, rows, keys, order, keep_newer_target)

    if store.versions(table):
        store.write(table, merged(store.read(table)))
        return
    held = parts.values(table)
    if held:
        buckets = int(held[0].rsplit("-", 1)[1])
    name = _bucket(keys, buckets)

    def write(values: list[str] | None, target: DataFrame | None) -> list[str]:
        out = merged(target).withColumn("__bucket", name)
        if target is not None or not placed:
            # Even-sized files, however many tasks the join had.
            out = out.hint("rebalance", F.col("__bucket"))
        return parts.write(table, out, "__bucket", values)

    if not held:
        # A new table has no buckets to spare, so the rows are computed once, by the write.
        if not write(None, None):
            write([f"0-of-{buckets}"], None)  # an empty table exists too
        return
    touched = rows.select(*keys) if gone is None else rows.select(*keys).unionByName(gone)
    values = [r[0] for r in touched.select(name.alias("name")).distinct().collect()]
    if values:
        write(values, parts.read(table, values))
