"""Distributed surrogate ids.

A global ``row_number`` runs in one task and ``monotonically_increasing_id``
changes with the partitioning. Instead each new key is hashed into one of
``buckets`` buckets and numbered inside it:

    id = base + (rank within bucket - 1) * buckets + bucket

Ids are unique, depend only on the keys (not on partitioning or retries), and
all exceed ``base - 1``, so a batch numbered from the previous maximum + 1
never reuses or undercuts an existing id. Order within a batch is by hash,
and gaps are bounded by the bucket imbalance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096


def id_bucket(keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> Column:
    """The bucket in which ``number_rows`` numbers a key."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))


def number_rows(df: DataFrame, keys: Sequence[str], base: int | Column, name: str = "id",
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add a unique bigint ``name`` to rows whose ``keys`` are unique."""
    base_col = base if isinstance(base, Column) else F.lit(int(base))
    w = Window.partitionBy("__bucket").orderBy(*[F.col(k) for k in keys])
    return (df.withColumn("__bucket", id_bucket(keys, buckets))
              .withColumn(name, (base_col.cast("long")
                                 + (F.row_number().over(w) - 1).cast("long") * F.lit(buckets)
                                 + F.col("__bucket")).cast("long"))
              .drop("__bucket"))


def next_base(existing: DataFrame | None, column: str) -> int:
    """One past the largest value of ``column`` (1 for an empty or absent table).

    A single scalar crosses to the driver.
    """
    if existing is None:
        return 1
    top = existing.agg(F.max(column)).first()[0]
    return 1 if top is None else int(top) + 1


def number_by_batch(keys: DataFrame, key: str, batch_col: str, base: int = 1,
                    name: str = "id", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Ids equal to merging ``keys`` batch by batch in ``batch_col`` order with
    ``number_rows``: each batch is numbered from one past the previous batch's
    largest id, so keys of an earlier batch always get smaller ids.

    ``keys`` holds each key once, with the batch it first appears in. Only one
    row per batch (its id span) reaches the driver.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    w = Window.partitionBy(batch_col, "__bucket").orderBy(key)
    local = keys.withColumn("__bucket", bucket).withColumn(
        "__local", (F.row_number().over(w) - 1).cast("long") * F.lit(buckets) + F.col("__bucket"))
    spans = local.groupBy(batch_col).agg((F.max("__local") + 1).alias("span")).orderBy(batch_col).collect()
    offsets, running = [], int(base)
    for row in spans:
        offsets.append((row[0], running))
        running += int(row["span"])
    spark = keys.sparkSession
    batch_type = keys.schema[batch_col].dataType.simpleString()
    table = spark.createDataFrame(offsets, f"{batch_col} {batch_type}, __offset long")
    out = local.join(F.broadcast(table), batch_col)
    return out.withColumn(name, F.col("__offset") + F.col("__local")).drop("__bucket", "__local", "__offset")
