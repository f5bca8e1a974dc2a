"""Parquet exports of the raw sources, read through their declared schemas.

Column selection and filters placed on these DataFrames reach the Parquet
scan (``ReadSchema`` / ``PushedFilters``), so a job that needs two columns of
the order documents reads only those two.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dishflow import schemas


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the physical columns onto the declared types, in declared order."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


# Natural key of each source. When a source arrives in fewer input splits
# than the session has cores (one large file, one row group), it is hashed on
# this key: the per-row work (JSON parsing) then runs on every core, and the
# latest-version window that follows reuses the partitioning instead of
# shuffling again. Feeds keep their key inside the JSON body and are spread
# round-robin. Sources read as many splits are left as they are.
SPREAD_KEYS = {
    "order_docs": ["_id"], "user_docs": ["_id"], "restaurant_docs": ["_id"],
    "bonus_outbox": ["id"], "events": ["user_id"], "courier_feed": [], "delivery_feed": [],
}


def spread(df: DataFrame, keys: list[str] | None) -> DataFrame:
    """Repartition ``df`` when its scan yields fewer partitions than the
    shuffle partition count; ``keys`` hash-partitions, ``[]`` round-robins."""
    spark = df.sparkSession
    target = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if keys is None or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw source table ``<root>/<name>.parquet``."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    schema = schemas.SOURCES.get(name)
    df = _conform(df, schema) if schema is not None else df
    return spread(df, SPREAD_KEYS.get(name))


class SourceTables:
    """Lazy handles on every raw source below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    @cached_property
    def rank_tiers(self) -> DataFrame:
        return self.table("rank_tiers")

    @cached_property
    def loyalty_users(self) -> DataFrame:
        return self.table("loyalty_users")

    @cached_property
    def user_docs(self) -> DataFrame:
        return self.table("user_docs")

    @cached_property
    def restaurant_docs(self) -> DataFrame:
        return self.table("restaurant_docs")

    @cached_property
    def order_docs(self) -> DataFrame:
        return self.table("order_docs")

    @cached_property
    def bonus_outbox(self) -> DataFrame:
        return self.table("bonus_outbox")

    @cached_property
    def courier_feed(self) -> DataFrame:
        return self.table("courier_feed")

    @cached_property
    def delivery_feed(self) -> DataFrame:
        return self.table("delivery_feed")

    @cached_property
    def events(self) -> DataFrame:
        return self.table("events")
