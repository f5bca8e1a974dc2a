"""Staging layer: raw source rows landed with their natural keys.

Documents are kept whole as canonical JSON; API objects are kept as the
canonical form of the body the service returned. All functions are pure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dishflow import schemas
from dishflow.functions import json as J
from dishflow.operators.ids import number_rows
from dishflow.operators.latest import latest_per_key, latest_to_number, latest_version


def canonical_documents(order_docs: DataFrame) -> DataFrame:
    """Canonical JSON of every distinct document version (copies give one row)."""
    versions = order_docs.dropDuplicates(["_id", "update_ts"])
    return versions.select(F.col("_id").alias("object_id"), "update_ts",
                           J.canonical_row_json(schemas.ORDER_DOCS).alias("json"))


def stage_documents(docs: DataFrame, schema: T.StructType, id_base: int = 1,
                    with_load_seq: bool = False) -> DataFrame:
    """One staged row per document from its latest version, numbered from ``id_base``."""
    latest = latest_version(docs)
    rows = latest.select(F.col("_id").alias("object_id"),
                         J.canonical_row_json(schema).alias("object_value"), "update_ts")
    rows = number_rows(rows, ["object_id"], id_base)
    cols = ["id", "object_id", "object_value", "update_ts"]
    if with_load_seq:
        rows = number_rows(rows, ["object_id"], id_base, name="load_seq")
        cols.append("load_seq")
    return rows.select(*cols)


def _parsed_objects(feed: DataFrame, id_field: str) -> tuple[DataFrame, Column]:
    v = F.col("v")
    key = F.when(J.is_object(v) & J.field_is_string(v, id_field), J.field_text(v, id_field))
    parsed = feed.withColumn("v", J.parse("body")).withColumn("object_id", J.once(key))
    return parsed, F.length("object_id") > 0


def readable_objects(feed: DataFrame, id_field: str) -> DataFrame:
    """API rows whose body is a JSON object with a non-empty string ``id_field``.

    Adds the parsed body ``v`` and its key ``object_id``.
    """
    parsed, readable = _parsed_objects(feed, id_field)
    return parsed.where(readable)


def unreadable_objects(feed: DataFrame, id_field: str) -> DataFrame:
    """The other API rows, with the feed's own columns."""
    parsed, readable = _parsed_objects(feed, id_field)
    return parsed.where(~F.coalesce(readable, F.lit(False))).drop("v", "object_id")


def latest_objects(readable: DataFrame, first: bool = False) -> DataFrame:
    """Per object, the row of the most recent response (ties: later page, then body).
    In the ``first`` load of a table every object is numbered next."""
    latest = latest_to_number if first else latest_per_key
    return latest(readable, ["object_id"], [F.desc("fetched_at"), F.desc("page_offset"), F.desc("body")])
