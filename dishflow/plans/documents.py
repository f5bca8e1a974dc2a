"""Staged documents: merging new versions into a staged table, and parsing
staged JSON back into typed document rows for the warehouse jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dishflow.functions import json as J
from dishflow.operators.ids import number_rows
from dishflow.operators.latest import latest_to_number, latest_version


def _as_text_types(dtype: T.DataType) -> T.DataType:
    """Canonical JSON carries timestamps as text; read them back as text first."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text_types(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_as_text_types(dtype.elementType), True)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return T.StringType()
    return dtype


def _restore(col, dtype: T.DataType):
    if isinstance(dtype, T.StructType):
        return F.when(col.isNotNull(), F.struct(*[_restore(col[f.name], f.dataType).alias(f.name)
                                                  for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        if isinstance(dtype.elementType, (T.StructType, T.ArrayType, T.TimestampNTZType, T.TimestampType)):
            return F.transform(col, lambda x: _restore(x, dtype.elementType))
        return col
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return col.try_cast("timestamp_ntz")
    return col


def parse_staged(staged: DataFrame, schema: T.StructType) -> DataFrame:
    """Staged rows (id, object_id, object_value, update_ts[, load_seq]) as typed
    document rows. ``update_ts`` keeps the staged full-precision value."""
    text_schema = _as_text_types(schema)
    doc = F.from_json("object_value", text_schema)
    extra = [c for c in staged.columns if c in ("id", "load_seq")]
    parsed = staged.select(*extra, F.col("update_ts").alias("__ts"), doc.alias("__doc"))
    cols = []
    for f in schema.fields:
        if f.name == "update_ts":
            cols.append(F.col("__ts").alias("update_ts"))
        else:
            cols.append(_restore(F.col("__doc")[f.name], f.dataType).alias(f.name))
    return parsed.select(*extra, *cols)


def incoming_versions(docs: DataFrame, schema: T.StructType, first: bool = False) -> DataFrame:
    """The latest version of every document as canonical JSON: ``object_id, object_value, update_ts``.

    In the ``first`` load of a table every document is numbered next.
    """
    latest = latest_to_number(docs, ["_id"], [F.desc("update_ts")]) if first else latest_version(docs)
    return latest.select(F.col("_id").alias("object_id"), J.canonical_row_json(schema).alias("object_value"), "update_ts")


def changed_versions(target: DataFrame | None, versions: DataFrame, with_load_seq: bool,
                     id_col: str = "id") -> DataFrame | None:
    """The rows that a staged table gains or replaces, from the latest incoming version per object.

    A version replaces the staged one only when it is newer, so replays and
    late older versions change nothing. Known objects keep their id; new ones
    get ids past the current maximum. Every rewritten row gets a load
    sequence past the current maximum, so a later version always carries a
    larger one. Returns None when nothing changed.
    """
    cols = ["object_id", "object_value", "update_ts"]
    versions = versions.select(*cols)
    if target is None:
        rows = number_rows(versions, ["object_id"], 1, id_col)
        if with_load_seq:
            rows = rows.withColumn("load_seq", F.col(id_col))
        return rows.select(id_col, *cols, *(["load_seq"] if with_load_seq else []))
    old = target.select("object_id", F.col(id_col).alias("__old_id"), F.col("update_ts").alias("__old_ts"))
    cand = versions.join(old, "object_id", "left")
    changed = cand.where(F.col("__old_ts").isNull() | (F.col("update_ts") > F.col("__old_ts")))
    if changed.limit(1).count() == 0:
        return None
    seq_cols = [F.max(id_col)] + ([F.max("load_seq")] if with_load_seq else [])
    tops = target.agg(*seq_cols).first()
    id_base = 1 if tops[0] is None else int(tops[0]) + 1
    fresh = number_rows(changed.where(F.col("__old_id").isNull()), ["object_id"], id_base, "__new_id")
    known = changed.where(F.col("__old_id").isNotNull()).withColumn("__new_id", F.lit(None).cast("long"))
    rows = known.unionByName(fresh).withColumn(id_col, F.coalesce("__old_id", "__new_id"))
    if with_load_seq:
        seq_base = 1 if tops[1] is None else int(tops[1]) + 1
        rows = number_rows(rows, ["object_id"], seq_base, "load_seq")
    return rows.select(*target.columns)
