"""Document-store exports: JSON lines (one document per line) or Parquet,
read through a declared schema and cut at an update-time cursor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dishflow.operators.incremental import after_pair


def read_documents(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json") -> DataFrame:
    """Read exported documents; timestamps in JSON are 'yyyy-MM-dd HH:mm:ss[.SSSSSS]'.
    For exports with wrapped ids and times see ``read_wrapped_documents``."""
    reader = spark.read.schema(schema)
    if fmt == "json":
        reader = reader.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").option("mode", "PERMISSIVE")
        return reader.json(path)
    return reader.format(fmt).load(path)


ID_FIELDS = ("_id", "id")
WRAPPED_ID = T.StructType([T.StructField("$oid", T.StringType())])
WRAPPED_TIME = T.StructType([T.StructField("$date", T.StringType())])


def wrapped_type(dtype: T.DataType, name: str = "") -> T.DataType:
    """The type in which an export holds a field: ids and times, at every depth, are objects
    ``{"$oid": "..."}`` and ``{"$date": "..."}``."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, wrapped_type(f.dataType, f.name)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(wrapped_type(dtype.elementType, name))
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return WRAPPED_TIME
    return WRAPPED_ID if name in ID_FIELDS and isinstance(dtype, T.StringType) else dtype


def unwrapped(value: Column, dtype: T.DataType, name: str = "") -> Column:
    """A field of type ``wrapped_type(dtype, name)`` as a plain value of ``dtype``."""
    held = wrapped_type(dtype, name)
    if held == dtype:
        return value
    if isinstance(dtype, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[unwrapped(value[f.name], f.dataType, f.name).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda element: unwrapped(element, dtype.elementType, name))
    if held == WRAPPED_ID:
        return value["$oid"]
    # Through a time with a zone, so that an offset other than UTC counts.
    return value["$date"].try_cast("timestamp").cast(dtype)


def read_wrapped_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a document store's own export: one JSON object per line with wrapped ids and times.

    The declared ``schema`` says which fields are ids (named ``_id`` or ``id``) and which are times, so a text that
    merely looks like a wrapper stays as it is. Missing and null fields are null. The session must keep time in UTC.
    A line that is no JSON object, or one without an id, fails the read: it would silently lose a document.
    """
    broken, key = "__broken", schema.fields[0].name
    held = T.StructType([*wrapped_type(schema).fields, T.StructField(broken, T.StringType())])
    read = spark.read.schema(held).option("columnNameOfCorruptRecord", broken).json(path)
    plain = {f.name: unwrapped(F.col(f.name), f.dataType, f.name) for f in schema.fields}
    fault = F.raise_error(F.concat(F.lit("unreadable export line: "), F.coalesce(F.substring(broken, 1, 200), F.lit("no id"))))
    plain[key] = F.when(F.col(broken).isNull() & plain[key].isNotNull(), plain[key]).otherwise(fault.cast(schema.fields[0].dataType))
    return read.select(*[value.alias(name) for name, value in plain.items()])


def documents_after(docs: DataFrame, cursor_ts, cursor_key: str = "", ts_col: str = "update_ts",
                    key_col: str = "_id") -> DataFrame:
    """Documents past a (time, key) cursor; the time bound reaches the scan."""
    return docs.where(after_pair(F.col(ts_col), F.col(key_col), cursor_ts, cursor_key))
