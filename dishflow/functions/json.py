"""JSON helpers: parse once into a variant, read fields as text, and write
canonical JSON (keys sorted at every depth, non-ASCII kept, times cut to
seconds, null fields kept)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dishflow.schemas import SECONDS_FORMAT

INTEGER_TEXT = r"^[+-]?\d+$"
NUMERIC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


END_OF_TEXT = "end of text"


def _whole(text: Column, dtype: str = "variant") -> Column:
    """The value of a JSON text that ends where its value ends, read as ``dtype``.

    The parser stops after the first value and ignores what follows, so the text is
    read as a field with another one behind it. Both, and no more, are found only when
    nothing but the value stood before the second.
    """
    wrapped = F.concat(F.lit('{"v":'), text, F.lit(f',"{END_OF_TEXT}":1}}'))
    fields = F.try_variant_get(F.try_parse_json(wrapped), "$", f"map<string, {dtype}>")
    alone = F.filter(F.array(fields), lambda m: (F.size(m) == 2) & F.map_contains_key(m, END_OF_TEXT))
    return F.get(alone, F.lit(0))["v"]


def once(col: Column) -> Column:
    """``col``, computed once per row and in its own projection.

    The optimizer copies a column's expression into every filter and column that uses
    it. The ``spark_partition_id`` guard marks it non-deterministic, which it leaves in
    place. Worth it for reads of JSON, of which filters and casts would repeat each one.
    """
    return F.when(F.spark_partition_id() >= 0, col)


def parse(text: Column | str) -> Column:
    """Variant of a JSON text; NULL when the text is NULL, malformed or followed by more text.

    Put the result in a column and read fields from that column: the text is then parsed
    once per row (measured: about twice as fast with four fields read).
    """
    return once(_whole(_c(text)))


def read_object(text: Column | str, fields: str) -> Column:
    """The listed fields of a JSON text that holds an object, as a struct; NULL for any other text.

    ``fields`` is a list like ``name string, tags array<string>``. A field that is absent, null or of another type is NULL;
    as ``string`` it is read like ``field_text``. Cheaper than ``parse`` when the document itself isn't
    needed, as no part of it is copied.
    """
    return once(_whole(_c(text), f"struct<{fields}>"))


def is_object(variant: Column) -> Column:
    """True when the variant holds a JSON object (never NULL)."""
    return F.try_variant_get(variant, "$", "map<string, variant>").isNotNull()


def _path(name: str) -> str:
    return "$." + name if name.replace("_", "a").isalnum() else "$['" + name + "']"


def field(variant: Column, name: str) -> Column:
    """A field as a variant; SQL NULL when absent or JSON null."""
    v = F.try_variant_get(variant, _path(name), "variant")
    return F.when(~F.is_variant_null(v), v)


def field_text(variant: Column, name: str) -> Column:
    """A field as text: strings as they are, numbers and nested values as JSON text; NULL when absent or JSON null."""
    return F.try_variant_get(variant, _path(name), "string")


def field_is_string(variant: Column, name: str) -> Column:
    """True when the field is present and holds a JSON string."""
    return F.coalesce(F.schema_of_variant(field(variant, name)) == "STRING", F.lit(False))


def field_array(variant: Column, name: str) -> Column:
    """A field as an array of variants; NULL when absent or not an array."""
    return F.try_variant_get(variant, _path(name), "array<variant>")


def is_integer_text(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER_TEXT), F.lit(False))


def is_numeric_text(text: Column) -> Column:
    return F.coalesce(text.rlike(NUMERIC_TEXT), F.lit(False))


def to_int(text: Column) -> Column:
    """Integer from integer text; NULL otherwise."""
    return F.when(is_integer_text(text), text.try_cast("int"))


def to_decimal(text: Column, dtype: T.DecimalType) -> Column:
    """Decimal from numeric text, rounded half away from zero to the scale."""
    return F.when(is_numeric_text(text), F.trim(text).try_cast(dtype))


def canonical_value(col: Column, dtype: T.DataType) -> Column:
    """Re-shape a value so its JSON form is canonical: struct fields sorted by
    code point at every depth, timestamps as 'yyyy-MM-dd HH:mm:ss' text."""
    if isinstance(dtype, T.StructType):
        fields = sorted(dtype.fields, key=lambda f: f.name)
        built = F.struct(*[canonical_value(col[f.name], f.dataType).alias(f.name) for f in fields])
        return F.when(col.isNotNull(), built)
    if isinstance(dtype, T.ArrayType):
        element = dtype.elementType
        if _needs_reshape(element):
            return F.transform(col, lambda x: canonical_value(x, element))
        return col
    if isinstance(dtype, T.MapType):
        entries = F.array_sort(F.map_entries(col))
        return F.map_from_entries(F.transform(entries, lambda e: F.struct(
            e["key"].alias("key"), canonical_value(e["value"], dtype.valueType).alias("value"))))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, SECONDS_FORMAT)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col


def _needs_reshape(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StructType, T.ArrayType, T.MapType, T.TimestampType,
                              T.TimestampNTZType, T.DateType))


def canonical_row_json(schema: T.StructType, columns: list[str] | None = None) -> Column:
    """Canonical JSON text of the whole row (or of the listed columns)."""
    names = columns or [f.name for f in schema.fields]
    row_type = T.StructType([schema[n] for n in names])
    struct = F.struct(*[F.col(n) for n in names])
    return F.to_json(canonical_value(struct, row_type), {"ignoreNullFields": "false"})
