"""Conform a DataFrame to a declared schema before it is written.

Columns are cast to the declared types in declared order (decimals round
half away from zero to their scale), absent columns take a default, and
extra columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_to_schema(df: DataFrame, schema: T.StructType, defaults: dict | None = None,
                      safe: bool = False) -> DataFrame:
    """Cast to ``schema``. With ``safe`` a value that cannot be cast becomes
    NULL instead of failing the job."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f.name)
            c = c.try_cast(f.dataType) if safe else c.cast(f.dataType)
        else:
            c = F.lit(defaults.get(f.name)).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)
