"""Relational sources read past an id cursor, in parallel ranges.

The cursor and the column list go into a ``dbtable`` subquery, so the
database filters and projects; Spark splits the id range into
``num_partitions`` queries run by as many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_past(spark: SparkSession, url: str, table: str, columns: Sequence[str], id_col: str = "id",
                   cursor: int = -1, upper_bound: int | None = None, num_partitions: int = 8,
                   properties: dict | None = None) -> DataFrame:
    """Rows of ``table`` with ``id_col > cursor`` (and ``<= upper_bound`` when given).

    ``upper_bound`` doubles as the partitioning range end; without it the
    read is a single query.
    """
    cols = ", ".join(columns)
    where = f"{id_col} > {int(cursor)}"
    if upper_bound is not None:
        where += f" AND {id_col} <= {int(upper_bound)}"
    query = f"(SELECT {cols} FROM {table} WHERE {where}) src"
    props = dict(properties or {})
    if upper_bound is None:
        return spark.read.jdbc(url, query, properties=props)
    return spark.read.jdbc(url, query, column=id_col, lowerBound=int(cursor) + 1, upperBound=int(upper_bound) + 1,
                           numPartitions=num_partitions, properties=props)
