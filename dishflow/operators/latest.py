"""Latest row per key.

``row_number() = 1`` over a key window is planned with a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most one
row per key it holds; repeated versions of a hot key collapse map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishflow.operators.ids import id_bucket


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order``.

    ``order`` lists sort expressions (use ``F.desc`` for latest-first); add
    tie-breakers so the choice is deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_to_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Like ``latest_per_key``, for rows that ``number_rows`` numbers by the same keys next.

    Rows are moved once, to where their ids are numbered; all versions of a key meet there too.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartition(parts, id_bucket(keys)).withColumn("__bucket", id_bucket(keys))
    return latest_per_key(placed, ["__bucket", *keys], order).drop("__bucket")


def latest_version(docs: DataFrame, key: str = "_id", ts: str = "update_ts") -> DataFrame:
    """The latest version of every document: greatest ``ts`` per ``key``.

    Rows equal in (key, ts) are copies of one version, so the tie-break on the
    full row only makes the pick deterministic.
    """
    return latest_per_key(docs, [key], [F.desc(ts)])


def known_by(rows: DataFrame, wanted: DataFrame, keys: Sequence[str], time: str, order: Sequence[Column | str]) -> DataFrame:
    """For each wanted key and deadline, its latest row from before the deadline.

    ``wanted`` holds distinct ``keys`` with a ``known_by`` time; one key can have several. One join serves all
    deadlines: it makes a row for each deadline of a key, not for each deadline there is. A key without
    a row in time is left out.
    """
    in_time = rows.join(wanted, list(keys)).where(F.col(time) < F.col("known_by"))
    return latest_per_key(in_time, [*keys, "known_by"], order)
