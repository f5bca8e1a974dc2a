"""Dimension lookups with a checked broadcast.

A dimension side is broadcast only when the optimizer's size estimate for it
(an upper bound derived from the files it reads) is below ``max_bytes``.
Beyond that the join is left to a shuffle join, where adaptive execution
splits partitions of skewed keys (one restaurant holds a tenth of orders).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan (no job is run)."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return 1 << 62


def lookup(fact: DataFrame, dim: DataFrame, on: Sequence[str] | Column, how: str = "inner",
           max_bytes: int = BROADCAST_LIMIT) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only below ``max_bytes``."""
    side = F.broadcast(dim) if estimated_bytes(dim) <= max_bytes else dim
    return fact.join(side, on, how)
