"""Exact decimal money: values stay decimal end to end and are rounded once,
half away from zero, when stored."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from dishflow.schemas import MONEY


def to_money(col: Column) -> Column:
    """Round to cents, half away from zero (Spark's decimal cast rounds HALF_UP)."""
    return col.cast(MONEY)


def dec(value: str | int | float) -> Column:
    """An exact decimal literal (never a double)."""
    return F.lit(Decimal(str(value)))
