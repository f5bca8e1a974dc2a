"""Timestamp helpers for zone-less (``timestamp_ntz``) columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dishflow.schemas import MICROS_FORMAT

# Text accepted as a timestamp by the courier service contract.
TS_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trunc_second(col: Column | str) -> Column:
    """Drop the fraction of a second, staying zone-less.

    ``date_trunc`` would detour through the session time zone; subtracting the
    fractional seconds keeps the wall-clock value exact in any zone.
    """
    c = _c(col)
    sec = F.extract(F.lit("SECOND"), c)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), sec - F.floor(sec))


def parse_ts_text(col: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss[.ffffff]' text; anything else gives NULL."""
    c = _c(col)
    return F.when(c.rlike(TS_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def micros_text(col: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSSSSS' text of a timestamp."""
    return F.date_format(_c(col), MICROS_FORMAT)
