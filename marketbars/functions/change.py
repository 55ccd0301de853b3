"""Percent change of the daily close."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_change(prev_close, close) -> Column:
    """``100 * (1 - coalesce(prev, close) / close)`` rounded half away from zero to 2 places.

    The change divides by the current close, so 8 then 10 gives 20.0.  A missing
    previous close gives 0.0; a NULL or zero close gives NULL instead of failing.
    """
    prev_close = F.col(prev_close) if isinstance(prev_close, str) else prev_close
    close = F.col(close) if isinstance(close, str) else close
    ratio = F.try_divide(F.coalesce(prev_close, close), close)
    return F.round(F.lit(100.0) * (F.lit(1.0) - ratio), 2)
