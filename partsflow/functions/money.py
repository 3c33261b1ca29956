"""Money columns.

The store keeps money as 4-byte reals.  Reports turn each stored value into
an exact DECIMAL(18,2), rounded half-up to cents, before any sum, so totals
carry no float drift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(col) -> Column:
    """A stored real as DECIMAL(18,2), half-up to cents."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def times_rate(amount, rate: str) -> Column:
    """``amount x rate`` rounded half-up to cents, exactly."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.round(c * F.lit(rate).cast("decimal(6,4)"), 2).cast(MONEY)
