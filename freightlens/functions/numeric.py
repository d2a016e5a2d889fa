"""Numeric helpers: NaN handling, safe ratios and decimal conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_double(col: Column | str) -> Column:
    """The value with NaN turned into null (in Spark ``NaN > 8.0`` is true)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def pct(numerator: Column, denominator: Column, empty: float | None = 0.0) -> Column:
    """100 × numerator ÷ denominator as a double; ``empty`` for a zero or null denominator."""
    ratio = F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))
    return ratio if empty is None else F.coalesce(ratio, F.lit(empty))


def to_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """Round half up to ``scale`` and convert; NaN, null and overflow give null."""
    c = F.col(col) if isinstance(col, str) else col
    return valid_double(c.cast("double")).try_cast(f"decimal({precision},{scale})")
