"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def significant(value: Column, digits: int = 9) -> Column:
    """``value`` rounded to ``digits`` significant decimal digits, as a double (null stays null).

    Used to compare floating-point aggregates whose last bits depend on summation order.
    """
    text = F.format_string(f"%.{digits - 1}e", value.cast("double"))
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(text.try_cast("double"))


def l2_norm(value: Column) -> Column:
    """Aggregate: square root of the sum of squares of the non-null values; 0.0 when there are none."""
    return F.sqrt(F.coalesce(F.sum(value * value), F.lit(0.0)))
