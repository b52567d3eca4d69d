"""Money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round half to even at ``places`` decimals, NumPy style.

    Scales, rounds to the nearest even integer with ``rint`` and unscales, so
    1.015 gives 1.01 and 0.545 gives 0.55 exactly as the source spreadsheets'
    tooling does. Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def clamp_at_zero(x: Column) -> Column:
    """max(x, 0) that keeps null as null (``greatest`` would turn it into 0)."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def exact_total(x: Column, scale: int = 10) -> Column:
    """Sum of a double amount taken over decimals (``scale`` places) and returned
    as a double, so the total does not depend on how rows are split across
    tasks; null when every value is null."""
    return F.sum(x.cast(f"decimal(38,{scale})")).cast("double")
