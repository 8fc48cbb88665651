"""Numeric helpers: NaN handling, report rounding and exact money in cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as missing, so it is imputed and fails range checks like a null."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def round_places(c: Column | str, places: int) -> Column:
    """Round the way the reports do: x * 10**places in double, half to even, scaled back.

    This is neither ``round`` (half up on the decimal value) nor ``bround``:
    0.125 gives 0.12, 0.545 gives 0.55 (its double times 100 lies above the half)
    and 1.015 gives 1.01.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def to_cents(c: Column | str) -> Column:
    """A two-place amount as an exact whole number of cents (long)."""
    return F.rint(_col(c) * F.lit(100.0)).cast("long")


def cents_to_amount(c: Column | str) -> Column:
    """Whole cents back to a double amount: the double nearest to cents / 100."""
    return _col(c).cast("double") / F.lit(100.0)


def truncate_to_long(c: Column | str) -> Column:
    """Truncate toward zero to a whole number; values beyond the long range become null."""
    c = _col(c)
    return F.when(F.abs(c) < F.lit(9.2e18), c.cast("long"))
