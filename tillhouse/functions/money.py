"""Exact decimal arithmetic for money. Values are never converted to floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

MAX_MONEY = Decimal("99999999.99")

# Sums can overflow the stored money type, so reports use a higher precision.
TOTAL_TYPE = "decimal(38,2)"
# Wide enough to report an increased amount that would overflow its column.
RAISED_AMOUNT_TYPE = "decimal(12,2)"


def line_amount(price_col: str = "price") -> Column:
    """Return unit price times quantity, or null if either is null."""
    return col(price_col) * col("quantity")


def total(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or null if it has no non-null amounts."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0.00 and cast to ``TOTAL_TYPE``."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def increase_by_percent(amount_col: str, percent: Decimal | int) -> Column:
    """Increase an amount by ``percent``, rounding to cents with halves away from zero."""
    factor = 1 + Decimal(str(percent)) / 100
    return (col(amount_col) * lit(factor)).cast(RAISED_AMOUNT_TYPE)
