"""Exact decimal money arithmetic for order lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(18,2)"
STORED_AMOUNT = "decimal(14,2)"
PERCENT = "decimal(5,2)"


def gross_amount(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit price, exact, as DECIMAL(18,2); NULL when either side is NULL."""
    return (quantity.cast("decimal(10,0)") * unit_price).cast(AMOUNT)


def promotion_discount(gross: Column, pct: Column) -> Column:
    """gross x pct / 100 rounded half up to cents (pct is on a 0-100 scale)."""
    return (gross * pct * F.lit(Decimal("0.01"))).cast(AMOUNT)


def promotion_net(gross: Column, pct: Column) -> Column:
    """gross minus the unrounded discount, rounded half up to cents.

    Discount and net round separately, so at a half-cent tie they sum to gross + 0.01
    (10.10 at 25% gives 2.53 and 7.58).
    """
    return (gross - gross * pct * F.lit(Decimal("0.01"))).cast(AMOUNT)
