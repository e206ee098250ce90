"""Repair of a line's amount and unit price from each other.

Both rules read the raw values only; neither sees the other's result. A
comparison with NULL is not true, so a positive amount with a NULL price
is kept. A repaired value too large for an integer becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _col


def repaired_amount(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Amount, replaced by ``qty * abs(price)`` when missing, not positive or inconsistent."""
    amount, qty, price = _col(amount), _col(qty), _col(price)
    expected = qty.cast("long") * F.abs(price.cast("long"))
    bad = amount.isNull() | (amount <= 0) | (amount != expected)
    return F.when(bad, expected.try_cast("int")).otherwise(amount)


def repaired_price(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Price, replaced by ``amount div qty`` when missing or not positive.

    ``div`` truncates toward zero; a zero or NULL quantity gives NULL.
    """
    amount, qty, price = _col(amount), _col(qty), _col(price)
    derived = F.call_function("div", amount, F.nullif(qty, F.lit(0))).try_cast("int")
    return F.when(price.isNull() | (price <= 0), derived).otherwise(price)
