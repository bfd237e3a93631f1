"""Money arithmetic on decimal columns.

Money stays decimal end to end. Means are computed as an exact decimal
division of the sum by the count and then rounded half up (away from zero),
so no double rounding or binary floating point enters a reported amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency symbols removed from raw price text: dollar, euro, pound, yen.
CURRENCY_SYMBOLS = "$€£¥"


def round_half_up(value: Column, digits: int = 2, precision: int = 18) -> Column:
    """Round a decimal half away from zero and fix the result type."""
    return F.round(value, digits).cast(f"decimal({precision},{digits})")


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` for a decimal(20,2) sum, exact to 20 decimal places.

    NULL when the count is 0 (the sum is NULL then too).
    """
    return F.try_divide(total.cast("decimal(20,2)"), count.cast("decimal(20,0)"))


def mean_half_up(value: Column, digits: int = 2, precision: int = 18) -> Column:
    """Aggregate: mean of a decimal column, NULLs ignored, rounded half up."""
    return round_half_up(exact_mean(F.sum(value), F.count(value)), digits, precision)


def strip_currency(text: Column) -> Column:
    """Price text without currency symbols and outer white space."""
    return F.trim(F.translate(text, CURRENCY_SYMBOLS, ""))


def parse_price(text: Column) -> Column:
    """Raw price text as decimal(18,2); NULL when it is not a number."""
    return strip_currency(text).try_cast("decimal(18,2)")


def price_with_tax(price: Column, rate: float | int = 21) -> Column:
    """``round(price * (1 + rate / 100), 2)`` half up; the library's SQL function."""
    factor = F.lit(1 + rate / 100).cast("decimal(12,8)")
    return round_half_up(price.cast("decimal(18,2)") * factor, 2, 18)


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
