"""Exact money arithmetic.

Amounts arrive as doubles. Every calculation reads them as decimals to four
places, computes exactly in decimal, and rounds once at the end, halves away
from zero, to two places. Means and percentages are rounded by exact integer
division rather than by a decimal quotient of limited scale, so a result never
suffers double rounding. An amount that no real payment has (10^26 and more, or one that
is not finite) counts as missing in sums, so that one broken value cannot stop a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money read from a double: up to 26 integer digits and four decimals. Sums have 8 digits more.
MONEY = T.DecimalType(30, 4)
# An order's total and a discount, narrow enough for their product to keep every decimal within 38 digits.
_TOTAL, _MOST_TOTAL = T.DecimalType(20, 4), 1e16
_PERCENTAGE, _MOST_PERCENTAGE = T.DecimalType(14, 4), 9.9e9


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_money(col: Column | str) -> Column:
    """Read a double amount as an exact decimal to four places; NULL if it is too large to be money."""
    return _c(col).try_cast(MONEY)


def money_double(dec: Column) -> Column:
    """Round an exact decimal to two places, halves away from zero, and return a double."""
    return F.round(dec, 2).cast("double")


def negative_amount_flag(total: Column | str) -> Column:
    """True when the amount is below zero; a NULL amount gives false."""
    return F.coalesce(_c(total) < F.lit(0), F.lit(False))


def net_amount(total: Column | str, discount_pct: Column | str) -> Column:
    """The total less its percentage discount, rounded to cents; NULL if either is NULL.

    The discount is a percentage (12.5 means 12.5 %). No clamping: a discount
    above 100 gives a negative net. Totals from 10^16 and discounts from 9.9 * 10^9, where a
    double has no exact cents, are multiplied as doubles; a net that is not finite is NULL.
    """
    amount, discount = _c(total), _c(discount_pct)
    usual = (F.abs(amount) < _MOST_TOTAL) & (F.abs(discount) < _MOST_PERCENTAGE)
    cents = F.round(F.when(usual, amount).cast(_TOTAL) * (F.lit(100) - F.when(usual, discount).cast(_PERCENTAGE)), 0)
    huge = F.round(amount * ((F.lit(100.0) - discount) / F.lit(100.0)), 2)
    return F.when(usual, cents.cast("double") / F.lit(100.0)).when(F.abs(huge) < float("inf"), huge)


def line_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times unit price, rounded to cents; zero and negative quantities are kept."""
    return money_double(_c(quantity).cast(T.DecimalType(10, 0)) * as_money(unit_price))


def refund_exceeds(refund: Column | str, net: Column | str) -> Column:
    """True when a single refund is strictly above the order's net amount; NULL gives false."""
    return F.coalesce(as_money(refund) > as_money(net), F.lit(False))


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """The integer nearest to numerator / denominator, halves away from zero.

    Both sides are exact numbers (integers or decimals). The result is NULL
    when the denominator is zero or NULL. It uses integer division only:
    floor((2|n| + |d|) / (2|d|)) with the sign of n / d.
    """
    n_abs = F.abs(numerator)
    d_abs = F.abs(denominator)
    magnitude = F.call_function("div", n_abs * F.lit(2) + d_abs, d_abs * F.lit(2))
    negative = (numerator < F.lit(0)) != (denominator < F.lit(0))
    return (
        F.when(denominator.isNull() | (denominator == F.lit(0)), F.lit(None).cast("long"))
        .when(negative & (numerator != F.lit(0)), -magnitude)
        .otherwise(magnitude)
    )


def percent(part: Column, whole: Column) -> Column:
    """part / whole x 100, rounded to two places halves away from zero, as a double.

    Inputs are exact numbers; NULL when either is NULL or the whole is zero.
    """
    hundredths = rounded_quotient(part * F.lit(10000), whole)
    return (hundredths / F.lit(100.0)).cast("double")


def rounded_mean(total: Column, count: Column) -> Column:
    """total / count rounded to two places, halves away from zero, as a double."""
    cents = rounded_quotient(total * F.lit(100), count)
    return (cents / F.lit(100.0)).cast("double")
