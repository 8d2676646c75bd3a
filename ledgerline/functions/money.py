"""Money expressions: exact two-decimal sums and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY


def to_money(amount: Column) -> Column:
    """A double amount as DECIMAL(18,2); null when it has more than 16 digits before the point."""
    return amount.try_cast(MONEY)


def money_sum(amount: Column) -> Column:
    """Exact sum of amounts taken as two-decimal numbers, as DECIMAL(18,2).

    An amount too large for that type is left out, as it can only be an error;
    a sum too large for it is null.
    """
    return F.sum(to_money(amount)).try_cast(MONEY)


def ratio_pct(part: Column, whole: Column) -> Column:
    """100 x part / whole as DOUBLE; null when whole is 0 or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def amount_text(amount: Column) -> Column:
    """'R$ ' and the amount with two decimals, no thousands separator.

    Null for a null, NaN or infinite amount.
    """
    finite = amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
    return F.when(finite, F.concat(F.lit("R$ "), F.format_string("%.2f", amount)))
