"""Monetary amounts, weights and ratios. Amounts are always decimals; only ratios are doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, zeroifnull

from starmart.functions.columns import ColumnOrName, as_column
from starmart.model.tables import MONEY_TYPE

MONEY_TOTAL_TYPE = "decimal(20,2)"
WEIGHTED_TOTAL_TYPE = "decimal(24,4)"


def line_total(
    price: ColumnOrName, quantity: ColumnOrName, shipping: ColumnOrName
) -> Column:
    """Return ``price * quantity + shipping``, or null if it overflows ``MONEY_TYPE``."""
    return (as_column(price) * as_column(quantity) + as_column(shipping)).try_cast(
        MONEY_TYPE
    )


def equal_weight(group_size: ColumnOrName) -> Column:
    """Return the bridge table weighting factor ``1 / group_size``, or null for an empty group.

    The weight is rounded to four decimal places and then to two. Three weights therefore sum to
    0.99 and eight to 1.04.
    """
    weight = try_divide(lit(Decimal(1)), as_column(group_size).cast("bigint"))
    return F.round(F.round(weight, 4), 2).cast("decimal(3,2)")


def money(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used for report totals, replacing null with 0."""
    return zeroifnull(amount).cast(MONEY_TOTAL_TYPE)


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate an amount to its exact sum, or 0 if there are no non-null values."""
    return money(F.sum(amount))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
