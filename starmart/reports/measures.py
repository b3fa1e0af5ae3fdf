"""The four sales measures shared by the reports.

``units`` counts books sold and ``orders`` counts distinct orders. ``item_revenue`` is the price
paid, and ``total_revenue`` adds the shipping cost, which the fact table repeats on every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, zeroifnull

from starmart.functions.columns import ColumnOrName
from starmart.functions.dates import key_to_month, key_to_year
from starmart.functions.measures import money, money_sum

SALES_MEASURES = ("units", "orders", "item_revenue", "total_revenue")

# The sales fact columns needed to compute the measures.
MEASURE_INPUT_COLUMNS = ("order_id_bk", "qty", "price", "total_price")

# SQL expressions for the integer key of each time grain: YYYYMMDD, YYYYMM, YYYYQ and YYYY.
GRAINS = {
    "day": "fk_date",
    "month": "fk_date DIV 100",
    "quarter": "fk_date DIV 10000 * 10 + (fk_date DIV 100 % 100 + 2) DIV 3",
    "year": "fk_date DIV 10000",
}
WHOLE_PERIOD = "all"


def units() -> Column:
    """Sum the number of books sold across order lines."""
    return F.sum("qty").alias("units")


def item_revenue() -> Column:
    """Sum price times quantity across order lines."""
    return money_sum(expr("price * qty")).alias("item_revenue")


def total_revenue() -> Column:
    """Sum item revenue plus the shipping cost on every order line."""
    return money_sum("total_price").alias("total_revenue")


def order_year() -> Column:
    """Return the year in which an order line was sold."""
    return key_to_year("fk_date").alias("order_year")


def order_month() -> Column:
    """Return the month in which an order line was sold, as ``YYYYMM``."""
    return key_to_month("fk_date").alias("order_month")


def grain_keys(grain: str) -> list[Column]:
    """Return the grouping columns for a time grain: ``order_<grain>``, or none for ``"all"``."""
    if grain == WHOLE_PERIOD:
        return []
    if grain not in GRAINS:
        raise ValueError(
            f"the grain must be one of {', '.join(GRAINS)} or {WHOLE_PERIOD}"
        )
    return [expr(f"int({GRAINS[grain]})").alias(f"order_{grain}")]


def aggregate_sales(lines: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Group order lines by ``keys`` and compute the sales measures.

    Spark counts distinct orders by first aggregating on the keys and the order ID together, so
    a hot key is spread across all tasks.
    """
    order_count = count_distinct("order_id_bk").alias("orders")
    return lines.groupBy(*keys).agg(
        units(), order_count, item_revenue(), total_revenue()
    )


def roll_up_sales(sales: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Roll sales measures up to coarser ``keys``. An order must not span multiple input rows."""
    sums = (F.sum(measure).alias(measure) for measure in SALES_MEASURES)
    return fill_null_measures(sales.groupBy(*keys).agg(*sums))


def fill_null_measures(sales: DataFrame) -> DataFrame:
    """Convert the measures present in ``sales`` to their report types and replace nulls with 0."""
    measure_columns = [
        measure for measure in SALES_MEASURES if measure in sales.columns
    ]
    return sales.withColumns(
        {
            m: money(m) if m.endswith("revenue") else zeroifnull(m)
            for m in measure_columns
        }
    )
