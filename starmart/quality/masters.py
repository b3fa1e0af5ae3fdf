"""Master data quality reports for data stewards: missing, invalid and duplicate records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    translate,
    trim,
    zeroifnull,
)

from starmart.functions.dates import is_in_period
from starmart.functions.measures import line_total, money_sum
from starmart.model.period import DEFAULT_CALENDAR, Period
from starmart.model.tables import DIM_BOOK, DIM_CUSTOMER
from starmart.operators.conform import union_all
from starmart.operators.groups import with_group_aggregates
from starmart.operators.joins import look_up, identity_mapping
from starmart.operators.screening import REASON
from starmart.plans import facts
from starmart.plans.dimensions import ADDRESSES, BOOKS, CUSTOMERS, SHIP_METHODS
from starmart.plans.view import Location, open_star
from starmart.sources.tables import Sources

# Foreign key columns of an order line and its header, mapped to the master table they reference.
LINE_REFERENCES = {
    "book_id": BOOKS,
    "customer_id": CUSTOMERS,
    "dest_address_id": ADDRESSES,
    "shipping_method_id": SHIP_METHODS,
}


def missing_dimension_rows(
    spark: SparkSession, source_dir: str, calendar: Period = DEFAULT_CALENDAR
) -> DataFrame:
    """Return missing dimension rows that block order lines from loading, with the affected sales.

    ``reason`` is ``absent`` or the dimension's rejection reason. ``fix_pending`` is true if a
    logged change will supply the row. A line blocked by several rows counts toward each of them.
    Lines that would still be rejected for their date, price or a null foreign key are excluded.
    """
    sources = Sources.from_files(spark, source_dir)
    masters = LINE_REFERENCES.values()
    lines = facts.deduplicate_lines(sources["order_line"]).join(
        sources["cust_order"], "order_id"
    )
    shipping_methods = sources["shipping_method"]
    join_keys = {"shipping_method_id": "method_id"}
    total_price = line_total("price", lit(1), zeroifnull("cost"))
    referenced_keys = (
        look_up(
            lines,
            shipping_methods,
            join_keys,
            identity_mapping(["cost"]),
            keep_misses=True,
        )
        .filter(is_in_period("order_date", calendar) & total_price.isNotNull())
        .dropna(subset=list(LINE_REFERENCES))
        .selectExpr(
            f"posexplode(array({', '.join(LINE_REFERENCES)})) AS (master, id)", "price"
        )
        .groupBy("master", "id")
        .agg(
            count("*").alias("blocked_lines"),
            money_sum("price").alias("blocked_revenue"),
        )
    )
    master_rows, pending_fixes = [], []
    for index, master in enumerate(masters):
        key_exprs = f"{index} AS master", f"{master.table.lookup_key} AS id"
        master_rows.append(
            master.screen(sources)
            .labelled()
            .selectExpr(*key_exprs, REASON, "true AS exists")
        )
        pending_fixes.append(
            master.screen_changes(sources)
            .accepted()
            .selectExpr(*key_exprs, "true AS fixed")
        )
    table_names = lit([master.table.name for master in masters])
    return (
        referenced_keys.join(union_all(master_rows), ["master", "id"], "left")
        .filter(isnull("exists") | isnotnull(REASON))
        .join(union_all(pending_fixes).distinct(), ["master", "id"], "left")
        .select(
            table_names[col("master")].alias("table_name"),
            col("id").alias("business_key"),
            coalesce(REASON, lit("absent")).alias(REASON),
            *("blocked_lines", "blocked_revenue"),
            isnotnull("fixed").alias("fix_pending"),
        )
    )


def duplicate_customer_accounts(spark: SparkSession, location: Location) -> DataFrame:
    """Return accounts that share a trimmed, lowercased email, with the lowest id in each group.

    The customer reports count each of these accounts as a separate customer.
    """
    customers = open_star(spark, location).read(DIM_CUSTOMER)
    duplicates = _find_duplicates(
        customers, DIM_CUSTOMER.lookup_key, lower(trim("email"))
    )
    return duplicates.toDF("customer_id", "first_customer_id", "accounts")


def duplicate_books(spark: SparkSession, location: Location) -> DataFrame:
    """Return books that share an ISBN, ignoring hyphens and spaces, with each group's lowest id.

    The book reports split the edition's sales across these duplicate records.
    """
    books = open_star(spark, location).read(DIM_BOOK)
    duplicates = _find_duplicates(
        books, DIM_BOOK.lookup_key, translate("isbn13", "- ", "")
    )
    return duplicates.toDF("book_id", "first_book_id", "entries")


def _find_duplicates(dimension: DataFrame, key: str, match_value: Column) -> DataFrame:
    """Return keys sharing a non-empty ``match_value``, with each group's minimum key and size."""
    candidates = dimension.select(key, match_value.alias("text")).filter("text != ''")
    aggregates = {"first": (F.min, key), "size": (F.sum, lit(1))}
    grouped = with_group_aggregates(candidates, ["text"], aggregates, spread_by=[key])
    return grouped.filter("size > 1").select(key, *aggregates)
