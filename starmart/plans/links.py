"""Transformations for the customer-address and book-author many-to-many tables.

Exact duplicates in the source are validated as one row with a ``row_count``. Duplicates compress
so well that Spark would not detect and split a skewed join partition full of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from starmart.functions.measures import equal_weight
from starmart.model.spec import TableSpec
from starmart.model.tables import (
    DIM_ADDRESS,
    DIM_AUTHOR,
    DIM_BOOK,
    DIM_BOOK_AUTHOR,
    DIM_CUST_ADD,
    DIM_CUSTOMER,
)
from starmart.operators.conform import project
from starmart.operators.constraints import count_by
from starmart.operators.groups import latest_per_key, with_group_size
from starmart.operators.joins import look_up, identity_mapping
from starmart.operators.screening import ValidatedRows, build_value_checks
from starmart.plans.dimensions import ADDRESS_STATUS, MISSING_LOOKUP
from starmart.sources.schemas import SOURCE_COLUMNS
from starmart.sources.tables import Sources
from starmart.storage.star import StarSchema


def screen_address_records(sources: Sources, star: StarSchema) -> ValidatedRows:
    """Validate that ``customer_address`` records reference a known customer, address and status."""
    validated = _validate_address_and_status(sources, star)
    df = star.look_up_surrogate(
        validated.rows, "customer_id", DIM_CUSTOMER, "fk_customer"
    )
    return ValidatedRows(df, {"no_customer": isnull("fk_customer"), **validated.faults})


def build_address_links(records: DataFrame) -> DataFrame:
    """Return one row per customer and address, with the status of the latest accepted record."""
    key_columns = DIM_CUST_ADD.grain
    candidates = records.select(
        *key_columns, "recorded_at", "status_id", "address_status"
    )
    latest = latest_per_key(candidates, key_columns, ["recorded_at", "status_id"])
    return latest.select(
        *key_columns, col("status_id").alias("status_id_bk"), "address_status"
    )


def with_latest_address(
    customers: DataFrame, sources: Sources, star: StarSchema
) -> DataFrame:
    """Add the ``address_id`` and ``status_id`` of each customer's latest valid address record."""
    sort_columns = ["recorded_at", "address_id", "status_id"]
    records = (
        _validate_address_and_status(sources, star)
        .accepted()
        .select("customer_id", *sort_columns)
    )
    return look_up(
        customers,
        latest_per_key(records, ["customer_id"], sort_columns),
        on={"customer_bk": "customer_id"},
        take=identity_mapping(["address_id", "status_id"]),
        keep_misses=True,
    )


def _validate_address_and_status(sources: Sources, star: StarSchema) -> ValidatedRows:
    df = ADDRESS_STATUS.fold_into(
        _deduplicate_with_counts(sources["customer_address"]), sources
    )
    df = star.look_up_surrogate(df, "address_id", DIM_ADDRESS, "fk_address")
    reject_conditions = {
        "no_address": isnull("fk_address"),
        MISSING_LOOKUP: ADDRESS_STATUS.is_missing(),
        **build_value_checks(DIM_CUST_ADD, ADDRESS_STATUS.values),
    }
    return ValidatedRows(df, reject_conditions)


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return count_by(df, df.columns)


def screen_credits(sources: Sources, star: StarSchema) -> ValidatedRows:
    """Validate that ``book_author`` records reference a known book and author."""
    df = _deduplicate_with_counts(sources["book_author"])
    df = star.look_up_surrogate(df, "book_id", DIM_BOOK, "book_key_fk")
    df = star.look_up_surrogate(df, "author_id", DIM_AUTHOR, "author_key_fk")
    reject_conditions = {
        "no_book": isnull("book_key_fk"),
        "no_author": isnull("author_key_fk"),
    }
    return ValidatedRows(df, reject_conditions)


def build_author_bridge(
    book_authors: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return one row per book and author from the accepted records and the ``stored`` bridge.

    Each book's weight is split equally among the authors that passed validation, so an unknown
    author's share is redistributed to the others.
    """
    surrogate_keys = identity_mapping(["book_key_fk", "author_key_fk"])
    pairs = project(
        book_authors, {**surrogate_keys, "book_bk": "book_id", "author_bk": "author_id"}
    )
    if stored is not None:
        pairs = pairs.union(stored.select(*pairs.columns))
    pairs_with_counts = with_group_size(
        pairs.distinct(), ["book_bk"], "authors", spread_by=["author_bk"]
    )
    return pairs_with_counts.withColumn(
        "weighting_factor", equal_weight("authors")
    ).drop("authors")


@dataclass(frozen=True)
class LinkSpec:
    """A many-to-many table, its source table and the function that validates the source rows."""

    table: TableSpec
    source: str
    screen: Callable[[Sources, StarSchema], ValidatedRows]

    @property
    def pair(self) -> list[str]:
        """The two source columns that form the table's composite key."""
        return list(SOURCE_COLUMNS[self.source])[:2]


ADDRESS_LINK = LinkSpec(DIM_CUST_ADD, "customer_address", screen_address_records)
AUTHOR_BRIDGE = LinkSpec(DIM_BOOK_AUTHOR, "book_author", screen_credits)

LINKS = (ADDRESS_LINK, AUTHOR_BRIDGE)
