"""Schemas of the twelve source tables. A table's first column is its ID."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.model.tables import MONEY_TYPE

_MASTER_COLUMNS = {
    "shipping_method": {
        "method_id": "bigint",
        "method_name": "string",
        "cost": MONEY_TYPE,
    },
    "author": {"author_id": "bigint", "author_name": "string"},
    "book": {
        "book_id": "bigint",
        "title": "string",
        "isbn13": "string",
        "language_id": "bigint",
        "num_pages": "smallint",
        "publication_date": "date",
        "publisher_id": "bigint",
    },
    "address": {
        "address_id": "bigint",
        "street_number": "string",
        "street_name": "string",
        "city": "string",
        "country_id": "bigint",
    },
    "store_customer": {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
    },
}

SOURCE_COLUMNS: dict[str, dict[str, str]] = {
    **_MASTER_COLUMNS,
    "lookup_entry": {
        "entry_id": "bigint",
        "list_name": "string",
        "entry_name": "string",
        "entry_code": "string",
    },
    "book_author": {
        "book_id": "bigint",
        "author_id": "bigint",
        "recorded_at": "timestamp_ntz",
    },
    "customer_address": {
        "customer_id": "bigint",
        "address_id": "bigint",
        "status_id": "bigint",
        "recorded_at": "timestamp_ntz",
    },
    "cust_order": {
        "order_id": "bigint",
        "order_date": "timestamp_ntz",
        "customer_id": "bigint",
        "shipping_method_id": "bigint",
        "dest_address_id": "bigint",
    },
    "order_line": {
        "line_id": "bigint",
        "order_id": "bigint",
        "book_id": "bigint",
        "price": MONEY_TYPE,
    },
    "order_history": {
        "history_id": "bigint",
        "order_id": "bigint",
        "status_id": "int",
        "status_date": "timestamp_ntz",
        "recorded_at": "timestamp_ntz",
    },
    # Each change record holds the full after-image of a row in the master table ``source_table``.
    "source_change": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "source_table": "string",
        **{
            name: dtype
            for columns in _MASTER_COLUMNS.values()
            for name, dtype in columns.items()
        },
    },
}

# Link tables have no ID of their own. Each row has two foreign keys and a ``recorded_at`` time.
LINK_TABLES = ("book_author", "customer_address")


class SchemaError(ValueError):
    """Raised when a declared source column is missing or has the wrong type."""


def source_ddl(table: str) -> str:
    """Return the declared schema of a source table as a Spark DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SOURCE_COLUMNS[table].items())


def id_column(table: str) -> str:
    """Return the name of a source table's first column."""
    return next(iter(SOURCE_COLUMNS[table]))


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns, raising ``SchemaError`` on a missing column or type mismatch."""
    expected_types = SOURCE_COLUMNS[table]
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = [
        f"{table}.{name} is {actual_types.get(name, 'missing')}, but is declared as {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df if df.columns == list(expected_types) else df.select(*expected_types)
