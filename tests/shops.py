"""Source tables for the tests. All names, addresses and malformed strings are synthetic."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart.sources.schemas import SOURCE_COLUMNS

Rows = Sequence[tuple]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}

# One customer with one two-line order. No ID is 1, so none can be mistaken for a surrogate key.
SMALL_SHOP: dict[str, Rows] = {
    "lookup_entry": [
        (5, "country", "Freedonia", None),
        (5, "book_language", "English", "eng"),
        (5, "publisher", "Quill Press", None),
        (6, "publisher", "Inkwell", None),
        (5, "address_status", "Active", None),
        (6, "address_status", "Inactive", None),
    ],
    "shipping_method": [(30, "Standard", "5.90")],
    "author": [(90, "Ann Author")],
    "book": [(40, "A Book", None, 5, 100, "2020-01-01", 5)],
    "book_author": [(40, 90, "2022-01-01")],
    "address": [(700, "1", "High Street", "Oldtown", 5)],
    "store_customer": [(50, "Cy", "Customer", "cy@example.com")],
    "customer_address": [(50, 700, 5, "2022-01-01")],
    "cust_order": [(10, "2024-01-02 10:15:30", 50, 30, 700)],
    "order_line": [(101, 10, 40, "10.00"), (102, 10, 40, "20.00")],
    "order_history": [(201, 10, 1, "2024-01-02 10:15:30", "2024-01-02 11:00:00")],
    "source_change": [],
}


def make_arrow_table(column_types: Mapping[str, str], rows: Rows) -> pa.Table:
    """Build an Arrow table from Spark types. Dates, timestamps and decimals may be strings."""
    return pa.table(
        {
            name: pa.array([row[index] for row in rows]).cast(_ARROW_TYPES[spark_type])
            for index, (name, spark_type) in enumerate(column_types.items())
        }
    )


def make_dataframe(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a small DataFrame from a DDL schema and rows accepted by ``make_arrow_table``."""
    column_types = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(make_arrow_table(column_types, rows), schema)


def write_rows(path: Path, table: str, rows: Rows) -> None:
    """Write rows of a source table as one Parquet file."""
    pq.write_table(make_arrow_table(SOURCE_COLUMNS[table], rows), path)


def write_extracts(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all source tables to a directory. Tables not provided are written empty."""
    for table in SOURCE_COLUMNS:
        write_rows(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def make_change_row(
    change_id: int, changed_at: str, table: str, row: tuple, **extra_values: object
) -> tuple:
    """Build a ``source_change`` record holding the new values for a master table row."""
    values = {
        "change_id": change_id,
        "changed_at": changed_at,
        "source_table": table,
        **extra_values,
    }
    values.update(zip(SOURCE_COLUMNS[table], row))
    return tuple(values.get(column) for column in SOURCE_COLUMNS["source_change"])


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    """Generate random tables with nulls, ties, duplicates, skew, orphans and boundary values."""
    rng = Random(seed)
    choice = rng.choice

    def maybe_edge_case(
        probability: float, edge_cases: Sequence, default: object
    ) -> object:
        return choice(edge_cases) if rng.random() < probability else default

    def random_ids(size: int) -> list[int]:
        return [2**62, -(2**40), 0, *rng.sample(range(1, 5 * size), size - 3)]

    def random_fk(parent_ids: list[int], nullable: bool = True) -> int | None:
        return maybe_edge_case(
            0.05,
            [777_777, *[None] * nullable],
            choice([parent_ids[-1], *[choice(parent_ids)] * 3]),
        )

    def random_text(max_length: int, error_rate: float = 0.04) -> str | None:
        valid_text = choice(
            ["", " ", "Ab", "ab", "ab ", "é", "é", 'a"\n\t', "\U0001f4d6" * max_length]
        )
        return maybe_edge_case(
            error_rate,
            [None, "x" * (max_length + 1), "x" * max_length + " "],
            valid_text,
        )

    def random_event_time() -> str | None:
        day = choice(
            ["2022-01-01", "2024-02-29", "2024-03-10", "2025-06-30", "2025-07-01"]
        )
        day = maybe_edge_case(
            0.3, ["2025-12-31", "2023-11-05", "2021-12-31", "2026-01-01"], day
        )
        time = choice(
            ["00:00:00", "02:30:00", "10:59:59.499", "10:59:59.500", "23:59:59.750"]
        )
        return maybe_edge_case(0.04, [None, "1900-01-01 00:00:00"], f"{day} {time}")

    def random_recorded_at() -> str:
        return str(datetime(2025, 7, 1) + timedelta(days=7 * rng.randint(-4, 3)))

    lookup_ids = list(range(1, 9))
    max_lengths = {
        "country": 100,
        "book_language": 100,
        "publisher": 200,
        "address_status": 50,
    }
    keys = {
        "shipping_method": random_ids(8),
        "author": random_ids(25),
        "book": random_ids(30),
    }
    keys |= {
        "address": random_ids(40),
        "store_customer": random_ids(40),
        "cust_order": random_ids(200),
    }
    attribute_factories: dict[str, Callable[[], tuple]] = {
        "shipping_method": lambda: (
            random_text(100),
            maybe_edge_case(0.1, [None], choice(["0", "-2", "5.90"])),
        ),
        "author": lambda: (random_text(200, error_rate=0.1),),
        "book": lambda: (
            *(
                random_text(500),
                random_text(20, error_rate=0.1),
                random_fk(lookup_ids),
                choice([None, 0, 32_767]),
            ),
            *(
                choice([None, "1900-01-01", "2022-01-01", "2026-01-01"]),
                random_fk(lookup_ids),
            ),
        ),
        "address": lambda: (
            random_text(20),
            random_text(150),
            random_text(100),
            random_fk(lookup_ids),
        ),
        "store_customer": lambda: (
            random_text(100),
            random_text(100),
            random_text(200),
        ),
    }

    def random_change(change_id: int) -> tuple:
        table = choice(list(attribute_factories))
        row = (
            maybe_edge_case(0.1, [None, 777_777], choice(keys[table])),
            *attribute_factories[table](),
        )
        return make_change_row(
            change_id,
            random_recorded_at(),
            table,
            row,
            address_id=0,
            book_id=0,
            customer_id=0,
        )

    def random_price() -> str | None:
        edge_cases = [None, "99999999.99", "-99999999.99", "99999994.09", "99999994.10"]
        return maybe_edge_case(0.1, edge_cases, choice(["0", "-4.50", "12.99", "30"]))

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    method_ids, author_ids, book_ids, address_ids, customer_ids, order_ids = (
        keys.values()
    )
    status_ids = [1, 1, 1, 2, 2, 3, 4, 4, 5, 6, 7, 0, None]
    return {
        **{
            table: [(key, *factory()) for key in keys[table]]
            for table, factory in attribute_factories.items()
        },
        "lookup_entry": [
            (
                lookup_id,
                name,
                random_text(max_length, error_rate=lookup_id < 2),
                random_text(8, error_rate=lookup_id == 2),
            )
            for name, max_length in max_lengths.items()
            for lookup_id in lookup_ids
        ],
        "book_author": add_duplicates(
            [
                (
                    random_fk(book_ids, False),
                    random_fk(author_ids, False),
                    random_recorded_at(),
                )
                for _ in range(50)
            ]
        ),
        "customer_address": add_duplicates(
            [
                (
                    random_fk(customer_ids, False),
                    random_fk(address_ids, False),
                    random_fk(lookup_ids),
                    random_recorded_at(),
                )
                for _ in range(70)
            ]
        ),
        "cust_order": [
            (
                order_id,
                random_event_time(),
                random_fk(customer_ids),
                random_fk(method_ids),
                random_fk(address_ids),
            )
            for order_id in order_ids
        ],
        "order_line": add_duplicates(
            [
                (n, random_fk(order_ids), random_fk(book_ids), random_price())
                for n in random_ids(900)
            ]
        ),
        "order_history": add_duplicates(
            [
                (
                    n,
                    random_fk(order_ids),
                    choice(status_ids),
                    random_event_time(),
                    random_recorded_at(),
                )
                for n in random_ids(1500)
            ]
        ),
        "source_change": add_duplicates(
            [random_change(change_id) for change_id in random_ids(120)]
        ),
    }
