"""Jobs that load one warehouse table and its parent dimensions, and return the stored table.

Each job takes a directory of source extracts and a warehouse location. Omitting the location
performs a dry run into a new warehouse in the cluster's scratch directory.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.model.milestones import MILESTONES
from starmart.model.tables import (
    DIM_ADDRESS,
    DIM_BOOK,
    DIM_BOOK_AUTHOR,
    DIM_CUST_ADD,
    DIM_CUSTOMER,
    DIM_SHIP_METHOD,
    FACT_ORDER_LIFE_CYCLE,
    FACT_ORDER_LINE,
)
from starmart.plans.dimensions import (
    ADDRESSES,
    AUTHORS,
    BOOKS,
    CUSTOMERS,
    SHIP_METHODS,
    MasterDimension,
)
from starmart.plans.loader import Loader
from starmart.session import run_concurrently, enable_skew_join_optimization
from starmart.sources.tables import Sources
from starmart.storage.star import StarSchema
from starmart.storage.warehouse import Warehouse

LIFE_CYCLE_PARENTS = (CUSTOMERS, SHIP_METHODS)
ORDER_LINE_PARENTS = (BOOKS, ADDRESSES, *LIFE_CYCLE_PARENTS)


def open_loader(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> Loader:
    """Return a loader for the Parquet extracts in ``source_dir``, creating the warehouse if needed."""
    enable_skew_join_optimization(spark)
    return Loader(
        Sources.from_files(spark, source_dir), Warehouse.create(spark, warehouse_dir)
    )


def open_loader_or_bootstrap(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    first_load: Callable[[Loader], None],
    cutoff: date | None = None,
    with_changes: bool = False,
) -> Loader:
    """Return a loader for the existing warehouse at ``warehouse_dir``, or a scratch one if unset.

    ``first_load`` populates the scratch warehouse, using the sources as of ``cutoff`` if given.
    """
    enable_skew_join_optimization(spark)
    sources = Sources.from_files(spark, source_dir)
    if warehouse_dir:
        warehouse = Warehouse.open(spark, warehouse_dir)
    else:
        warehouse = Warehouse.create(spark)
        first_load(Loader(sources.as_of(cutoff) if cutoff else sources, warehouse))
    return Loader(sources, warehouse, with_changes)


def load_parent_dimensions(
    loader: Loader, masters: tuple[MasterDimension, ...]
) -> None:
    """Load the dimensions a fact table references: date, time and the given master dimensions."""
    run_concurrently(
        loader.spark, loader.load_calendars, partial(loader.load_masters, *masters)
    )


def load_sales(loader: Loader) -> None:
    """Load the sales fact table and its parent dimensions."""
    load_parent_dimensions(loader, ORDER_LINE_PARENTS)
    loader.load_order_lines()


def load_snapshot(loader: Loader) -> None:
    """Load the accumulating order snapshot and its parent dimensions."""
    load_parent_dimensions(loader, LIFE_CYCLE_PARENTS)
    loader.load_life_cycle()


def dim_ship_method(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the shipping method dimension, including the cost copied to the sales fact table."""
    return _load_master(open_loader(spark, source_dir, warehouse_dir), SHIP_METHODS)


def dim_address(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the address dimension, denormalizing the country name."""
    return _load_master(open_loader(spark, source_dir, warehouse_dir), ADDRESSES)


def dim_customer(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load customer names and emails, leaving the address columns unchanged."""
    return _load_master(open_loader(spark, source_dir, warehouse_dir), CUSTOMERS)


def dim_author(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the author dimension."""
    return _load_master(open_loader(spark, source_dir, warehouse_dir), AUTHORS)


def dim_book(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the book dimension, denormalizing publisher and language."""
    return _load_master(open_loader(spark, source_dir, warehouse_dir), BOOKS)


def dim_customer_latest_address(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load customers with the address and status from their latest valid address record."""
    loader = open_loader(spark, source_dir, warehouse_dir)
    loader.load_masters(ADDRESSES)
    loader.load_customers_with_address()
    return loader.warehouse.read(DIM_CUSTOMER)


def dim_cust_add(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the customer-address link table with the latest status for each pair."""
    loader = open_loader(spark, source_dir, warehouse_dir)
    loader.load_masters(CUSTOMERS, ADDRESSES)
    loader.load_link()
    return loader.warehouse.read(DIM_CUST_ADD)


def dim_book_author(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the book-author bridge table, weighting each book's authors equally."""
    loader = open_loader(spark, source_dir, warehouse_dir)
    loader.load_masters(BOOKS, AUTHORS)
    loader.load_bridge()
    return loader.warehouse.read(DIM_BOOK_AUTHOR)


def fact_order_line(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the sales fact table and return it with surrogate foreign keys resolved to source IDs."""
    loader = open_loader(spark, source_dir, warehouse_dir)
    load_sales(loader)
    return lines_with_source_ids(loader.warehouse)


def fact_order_life_cycle(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the order snapshot and return it with customer and shipping method source IDs."""
    loader = open_loader(spark, source_dir, warehouse_dir)
    load_snapshot(loader)
    return life_cycle_with_source_ids(loader.warehouse)


def lines_with_source_ids(star: StarSchema) -> DataFrame:
    """Read the sales fact table, looking up source IDs in its dimensions."""
    df = star.read(FACT_ORDER_LINE)
    df = star.follow(df, "fk_ship_method", DIM_SHIP_METHOD, "method_id_bk")
    df = star.follow(df, "fk_customer", DIM_CUSTOMER, "customer_bk")
    df = star.follow(df, "fk_address", DIM_ADDRESS, "address_bk")
    # Join books last so each order's lines stay adjacent, and compress well, in the earlier joins.
    df = star.follow(df, "fk_book", DIM_BOOK, "book_id_bk")
    return df.select(
        *("sales_order_pk", "order_line_bk", "order_id_bk"),
        *(
            "book_id_bk",
            "customer_bk",
            "address_bk",
            "method_id_bk",
            "fk_date",
            "fk_time",
        ),
        *("ship_method_cost", "price", "qty", "total_price"),
    )


def life_cycle_with_source_ids(star: StarSchema) -> DataFrame:
    """Read the order snapshot, looking up source IDs in its dimensions."""
    df = star.read(FACT_ORDER_LIFE_CYCLE)
    df = star.follow(df, "fk_shipping_method", DIM_SHIP_METHOD, "method_id_bk")
    df = star.follow(df, "fk_customer", DIM_CUSTOMER, "customer_bk")
    milestone_keys = [column for milestone in MILESTONES for column in milestone.keys]
    return df.select(
        "order_pk", "order_bk", "customer_bk", "method_id_bk", *milestone_keys
    )


def _load_master(loader: Loader, master: MasterDimension) -> DataFrame:
    loader.load_masters(master)
    return loader.warehouse.read(master.table)
