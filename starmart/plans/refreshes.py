"""Jobs that merge newer source rows into an existing warehouse and report the changes.

Without a ``warehouse_dir`` a job is a dry run. It bootstraps a scratch warehouse from the sources
as of ``cutoff``, without applying the change log, and then refreshes it. Use this before a
release to preview which rows a refresh inserts, updates and leaves unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from starmart.functions.columns import explode_records
from starmart.functions.measures import money_sum
from starmart.model.milestones import MILESTONES, RECEIVED
from starmart.model.period import Period
from starmart.model.spec import Field, TableSpec
from starmart.model.tables import (
    DIM_BOOK,
    DIM_BOOK_AUTHOR,
    DIM_CUST_ADD,
    DIM_DATE,
    DIM_SHIP_METHOD,
    DIMENSIONS,
    FACT_ORDER_LIFE_CYCLE,
    FACT_ORDER_LINE,
    FACTS,
)
from starmart.operators.merge import (
    compare_versions,
    get_write_once_changes,
    stored_column_name,
)
from starmart.plans.dimensions import (
    ADDRESSES,
    AUTHORS,
    BOOKS,
    CUSTOMERS,
    MasterDimension,
)
from starmart.plans.loader import Loader
from starmart.plans.table_loads import (
    ORDER_LINE_PARENTS,
    life_cycle_with_source_ids,
    load_parent_dimensions,
    load_sales,
    load_snapshot,
    open_loader_or_bootstrap,
    open_loader,
)
from starmart.plans.warehouse_loads import union_table_summaries
from starmart.sources.tables import Sources
from starmart.storage.published import Version
from starmart.storage.warehouse import Warehouse

CUTOFF = date(2025, 7, 1)

ORDER_KEYS = TableSpec(
    "order_keys",
    fields=(Field("order_key"), Field("order_id"), Field("load_run", "int")),
    grain=("order_id",),
)


def dim_customer_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the change log to customers and report which rows were inserted or updated."""
    diff = _apply_changes(spark, source_dir, warehouse_dir, CUSTOMERS)
    return diff.select("customer_pk", *CUSTOMERS.columns, "outcome")


def dim_book_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the change log to books, looking up publisher and language by the updated ids."""
    diff = _apply_changes(spark, source_dir, warehouse_dir, BOOKS)
    return diff.select(*DIM_BOOK.columns, "outcome")


def dim_cust_add_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Upsert the customer-address link table and return each pair with its previous status."""

    def run_initial_load(loader: Loader) -> None:
        loader.load_masters(CUSTOMERS, ADDRESSES)
        loader.load_link()

    loader = open_loader_or_bootstrap(
        spark, source_dir, warehouse_dir, run_initial_load, cutoff
    )
    return _run_and_diff(loader.load_link, loader.warehouse, DIM_CUST_ADD).select(
        *DIM_CUST_ADD.columns,
        col(stored_column_name("status_id_bk")).alias("previous_status_id"),
        "outcome",
    )


def dim_book_author_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Upsert the book-author bridge table and return each row with its previous weight."""

    def run_initial_load(loader: Loader) -> None:
        loader.load_masters(BOOKS, AUTHORS)
        loader.load_bridge()

    loader = open_loader_or_bootstrap(
        spark, source_dir, warehouse_dir, run_initial_load, cutoff
    )
    return _run_and_diff(loader.load_bridge, loader.warehouse, DIM_BOOK_AUTHOR).select(
        *("book_author_pk", "book_bk", "author_bk", "weighting_factor"),
        col(stored_column_name("weighting_factor")).alias("previous_weight"),
        *("dwh_insert_date", "outcome"),
    )


def fact_order_line_incremental(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Apply the change log to the sales fact's dimensions, then append the missing order lines.

    Appended lines have ``load_run`` 2 and the updated shipping costs. They include older lines
    with late-arriving dimension rows.
    """
    loader = open_loader_or_bootstrap(
        spark, source_dir, warehouse_dir, load_sales, cutoff, with_changes=True
    )
    load_run = _load_run_column(loader.warehouse, FACT_ORDER_LINE)
    loader.load_masters(*ORDER_LINE_PARENTS)
    loader.load_order_lines()
    lines = loader.warehouse.read(FACT_ORDER_LINE)
    return loader.warehouse.follow(
        lines, "fk_ship_method", DIM_SHIP_METHOD, "method_id_bk"
    ).select(
        *("sales_order_pk", "order_line_bk", "order_id_bk", "method_id_bk", "fk_date"),
        *("price", "ship_method_cost", "total_price", load_run),
    )


def life_cycle_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Populate unset milestones in the order snapshot and insert new orders with ``load_run`` 2."""
    loader = open_loader_or_bootstrap(
        spark, source_dir, warehouse_dir, load_snapshot, cutoff
    )
    load_run = _load_run_column(loader.warehouse, FACT_ORDER_LIFE_CYCLE)
    loader.load_life_cycle()
    return life_cycle_with_source_ids(loader.warehouse).select("*", load_run)


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Refresh each table, applying the change log, and count inserted, updated and unchanged rows."""
    loader = open_loader_or_bootstrap(
        spark, source_dir, warehouse_dir, Loader.load_all, cutoff, with_changes=True
    )
    previous_versions = {
        table: loader.warehouse.storage(table).version() for table in DIMENSIONS + FACTS
    }
    loader.load_all()
    return union_table_summaries(
        previous_versions,
        lambda table: count_changes(loader.warehouse, table, previous_versions[table]),
    )


def count_changes(
    warehouse: Warehouse, table: TableSpec, since_version: Version
) -> DataFrame:
    """Count a table's ``inserted``, ``updated`` and ``unchanged`` rows since an earlier version.

    Only removed and added files are compared, so an append needs no join.
    """
    retained, removed, added = warehouse.difference(table, since_version)
    diff = compare_versions(removed, added, table).select("outcome")
    outcomes = ("inserted", "updated", "unchanged")
    return diff.union(retained.select(lit("unchanged"))).agg(
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in outcomes)
    )


def load_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load both fact tables twice as a dry run and count the rows each run adds.

    The load is idempotent, so the second run adds nothing.
    """
    loader = open_loader(spark, source_dir)
    load_parent_dimensions(loader, ORDER_LINE_PARENTS)
    loader.load_facts()
    first_run_counts = _summarize_date_keys(loader.warehouse).select(
        "load_step", col("rows").alias("first_run_rows")
    )
    loader.load_facts()
    return first_run_counts.join(
        _summarize_date_keys(loader.warehouse), "load_step"
    ).select(
        *("load_step", "first_run_rows"),
        (col("rows") - col("first_run_rows")).alias("second_run_rows"),
        *("first_date", "last_date"),
    )


def calendar_extension_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    last: date | None = None,
) -> DataFrame:
    """Extend the calendar and count the backfilled order lines and milestones per added date.

    ``last`` is the new end date. It defaults to the end of the year after the current end date.
    """

    def run_initial_load(loader: Loader) -> None:
        load_parent_dimensions(loader, ORDER_LINE_PARENTS)
        loader.load_facts()

    loader = open_loader_or_bootstrap(
        spark, source_dir, warehouse_dir, run_initial_load
    )
    warehouse = loader.warehouse
    current_end = loader.warehouse.calendar.last
    extension = Period(
        current_end + timedelta(days=1), last or date(current_end.year + 1, 12, 31)
    )
    loader.load_calendars(extension)
    loader.load_facts()

    dates = warehouse.read(DIM_DATE).select("date_sk")
    lines = warehouse.read(FACT_ORDER_LINE, extension).selectExpr(
        "fk_date AS date_sk", "total_price"
    )
    milestones = warehouse.read(FACT_ORDER_LIFE_CYCLE).select(
        explode_records(
            {"date_sk": col(m.date_key), "opens": lit(m is RECEIVED)}
            for m in MILESTONES
        )
    )
    return (
        dates.unionByName(lines, allowMissingColumns=True)
        .unionByName(milestones, allowMissingColumns=True)
        .filter(col("date_sk").between(*extension.date_keys))
        .groupBy("date_sk")
        .agg(
            count("total_price").alias("lines_added"),
            money_sum("total_price").alias("revenue_added"),
            count_if("opens").alias("orders_opened"),
            count_if(~col("opens")).alias("milestones_filled"),
        )
    )


def assign_surrogate_keys(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Assign sequential surrogate keys by order id to orders before ``cutoff``, then to the rest."""
    orders = Sources.from_files(spark, source_dir)["cust_order"]
    warehouse = Warehouse.create(spark, tables=[ORDER_KEYS])
    for run_number, run_orders in enumerate(
        [orders.filter(col("order_date") < cutoff), orders], start=1
    ):
        batch = run_orders.select("order_id", lit(run_number).alias("load_run"))
        changes = get_write_once_changes(
            warehouse.read(ORDER_KEYS), batch, ORDER_KEYS, [["load_run"]]
        )
        warehouse.save(ORDER_KEYS, changes)
    return warehouse.read(ORDER_KEYS).select("order_id", "order_key", "load_run")


def _run_and_diff(
    step: Callable[[], None], warehouse: Warehouse, table: TableSpec
) -> DataFrame:
    before = warehouse.read(table)
    step()
    return compare_versions(before, warehouse.read(table), table)


def _apply_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    master: MasterDimension,
) -> DataFrame:
    def load_master(loader: Loader) -> None:
        loader.load_masters(master)

    loader = open_loader_or_bootstrap(
        spark, source_dir, warehouse_dir, load_master, with_changes=True
    )
    return _run_and_diff(partial(load_master, loader), loader.warehouse, master.table)


def _load_run_column(warehouse: Warehouse, table: TableSpec) -> Column:
    """Build the ``load_run`` column: 1 for rows already stored and 2 for rows added later.

    Relies on surrogate keys increasing monotonically.
    """
    is_stored = col(table.primary_key) <= warehouse.last_key(table)
    return when(is_stored, 1).otherwise(2).alias("load_run")


def _summarize_date_keys(warehouse: Warehouse) -> DataFrame:
    """Return the row count and date key range for the order lines and for each milestone."""

    def summarize_table(
        table: TableSpec, date_key_by_step: dict[str, str]
    ) -> DataFrame:
        step_stats = (
            struct(
                lit(step).alias("load_step"),
                count(key).alias("rows"),
                F.min(key).alias("first_date"),
                F.max(key).alias("last_date"),
            )
            for step, key in date_key_by_step.items()
        )
        return (
            warehouse.read(table)
            .agg(array(*step_stats).alias("steps"))
            .select(inline("steps"))
        )

    milestone_date_keys = {
        milestone.stem: milestone.date_key for milestone in MILESTONES
    }
    line_summary = summarize_table(FACT_ORDER_LINE, {"order_line": "fk_date"})
    return line_summary.union(
        summarize_table(FACT_ORDER_LIFE_CYCLE, milestone_date_keys)
    )
