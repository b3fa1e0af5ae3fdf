"""Jobs that create, load or cluster multiple tables and return a summary of the stored data.

As in ``table_loads``, omitting the warehouse location performs a dry run in a scratch directory.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from starmart.functions.dates import key_to_month
from starmart.functions.measures import MONEY_TOTAL_TYPE, money_sum
from starmart.model.milestones import MILESTONES
from starmart.model.period import Period
from starmart.model.spec import TableSpec
from starmart.model.tables import (
    DIM_ADDRESS,
    DIM_AUTHOR,
    DIM_BOOK,
    DIM_BOOK_AUTHOR,
    DIM_CUST_ADD,
    DIM_CUSTOMER,
    DIM_SHIP_METHOD,
    DIMENSIONS,
    FACT_ORDER_LIFE_CYCLE,
    FACT_ORDER_LINE,
    FACTS,
    TABLES,
)
from starmart.operators.conform import union_all
from starmart.operators.merge import get_type1_changes
from starmart.operators.screening import REASON
from starmart.plans.changes import AppliedChanges
from starmart.plans.dimensions import (
    MASTERS,
    MISSING_LOOKUP,
    SHIP_METHODS,
    MasterDimension,
)
from starmart.plans.links import LINKS
from starmart.plans.table_loads import open_loader
from starmart.session import run_concurrently
from starmart.storage.admission import ConstraintError
from starmart.storage.catalog import quote_identifier
from starmart.storage.quarantine import Quarantine
from starmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# The column summed for each table's control total, used with the row count for reconciliation.
CONTROL_COLUMNS = {
    DIM_SHIP_METHOD: "cost",
    DIM_BOOK_AUTHOR: "weighting_factor",
    FACT_ORDER_LINE: "total_price",
}

# Control expressions for the other mutable tables, chosen so that most updates change the total.
CONTROL_AMOUNTS = {
    DIM_ADDRESS: "length(city)",
    DIM_CUSTOMER: "length(email)",
    DIM_CUST_ADD: "length(address_status)",
    DIM_AUTHOR: "length(author_name)",
    DIM_BOOK: "length(title)",
    FACT_ORDER_LIFE_CYCLE: " + ".join(
        f"int({m.date_key} IS NOT NULL)" for m in MILESTONES
    ),
}


def union_table_summaries(
    tables: Iterable[TableSpec], summarize: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    """Union per-table summaries, adding ``table_name`` as the first column."""
    return union_all(
        summarize(t).selectExpr(f"'{t.name}' AS table_name", "*") for t in tables
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute each stored table's row count and the sum of its control column, if any."""

    def compute_totals(table: TableSpec) -> DataFrame:
        column = CONTROL_COLUMNS.get(table)
        total = money_sum(column) if column else lit(None).cast(MONEY_TOTAL_TYPE)
        return warehouse.read(table).agg(
            count("*").alias("row_count"), total.alias("control_total")
        )

    return union_table_summaries(TABLES, compute_totals)


def compute_database_totals(spark: SparkSession, database: str) -> DataFrame:
    """Compute each table's row count and control total as currently visible through the catalog."""

    def compute_totals(table: TableSpec) -> DataFrame:
        control_expr = (CONTROL_COLUMNS | CONTROL_AMOUNTS).get(table)
        total_expr = f"zeroifnull(sum({control_expr}))" if control_expr else "NULL"
        return spark.sql(
            f"SELECT count(*) AS row_count, CAST({total_expr} AS {MONEY_TOTAL_TYPE}) AS control_total "
            f"FROM {quote_identifier(database)}.{table.name}"
        )

    return union_table_summaries(TABLES, compute_totals)


def load_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    calendar: Period | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create the warehouse and database if needed, load all tables, and return control totals."""
    loader = open_loader(spark, source_dir, warehouse_dir)
    if database:
        loader.warehouse.register_database(database)
    loader.load_all(calendar)
    return compute_control_totals(loader.warehouse)


def resume_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    calendar: Period | None = None,
) -> DataFrame:
    """Resume an interrupted load and report whether existing rows were preserved.

    This reruns the same load or refresh, which is idempotent: incomplete writes were never
    committed, and merges into completed tables are no-ops. Returns each table's row counts before
    and after, and the number of existing primary keys that changed or were removed.
    """
    loader = open_loader(spark, source_dir, warehouse_dir)
    tables_before_resume = {table: loader.warehouse.read(table) for table in TABLES}
    loader.resume(calendar)

    def compare_keys(table: TableSpec) -> DataFrame:
        before = tables_before_resume[table].selectExpr(
            *table.grain, f"{table.primary_key} AS old"
        )
        after = loader.warehouse.read(table).selectExpr(
            *table.grain, f"{table.primary_key} AS new"
        )
        return before.join(after, list(table.grain), "full").selectExpr(
            "count(old) AS rows_at_stop",
            "count(new) AS rows_at_end",
            "count_if(old IS NOT NULL AND old IS DISTINCT FROM new) AS keys_changed",
        )

    return union_table_summaries(TABLES, compare_keys)


def create_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create a warehouse and its catalog database, and return each table's keys and row count.

    Loads the shipping methods and then reruns the setup, as a redeployment would, to confirm
    that existing rows are preserved. The summary is read from the catalog.
    """
    loader = open_loader(spark, source_dir, warehouse_dir)
    loader.warehouse.register_database(database)
    loader.load_masters(SHIP_METHODS)
    database = Warehouse.create(spark, loader.warehouse.location).register_database()

    def describe_table(table: TableSpec) -> DataFrame:
        qualified_name = f"{quote_identifier(database)}.{table.name}"
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect())
        return spark.table(qualified_name).agg(
            lit(properties["primary_key"]).alias("primary_key"),
            lit(sum(key.startswith("foreign_key.") for key in properties)).alias(
                "foreign_keys"
            ),
            count("*").alias("row_count"),
        )

    return union_table_summaries(TABLES, describe_table)


def load_dimensions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the seven dimension tables and return a row count reconciliation.

    Each source row is rejected, loaded, or merged into another row with the same ID pair. Counts
    are read separately from the source, the quarantine and the target table, so reconciling them
    is an independent check.
    """
    loader = open_loader(spark, source_dir, warehouse_dir)
    sources = loader.sources
    warehouse = loader.warehouse
    loader.load_masters(*MASTERS)
    run_concurrently(spark, loader.load_link, loader.load_bridge)
    source_by_table = {spec.table: spec.source for spec in MASTERS + LINKS}
    links_by_table = {link.table: link for link in LINKS}

    def to_metric_rows(df: DataFrame, metric: str, count_expr: str = "1L") -> DataFrame:
        return df.selectExpr(f"'{metric}' AS kind", f"{count_expr} AS amount")

    def build_table_metrics(table: TableSpec) -> DataFrame:
        source = sources[source_by_table[table]]
        rejected = Quarantine(warehouse, table, source_by_table[table]).read(
            loader.batch
        )
        metric_dfs = [
            to_metric_rows(source, "source_rows"),
            to_metric_rows(
                rejected,
                "rejected_rows",
                count_expr="row_count" if table in links_by_table else "1L",
            ),
            to_metric_rows(warehouse.read(table), "loaded_rows"),
        ]
        if link := links_by_table.get(table):
            pairs = link.screen(sources, warehouse).accepted().groupBy(link.pair)
            metric_dfs.append(
                to_metric_rows(
                    pairs.agg(F.sum("row_count").alias("n")), "merged_rows", "n - 1"
                )
            )
        return union_all(
            [
                *metric_dfs,
                to_metric_rows(spark.range(1, numPartitions=1), "source_rows", "0L"),
            ]
        )

    metrics = ("source_rows", "rejected_rows", "merged_rows", "loaded_rows")
    totals = (
        expr(f"sum(if(kind = '{metric}', amount, 0))").alias(metric)
        for metric in metrics
    )
    return (
        union_table_summaries(DIMENSIONS, build_table_metrics)
        .groupBy("table_name")
        .agg(*totals)
    )


def strict_dimension_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each of the five master dimensions atomically, without quarantining invalid rows.

    Every row whose lookups resolve is a load candidate, and one constraint violation rejects the
    table's entire batch. Failures are logged with their violations and do not block other tables.
    """
    loader = open_loader(spark, source_dir, warehouse_dir)
    warehouse = loader.warehouse

    def load_dimension(master: MasterDimension) -> DataFrame:
        table = master.table
        labelled = master.screen(loader.sources).labelled()
        candidates = labelled.filter(~col(REASON).eqNullSafe(MISSING_LOOKUP))
        incoming = AppliedChanges(warehouse, master).unedited(master.shape(candidates))
        try:
            warehouse.save(
                table, get_type1_changes(warehouse.read(table), incoming, table)
            )
        except ConstraintError as error:
            log.warning("%s", error)
        return candidates.agg(
            lit(table.name).alias("table_name"),
            count("*").alias("candidate_rows"),
            count(REASON).alias("violating_rows"),
            lit(warehouse.read(table).count()).cast("bigint").alias("stored_rows"),
        )

    return union_all(
        run_concurrently(
            spark, *(partial(load_dimension, master) for master in MASTERS)
        )
    )


def recluster(warehouse: Warehouse) -> None:
    """Recluster every dimension and fact table to speed up lookups by business key."""
    run_concurrently(
        warehouse.spark, *(partial(warehouse.recluster, t) for t in DIMENSIONS + FACTS)
    )


def cluster_warehouse_tables(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster a warehouse for lookups, loading it first if new, and return its key range summary."""
    loader = open_loader(spark, source_dir, warehouse_dir)
    if not loader.warehouse.has_calendar():
        loader.load_all()
    recluster(loader.warehouse)
    return summarize_key_ranges(loader.warehouse)


def summarize_key_ranges(warehouse: Warehouse) -> DataFrame:
    """Return row count, distinct lookup key count and key range per dimension and sales month."""

    def compute_key_stats(table: TableSpec) -> DataFrame:
        key, df = table.lookup_key, warehouse.read(table)
        aggregations: list[Column] = [
            count("*").alias("row_count"),
            count_distinct(key).alias("key_count"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
        ]
        if table.dated_by:
            return df.groupBy(key_to_month(table.dated_by).alias("order_month")).agg(
                *aggregations
            )
        return df.agg(lit(0).alias("order_month"), *aggregations)

    return union_table_summaries((*DIMENSIONS, FACT_ORDER_LINE), compute_key_stats)
