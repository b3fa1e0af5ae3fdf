"""Warehouse audits: key constraints, completeness, and side effects of the load rules.

Audits that take a ``location`` run against a stored warehouse or source extracts, like reports.
Audits that take a ``warehouse_dir`` inspect that warehouse without modifying its tables, or fall
back to running a trial load of the sources and inspecting the result.
"""

from __future__ import annotations

import logging
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
    when,
    zeroifnull,
)

from starmart.functions.columns import any_of, first_match, explode_records
from starmart.functions.dates import keys_to_seconds, month_key
from starmart.functions.life_cycle import reached
from starmart.functions.measures import WEIGHTED_TOTAL_TYPE, equal_weight, money_sum
from starmart.model.milestones import (
    CANCELLED,
    DELIVERED,
    MILESTONES,
    OPEN_MILESTONES,
    RECEIVED,
    RETURNED,
)
from starmart.model.spec import TableSpec
from starmart.model.tables import (
    DIM_BOOK,
    DIM_BOOK_AUTHOR,
    DIMENSIONS,
    FACT_ORDER_LIFE_CYCLE,
    FACT_ORDER_LINE,
    FACTS,
    MONEY_TYPE,
)
from starmart.operators.conform import union_all
from starmart.operators.constraints import (
    count_by,
    declared_parents,
    reference_usage,
    find_violations,
)
from starmart.operators.joins import semi_join, anti_join, look_up
from starmart.operators.merge import compare_versions, stored_column_name
from starmart.operators.tasks import estimate_task_count
from starmart.plans.dimensions import BOOKS
from starmart.plans.loader import Loader
from starmart.plans.refreshes import CUTOFF
from starmart.plans.table_loads import (
    load_sales,
    load_snapshot,
    open_loader_or_bootstrap,
)
from starmart.plans.view import Location, SourceView, open_star
from starmart.plans.warehouse_loads import union_table_summaries
from starmart.reports.authors import revenue_per_book
from starmart.reports.fulfilment import with_shipping_method
from starmart.reports.measures import units
from starmart.sources.tables import Sources
from starmart.storage.published import VersionedTable
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def audit_warehouse_keys(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return a warehouse's key constraint summary and write violations to ``offending_rows``."""
    warehouse = open_loader_or_bootstrap(
        spark, source_dir, warehouse_dir, Loader.load_all
    ).warehouse
    summary = materialize(summarize_key_constraints(warehouse))
    report = offending_rows(warehouse)
    if (
        violated_keys := summary.filter("violations > 0")
        .select("table_name", "column_name")
        .collect()
    ):
        tables = {table.name: table for table in DIMENSIONS + FACTS}
        report.replace(
            union_all(
                _find_violating_rows(warehouse, tables[t], c) for t, c in violated_keys
            )
        )
        log.warning(
            "%d key columns are violated; see the rows in %s",
            len(violated_keys),
            report.path,
        )
    elif report.version().folders:
        report.replace(report.read().limit(0))
    return summary


def offending_rows(warehouse: Warehouse) -> VersionedTable:
    """Return the table of rows (as JSON) that violated a primary or foreign key in the last audit."""
    schema = "column_name string, stored_row string, table_name string"
    return warehouse.side_table("offending_rows", schema, "table_name")


def _find_violating_rows(
    warehouse: Warehouse, table: TableSpec, column: str
) -> DataFrame:
    df = warehouse.read(table)
    if column == table.primary_key:
        duplicate_keys = count_by(df, [column]).filter("row_count > 1")
        null_key_rows = df.filter(isnull(column))
        df = semi_join(df, duplicate_keys, {column: column}).unionByName(null_key_rows)
    else:
        (foreign_key,) = (fk for fk in table.foreign_keys if fk.column == column)
        parent = warehouse.read(foreign_key.parent)
        df = anti_join(
            df.dropna(subset=column), parent, {column: foreign_key.parent_column}
        )
    violations = df.select(
        lit(column), to_json(struct(*table.columns)), lit(table.name)
    )
    return violations.toDF("column_name", "stored_row", "table_name")


def summarize_key_constraints(warehouse: Warehouse) -> DataFrame:
    """Count non-null rows, distinct values and violating rows for each primary and foreign key."""

    def count_key_values(table: TableSpec) -> DataFrame:
        df, pk = warehouse.read(table), table.primary_key
        key_columns = [pk, *(fk.column for fk in table.foreign_keys)]
        declared_keys = warehouse.spark.range(1, numPartitions=1).select(
            explode(lit(key_columns))
        )
        # Almost every key is unique, so partial aggregation before the shuffle would not help.
        num_partitions = estimate_task_count(
            warehouse.spark, warehouse.key_range(table).size
        )
        count_dfs = [
            declared_keys.selectExpr("col", "bigint(NULL)", "0L", "false"),
            count_by(df.repartition(num_partitions, pk), [pk]).selectExpr(
                f"'{pk}'", pk, "row_count", f"{pk} IS NULL OR row_count > 1"
            ),
        ]
        if table.foreign_keys:
            references = reference_usage(
                df, declared_parents(table.foreign_keys, warehouse.read)
            )
            count_dfs.append(
                references.selectExpr("column_name", "id", "row_count", "NOT found")
            )
        key_counts = union_all(
            counts.toDF("column_name", "id", "row_count", "broken")
            for counts in count_dfs
        )
        return key_counts.selectExpr(
            "*", f"if(column_name = '{pk}', 'primary', 'foreign') key_kind"
        )

    return (
        union_table_summaries(DIMENSIONS + FACTS, count_key_values)
        .groupBy("table_name", "column_name", "key_kind")
        .agg(
            expr("sum(if(id IS NULL, 0, row_count))").alias("filled_rows"),
            count("id").alias("distinct_values"),
            expr("sum(if(broken, row_count, 0))").alias("violations"),
        )
    )


def find_key_violations(warehouse: Warehouse) -> DataFrame:
    """Return every stored key that violates a constraint; empty if the warehouse is valid."""
    return union_table_summaries(
        DIMENSIONS + FACTS,
        lambda t: find_violations(warehouse.read(t), t, warehouse.read),
    )


def reconcile_source_to_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Break down source lines and prices by order month into duplicate, loaded and rejected.

    Loaded totals come from the stored fact table. Lines without a dated order fall in month 0.
    """
    loader = open_loader_or_bootstrap(spark, source_dir, warehouse_dir, load_sales)
    sources = loader.sources
    warehouse = loader.warehouse
    lines = look_up(
        sources["order_line"]
        .groupBy("order_id", "line_id")
        .agg(count("*").alias("deliveries"), first("price").alias("price")),
        warehouse.read(FACT_ORDER_LINE),
        on={"order_id": "order_id_bk", "line_id": "order_line_bk"},
        take={"stored_price": "price"},
        keep_misses=True,
    )
    is_rejected = isnull("stored_price")
    return (
        lines.join(sources["cust_order"], "order_id", "left")
        .groupBy(zeroifnull(month_key("order_date")).alias("order_month"))
        .agg(
            F.sum("deliveries").alias("source_rows"),
            F.sum(col("deliveries") - 1).alias("copy_rows"),
            count("stored_price").alias("loaded_lines"),
            count_if(is_rejected).alias("rejected_lines"),
            money_sum("price").alias("source_price"),
            money_sum("stored_price").alias("loaded_price"),
            money_sum(when(is_rejected, col("price"))).alias("rejected_price"),
        )
    )


def reconcile_facts(spark: SparkSession, location: Location) -> DataFrame:
    """Return orders that appear in only one fact table or whose order and received dates differ."""
    star = open_star(spark, location)
    order_sales = (
        star.read(FACT_ORDER_LINE)
        .groupBy(col("order_id_bk").alias("order_id"))
        .agg(F.min("fk_date").alias("line_date"), units())
    )
    received_orders = star.read(FACT_ORDER_LIFE_CYCLE).selectExpr(
        "order_bk AS order_id", f"{RECEIVED.date_key} AS received_date"
    )
    finding = first_match(
        [
            (isnull("received_date"), "lines_only"),
            (isnull("line_date"), "life_cycle_only"),
            (expr("line_date != received_date"), "date_differs"),
        ]
    )
    return (
        order_sales.join(received_orders, "order_id", "full")
        .select(
            "order_id", finding.alias("finding"), "line_date", "received_date", "units"
        )
        .filter("finding IS NOT NULL")
        .fillna(0, ["units"])
    )


def bridge_weight_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Report the revenue gap caused by rounded weights and authorless books, by author count.

    Each book uses its stored weights. If books with the same author count have different weights,
    ``weight_sum`` comes from the book that deviates most from what a load would store.
    """
    star = open_star(spark, location)
    book_weights = star.read(DIM_BOOK_AUTHOR).groupBy("book_key_fk")
    book_weights = book_weights.agg(
        count("*").alias("authors"), F.sum("weighting_factor").alias("stored")
    )
    weight_sum = zeroifnull("stored").cast(MONEY_TYPE)
    deviation = F.abs(weight_sum - zeroifnull(equal_weight("authors") * col("authors")))
    by_author_count = (
        star.read(DIM_BOOK)
        .selectExpr("book_key_pk AS book_key_fk")
        .join(book_weights, "book_key_fk", "left")
        .join(revenue_per_book(star), "book_key_fk", "left")
        .groupBy(zeroifnull("authors").cast("int").alias("author_count"))
        .agg(
            count("*").alias("books"),
            max_by(weight_sum, struct(deviation, weight_sum)).alias("weight_sum"),
            money_sum("total_revenue").alias("total_revenue"),
            zeroifnull(F.sum(col("total_revenue") * weight_sum)).alias("attributed"),
        )
    )
    return by_author_count.select(
        *by_author_count.columns[:-1],
        col("attributed").cast(WEIGHTED_TOTAL_TYPE).alias("attributed_revenue"),
        expr("attributed - total_revenue")
        .cast(WEIGHTED_TOTAL_TYPE)
        .alias("revenue_gap"),
    )


def milestone_order_anomalies(spark: SparkSession, location: Location) -> DataFrame:
    """Return orders with inconsistent milestones, one row per order and anomaly."""
    star = open_star(spark, location)
    orders = star.read(FACT_ORDER_LIFE_CYCLE).withColumns(
        {milestone.stem: keys_to_seconds(*milestone.keys) for milestone in MILESTONES}
    )
    ordered_pairs = [
        *combinations((*OPEN_MILESTONES, DELIVERED, RETURNED), 2),
        (RECEIVED, CANCELLED),
    ]
    rules = {
        "out_of_order": any_of(
            col(later.stem) < col(earlier.stem) for earlier, later in ordered_pairs
        ),
        "cancelled_and_delivered": reached(CANCELLED) & reached(DELIVERED),
        "returned_undelivered": reached(RETURNED) & ~reached(DELIVERED),
    }
    anomaly_names = array(*(when(condition, name) for name, condition in rules.items()))
    anomalies = orders.withColumn("anomaly", explode(anomaly_names)).filter(
        "anomaly IS NOT NULL"
    )
    return with_shipping_method(anomalies, star).selectExpr(
        "order_bk AS order_id", "anomaly", "method_id"
    )


def life_cycle_drift(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Return stored milestones that a rebuild would change because an earlier event arrived late.

    A trial load includes only the history recorded before ``cutoff``.
    """
    loader = open_loader_or_bootstrap(
        spark, source_dir, warehouse_dir, load_snapshot, cutoff
    )
    table = FACT_ORDER_LIFE_CYCLE
    warehouse = loader.warehouse
    rebuilt = SourceView(loader.sources, warehouse.calendar).read(table)
    milestones = explode_records(
        {
            "status_id": lit(milestone.status_id),
            "stored_date": col(stored_column_name(milestone.date_key)),
            "stored_time": col(stored_column_name(milestone.time_key)),
            "rebuilt_date": col(milestone.date_key),
            "rebuilt_time": col(milestone.time_key),
        }
        for milestone in MILESTONES
    )
    return (
        compare_versions(warehouse.read(table), rebuilt, table)
        .select(col("order_bk").alias("order_id"), milestones)
        .filter("stored_date IS NOT NULL")
        .filter("NOT (stored_date <=> rebuilt_date AND stored_time <=> rebuilt_time)")
    )


def publisher_sales_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how pending book changes would move historical revenue between publishers.

    The book dimension is SCD Type 1, so all of a book's sales are reassigned to its new publisher.
    """
    sources = Sources.from_files(spark, source_dir)
    view = SourceView(sources)
    books = view.follow(
        revenue_per_book(view),
        "book_key_fk",
        DIM_BOOK,
        "book_id_bk",
        old="publisher_id",
    )
    books = look_up(
        books,
        BOOKS.rows(sources, with_changes=True),
        on={"book_id_bk": "book_id_bk"},
        take={"new": "publisher_id"},
    )
    unpivoted = books.selectExpr(
        "stack(2, old, false, new, true) AS (publisher_id, is_new)",
        "old != new AS moved",
        "total_revenue",
    )
    measure_filters = {
        "revenue_before": "NOT is_new",
        "moved_out": "moved AND NOT is_new",
        "moved_in": "moved AND is_new",
        "revenue_after": "is_new",
    }
    return unpivoted.groupBy("publisher_id").agg(
        *(
            money_sum(when(expr(condition), col("total_revenue"))).alias(name)
            for name, condition in measure_filters.items()
        )
    )
