"""Rows that the loads reject, with their rejection reasons.

The quarantine jobs validate the sources with the same rules as the loads but write only the
rejected rows, so an extract can be reviewed before it is loaded. If the warehouse is already
loaded, they validate against its dimensions and calendar and skip the order lines it contains.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, isnull, lit, when

from starmart.functions.dates import is_in_period
from starmart.model.milestones import RECEIVED, STATUS_IDS
from starmart.model.spec import TableSpec
from starmart.model.tables import FACT_ORDER_LIFE_CYCLE, FACT_ORDER_LINE
from starmart.operators.conform import union_all
from starmart.operators.screening import REASON, ValidatedRows
from starmart.plans import facts
from starmart.plans.dimensions import MASTERS, MasterDimension
from starmart.plans.links import LINKS, LinkSpec
from starmart.plans.loader import Loader
from starmart.plans.table_loads import open_loader
from starmart.plans.view import SourceView
from starmart.session import run_concurrently
from starmart.sources.schemas import id_column
from starmart.sources.tables import Sources
from starmart.storage.quarantine import BATCH, Quarantine
from starmart.storage.star import StarSchema


def rejected_dimension_rows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine master rows that fail dimension validation and return their business keys."""
    run = open_loader(spark, source_dir, warehouse_dir)

    def quarantine_rejects(master: MasterDimension) -> DataFrame:
        rejected = master.screen(run.sources).rejected()
        return _quarantine_rows(run, master.table, master.source, rejected).selectExpr(
            f"'{master.table.name}' AS table_name",
            f"{id_column(master.source)} AS business_key",
            REASON,
        )

    return union_all(
        run_concurrently(
            spark, *(partial(quarantine_rejects, master) for master in MASTERS)
        )
    )


def rejected_link_rows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid customer-address and book-author rows and count them by key pair."""
    run = open_loader(spark, source_dir, warehouse_dir)
    star = _get_reference_star(run)

    def quarantine_rejects(link: LinkSpec) -> DataFrame:
        rejected = _quarantine_rows(
            run, link.table, link.source, link.screen(run.sources, star).rejected()
        )
        counts = rejected.groupBy(lit(link.table.name), *link.pair, REASON).sum(
            "row_count"
        )
        return counts.toDF("table_name", "key_1", "key_2", REASON, "row_count")

    return union_all(
        run_concurrently(spark, *(partial(quarantine_rejects, link) for link in LINKS))
    )


def rejected_order_lines(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the order lines that fail validation for the sales fact table."""
    run = open_loader(spark, source_dir, warehouse_dir)
    validated = facts.screen_lines(
        run.unloaded_lines(), run.sources["cust_order"], _get_reference_star(run)
    )
    return _quarantine_rows(run, FACT_ORDER_LINE, "order_line", validated.rejected())


def rejected_status_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the status events that cannot set a milestone."""
    run = open_loader(spark, source_dir, warehouse_dir)
    history = run.sources["order_history"]
    orders = run.sources["cust_order"]
    rejected = facts.get_rejected_events(history, orders, _get_reference_star(run))
    return _quarantine_rows(run, FACT_ORDER_LIFE_CYCLE, "order_history", rejected)


def orders_without_life_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders excluded from the snapshot, with the reason and the count of blocked events."""
    sources = Sources.from_files(spark, source_dir)
    view = SourceView(sources)
    history = sources["order_history"].filter(col("status_id").isin(STATUS_IDS))
    is_received = col("status_id") == RECEIVED.status_id
    is_in_calendar = is_in_period("status_date", view.calendar)
    event_counts = history.groupBy("order_id").agg(
        count_if(is_received).alias("receipts"),
        count_if(is_received & is_in_calendar).alias("dated_receipts"),
        count_distinct(when(~is_received & is_in_calendar, col("history_id"))).alias(
            "waiting"
        ),
    )
    orders = facts.with_order_keys(sources["cust_order"], view).join(
        event_counts, "order_id", "left"
    )
    rejection_rules = {
        "no_customer": isnull("fk_customer"),
        "no_ship_method": isnull("fk_shipping_method"),
        "never_received": col("receipts") == 0,
        "no_date": col("dated_receipts") == 0,
    }
    rejected = ValidatedRows(
        orders.fillna(0, event_counts.columns[1:]), rejection_rules
    ).rejected()
    return rejected.selectExpr("order_id", REASON, "waiting AS waiting_events")


def _get_reference_star(run: Loader) -> StarSchema:
    """Return the warehouse if it is loaded, otherwise a view of what an initial load would store."""
    return run.warehouse if run.warehouse.has_calendar() else SourceView(run.sources)


def _quarantine_rows(
    run: Loader, table: TableSpec, source: str, rejected: DataFrame
) -> DataFrame:
    """Write rejected rows to the quarantine table and read back the current batch."""
    quarantine = Quarantine(run.warehouse, table, source)
    quarantine.add(rejected, run.batch)
    return quarantine.read(run.batch).drop(BATCH)
