"""Incremental aggregates that count each row exactly once, even with late or duplicate delivery."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import (
    is_in_period,
    truncate_to_hour,
    key_to_month,
    month_key,
)
from starmart.model.milestones import STATUS_IDS
from starmart.model.period import DEFAULT_CALENDAR, Period
from starmart.plans import facts
from starmart.reports.measures import roll_up_sales, item_revenue, total_revenue, units
from starmart.storage.ledger import ENTRY, Ledger
from starmart.storage.published import VersionedTable
from starmart.storage.warehouse import MONTH, Warehouse
from starmart.streaming.feeds import start_merge_stream
from starmart.streaming.surroundings import surroundings_of

DAILY_SALES = "daily_sales"
HOURLY_STATUS_COUNTS = "hourly_status_counts"

LATE_AFTER_HOURS = 24


class RunningSummary:
    """An incrementally maintained table of sums, backed by a ledger of its input rows.

    Each batch becomes a numbered ledger entry, and the summary is committed together with the
    number of the last entry it includes. A crash between the two writes therefore cannot drop or
    double count an entry. ``month`` computes the month partition for both ledger and summary rows,
    and a batch rewrites only the affected partitions.
    """

    def __init__(
        self, totals: VersionedTable, keys: Sequence[str], month: Column, ledger: Ledger
    ) -> None:
        self._totals = totals
        self._keys = [*keys, MONTH]
        self._month = month
        self.ledger = ledger

    def read(self) -> DataFrame:
        """Read the summary as of the last completed batch."""
        return self._totals.read().drop(MONTH)

    def add(
        self, df: DataFrame, aggregate: Callable[[DataFrame, int], DataFrame]
    ) -> None:
        """Append ``df``, which must contain only new rows, to the ledger and update the totals.

        ``aggregate(pending_df, last_applied_entry)`` returns the increments for the ledger rows
        not yet included in the totals.
        """
        latest_entry = self.ledger.add(df)
        last_applied_entry = self._totals.version().marks.get(ENTRY, 0)
        pending_df = self.ledger.since(last_applied_entry)
        (months,) = pending_df.agg(collect_set(self._month)).first()
        totals = self._totals.read().filter(col(MONTH).isin(months))
        increments = aggregate(pending_df, last_applied_entry).withColumn(
            MONTH, self._month
        )
        sums = [
            F.sum(c).cast(dtype).alias(c)
            for c, dtype in totals.dtypes
            if c not in self._keys
        ]
        updated_df = (
            totals.unionByName(increments)
            .repartition(MONTH)
            .groupBy(*self._keys)
            .agg(*sums)
        )
        self._totals.replace(updated_df, {ENTRY: latest_entry}, months)


def daily_sales(warehouse: Warehouse) -> RunningSummary:
    """Return the summary of sales measures by order date and shipping method."""
    totals_schema = (
        "date_sk int, method_id bigint, units bigint, orders bigint, "
        "item_revenue decimal(20,2), total_revenue decimal(20,2)"
    )
    ledger_schema = (
        "order_id bigint, line_id bigint, date_sk int, method_id bigint, "
        "qty smallint, price decimal(10,2), total_price decimal(10,2)"
    )
    return RunningSummary(
        warehouse.side_table(DAILY_SALES, f"{totals_schema}, {MONTH} int", MONTH),
        keys=["date_sk", "method_id"],
        month=key_to_month("date_sk"),
        ledger=Ledger(
            warehouse, DAILY_SALES, ledger_schema, keys=["order_id", "line_id"]
        ),
    )


def stream_daily_sales(
    lines: DataFrame,
    orders: DataFrame,
    dimensions: Warehouse,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``daily_sales`` from incoming order lines that pass the sales fact's validation.

    A late line updates its original order date, and an order split across batches is counted once.
    Lines are validated against ``dimensions``, which may be the same as ``warehouse``.
    """
    summary = daily_sales(warehouse)

    def aggregate(pending_df: DataFrame, last_applied_entry: int) -> DataFrame:
        applied_df = summary.ledger.about(pending_df, ["order_id"]).filter(
            col(ENTRY) <= last_applied_entry
        )
        counted_orders = applied_df.select("order_id").distinct()
        order_totals = pending_df.groupBy("order_id", "date_sk", "method_id").agg(
            units(), item_revenue(), total_revenue()
        )
        flagged_df = order_totals.join(
            counted_orders.withColumn("orders", lit(0)), "order_id", "left"
        )
        return roll_up_sales(flagged_df.fillna(1, ["orders"]), "date_sk", "method_id")

    def merge_batch(batch: DataFrame, batch_label: str) -> None:
        with surroundings_of(batch, orders, dimensions) as batch_star:
            valid_df = facts.screen_lines(
                summary.ledger.unseen(batch), batch_star.orders, batch_star
            ).accepted()
            ledger_rows = valid_df.selectExpr(
                *(
                    "order_id",
                    "line_id",
                    "fk_date AS date_sk",
                    "shipping_method_id AS method_id",
                ),
                *("qty", "price", "total_price"),
            )
            summary.add(ledger_rows, aggregate)

    return start_merge_stream(
        lines, "order_line", warehouse, DAILY_SALES, merge_batch, interval
    )


def hourly_status_counts(warehouse: Warehouse) -> RunningSummary:
    """Return the summary of total events and events recorded over a day late, by hour and status."""
    totals_schema = "hour_start timestamp_ntz, status_id int, event_count bigint, late_events bigint"
    ledger_schema = (
        "history_id bigint, hour_start timestamp_ntz, status_id int, is_late boolean"
    )
    return RunningSummary(
        warehouse.side_table(
            HOURLY_STATUS_COUNTS, f"{totals_schema}, {MONTH} int", MONTH
        ),
        keys=["hour_start", "status_id"],
        month=month_key("hour_start"),
        ledger=Ledger(
            warehouse, HOURLY_STATUS_COUNTS, ledger_schema, keys=["history_id"]
        ),
    )


def stream_hourly_status_counts(
    history: DataFrame,
    warehouse: Warehouse,
    calendar: Period = DEFAULT_CALENDAR,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``hourly_status_counts`` from incoming events, without validating their order IDs."""
    summary = hourly_status_counts(warehouse)

    def aggregate(pending_df: DataFrame, last_applied_entry: int) -> DataFrame:
        return pending_df.groupBy("hour_start", "status_id").agg(
            count("*").alias("event_count"), count_if("is_late").alias("late_events")
        )

    def merge_batch(batch: DataFrame, batch_label: str) -> None:
        valid_df = batch.filter(
            col("status_id").isin(STATUS_IDS) & is_in_period("status_date", calendar)
        )
        ledger_rows = summary.ledger.unseen(valid_df).select(
            "history_id",
            truncate_to_hour("status_date").alias("hour_start"),
            "status_id",
            expr(
                f"recorded_at > status_date + INTERVAL {LATE_AFTER_HOURS} HOURS AS is_late"
            ),
        )
        summary.add(ledger_rows, aggregate)

    return start_merge_stream(
        history, "order_history", warehouse, HOURLY_STATUS_COUNTS, merge_batch, interval
    )
