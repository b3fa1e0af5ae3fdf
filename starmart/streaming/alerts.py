"""Streaming alerts for overdue orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.columns import first_match
from starmart.functions.dates import month_key
from starmart.model.milestones import MILESTONES, OPEN_MILESTONES, RECEIVED, STATUS_IDS
from starmart.operators.events import pivot_first
from starmart.storage.ledger import Ledger
from starmart.storage.published import VersionedTable
from starmart.storage.warehouse import MONTH, Warehouse
from starmart.streaming.feeds import start_merge_stream

JOB_NAME = "overdue_orders"


def overdue_orders(warehouse: Warehouse) -> VersionedTable:
    """Return the alerts table, which records each overdue order's status at its deadline."""
    schema = "order_id bigint, started_at timestamp_ntz, deadline timestamp_ntz, status_id int"
    return warehouse.side_table(JOB_NAME, schema)


def stream_overdue_orders(
    history: DataFrame,
    warehouse: Warehouse,
    days_allowed: int = 14,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit one alert per order still open ``days_allowed`` days after it was recorded as received.

    ``history`` must arrive in ``recorded_at`` order. The maximum ``recorded_at`` is the stream's
    high-water mark: a deadline has passed once a later row has been seen. Each batch evaluates only
    the deadlines between the previous high-water mark and its own, which is committed together
    with the alerts to prevent duplicates. Later events never retract an alert.
    """
    alerts = overdue_orders(warehouse)
    schema = "order_id bigint, status_id int, recorded_at timestamp_ntz"
    ledger = Ledger(warehouse, JOB_NAME, schema, keys=["order_id"])
    # Keep a copy of the received events partitioned by month, so deadline checks skip old ones.
    received_table = warehouse.side_table(
        f"ledgers/{JOB_NAME}/receipts", f"{schema}, {MONTH} int", MONTH
    )

    def merge_batch(batch: DataFrame, batch_label: str) -> None:
        (max_recorded_at,) = batch.agg(F.max("recorded_at")).first()
        if max_recorded_at is None:
            return
        events = batch.filter(isnotnull("order_id") & col("status_id").isin(STATUS_IDS))
        first_recorded_at = F.min("recorded_at").alias("recorded_at")
        events = events.groupBy("order_id", "status_id").agg(first_recorded_at)
        ledger.add(events)
        received_events = events.filter(col("status_id") == RECEIVED.status_id)
        received_table.merge_small_loads(["recorded_at"])
        received_table.append(
            received_events.withColumn(MONTH, month_key("recorded_at"))
        )
        high_water_mark = alerts.version().marks.get("clock")
        batch_end = max_recorded_at.isoformat(" ", "microseconds")
        if high_water_mark is None or batch_end > high_water_mark:
            overdue_df = _find_missed_deadlines(
                ledger, received_table.read(), high_water_mark, batch_end, days_allowed
            )
            alerts.merge_small_loads(["deadline"])
            alerts.append(overdue_df, {"clock": batch_end})

    return start_merge_stream(
        history, "order_history", warehouse, JOB_NAME, merge_batch, interval
    )


def _find_missed_deadlines(
    ledger: Ledger,
    received_events: DataFrame,
    since: str | None,
    until: str,
    days_allowed: int,
) -> DataFrame:
    """Return orders still open at their deadline, for deadlines in ``[since, until)``."""
    start, end = (
        expr(f"TIMESTAMP_NTZ '{timestamp}' - INTERVAL {days_allowed} DAYS")
        for timestamp in (since or datetime.min, until)
    )

    def is_due(received_col: str) -> Column:
        return (col(received_col) >= start) & (col(received_col) < end)

    partition_filter = col(MONTH).between(month_key(start), month_key(end))
    milestone_times = pivot_first(
        ledger.about(received_events.filter(partition_filter & is_due("recorded_at"))),
        key="order_id",
        status="status_id",
        when="recorded_at",
        columns={milestone.stem: milestone.status_id for milestone in MILESTONES},
    )
    deadline = expr(f"{RECEIVED.stem} + INTERVAL {days_allowed} DAYS")
    status = first_match(
        (col(m.stem) <= deadline, m.status_id) for m in reversed(MILESTONES)
    )
    return (
        milestone_times.filter(is_due(RECEIVED.stem))
        .select(
            "order_id",
            col(RECEIVED.stem).alias("started_at"),
            deadline.alias("deadline"),
            status.alias("status_id"),
        )
        .filter(
            col("status_id").isin(
                [milestone.status_id for milestone in OPEN_MILESTONES]
            )
        )
    )
