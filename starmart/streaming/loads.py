"""Streaming loads into facts and dimensions. Each job treats its other sources as static."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import split_datetime_key
from starmart.model.milestones import MILESTONES, Milestone
from starmart.model.tables import FACT_ORDER_LIFE_CYCLE
from starmart.operators.merge import get_type1_changes, stored_column_name
from starmart.plans import facts
from starmart.plans.changes import AppliedChanges
from starmart.plans.dimensions import MasterDimension
from starmart.plans.loader import Loader
from starmart.session import run_concurrently
from starmart.sources.schemas import id_column
from starmart.sources.tables import Sources
from starmart.storage.ledger import ENTRY, Ledger
from starmart.storage.quarantine import Quarantine
from starmart.storage.scratch import Workspace
from starmart.storage.warehouse import Warehouse
from starmart.streaming.feeds import start_merge_stream
from starmart.streaming.surroundings import surroundings_of


def stream_order_lines(
    lines: DataFrame,
    sources: Sources,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append ``order_line`` rows to the sales fact exactly once and quarantine invalid rows."""

    def merge_batch(batch: DataFrame, batch_label: str) -> None:
        with surroundings_of(batch, sources["cust_order"], warehouse) as batch_star:
            batch_sources = sources.replacing(
                order_line=batch, cust_order=batch_star.orders
            )
            Loader(batch_sources, warehouse, batch=batch_label).load_order_lines(
                batch_star
            )

    return start_merge_stream(
        lines, "order_line", warehouse, "order_lines", merge_batch, interval
    )


def stream_master_changes(
    changes: DataFrame,
    master: MasterDimension,
    sources: Sources,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply ``source_change`` rows, which may arrive out of order, to one master dimension.

    A late change never overwrites a newer one, whether applied by a stream or a batch load.
    """
    table = master.table
    job_name = f"{master.source}_changes"
    change_log = AppliedChanges(warehouse, master)
    join_keys = {table.lookup_key: id_column(master.source)}
    quarantine = Quarantine(warehouse, table, "source_change")

    def apply_changes(valid_df: DataFrame) -> None:
        with Workspace(warehouse.spark) as scratch:
            incoming_df = scratch.materialize(valid_df)
            change_log.record(incoming_df)
            stored_df = warehouse.read_near(table, incoming_df, join_keys)
            warehouse.save(
                table,
                get_type1_changes(
                    stored_df, change_log.rows(sources, incoming_df), table
                ),
            )

    def merge_batch(batch: DataFrame, batch_label: str) -> None:
        validation = master.screen_changes(sources.replacing(source_change=batch))
        run_concurrently(
            warehouse.spark,
            partial(apply_changes, validation.accepted()),
            partial(quarantine.add, validation.rejected(), batch_label),
        )

    return start_merge_stream(
        changes, "source_change", warehouse, job_name, merge_batch, interval
    )


def stream_life_cycle(
    history: DataFrame,
    sources: Sources,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the accumulating order snapshot from a stream of ``order_history`` rows.

    A milestone is set by its first recorded event, with ties broken by earliest ``status_date``.
    These events are kept in a ledger, so any that arrive before the order's received event take
    effect when it does. If events with the same ``recorded_at`` span a batch boundary, the next
    batch can correct a milestone this stream set from them. Otherwise a milestone never changes
    once set.
    """
    table = FACT_ORDER_LIFE_CYCLE
    job_name = "life_cycle"
    schema = "order_id bigint, status_id int, recorded_at timestamp_ntz, status_date timestamp_ntz"
    ledger = Ledger(warehouse, job_name, schema, keys=["order_id"])
    overwrite_conditions = {
        milestone.date_key: _was_set_by_superseded_event(milestone)
        for milestone in MILESTONES
    }

    def merge_batch(batch: DataFrame, batch_label: str) -> None:
        incoming_df = facts.filter_events_in_calendar(batch, warehouse)
        with Workspace(warehouse.spark) as scratch:
            first_events = scratch.materialize(
                _get_first_recorded_events(ledger.about(batch).drop(ENTRY), incoming_df)
            )
            superseded_keys = facts.pivot_milestone_keys(
                first_events.filter("beaten IS NOT NULL"), "beaten", "beaten_"
            )
            milestone_keys = facts.pivot_milestone_keys(first_events).join(
                superseded_keys, "order_id", "left"
            )
            stored_df = warehouse.read_near(
                table, first_events, {"order_bk": "order_id"}
            )
            with surroundings_of(
                first_events, sources["cust_order"], warehouse
            ) as batch_star:
                fact_df = facts.build_life_cycle_batch(
                    milestone_keys, batch_star.orders, batch_star
                )
                warehouse.save(
                    table,
                    facts.life_cycle_changes(stored_df, fact_df, overwrite_conditions),
                )
            # Update the ledger last, so a retry after a crash finds the same superseded events.
            ledger.add(first_events.filter("is_new").drop("is_new", "beaten"))

    return start_merge_stream(
        history, "order_history", warehouse, job_name, merge_batch, interval
    )


def _get_first_recorded_events(
    stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the first recorded event per order and status.

    The ``beaten`` column holds the ``status_date`` of the stored event it supersedes, if any.
    """
    events = stored_df.withColumn("was_seen", lit(True)).unionByName(
        incoming_df.select(*stored_df.columns), allowMissingColumns=True
    )
    event = struct("recorded_at", "status_date")
    return (
        events.groupBy("order_id", "status_id")
        .agg(
            F.min(event).alias("now"),
            F.min(when(col("was_seen"), event)).alias("before"),
        )
        .selectExpr(
            *("order_id", "status_id", "now.*"),
            "now IS DISTINCT FROM before AS is_new",
            "if(now != before, before.status_date, NULL) AS beaten",
        )
    )


def _was_set_by_superseded_event(milestone: Milestone) -> Column:
    superseded_date, superseded_time = split_datetime_key(f"beaten_{milestone.stem}")
    stored_date, stored_time = (col(stored_column_name(key)) for key in milestone.keys)
    return (stored_date == superseded_date) & (stored_time == superseded_time)
