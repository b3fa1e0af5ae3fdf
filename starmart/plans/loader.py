"""Load the source tables into a persisted warehouse.

Every step merges into the existing data, so the same code handles the initial load, a refresh and
the restart of an interrupted load. A step that finds no new data leaves all tables unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starmart.functions.dates import is_in_period
from starmart.functions.measures import line_total
from starmart.model.milestones import MILESTONES, Milestone
from starmart.model.period import DEFAULT_CALENDAR, Period
from starmart.model.spec import TableSpec
from starmart.model.tables import (
    DIM_BOOK_AUTHOR,
    DIM_CUST_ADD,
    DIM_DATE,
    DIM_TIME,
    FACT_ORDER_LIFE_CYCLE,
    FACT_ORDER_LINE,
)
from starmart.operators.joins import semi_join, anti_join_by_bitmap
from starmart.operators.merge import get_type1_changes
from starmart.operators.ordering import add_row_numbers
from starmart.operators.screening import REASON, ValidatedRows
from starmart.operators.tasks import estimate_sort_task_count
from starmart.plans import calendars, facts, links
from starmart.plans.changes import AppliedChanges
from starmart.plans.dimensions import (
    ADDRESSES,
    AUTHORS,
    BOOKS,
    CUSTOMERS,
    SHIP_METHODS,
    MasterDimension,
)
from starmart.session import run_concurrently
from starmart.sources.tables import Sources
from starmart.storage.quarantine import Quarantine
from starmart.storage.scratch import COMPACT_PARQUET_OPTIONS, Workspace
from starmart.storage.star import StarSchema
from starmart.storage.warehouse import Warehouse, key_assignment_order

_UNFINISHED_LOAD = "unfinished_load"


class Loader:
    """Runs a single load from ``sources`` into ``warehouse``.

    If ``with_changes`` is set, the ``source_change`` log is also applied to the master dimensions.
    Previously applied changes are retained either way. Rejected rows are quarantined under the
    label ``batch``, which defaults to the run timestamp.
    """

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        with_changes: bool = False,
        batch: str | None = None,
    ) -> None:
        self.spark = warehouse.spark
        self.sources = sources
        self.warehouse = warehouse
        self.with_changes = with_changes
        self.batch = batch or datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%fZ")

    def load_all(self, calendar: Period | None = None) -> None:
        """Load all eleven tables in dependency order and register them in the warehouse database."""
        has_options = self.with_changes or calendar
        if has_options:
            options = {
                "with_changes": self.with_changes,
                "days": calendar and calendar.date_keys,
            }
            self.warehouse.settings.mark({_UNFINISHED_LOAD: options})

        def load_addresses_and_customers() -> None:
            self.load_masters(ADDRESSES)
            self.load_customers_with_address()

        run_concurrently(
            self.spark,
            load_addresses_and_customers,
            partial(self.load_masters, BOOKS, AUTHORS, SHIP_METHODS),
            partial(self.load_calendars, calendar),
        )
        dependent_loads = (self.load_link, self.load_bridge, self.load_facts)
        run_concurrently(self.spark, *dependent_loads, self.quarantine_status_events)
        self.warehouse.register_database()
        if has_options:
            self.warehouse.settings.mark({_UNFINISHED_LOAD: None})

    def resume(self, calendar: Period | None = None) -> None:
        """Load all tables, reusing the ``with_changes`` flag and calendar of an interrupted load."""
        options = self.warehouse.settings.version().marks.get(_UNFINISHED_LOAD) or {}
        with_changes = self.with_changes or options.get("with_changes", False)
        if options.get("days"):
            saved_period = Period.of_keys(*options["days"])
            calendar = saved_period.spanning(calendar or saved_period)
        Loader(self.sources, self.warehouse, with_changes, self.batch).load_all(
            calendar
        )

    def load_calendars(self, calendar: Period | None = None) -> None:
        """Load the time dimension if empty, and extend the date dimension to cover ``calendar``.

        The date range stays contiguous. By default a new warehouse gets ``DEFAULT_CALENDAR`` and
        an existing one keeps its range.
        """

        def load_date_dimension() -> None:
            if self.warehouse.is_empty(DIM_DATE):
                dates = calendars.build_date_dimension(
                    self.spark, calendar or DEFAULT_CALENDAR
                )
                self.warehouse.write(DIM_DATE, dates)
                return
            stored_period = self.warehouse.calendar
            if calendar and stored_period.spanning(calendar) != stored_period:
                dates = calendars.build_date_dimension(
                    self.spark, stored_period.spanning(calendar)
                )
                self.warehouse.write(
                    DIM_DATE, dates.filter(~is_in_period("order_date", stored_period))
                )

        def load_time_dimension() -> None:
            if self.warehouse.is_empty(DIM_TIME):
                self.warehouse.write(
                    DIM_TIME, calendars.build_time_dimension(self.spark)
                )

        run_concurrently(self.spark, load_date_dimension, load_time_dimension)

    def load_facts(self) -> None:
        """Load both fact tables against the stored dimensions."""
        run_concurrently(self.spark, self.load_order_lines, self.load_life_cycle)

    def load_masters(self, *masters: MasterDimension) -> None:
        """Upsert the master dimensions (SCD Type 1). Rows are never deleted."""

        def load_master(master: MasterDimension) -> None:
            self._store_master(master, self._master_rows(master))

        run_concurrently(
            self.spark, *(partial(load_master, master) for master in masters)
        )

    def load_customers_with_address(self) -> None:
        """Load each customer with their latest address that exists in the address dimension."""
        df = links.with_latest_address(
            self._master_rows(CUSTOMERS), self.sources, self.warehouse
        )
        self._store_master(CUSTOMERS, df)

    def load_link(self) -> None:
        """Insert new customer-address pairs and update changed statuses."""
        validated = links.screen_address_records(self.sources, self.warehouse)
        df = links.build_address_links(validated.accepted())
        self._store_dimension(DIM_CUST_ADD, df, {"customer_address": validated})

    def load_bridge(self) -> None:
        """Insert new book-author pairs and recompute the author weights of the affected books."""
        validated = links.screen_credits(self.sources, self.warehouse)
        df = links.build_author_bridge(
            validated.accepted(), self.warehouse.read(DIM_BOOK_AUTHOR)
        )
        self._store_dimension(DIM_BOOK_AUTHOR, df, {"book_author": validated})

    def unloaded_lines(self) -> DataFrame:
        """Return the ``order_line`` rows not yet in the sales fact, including duplicates."""
        lines = self.sources["order_line"]
        join_keys = {source: key for key, source in facts.LINE_GRAIN.items()}
        stored = self.warehouse.read_near(FACT_ORDER_LINE, lines, facts.LINE_GRAIN)
        return anti_join_by_bitmap(lines, stored, join_keys)

    def load_order_lines(self, dimensions: StarSchema | None = None) -> None:
        """Append new order lines. Existing lines keep their shipping cost.

        ``dimensions`` may be a subset of the warehouse that contains every row the lines reference.
        """
        lines = self.unloaded_lines()
        orders = self.sources["cust_order"]
        with Workspace(self.spark) as scratch:
            if dimensions or self.warehouse.is_empty(FACT_ORDER_LINE):
                tasks = self.sources.sort_tasks("order_line")
            else:
                # Skip the customer and address lookups for orders that are already fully loaded.
                lines = scratch.materialize(lines)
                order_ids = lines.select("order_id").distinct()
                orders = semi_join(orders, order_ids, {"order_id": "order_id"})
                tasks = estimate_sort_task_count(self.spark, lines.count())
            validated = facts.screen_lines(
                lines, orders, dimensions or self.warehouse, tasks=tasks
            )
            self._store_lines(validated, tasks)

    def _store_lines(self, validated: ValidatedRows, tasks: int | None) -> None:
        table = FACT_ORDER_LINE
        is_rejected = col(REASON).isNotNull()
        # The total and source book id vary per line and compress poorly. To keep the sort small,
        # recompute the total afterwards and keep the book id only for quarantined rows.
        labelled = validated.labelled().select(*table.columns[1:], "book_id", REASON)
        labelled = labelled.withColumn("book_id", when(is_rejected, col("book_id")))
        with Workspace(self.spark, COMPACT_PARQUET_OPTIONS) as scratch:
            # Sort rejected lines last so they consume no surrogate keys. This lets the fact and
            # quarantine writes share one pass over the joins.
            numbered = add_row_numbers(
                labelled.drop("total_price"),
                table.primary_key,
                order_by=[is_rejected, *key_assignment_order(table)],
                after=self.warehouse.last_key(table),
                keep=scratch.materialize_in_parts,
                tasks=tasks,
            ).withColumn("total_price", line_total("price", "qty", "ship_method_cost"))
            rejected = numbered.filter(is_rejected).withColumnsRenamed(facts.LINE_GRAIN)
            run_concurrently(
                self.spark,
                partial(self.warehouse.write, table, numbered.filter(~is_rejected)),
                partial(self._quarantine, table, "order_line", rejected),
            )

    def load_life_cycle(self, milestones: Sequence[Milestone] = MILESTONES) -> None:
        """Insert snapshot rows for newly received orders and populate any unset ``milestones``.

        Events for an order without a snapshot row are not persisted, so they must still be in the
        history when the order's received event arrives.
        """
        table = FACT_ORDER_LIFE_CYCLE
        orders = self.sources["cust_order"]
        events = facts.filter_events_in_calendar(
            self.sources["order_history"], self.warehouse, milestones
        )
        stored = self.warehouse.read_near(table, events, {"order_bk": "order_id"})
        milestone_keys = facts.pivot_milestone_keys(events)
        with Workspace(self.spark) as scratch:
            if not self.warehouse.is_empty(table):
                # Materialize so Spark knows the size and can broadcast a small set of orders.
                orders = scratch.materialize(
                    facts.get_orders_to_upsert(events, stored, orders, self.warehouse)
                )
                milestone_keys = semi_join(
                    milestone_keys, orders, {"order_id": "order_id"}
                )
                stored = semi_join(stored, orders, {"order_bk": "order_id"})
            batch = facts.build_life_cycle_batch(milestone_keys, orders, self.warehouse)
            self.warehouse.save(table, facts.life_cycle_changes(stored, batch))

    def quarantine_status_events(self) -> None:
        """Quarantine status events that the snapshot skips because they cannot set a milestone."""
        history = self.sources["order_history"]
        orders = self.sources["cust_order"]
        with Workspace(self.spark) as scratch:
            rejected = facts.get_rejected_events(
                history, orders, self.warehouse, scratch.materialize
            )
            self._quarantine(FACT_ORDER_LIFE_CYCLE, "order_history", rejected)

    def _master_rows(self, master: MasterDimension) -> DataFrame:
        applied_changes = AppliedChanges(self.warehouse, master)
        if self.with_changes:
            applied_changes.record(master.screen_changes(self.sources).accepted())
        return applied_changes.over(master.rows(self.sources), self.sources)

    def _store_master(self, master: MasterDimension, df: DataFrame) -> None:
        validated_by_source = {master.source: master.screen(self.sources)}
        if self.with_changes:
            validated_by_source["source_change"] = master.screen_changes(self.sources)
        self._store_dimension(master.table, df, validated_by_source)

    def _store_dimension(
        self,
        table: TableSpec,
        df: DataFrame,
        validated_by_source: dict[str, ValidatedRows],
    ) -> None:
        changes = get_type1_changes(self.warehouse.read(table), df, table)
        run_concurrently(
            self.spark,
            partial(self.warehouse.save, table, changes),
            *(
                partial(self._quarantine, table, source, validated.rejected())
                for source, validated in validated_by_source.items()
            ),
        )

    def _quarantine(self, table: TableSpec, source: str, rejected: DataFrame) -> None:
        Quarantine(self.warehouse, table, source).add(rejected, self.batch)
