"""A non-materialized star schema view of the sources, and a helper to open a view or a warehouse."""

from __future__ import annotations

from collections.abc import Collection
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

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
from starmart.operators.conform import apply_defaults
from starmart.operators.tasks import estimate_task_count
from starmart.plans import calendars, facts, links
from starmart.plans.dimensions import MASTERS, MasterDimension
from starmart.session import enable_skew_join_optimization
from starmart.sources.tables import Sources
from starmart.storage.star import StarSchema
from starmart.storage.warehouse import Warehouse

# Report input: a warehouse directory, an extract directory, or an open star schema.
Location = str | StarSchema

_MASTERS_BY_TABLE = {master.table: master for master in MASTERS}

# Source tables read by each child table, excluding those read by its parent dimensions.
_DIRECT_SOURCES = {
    DIM_CUST_ADD: ("customer_address",),
    DIM_BOOK_AUTHOR: ("book_author",),
    FACT_ORDER_LINE: ("order_line", "cust_order"),
    FACT_ORDER_LIFE_CYCLE: ("order_history", "cust_order"),
}


class SourceView(StarSchema):
    """The tables that an initial load of ``sources`` would store, exposed as lazy DataFrames.

    No surrogate keys are generated and nothing is written. Business keys serve as primary keys,
    except in the link and bridge tables, which are never referenced and have none. A report on a
    view therefore runs as one Spark plan that reads only the source columns it needs. This suits
    ad hoc queries on an extract; repeated reporting is cheaper on a stored warehouse.
    """

    def __init__(self, sources: Sources, calendar: Period = DEFAULT_CALENDAR) -> None:
        super().__init__(sources.spark)
        self.sources = sources
        self._calendar = calendar
        self._rows = cache(self._derive)
        self._keyed = cache(self._derive_keyed)

    @property
    def calendar(self) -> Period:
        return self._calendar

    @cached_property
    def line_tasks(self) -> int:
        return estimate_task_count(self.spark, self.sources["order_line"].count())

    def read(self, table: TableSpec, period: Period | None = None) -> DataFrame:
        return _filter_by_period(self._rows(table), table, period)

    def lines_with(self, *attributes: str, period: Period | None = None) -> DataFrame:
        # Fetch the attributes in the joins that validate the lines to avoid another shuffle.
        return _filter_by_period(
            self._rows(FACT_ORDER_LINE, *attributes), FACT_ORDER_LINE, period
        )

    def follow(
        self,
        df: DataFrame,
        column: str,
        dimension: TableSpec,
        *columns: str,
        **aliases: str,
    ) -> DataFrame:
        if dimension in _MASTERS_BY_TABLE and {*columns, *aliases.values()} == {
            dimension.lookup_key
        }:
            return df.withColumns(dict.fromkeys([*aliases, *columns], col(column)))
        return super().follow(df, column, dimension, *columns, **aliases)

    def _for_lookup(self, dimension: TableSpec, columns: Collection[str]) -> DataFrame:
        master = _MASTERS_BY_TABLE.get(dimension)
        if master and {*columns} <= {dimension.primary_key, *master.own_columns}:
            return self._keyed(master)
        return super()._for_lookup(dimension, columns)

    def _derive_keyed(self, master: MasterDimension) -> DataFrame:
        return _with_business_key_as_pk(master.loadable(self.sources), master.table)

    def _derive(self, table: TableSpec, *attributes: str) -> DataFrame:
        if table is DIM_DATE:
            return calendars.build_date_dimension(self.spark, self.calendar)
        if table is DIM_TIME:
            return calendars.build_time_dimension(self.spark)
        if table in _MASTERS_BY_TABLE:
            df = _with_business_key_as_pk(
                _MASTERS_BY_TABLE[table].rows(self.sources), table
            )
        else:
            parents = [
                _MASTERS_BY_TABLE[fk.parent]
                for fk in table.foreign_keys
                if fk.parent in _MASTERS_BY_TABLE
            ]
            self.sources.tables(
                *_DIRECT_SOURCES[table], *(name for p in parents for name in p.reads)
            )
            df = self._derive_child(table, attributes)
        return apply_defaults(df, table).selectExpr(*table.columns, *attributes)

    def _derive_child(self, table: TableSpec, attributes: Collection[str]) -> DataFrame:
        sources = self.sources
        if table is DIM_CUST_ADD:
            return links.build_address_links(
                links.screen_address_records(sources, self).accepted()
            )
        if table is DIM_BOOK_AUTHOR:
            return links.build_author_bridge(
                links.screen_credits(sources, self).accepted()
            )
        orders = sources["cust_order"]
        if table is FACT_ORDER_LINE:
            lines = sources["order_line"]
            df = facts.screen_lines(
                lines, orders, self, attributes, self.line_tasks
            ).accepted()
        else:
            milestone_keys = facts.pivot_milestone_keys(
                facts.filter_events_in_calendar(sources["order_history"], self)
            )
            df = facts.filter_valid_received_orders(
                facts.build_life_cycle_batch(milestone_keys, orders, self)
            )
        return _with_business_key_as_pk(df, table)


def open_star(
    spark: SparkSession, location: Location, period: Period | None = None
) -> StarSchema:
    """Open the warehouse at ``location``, falling back to a view of the Parquet extracts there.

    A view uses the default calendar, extended to cover ``period``. For a custom calendar, pass a
    ``SourceView`` as the location.
    """
    enable_skew_join_optimization(spark)
    if isinstance(location, StarSchema):
        return location
    warehouse = Warehouse(spark, location)
    if warehouse.exists():
        return warehouse
    calendar = DEFAULT_CALENDAR.spanning(period or DEFAULT_CALENDAR)
    return SourceView(Sources.from_files(spark, location), calendar)


def _with_business_key_as_pk(df: DataFrame, table: TableSpec) -> DataFrame:
    return df.withColumn(table.primary_key, col(table.grain[-1]))


def _filter_by_period(
    df: DataFrame, table: TableSpec, period: Period | None
) -> DataFrame:
    return df.filter(col(table.dated_by).between(*period.date_keys)) if period else df
