"""The warehouse interface for loads and reports, whether tables are stored or derived on demand."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from starmart.model.period import Period
from starmart.model.spec import TableSpec
from starmart.model.tables import CALENDARS, FACT_ORDER_LINE
from starmart.operators.joins import look_up, identity_mapping
from starmart.operators.tasks import estimate_task_count


class StarSchema(ABC):
    """Base class for reading warehouse tables and joining facts to their dimensions."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @property
    @abstractmethod
    def calendar(self) -> Period:
        """The date range covered by the date dimension."""

    @property
    def line_tasks(self) -> int:
        """The task count for a stage that holds the entire order line fact table in memory."""
        return estimate_task_count(self.spark, self.read(FACT_ORDER_LINE).count())

    @abstractmethod
    def read(self, table: TableSpec, period: Period | None = None) -> DataFrame:
        """Read a table, optionally filtering a fact table to the dates in ``period``."""

    def lines_with(self, *attributes: str, period: Period | None = None) -> DataFrame:
        """Return order lines enriched with the given book or destination attributes."""
        lines_df = self.read(FACT_ORDER_LINE, period)
        for foreign_key in FACT_ORDER_LINE.foreign_keys:
            if dimension_columns := foreign_key.parent.among(attributes):
                lines_df = self.follow(
                    lines_df, foreign_key.column, foreign_key.parent, *dimension_columns
                )
        return lines_df

    def follow(
        self,
        df: DataFrame,
        foreign_key_column: str,
        dimension: TableSpec,
        *columns: str,
        **aliases: str,
    ) -> DataFrame:
        """Join ``dimension`` on ``foreign_key_column`` and add the requested columns.

        ``columns`` keep their names, and ``aliases`` maps output names to dimension columns.
        """
        column_mapping = {**aliases, **identity_mapping(columns)}
        dimension_df = self._for_lookup(dimension, column_mapping.values())
        return look_up(
            df,
            dimension_df,
            {foreign_key_column: dimension.primary_key},
            column_mapping,
        )

    def look_up_surrogate(
        self,
        df: DataFrame,
        business_key_column: str,
        dimension: TableSpec,
        output_column: str,
        **extra_columns: str,
    ) -> DataFrame:
        """Add each business key's surrogate key as ``output_column``, or null if unmatched.

        ``extra_columns`` maps additional output names to dimension columns.
        """
        column_mapping = {output_column: dimension.primary_key, **extra_columns}
        dimension_df = self._for_lookup(dimension, column_mapping.values())
        return look_up(
            df,
            dimension_df,
            {business_key_column: dimension.lookup_key},
            column_mapping,
            keep_misses=True,
        )

    def _for_lookup(self, dimension: TableSpec, columns: Collection[str]) -> DataFrame:
        """Return a dimension's keys and at least ``columns``, optimized for a lookup join.

        Only the date and time dimensions get a broadcast hint, as they are bounded by the date
        range and the seconds in a day. Spark broadcasts others only if under its size threshold.
        """
        dimension_df = self.read(dimension)
        return broadcast(dimension_df) if dimension in CALENDARS else dimension_df
