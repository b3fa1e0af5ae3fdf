"""The five dimensions built from master tables, with denormalized lookup values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from starmart.functions.columns import any_of
from starmart.model.spec import TableSpec
from starmart.model.tables import (
    DIM_ADDRESS,
    DIM_AUTHOR,
    DIM_BOOK,
    DIM_CUSTOMER,
    DIM_SHIP_METHOD,
)
from starmart.operators.conform import conform_types, project
from starmart.operators.groups import latest_per_key
from starmart.operators.joins import look_up
from starmart.operators.screening import (
    ValidatedRows,
    filter_valid_rows,
    build_value_checks,
)
from starmart.sources.schemas import SOURCE_COLUMNS, id_column
from starmart.sources.tables import Sources

MISSING_LOOKUP = "missing_lookup"
CHANGE_ORDER = ("changed_at", "change_id")


@dataclass(frozen=True)
class Lookup:
    """A list in ``lookup_entry``, its foreign key, and the dimension columns it populates."""

    list_name: str
    id_column: str
    name_column: str
    code_column: str | None = None

    @property
    def values(self) -> dict[str, str]:
        """The mapping from dimension columns to ``lookup_entry`` columns."""
        code_mapping = {self.code_column: "entry_code"} if self.code_column else {}
        return {**code_mapping, self.name_column: "entry_name"}

    def entries(self, sources: Sources) -> DataFrame:
        """Return the list's IDs and values, aliased to the dimension's column names."""
        columns = {self.id_column: "entry_id", **self.values}
        return project(sources.lookup_list(self.list_name), columns)

    def fold_into(self, df: DataFrame, sources: Sources) -> DataFrame:
        """Left join the lookup values onto ``df``; use ``is_missing`` to find unmatched rows."""
        columns = {**self.values, f"_{self.list_name}_entry": "entry_id"}
        lookup_df = sources.lookup_list(self.list_name)
        return look_up(
            df, lookup_df, {self.id_column: "entry_id"}, columns, keep_misses=True
        )

    def is_missing(self) -> Column:
        """Return a condition that is true where ``fold_into`` found no matching entry."""
        return isnull(f"_{self.list_name}_entry")


COUNTRY = Lookup("country", "country_id", "country_name")
LANGUAGE = Lookup("book_language", "language_id", "language_name", "language_code")
PUBLISHER = Lookup("publisher", "publisher_id", "publisher_name")
ADDRESS_STATUS = Lookup("address_status", "status_id", "address_status")


@dataclass(frozen=True)
class MasterDimension:
    """A dimension with one row per row of the source table ``source``."""

    table: TableSpec
    source: str
    lookups: tuple[Lookup, ...] = ()

    @property
    def reads(self) -> list[str]:
        """The source tables read by an initial load."""
        return [self.source, "lookup_entry"] if self.lookups else [self.source]

    @property
    def own_columns(self) -> list[str]:
        """The dimension columns that are copied from a source row."""
        _, *attributes = SOURCE_COLUMNS[self.source]
        return [self.table.lookup_key, *attributes]

    @property
    def columns(self) -> list[str]:
        """The columns copied from a source row, plus the denormalized lookup columns."""
        return [
            *self.own_columns,
            *(column for lookup in self.lookups for column in lookup.values),
        ]

    def screen(self, sources: Sources) -> ValidatedRows:
        """Validate the master table's rows against the dimension's constraints."""
        return self.screen_rows(sources[self.source], sources)

    def screen_changes(self, sources: Sources) -> ValidatedRows:
        """Validate this table's ``source_change`` rows against the dimension's constraints."""
        changes_df = sources["source_change"].filter(col("source_table") == self.source)
        return self.screen_rows(changes_df, sources)

    def latest_changes(self, changes_df: DataFrame) -> DataFrame:
        """Deduplicate validated changes, keeping the latest for each business key."""
        candidates_df = changes_df.select(*CHANGE_ORDER, *self.columns)
        return latest_per_key(candidates_df, self.table.grain, CHANGE_ORDER)

    def shape(self, df: DataFrame) -> DataFrame:
        """Conform validated rows to the dimension's schema, excluding the surrogate key."""
        return conform_types(df.select(*self.columns), self.table)

    def rows(self, sources: Sources, with_changes: bool = False) -> DataFrame:
        """Return the valid rows, upserting each key's latest valid change if ``with_changes``."""
        df = self.shape(self.screen(sources).accepted())
        if not with_changes:
            return df
        changes_df = self.shape(
            self.latest_changes(self.screen_changes(sources).accepted())
        )
        return df.join(changes_df, self.table.lookup_key, "left_anti").unionByName(
            changes_df
        )

    def loadable(self, sources: Sources) -> DataFrame:
        """Return the valid rows with their ``own_columns``, for joins that need no lookup values.

        Semi joins replace the lookup joins, so the optimizer knows the result is no larger than
        the source table and broadcasts the correct side of the next join.
        """
        valid_df = filter_valid_rows(
            self._with_business_key(sources[self.source]), self.table
        )
        for lookup in self.lookups:
            lookup_df = filter_valid_rows(lookup.entries(sources), self.table)
            valid_df = valid_df.join(lookup_df, lookup.id_column, "left_semi")
        return valid_df

    def _with_business_key(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.table.lookup_key, col(id_column(self.source)))

    def screen_rows(self, df: DataFrame, sources: Sources) -> ValidatedRows:
        """Validate any rows with the master table's columns against the dimension's constraints."""
        df = self._with_business_key(df)
        for lookup in self.lookups:
            df = lookup.fold_into(df, sources)
        is_unmatched = any_of(lookup.is_missing() for lookup in self.lookups)
        return ValidatedRows(
            df,
            {
                MISSING_LOOKUP: is_unmatched,
                **build_value_checks(self.table, self.columns),
            },
        )


SHIP_METHODS = MasterDimension(DIM_SHIP_METHOD, "shipping_method")
ADDRESSES = MasterDimension(DIM_ADDRESS, "address", (COUNTRY,))
CUSTOMERS = MasterDimension(DIM_CUSTOMER, "store_customer")
AUTHORS = MasterDimension(DIM_AUTHOR, "author")
BOOKS = MasterDimension(DIM_BOOK, "book", (LANGUAGE, PUBLISHER))

MASTERS = (SHIP_METHODS, ADDRESSES, CUSTOMERS, AUTHORS, BOOKS)
