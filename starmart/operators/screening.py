"""Validate rows against a table's constraints and label rejected rows with a reason."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starmart.functions.columns import any_of, any_of_sql, first_match
from starmart.model.spec import TableSpec

REASON = "reason"


@dataclass(frozen=True)
class ValidatedRows:
    """Candidate rows and their validation checks, given as ``{reason: failure condition}``.

    A row's rejection reason is the first check it fails. A condition may be null only for rows
    that fail another check, so that every row is either accepted or rejected.
    """

    rows: DataFrame
    faults: Mapping[str, Column]

    def accepted(self) -> DataFrame:
        """Return the rows that pass every check.

        The optimizer splits this filter into predicates, pushes them down to the scans and
        converts the outer lookup joins in ``rows`` to inner joins.
        """
        return self.rows.filter(~any_of(self.faults.values()))

    def labelled(self) -> DataFrame:
        """Return all rows with a ``reason`` column, which is null for accepted rows."""
        cases = ((condition, reason) for reason, condition in self.faults.items())
        return self.rows.withColumn(REASON, first_match(cases))

    def rejected(self) -> DataFrame:
        """Return the rows that fail a check, each with its ``reason``."""
        return self.labelled().filter(col(REASON).isNotNull())


def build_value_checks(table: TableSpec, columns: Collection[str]) -> dict[str, Column]:
    """Build the ``null_value`` and ``too_long`` checks for the ``columns`` present in ``table``."""
    fields = [field for field in table.fields if field.name in columns]
    null_checks = [f"{field.name} IS NULL" for field in fields if field.required]
    length_checks = [
        f"(length({f.name}) > {f.max_length}) IS TRUE" for f in fields if f.max_length
    ]
    return {
        "null_value": any_of_sql(null_checks),
        "too_long": any_of_sql(length_checks),
    }


def filter_valid_rows(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return the rows that meet the table's not-null and length constraints on shared columns."""
    return ValidatedRows(df, build_value_checks(table, df.columns)).accepted()
