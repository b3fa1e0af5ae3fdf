"""Constraint validation for batches before they are written to a warehouse table.

Nearly all batches are valid, so validation is optimized for that case. Surrogate keys are
contiguous and rows are never deleted, so a foreign key is valid exactly when it falls within the
parent's key range. That range check runs in the same scan as the value checks, and also applies to
date keys if the calendar has no gaps. Only references to business keys need a join, and per-key
violation details are computed only for batches that fail.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.functions.columns import any_of
from starmart.functions.dates import is_date_key
from starmart.model.spec import TableSpec
from starmart.model.tables import DIM_DATE
from starmart.operators.constraints import (
    declared_parents,
    find_orphan_keys,
    key_uniqueness_stats,
    find_violations,
)
from starmart.operators.joins import identity_mapping
from starmart.operators.screening import build_value_checks
from starmart.session import run_concurrently

if TYPE_CHECKING:
    from starmart.storage.warehouse import Warehouse


class ConstraintError(ValueError):
    """Raised when a batch violates table constraints. The table is left unchanged.

    ``findings`` maps each violated constraint to its row count and a sample offending key.
    """

    def __init__(
        self, table: TableSpec, findings: Mapping[str, tuple[int, str]]
    ) -> None:
        self.table = table
        self.findings = dict(findings)
        details = (
            f"{name} ({row_count} rows, such as {key})"
            for name, (row_count, key) in findings.items()
        )
        super().__init__(f"{table.name} refused a batch: {'; '.join(details)}")


@dataclass(frozen=True)
class KeyRange:
    """The count, minimum and maximum of the primary keys in a table or batch."""

    size: int = 0
    lowest: int = 1
    highest: int = 0

    @property
    def is_dense(self) -> bool:
        """Whether the keys are contiguous."""
        return self.size == self.highest - self.lowest + 1

    def covers(self, column: str) -> Column:
        """Return a predicate that is true where ``column`` is within the range, inclusive."""
        return col(column).between(self.lowest, self.highest)

    def overlaps(self, other: KeyRange) -> bool:
        """Return whether the two ranges overlap."""
        return max(self.lowest, other.lowest) <= min(self.highest, other.highest)

    def merged(self, other: KeyRange, overlap_count: int = 0) -> KeyRange:
        """Return the union of two ranges that have ``overlap_count`` keys in common."""
        if not self.size:
            return other
        size = self.size + other.size - overlap_count
        return KeyRange(
            size, min(self.lowest, other.lowest), max(self.highest, other.highest)
        )


def validate_constraints(
    batch_df: DataFrame, table: TableSpec, warehouse: Warehouse
) -> KeyRange:
    """Validate an insert or upsert batch and return its key range, or raise ``ConstraintError``."""
    violation_conditions = [*build_value_checks(table, table.columns).values()]
    foreign_keys_to_join = []
    for foreign_key in table.foreign_keys:
        parent_range = warehouse.key_range(foreign_key.parent)
        if (
            foreign_key.parent_column == foreign_key.parent.primary_key
            and parent_range.is_dense
        ):
            violation_conditions.append(~parent_range.covers(foreign_key.column))
        elif (
            foreign_key.parent is DIM_DATE
            and parent_range.size == warehouse.calendar.days
        ):
            violation_conditions.append(
                ~(
                    parent_range.covers(foreign_key.column)
                    & is_date_key(foreign_key.column)
                )
            )
        else:
            foreign_keys_to_join.append(foreign_key)

    def count_duplicate_grain_keys() -> int:
        grain_keys_df = batch_df.select(*table.grain).union(
            _get_overlapping_grain_keys(batch_df, table, warehouse)
        )
        return (
            key_uniqueness_stats(grain_keys_df, table.grain)
            .select("repeats")
            .first()
            .repeats
        )

    def count_orphan_keys() -> int:
        parents = declared_parents(foreign_keys_to_join, warehouse.read)
        return find_orphan_keys(batch_df, parents).count() if parents else 0

    collect_key_stats = key_uniqueness_stats(
        batch_df, [table.primary_key], any_of(violation_conditions)
    ).first
    key_stats, *violation_counts = run_concurrently(
        warehouse.spark,
        collect_key_stats,
        count_duplicate_grain_keys,
        count_orphan_keys,
    )
    if key_stats.flagged or key_stats.repeats or any(violation_counts):
        violations_df = find_violations(
            batch_df,
            table,
            warehouse.read,
            _get_overlapping_grain_keys(batch_df, table, warehouse),
        )
        summary = (
            violations_df.groupBy("constraint")
            .agg(F.sum("row_count"), F.min("key"))
            .collect()
        )
        raise ConstraintError(table, {row[0]: row[1:] for row in sorted(summary)})
    return (
        KeyRange(key_stats.size, key_stats.lowest, key_stats.highest)
        if key_stats.size
        else KeyRange()
    )


def _get_overlapping_grain_keys(
    batch_df: DataFrame, table: TableSpec, warehouse: Warehouse
) -> DataFrame:
    """Return the existing grain keys that the batch could duplicate, excluding rows it replaces."""
    primary_key = table.primary_key
    existing_range = warehouse.key_range(table)
    candidates_df = warehouse.read_near(table, batch_df, identity_mapping(table.grain))
    if (
        existing_range.size
        and not batch_df.filter(existing_range.covers(primary_key)).isEmpty()
    ):
        candidates_df = candidates_df.join(batch_df, primary_key, "left_anti")
    return candidates_df.select(*table.grain)
