"""Compute the rows to upsert when merging a batch into a stored table.

A merge returns *changes*: only the inserted and updated rows, in the table's schema. Updated
rows keep their stored primary key, and new rows have a null key until ``assign_keys`` fills it.
Unchanged rows are omitted, so a load with no changes writes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from starmart.functions.columns import any_of_sql
from starmart.model.spec import TableSpec
from starmart.operators.conform import default_value, project
from starmart.operators.ordering import Materializer, add_row_numbers
from starmart.storage.scratch import materialize

_ROW_NUMBER = "_number"


def stored_column_name(column: str) -> str:
    """Return the alias that distinguishes a column's stored value from its incoming value."""
    return f"stored_{column}"


def get_type1_changes(
    stored_df: DataFrame, batch_df: DataFrame, table: TableSpec
) -> DataFrame:
    """Return SCD Type 1 changes, where batch values, including nulls, overwrite stored values.

    ``batch_df`` must be unique on the table's grain and may have any subset of the other columns.
    Omitted columns keep their stored value, or take their default in new rows.
    """
    batch_cols = set(batch_df.columns)
    is_new = col(stored_column_name(table.primary_key)).isNull()
    fallback_values = {
        field.name: when(is_new, default_value(field)).otherwise(
            col(stored_column_name(field.name))
        )
        for field in table.fields
        if field.name not in batch_cols
    }
    compare_cols = [
        column for column in table.columns if column in batch_cols - set(table.grain)
    ]
    changes_df = _join_stored_values(batch_df, stored_df, table).filter(
        is_new | _any_column_changed(compare_cols)
    )
    return changes_df.withColumns(fallback_values).select(*table.columns)


def get_write_once_changes(
    stored_df: DataFrame,
    batch_df: DataFrame,
    table: TableSpec,
    column_groups: Sequence[Sequence[str]],
    revisable: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return write-once changes, where batch values only fill column groups that are still unset.

    The columns of a group are written together if the first one is null in the stored row.
    ``revisable`` maps that first column to a condition that allows overwriting the group.
    Columns outside the groups keep their stored values.
    """
    values = {
        c: col(stored_column_name(c)) for c in table.columns if c not in table.grain
    }
    is_changed = values[table.primary_key].isNull()
    for group in column_groups:
        is_writable = values[group[0]].isNull()
        if revisable and group[0] in revisable:
            is_writable |= revisable[group[0]]
        is_changed |= is_writable & _any_column_changed(group)
        for column in group:
            values[column] = when(is_writable, col(column)).otherwise(values[column])
    changes_df = _join_stored_values(batch_df, stored_df, table).filter(is_changed)
    return changes_df.withColumns(values).select(*table.columns)


def assign_keys(
    changes_df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    after: int = 0,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Fill nulls in ``key`` with surrogate keys starting at ``after + 1``, in ``order_by`` order.

    The keys are consecutive and depend only on the data, not on its partitioning.
    """
    null_keys_first = [col(key).isNotNull(), *order_by]
    numbered_df = add_row_numbers(
        changes_df, _ROW_NUMBER, null_keys_first, after, materializer
    )
    return numbered_df.withColumn(key, coalesce(key, _ROW_NUMBER)).select(
        *changes_df.columns
    )


def compare_versions(
    before: DataFrame, after: DataFrame, table: TableSpec
) -> DataFrame:
    """Return the rows of ``after`` with their previous values and the merge ``outcome``.

    The outcome is ``inserted``, ``updated`` or ``unchanged``. Previous values are aliased by
    ``stored_column_name``.
    """
    outcome = (
        when(col(stored_column_name(table.primary_key)).isNull(), "inserted")
        .when(
            _any_column_changed([c for c in table.columns if c not in table.grain]),
            "updated",
        )
        .otherwise("unchanged")
    )
    return _join_stored_values(after, before, table).withColumn("outcome", outcome)


def _join_stored_values(
    batch_df: DataFrame, stored_df: DataFrame, table: TableSpec
) -> DataFrame:
    aliases = {
        c if c in table.grain else stored_column_name(c): c for c in table.columns
    }
    return batch_df.join(project(stored_df, aliases), list(table.grain), "left")


def _any_column_changed(columns: Sequence[str]) -> Column:
    return any_of_sql(
        f"{column} IS DISTINCT FROM {stored_column_name(column)}" for column in columns
    )
