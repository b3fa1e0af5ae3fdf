"""Tests for merges, defaults and row validation on a table unrelated to the bookstore schema."""

from __future__ import annotations

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col

from starmart.model.spec import Field, TableSpec, text
from starmart.operators.conform import apply_defaults, conform_types
from starmart.operators.merge import (
    assign_keys,
    compare_versions,
    get_write_once_changes,
    get_type1_changes,
)
from starmart.operators.screening import ValidatedRows, build_value_checks
from tests.comparing import collect_sorted_rows
from tests.shops import make_dataframe

PARTS = TableSpec(
    "parts",
    fields=(
        Field("key"),
        Field("id"),
        text("name", 3, required=False),
        Field("size", "smallint", default="1"),
    ),
    grain=("id",),
)


@pytest.fixture
def stored(spark):
    return make_dataframe(
        spark, PARTS.ddl, [(1, 10, "a", 5), (2, 20, "b", 6), (3, 30, None, 7)]
    )


def test_type1_changes_skip_unchanged_rows_and_overwrite_with_null(spark, stored):
    batch_df = make_dataframe(
        spark, "id bigint, name string", [(10, None), (30, None), (5, "new")]
    )
    assert collect_sorted_rows(get_type1_changes(stored, batch_df, PARTS)) == [
        (None, 5, "new", 1),
        (1, 10, None, 5),
    ]


def test_type1_changes_are_case_and_whitespace_sensitive(spark, stored):
    batch_df = make_dataframe(spark, "id bigint, name string", [(10, "A"), (20, "b ")])
    assert get_type1_changes(stored, batch_df, PARTS).count() == 2


def test_write_once_changes_set_column_group_once_unless_revisable(spark, stored):
    batch_df = make_dataframe(
        spark, "id bigint, name string, size smallint", [(10, "x", 8), (30, "y", 9)]
    )
    column_groups = [("name", "size")]
    assert collect_sorted_rows(
        get_write_once_changes(stored, batch_df, PARTS, column_groups)
    ) == [(3, 30, "y", 9)]
    revised_df = get_write_once_changes(
        stored, batch_df, PARTS, column_groups, revisable={"name": col("id") == 10}
    )
    assert collect_sorted_rows(revised_df) == [(1, 10, "x", 8), (3, 30, "y", 9)]


def test_assign_keys_generates_consecutive_keys_for_new_rows_only(spread):
    changes_df = make_dataframe(
        spread, "key bigint, id bigint", [(None, 2**40), (2, 20), (None, -7)]
    )
    assert collect_sorted_rows(assign_keys(changes_df, "key", ["id"], after=3)) == [
        (2, 20),
        (4, -7),
        (5, 2**40),
    ]


def test_compare_versions_is_null_safe(spark, stored):
    after_df = make_dataframe(
        spark, PARTS.ddl, [(1, 10, None, 5), (3, 30, None, 7), (4, 40, "d", 1)]
    )
    outcomes = collect_sorted_rows(
        compare_versions(stored, after_df, PARTS), "id", "outcome"
    )
    assert outcomes == [(10, "updated"), (30, "unchanged"), (40, "inserted")]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    missing_columns_df = apply_defaults(
        make_dataframe(spark, "id bigint", [(1,)]), PARTS
    )
    null_size_df = apply_defaults(
        make_dataframe(spark, "id bigint, size smallint", [(1, None)]), PARTS
    )
    assert collect_sorted_rows(missing_columns_df, "name", "size") == [(None, 1)]
    assert collect_sorted_rows(null_size_df, "size") == [(None,)]


def test_conform_types_raises_on_numeric_overflow(spark):
    with pytest.raises(ArithmeticException):
        conform_types(
            make_dataframe(spark, "size bigint", [(40_000,)]), PARTS
        ).collect()


def test_each_row_is_accepted_or_rejected_with_first_failed_check(spark):
    df = make_dataframe(
        spark,
        "id bigint, name string, size smallint",
        [(1, None, 1), (2, "long", 1), (3, "long", None), (4, "", 1)],
    )
    validated = ValidatedRows(df, build_value_checks(PARTS, df.columns))
    assert collect_sorted_rows(validated.accepted(), "id") == [(1,), (4,)]
    assert collect_sorted_rows(validated.rejected(), "id", "reason") == [
        (2, "too_long"),
        (3, "null_value"),
    ]
