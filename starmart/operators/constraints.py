"""Constraint checks as queries that return violations. An empty result means the check passed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, length, lit
from pyspark.sql.types import IntegralType

from starmart.functions.columns import any_of, explode_records
from starmart.functions.text import longer_than
from starmart.model.spec import ForeignKey, TableSpec
from starmart.operators.conform import union_all
from starmart.operators.screening import REASON, ValidatedRows, build_value_checks

TableReader = Callable[[TableSpec], DataFrame]


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``checked_rows`` and ``null_rows`` for each column in one scan."""
    counts = df.agg(
        count("*").alias("checked_rows"),
        *(count_if(isnull(column)).alias(column) for column in columns),
    )
    return counts.unpivot(
        "checked_rows", list(columns), "column_name", "null_rows"
    ).select("column_name", "checked_rows", "null_rows")


def oversized_values(
    df: DataFrame, id_column: str, limits: Mapping[str, int]
) -> DataFrame:
    """Return ``row_id``, ``column_name`` and the actual and max size of each oversized string."""
    sizes = explode_records(
        {
            "column_name": lit(column),
            "actual_size": length(column),
            "max_size": lit(limit),
        }
        for column, limit in limits.items()
    )
    return (
        df.filter(
            any_of(longer_than(column, limit) for column, limit in limits.items())
        )
        .select(col(id_column).alias("row_id"), sizes)
        .filter("actual_size > max_size")
    )


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each value of ``keys``. Nulls are grouped together."""
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values of ``keys`` that occur more than once, with their ``row_count``."""
    return count_by(df, keys).filter("row_count > 1")


def find_invalid_primary_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of ``key``, with their ``row_count``."""
    return count_by(df, [key]).filter(isnull(key) | (col("row_count") > 1))


def key_uniqueness_stats(
    df: DataFrame, keys: Sequence[str], flag: Column | None = None
) -> DataFrame:
    """Summarize the uniqueness of ``keys`` in one row, more cheaply than ``find_duplicate_keys``.

    Returns ``size`` (the row count), ``repeats`` (duplicates beyond the first row per key),
    ``flagged`` (rows matching ``flag``), and the ``lowest`` and ``highest`` value of the last key
    column. If that column is an integer, each range of 64 values is shuffled as a single bitmap.
    """
    *leading_keys, last_key = keys
    bucket, bit_mask = last_key, "1"
    if isinstance(df.schema[last_key].dataType, IntegralType):
        bucket = f"shiftright({last_key}, 6)"
        bit_mask = f"coalesce(shiftleft(1L, int({last_key} & 63)), 1)"
    bucket_stats = df.groupBy(*leading_keys, expr(bucket)).agg(
        count("*").alias("_size"),
        expr(f"bit_count(bit_or({bit_mask}))").alias("_distinct"),
        count_if(lit(False) if flag is None else flag).alias("_flagged"),
        F.min(last_key).alias("_lowest"),
        F.max(last_key).alias("_highest"),
    )
    return bucket_stats.selectExpr(
        "zeroifnull(sum(_size)) AS size",
        "zeroifnull(sum(_size - _distinct)) AS repeats",
        "zeroifnull(sum(_flagged)) AS flagged",
        "min(_lowest) AS lowest",
        "max(_highest) AS highest",
    )


def reference_usage(
    df: DataFrame, parents: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Count each non-null foreign key value in ``df`` and flag whether its parent row exists.

    ``parents`` maps the columns that reference a table to a single-column DataFrame of that
    table's ids. The result has ``column_name``, ``id``, ``row_count`` and ``found``. All columns
    are counted in one scan and only distinct ids are joined, so hot keys cause no skew and a
    role-playing dimension is read once.
    """
    references, parent_ids = _references_and_known_ids(df, parents)
    parent_lookup = parent_ids.distinct().withColumn("found", lit(True))
    return references.join(parent_lookup, parent_ids.columns, "left").selectExpr(
        "column_name", "id", "row_count", "found IS NOT NULL AS found"
    )


def find_orphan_keys(
    df: DataFrame, parents: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Return ``column_name``, ``id`` and ``row_count`` for foreign keys with no parent row."""
    references, parent_ids = _references_and_known_ids(df, parents)
    orphans = references.join(parent_ids, parent_ids.columns, "left_anti")
    return orphans.select("column_name", "id", "row_count")


def _references_and_known_ids(
    df: DataFrame, parents: Mapping[tuple[str, ...], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    # Identify parents and columns by index, as integers are much cheaper to group by than names.
    roles = [
        (parent_idx, column)
        for parent_idx, columns in enumerate(parents)
        for column in columns
    ]
    id_exprs = ", ".join(f"bigint({column})" for _, column in roles)
    fk_values = df.selectExpr(f"posexplode(array({id_exprs})) AS (role, id)").filter(
        "id IS NOT NULL"
    )
    references = count_by(fk_values, ["role", "id"]).selectExpr(
        f"array({', '.join(str(parent_idx) for parent_idx, _ in roles)})[role] AS parent",
        f"array({', '.join(repr(column) for _, column in roles)})[role] AS column_name",
        *("id", "row_count"),
    )
    parent_ids = union_all(
        keys_df.selectExpr(
            f"{parent_idx} AS parent", f"bigint({keys_df.columns[0]}) AS id"
        )
        for parent_idx, keys_df in enumerate(parents.values())
    )
    return references, parent_ids


def declared_parents(
    foreign_keys: Iterable[ForeignKey], read_table: TableReader
) -> dict[tuple[str, ...], DataFrame]:
    """Build the ``parents`` mapping for referential integrity checks from declared foreign keys."""
    fk_columns: dict[tuple[TableSpec, str], list[str]] = {}
    for key in foreign_keys:
        fk_columns.setdefault((key.parent, key.parent_column), []).append(key.column)
    return {
        tuple(names): read_table(parent).select(key)
        for (parent, key), names in fk_columns.items()
    }


def find_violations(
    df: DataFrame,
    table: TableSpec,
    read_table: TableReader,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Return all violations of the table's constraints in ``df``.

    Grain uniqueness is checked across both ``df`` and the stored rows in ``existing_df``. The
    result has the ``constraint``, the offending ``key`` as a string, and its ``row_count``.
    """

    def format_violations(
        invalid_df: DataFrame, constraint: str, keys: Sequence[str], count_expr: str
    ) -> DataFrame:
        return invalid_df.selectExpr(
            f"{constraint} AS constraint",
            f"concat_ws(', ', {', '.join(f'CAST({c} AS string)' for c in keys)}) AS key",
            f"{count_expr} AS row_count",
        )

    grain_keys = df.select(*table.grain)
    if existing_df is not None:
        grain_keys = grain_keys.union(existing_df.select(*table.grain))
    invalid_keys = find_invalid_primary_keys(df, table.primary_key)
    invalid_values = ValidatedRows(
        df, build_value_checks(table, table.columns)
    ).rejected()
    violations = [
        format_violations(invalid_values, REASON, table.grain, "1L"),
        format_violations(
            invalid_keys, "'primary_key'", [table.primary_key], "row_count"
        ),
        format_violations(
            find_duplicate_keys(grain_keys, table.grain),
            "'grain'",
            table.grain,
            "row_count",
        ),
    ]
    if table.foreign_keys:
        orphans = find_orphan_keys(df, declared_parents(table.foreign_keys, read_table))
        violations.append(
            format_violations(
                orphans, "'foreign_key ' || column_name", ["id"], "row_count"
            )
        )
    return union_all(violations)
