"""Conform DataFrames to a table's schema: column names, defaults and types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starmart.functions.text import pad_code
from starmart.model.spec import Field, TableSpec


def project(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a ``{target name: source name}`` mapping."""
    return df.selectExpr(
        *(f"`{source}` AS `{target}`" for target, source in columns.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def default_value(field: Field) -> Column:
    """Return the field's declared default, or null if it has none, cast to its type."""
    return expr(f"CAST({field.default or 'NULL'} AS {field.type})")


def apply_defaults(df: DataFrame, table: TableSpec) -> DataFrame:
    """Add missing table columns with their defaults. Nulls in existing columns are not filled."""
    df_columns = set(df.columns)
    return df.withColumns(
        {f.name: default_value(f) for f in table.fields if f.name not in df_columns}
    )


def conform_types(df: DataFrame, table: TableSpec) -> DataFrame:
    """Select the table's columns present in ``df`` in schema order, then cast and pad them.

    Only fixed-width columns are padded. In ANSI mode, Spark's default, an invalid cast fails the
    job.
    """
    df_columns = set(df.columns)
    fields = [field for field in table.fields if field.name in df_columns]
    typed = df.selectExpr(*(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in fields))
    return typed.withColumns(
        {f.name: pad_code(f.name, f.max_length) for f in fields if f.padded}
    )
