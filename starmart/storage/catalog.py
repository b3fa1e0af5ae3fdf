"""Register warehouse tables as views in a Spark catalog database.

Each view references the folders of one published version and moves to the next version in a single
statement, so readers never see a partial write. No data is copied, and dropping the database does
not delete any.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmart.model.spec import Field, TableSpec


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist; raise if it exists at a different location."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {_quote_literal(location)}"
    )
    database_info = dict(
        spark.sql(f"DESCRIBE DATABASE {quote_identifier(database)}").collect()
    )
    if database_info["Location"] != location:
        raise ValueError(
            f"the database {database} belongs to {database_info['Location']}"
        )


def create_or_update_view(
    spark: SparkSession,
    database: str,
    table: TableSpec,
    root: str,
    layers: Sequence[Sequence[str]],
) -> None:
    """Point a table's view at folders under ``root``; later ``layers`` override by primary key.

    A new view stores the table's keys, nullability, length limits and defaults as properties.
    """

    def build_scan_sql(folders: Sequence[str]) -> str:
        paths = quote_identifier(f"{root}/{{{','.join(folders)}}}")
        return f"SELECT {', '.join(table.columns)} FROM parquet.{paths}"

    null_columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    )
    query = (
        build_scan_sql(layers[0]) if layers[0] else f"SELECT {null_columns} WHERE false"
    )
    for layer_sql in map(build_scan_sql, layers[1:]):
        unchanged_sql = f"SELECT * FROM ({query}) ANTI JOIN ({layer_sql}) USING ({table.primary_key})"
        query = f"{unchanged_sql} UNION ALL {layer_sql}"

    view_name = f"{quote_identifier(database)}.{table.name}"
    if spark.catalog.tableExists(view_name):
        spark.sql(f"ALTER VIEW {view_name} AS {query}")
    else:
        properties_sql = ", ".join(
            f"'{key}' = {_quote_literal(value)}"
            for key, value in _table_properties(table).items()
        )
        spark.sql(
            f"CREATE VIEW {view_name} TBLPROPERTIES ({properties_sql}) AS {query}"
        )


def quote_identifier(identifier: str) -> str:
    """Quote a SQL identifier with backticks, escaping any that it contains."""
    return "`" + identifier.replace("`", "``") + "`"


def _table_properties(table: TableSpec) -> dict[str, str]:
    return {
        "primary_key": table.primary_key,
        "grain": ", ".join(table.grain),
        **{
            f"column.{field.name}": _format_field_constraints(field)
            for field in table.fields
        },
        **{
            f"foreign_key.{key.column}": f"{key.parent.name}.{key.parent_column}"
            for key in table.foreign_keys
        },
    }


def _format_field_constraints(field: Field) -> str:
    constraints = [
        "required" if field.required else "optional",
        *([f"at most {field.max_length} characters"] if field.max_length else []),
        *([f"default {field.default}"] if field.default else []),
    ]
    return ", ".join(constraints)


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
