"""Validate the raw sources against the warehouse constraints before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, zeroifnull

from starmart.functions.measures import line_total
from starmart.model.milestones import RECEIVED, STATUS_IDS
from starmart.model.tables import (
    DIM_BOOK_AUTHOR,
    DIM_CUST_ADD,
    FACT_ORDER_LIFE_CYCLE,
    FACT_ORDER_LINE,
)
from starmart.operators.conform import union_all
from starmart.operators.constraints import (
    find_invalid_primary_keys,
    count_by,
    count_nulls,
    find_orphan_keys,
    oversized_values,
)
from starmart.operators.joins import look_up
from starmart.plans.dimensions import (
    ADDRESS_STATUS,
    COUNTRY,
    LANGUAGE,
    MASTERS,
    PUBLISHER,
    Lookup,
)
from starmart.sources.schemas import SOURCE_COLUMNS, id_column
from starmart.sources.tables import Sources

# Source columns that must be non-null for a row to load.
REQUIRED_COLUMNS = {
    "shipping_method": ("method_name", "cost"),
    "author": ("author_name",),
    "book": ("title", "language_id", "publisher_id"),
    "address": ("street_number", "street_name", "city", "country_id"),
    "store_customer": ("first_name", "last_name", "email"),
    "customer_address": ("status_id",),
    "cust_order": (
        "order_date",
        "customer_id",
        "shipping_method_id",
        "dest_address_id",
    ),
    "order_line": ("order_id", "book_id", "price"),
    "order_history": ("order_id", "status_id", "status_date"),
    "lookup_entry": ("entry_name",),
}

# The parent of each source foreign key: a source table, a lookup list, or a fixed set of ids.
SOURCE_REFERENCES: dict[str, dict[str, str | Lookup | list[int]]] = {
    "book_author": {"book_id": "book", "author_id": "author"},
    "customer_address": {
        "customer_id": "store_customer",
        "address_id": "address",
        "status_id": ADDRESS_STATUS,
    },
    "address": {"country_id": COUNTRY},
    "book": {"language_id": LANGUAGE, "publisher_id": PUBLISHER},
    "cust_order": {
        "customer_id": "store_customer",
        "shipping_method_id": "shipping_method",
        "dest_address_id": "address",
    },
    "order_line": {"order_id": "cust_order", "book_id": "book"},
    "order_history": {"order_id": "cust_order", "status_id": STATUS_IDS},
}

# Source tables whose first column is expected to be a primary key.
TABLES_WITH_PRIMARY_KEY = (
    *(master.source for master in MASTERS),
    *("cust_order", "order_line", "order_history", "source_change"),
)

MONEY_DIGITS = 8

_MASTER_SOURCES = [name for master in MASTERS for name in master.reads]
_SOURCES_WITH_DUPLICATES = (
    "order_line",
    "order_history",
    "book_author",
    "customer_address",
)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row count and null count for each required source column."""
    sources = _open(spark, source_dir, *REQUIRED_COLUMNS)
    return union_all(
        _with_table_name(table, count_nulls(sources[table], columns))
        for table, columns in REQUIRED_COLUMNS.items()
    )


def check_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return source values that exceed the size of their warehouse column.

    Strings are measured in characters and line totals in digits before the decimal point. Lookup
    entries are reported under the name of their list.
    """
    sources = _open(spark, source_dir, "order_line", "cust_order", *_MASTER_SOURCES)
    violations = [_with_table_name("order_line", _find_overflowing_totals(sources))]
    for master in MASTERS:
        columns = SOURCE_COLUMNS[master.source]
        limits = {
            c: limit for c, limit in master.table.length_limits.items() if c in columns
        }
        oversized = oversized_values(
            sources[master.source], id_column(master.source), limits
        )
        violations.append(_with_table_name(master.source, oversized))
    denormalized_lookups = [
        (lookup, master.table) for master in MASTERS for lookup in master.lookups
    ]
    for lookup, table in [*denormalized_lookups, (ADDRESS_STATUS, DIM_CUST_ADD)]:
        limits = {
            source_col: table.length_limits[target_col]
            for target_col, source_col in lookup.values.items()
        }
        oversized = oversized_values(
            sources.lookup_list(lookup.list_name), "entry_id", limits
        )
        violations.append(_with_table_name(lookup.list_name, oversized))
    return union_all(violations)


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return null or duplicate primary keys in the source tables, with their row counts."""
    sources = _open(spark, source_dir, *TABLES_WITH_PRIMARY_KEY)
    return union_all(
        _with_table_name(
            table,
            find_invalid_primary_keys(sources[table], id_column(table)).toDF(
                "row_id", "row_count"
            ),
        )
        for table in TABLES_WITH_PRIMARY_KEY
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate source keys that would violate the grain of a fact, link or bridge table.

    ``distinct_rows`` is 1 if the key's rows are exact duplicates, and greater if they conflict.
    """
    sources = _open(spark, source_dir, *_SOURCES_WITH_DUPLICATES)
    received_events = sources["order_history"].filter(
        f"status_id = {RECEIVED.status_id} AND order_id IS NOT NULL"
    )
    grains = {
        FACT_ORDER_LINE: (sources["order_line"], "line_id", "order_id"),
        FACT_ORDER_LIFE_CYCLE: (received_events, "order_id", "status_id"),
        DIM_BOOK_AUTHOR: (sources["book_author"], "book_id", "author_id"),
        DIM_CUST_ADD: (sources["customer_address"], "customer_id", "address_id"),
    }
    distinct_rows = union_all(
        count_by(df, df.columns).selectExpr(
            f"'{table.name}' AS target_table",
            f"{first_key} AS key_1",
            f"bigint({second_key}) AS key_2",
            "row_count",
        )
        for table, (df, first_key, second_key) in grains.items()
    )
    return (
        distinct_rows.groupBy("target_table", "key_1", "key_2")
        .agg(F.sum("row_count").alias("row_count"), count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orphaned foreign keys in the sources. An invalid parent row still counts as a match."""
    sources = _open(spark, source_dir, *SOURCE_REFERENCES, *_MASTER_SOURCES)

    def get_parent_ids(parent: str | Lookup | list[int]) -> DataFrame:
        if isinstance(parent, str):
            return sources[parent].select(id_column(parent))
        if isinstance(parent, Lookup):
            return sources.lookup_list(parent.list_name).select("entry_id")
        return spark.range(1, numPartitions=1).select(explode(lit(parent)))

    def find_orphans(child: str) -> DataFrame:
        parents = {
            (column,): get_parent_ids(parent)
            for column, parent in SOURCE_REFERENCES[child].items()
        }
        return _with_table_name(child, find_orphan_keys(sources[child], parents))

    orphans = union_all(map(find_orphans, SOURCE_REFERENCES))
    return orphans.toDF("child_table", "child_column", "missing_id", "child_rows")


def _open(spark: SparkSession, source_dir: str, *names: str) -> Sources:
    sources = Sources.from_files(spark, source_dir)
    return sources.replacing(**sources.tables(*names))


def _find_overflowing_totals(sources: Sources) -> DataFrame:
    shipping_methods = sources["shipping_method"]
    # A total can overflow only if the price is within the maximum shipping cost of the limit.
    # Filtering on that first leaves very few lines to join.
    (max_cost,) = shipping_methods.agg(zeroifnull(F.max(F.abs("cost")))).first()
    threshold = 10**MONEY_DIGITS - max_cost
    lines = sources["order_line"].filter(
        f"price >= {threshold} OR price <= {-threshold}"
    )
    lines = lines.distinct().join(sources["cust_order"], "order_id")
    lines = look_up(
        lines, shipping_methods, {"shipping_method_id": "method_id"}, {"cost": "cost"}
    )
    is_overflow = col("cost").isNotNull() & line_total("price", lit(1), "cost").isNull()
    return lines.filter(is_overflow).selectExpr(
        "line_id AS row_id",
        "'total_price' AS column_name",
        "length(string(floor(abs(price + cost)))) AS actual_size",
        f"{MONEY_DIGITS} AS max_size",
    )


def _with_table_name(name: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(f"'{name}' AS table_name", "*")
