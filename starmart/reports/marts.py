"""Multi-grain data marts and cubes for downstream BI tools."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, grouping_id, lit, pmod, trunc

from starmart.functions.columns import first_match, explode_records
from starmart.functions.dates import key_to_day, key_to_month
from starmart.model.milestones import CLOSING_MILESTONES, RECEIVED
from starmart.model.period import Period
from starmart.model.tables import (
    DIM_CUSTOMER,
    DIM_SHIP_METHOD,
    FACT_ORDER_LIFE_CYCLE,
    FACT_ORDER_LINE,
)
from starmart.operators.conform import union_all
from starmart.operators.tasks import estimate_task_count
from starmart.plans.view import Location, open_star
from starmart.reports.authors import aggregate_author_sales
from starmart.reports.measures import (
    GRAINS,
    MEASURE_INPUT_COLUMNS,
    SALES_MEASURES,
    roll_up_sales,
    aggregate_sales,
    fill_null_measures,
)
from starmart.storage.scratch import (
    COMPACT_PARQUET_OPTIONS,
    materialize,
    new_scratch_path,
)
from starmart.storage.star import StarSchema

# The ID column for each subject of the sales mart.
SUBJECTS = {
    "book": "book_id_bk",
    "author": "author_id",
    "language": "language_id",
    "publisher": "publisher_id",
}
MART_PERIOD = Period(date(2022, 1, 1), date(2026, 12, 31))

# Dimensions shared by both fact tables, mapped to their output column names.
CONFORMED_DIMENSIONS = {
    "date": "report_month",
    "time": "hour_of_day",
    "customer": "customer_id",
    "method": "method_id",
}
ALL_GROUPING_SETS = tuple(
    grouping_set
    for size in range(len(CONFORMED_DIMENSIONS) + 1)
    for grouping_set in combinations(CONFORMED_DIMENSIONS, size)
)

_OUTCOMES = {"received": RECEIVED, **{m.stem: m for m in CLOSING_MILESTONES}}
_MEASURES = ("units", "orders", "total_revenue", *_OUTCOMES)


def build_sales_mart(
    spark: SparkSession,
    location: Location,
    period: Period = MART_PERIOD,
    subjects: Sequence[str] = tuple(SUBJECTS),
    grains: Sequence[str] = tuple(GRAINS),
    mart_dir: str | None = None,
) -> DataFrame:
    """Write sales by book, author, language and publisher per day, month, quarter and year.

    The mart is written to a new directory, in scratch space by default, partitioned by subject
    and grain. Order lines are aggregated by day only, then rolled up to the coarser grains. A
    persisted warehouse has no sales outside its calendar, so load it with a calendar that covers
    ``period``.
    """
    star = open_star(spark, location, period)
    keys = {subject: SUBJECTS[subject] for subject in subjects if subject != "author"}
    lines = star.lines_with(*keys.values(), period=period)
    lines = materialize(
        lines.select(*keys.values(), "fk_book", "fk_date", *MEASURE_INPUT_COLUMNS),
        COMPACT_PARQUET_OPTIONS,
    )

    daily_dfs = [_daily_partial_aggregates(lines, keys)] if keys else []
    if "author" in subjects:
        author_exprs = (
            "'author' AS subject",
            "author_id AS subject_id",
            "fk_date",
            *SALES_MEASURES,
        )
        daily_dfs.append(
            aggregate_author_sales(star, lines, "fk_date").selectExpr(*author_exprs)
        )

    day = key_to_day("fk_date")
    periods = explode_records(
        {
            "grain": lit(grain),
            "period_start": day if grain == "day" else trunc(day, grain),
        }
        for grain in grains
    )
    group_keys = "subject", "subject_id", "grain", "period_start"
    # The daily rows are already partitioned by ID, so the rollup needs no extra shuffle.
    mart = union_all(
        roll_up_sales(df.select("*", periods), *group_keys) for df in daily_dfs
    )
    output_dir = mart_dir or new_scratch_path(spark, "mart")
    sorted_mart = mart.sortWithinPartitions(
        "subject", "grain", "subject_id", "period_start"
    )
    sorted_mart.write.options(**COMPACT_PARQUET_OPTIONS).partitionBy(
        "subject", "grain"
    ).format("parquet").save(output_dir)
    return spark.read.schema(mart.schema).parquet(output_dir).select(*mart.columns)


def _daily_partial_aggregates(lines: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Return partial daily sales aggregates for each ``{subject: ID column}``, partitioned by ID.

    All subjects share one shuffle by date. To limit skew, dates are salted with a hash of the
    order ID, which keeps each order's lines together. The number of salt buckets is chosen so
    that the busiest day does not give any task more than its share of the lines.
    """
    day_counts = lines.groupBy("fk_date").count()
    total_rows, peak_rows = (
        n or 1 for n in day_counts.agg(F.sum("count"), F.max("count")).first()
    )
    num_partitions = estimate_task_count(lines.sparkSession, total_rows * len(keys))
    salt = pmod(
        F.hash("order_id_bk"), lit(math.ceil(peak_rows * num_partitions / total_rows))
    )
    subjects = explode_records(
        {"subject": lit(subject), "subject_id": col(key)}
        for subject, key in keys.items()
    )
    salted_df = lines.withColumn("part", salt).repartition(
        num_partitions, "fk_date", "part"
    )
    sales = aggregate_sales(
        salted_df.select("*", subjects), "subject", "subject_id", "fk_date", "part"
    )
    return sales.drop("part").repartition(num_partitions, "subject", "subject_id")


def drill_across(
    spark: SparkSession,
    location: Location,
    period: Period | None = None,
    dimensions: Sequence[str] = ("date", "method"),
) -> DataFrame:
    """Return sales with counts of received, delivered, cancelled and returned orders.

    ``dimensions`` may be any subset of ``CONFORMED_DIMENSIONS``; the default groups by month and
    shipping method. Order lines and milestones are each attributed to their own date and time,
    which is also what ``period`` filters on.
    """
    return conformed_fact_cube(spark, location, period, [dimensions]).drop("grouped_by")


def conformed_fact_cube(
    spark: SparkSession,
    location: Location,
    period: Period | None = None,
    groupings: Sequence[Sequence[str]] = ALL_GROUPING_SETS,
) -> DataFrame:
    """Return ``drill_across`` measures for each grouping set of date, time, customer and method.

    The fact tables are aggregated separately before they are combined, to avoid fan-out.
    """
    requested_dims = {name for grouping in groupings for name in grouping}
    if unknown_dims := requested_dims - CONFORMED_DIMENSIONS.keys():
        raise ValueError(
            f"the facts share no dimension {', '.join(sorted(unknown_dims))}"
        )
    keys = {
        name: column
        for name, column in CONFORMED_DIMENSIONS.items()
        if name in requested_dims
    }
    grouping_sets = {
        tuple(name for name in keys if name in grouping) for grouping in groupings
    }

    df = _union_fact_aggregates(
        open_star(spark, location, period), list(keys.values()), period
    )
    grouped = df.groupingSets(
        [[keys[name] for name in names] for names in grouping_sets], *keys.values()
    )
    bitmasks = {
        names: "".join("01"[name not in names] for name in keys)
        for names in grouping_sets
    }
    label = first_match(
        (grouping_id() == int(f"0{bits}", 2), "+".join(names) or "total")
        for names, bits in bitmasks.items()
    )
    cube = grouped.agg(
        label.alias("grouped_by"), *(F.sum(name).alias(name) for name in _MEASURES)
    )
    cube = fill_null_measures(cube).fillna(0, list(_OUTCOMES))
    return cube.select("grouped_by", *keys.values(), *_MEASURES)


def _union_fact_aggregates(
    star: StarSchema, keys: list[str], period: Period | None
) -> DataFrame:
    """Aggregate each fact table by ``keys`` and union the results."""

    def with_conformed_columns(df: DataFrame, method_key: str) -> DataFrame:
        hour = expr("int(fk_time DIV 3600)")
        values = key_to_month("fk_date"), hour, col("fk_customer"), col(method_key)
        return df.withColumns(dict(zip(CONFORMED_DIMENSIONS.values(), values)))

    lines = with_conformed_columns(star.read(FACT_ORDER_LINE, period), "fk_ship_method")
    milestones = explode_records(
        {"outcome": lit(name), "fk_date": col(m.date_key), "fk_time": col(m.time_key)}
        for name, m in _OUTCOMES.items()
    )
    events = star.read(FACT_ORDER_LIFE_CYCLE).select("*", milestones)
    events = events.filter(col("fk_date").between(*(period or star.calendar).date_keys))
    counts = (count_if(col("outcome") == name).alias(name) for name in _OUTCOMES)
    outcomes_df = (
        with_conformed_columns(events, "fk_shipping_method").groupBy(*keys).agg(*counts)
    )

    combined_df = aggregate_sales(lines, *keys).unionByName(
        outcomes_df, allowMissingColumns=True
    )
    for column, table in {
        "customer_id": DIM_CUSTOMER,
        "method_id": DIM_SHIP_METHOD,
    }.items():
        if column in keys:
            combined_df = combined_df.withColumnRenamed(column, "surrogate")
            combined_df = star.follow(
                combined_df, "surrogate", table, **{column: table.lookup_key}
            )
            combined_df = combined_df.drop("surrogate")
    return combined_df
