"""Approximate reports that use fixed-size sketches with documented error bounds.

Each task aggregates its rows into one sketch per group, and only the sketches are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from starmart.functions.dates import key_to_month
from starmart.functions.life_cycle import reached, seconds_between
from starmart.model.milestones import DELIVERED, RECEIVED
from starmart.model.period import Period
from starmart.model.tables import DIM_BOOK, FACT_ORDER_LIFE_CYCLE, FACT_ORDER_LINE
from starmart.plans.view import Location, open_star
from starmart.reports.fulfilment import METHOD_KEY, with_shipping_method
from starmart.reports.measures import order_year, units
from starmart.storage.scratch import new_scratch_path, materialize_to_parquet
from starmart.storage.star import StarSchema

# 2**14 registers give a standard error of 0.8% in at most 16 kB per sketch.
REGISTER_BITS = 14
ALL_YEARS = 0

# Maximum rank error of a reported percentile, as a fraction of the group's row count.
RANK_ERROR = 0.0005


def buyer_sketches(star: StarSchema, period: Period | None = None) -> DataFrame:
    """Return exact ``units`` and a HyperLogLog ``sketch`` of buyers per publisher and year."""
    lines = star.lines_with("publisher_id", period=period)
    sketch = hll_sketch_agg("fk_customer", REGISTER_BITS).alias("sketch")
    return lines.groupBy("publisher_id", order_year()).agg(units(), sketch)


def approx_distinct_buyers(
    spark: SparkSession,
    location: Location,
    period: Period | None = None,
    sketch_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct buyers per publisher and year, with an all-years total as year 0.

    The yearly sketches are written to the new directory ``sketch_dir`` and merged to produce the
    all-years rows. They can later be merged for any other set of years or publishers without
    rescanning the fact table.
    """
    sketches = materialize_to_parquet(
        buyer_sketches(open_star(spark, location, period), period),
        sketch_dir or new_scratch_path(spark, "buyer-sketches"),
    )
    all_years = sketches.groupBy("publisher_id").agg(
        lit(ALL_YEARS).alias("order_year"),
        F.sum("units").alias("units"),
        hll_union_agg("sketch").alias("sketch"),
    )
    buyer_count = hll_sketch_estimate("sketch")
    estimates = sketches.unionByName(all_years).withColumn("buyers", buyer_count)
    return estimates.drop("sketch")


def approx_delivery_percentiles(
    spark: SparkSession, location: Location, period: Period | None = None
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery time in seconds per shipping method and receipt month."""
    star = open_star(spark, location, period)
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        seconds_between(RECEIVED, DELIVERED),
        [p / 100 for p in percentiles],
        round(1 / RANK_ERROR),
    )
    monthly_stats = (
        star.read(FACT_ORDER_LIFE_CYCLE, period)
        .filter(reached(DELIVERED))
        .groupBy(METHOD_KEY, key_to_month(RECEIVED.date_key).alias("received_month"))
        .agg(count("*").alias("delivered_orders"), estimates.alias("seconds"))
    )
    return with_shipping_method(monthly_stats, star).selectExpr(
        *("method_id", "received_month", "delivered_orders"),
        *(f"seconds[{index}] AS p{p}_seconds" for index, p in enumerate(percentiles)),
    )


def approx_bestsellers(
    spark: SparkSession,
    location: Location,
    period: Period | None = None,
    share: float = 0.002,
) -> DataFrame:
    """Find books with at least ``share`` of a year's order lines using a frequent-items sketch.

    There are no false negatives, and no book with less than half that share is returned. The
    error in ``units`` is less than ``share / 4`` of the year's line count.
    """
    star = open_star(spark, location, period)
    # A sketch that tracks m items overestimates a count by less than 3.5 / m of all lines.
    max_items_tracked = math.ceil(16 / share)
    sketch = expr(f"approx_top_k(fk_book, {math.ceil(2 / share)}, {max_items_tracked})")
    heavy_hitters = (
        star.read(FACT_ORDER_LINE, period)
        .groupBy(order_year())
        .agg(sketch.alias("frequent"), count("*").alias("year_units"))
        .selectExpr("order_year", "inline(frequent) AS (fk_book, units)", "year_units")
        .filter(col("units") >= 0.75 * share * col("year_units"))
    )
    bestsellers = star.follow(heavy_hitters, "fk_book", DIM_BOOK, book_id="book_id_bk")
    return bestsellers.select("order_year", "book_id", "units", "year_units")
