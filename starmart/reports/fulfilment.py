"""Order fulfilment reports based on milestones. ``period`` filters orders by receipt date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    least,
    lit,
    when,
)

from starmart.functions.columns import any_of, explode_records
from starmart.functions.dates import date_key, key_to_day, key_to_year
from starmart.functions.life_cycle import (
    highest_status,
    reached,
    milestone_date,
    seconds_between,
)
from starmart.functions.measures import ratio
from starmart.model.milestones import (
    CANCELLED,
    CLOSING_MILESTONES,
    DELIVERED,
    IN_PROGRESS,
    MILESTONES,
    OPEN_MILESTONES,
    PENDING,
    RECEIVED,
    RETURNED,
)
from starmart.model.period import Period
from starmart.model.tables import (
    DIM_ADDRESS,
    DIM_CUSTOMER,
    DIM_SHIP_METHOD,
    FACT_ORDER_LIFE_CYCLE,
    FACT_ORDER_LINE,
)
from starmart.operators.quantiles import describe_integers
from starmart.operators.series import fill_missing_days
from starmart.plans.view import Location, open_star
from starmart.storage.star import StarSchema

METHOD_KEY = "fk_shipping_method"

STAGES = (
    (RECEIVED, PENDING),
    (PENDING, IN_PROGRESS),
    (IN_PROGRESS, DELIVERED),
    (DELIVERED, RETURNED),
    (RECEIVED, CANCELLED),
)


def with_shipping_method(df: DataFrame, star: StarSchema, *columns: str) -> DataFrame:
    """Join the shipping method dimension to add ``method_id`` and any requested ``columns``."""
    return star.follow(
        df, METHOD_KEY, DIM_SHIP_METHOD, *columns, method_id="method_id_bk"
    )


def order_funnel(
    spark: SparkSession, location: Location, period: Period | None = None
) -> DataFrame:
    """Count the orders that reached each milestone, per year of receipt.

    Cancelled and returned are funnel exits rather than later stages, so every share uses received
    orders as its denominator. A skipped milestone is not inferred from a later one.
    """
    orders = open_star(spark, location, period).read(FACT_ORDER_LIFE_CYCLE, period)
    counts = orders.groupBy(key_to_year(RECEIVED.date_key).alias("received_year")).agg(
        *(count(milestone.date_key).alias(milestone.stem) for milestone in MILESTONES)
    )
    stages = explode_records(
        {
            "status_id": lit(milestone.status_id),
            "status_name": lit(milestone.label),
            "orders": col(milestone.stem),
            "share_of_received": ratio(milestone.stem, RECEIVED.stem),
        }
        for milestone in MILESTONES
    )
    return counts.select("received_year", stages)


def delivery_time_patterns(
    spark: SparkSession, location: Location, period: Period | None = None
) -> DataFrame:
    """Summarise receipt-to-delivery seconds per shipping method, with exact median and p90."""
    star = open_star(spark, location, period)
    durations = star.read(FACT_ORDER_LIFE_CYCLE, period).select(
        METHOD_KEY, seconds_between(RECEIVED, DELIVERED).alias("seconds")
    )
    stats = describe_integers(
        durations, [METHOD_KEY], "seconds", {"median": 0.5, "p90": 0.9}
    )
    return with_shipping_method(stats, star, "method_name").selectExpr(
        "method_id",
        "method_name",
        "size AS delivered_orders",
        "least AS min_seconds",
        "mean AS mean_seconds",
        "median AS median_seconds",
        "p90 AS p90_seconds",
        "greatest AS max_seconds",
    )


def stage_durations(
    spark: SparkSession, location: Location, period: Period | None = None
) -> DataFrame:
    """Return the mean and exact median seconds between milestones, per shipping method and stage.

    Orders with a negative duration are included, and are also counted in ``reversed_orders``.
    """
    star = open_star(spark, location, period)
    stages = explode_records(
        {
            "from_status": lit(start.status_id),
            "to_status": lit(end.status_id),
            "seconds": seconds_between(start, end),
        }
        for start, end in STAGES
    )
    stats = describe_integers(
        star.read(FACT_ORDER_LIFE_CYCLE, period).select(METHOD_KEY, stages),
        group_by=[METHOD_KEY, "from_status", "to_status"],
        value="seconds",
        percentiles={"median_seconds": 0.5},
        counts={"reversed_orders": col("seconds") < 0},
    )
    return with_shipping_method(stats, star).selectExpr(
        *("method_id", "from_status", "to_status", "size AS orders", "reversed_orders"),
        *("mean AS mean_seconds", "median_seconds"),
    )


def delivery_days_by_country(
    spark: SparkSession, location: Location, period: Period | None = None
) -> DataFrame:
    """Count orders by calendar days to delivery, per destination country and shipping method.

    Only the sales fact table has the destination, so orders without lines are excluded.
    """
    star = open_star(spark, location, period)
    destinations = (
        star.read(FACT_ORDER_LINE)
        .groupBy(col("order_id_bk").alias("order_bk"))
        .agg(F.min("fk_address").alias("fk_address"))
    )
    delivered = star.read(FACT_ORDER_LIFE_CYCLE, period).filter(reached(DELIVERED))
    delivered = delivered.join(destinations, "order_bk")
    with_country = star.follow(delivered, "fk_address", DIM_ADDRESS, "country_id")
    days = datediff(milestone_date(DELIVERED), milestone_date(RECEIVED)).alias(
        "delivery_days"
    )
    counts = with_country.groupBy("country_id", METHOD_KEY, days).agg(
        count("*").alias("orders")
    )
    window = Window.partitionBy("country_id", METHOD_KEY)
    cumulative_orders = F.sum("orders").over(window.orderBy("delivery_days"))
    return with_shipping_method(counts, star).select(
        *("country_id", "method_id", "delivery_days", "orders"),
        ratio(cumulative_orders, F.sum("orders").over(window)).alias(
            "cumulative_share"
        ),
    )


def daily_order_backlog(spark: SparkSession, location: Location) -> DataFrame:
    """Return daily opened and closed order counts and the end-of-day backlog per shipping method.

    The close date is the first delivery, cancellation or return, clamped to no earlier than the
    open date. Each order emits at most one open and one close event, however long it stays open.
    """
    star = open_star(spark, location)
    calendar = star.calendar
    opened_key = col(RECEIVED.date_key)
    first_closing_key = least(*(milestone.date_key for milestone in CLOSING_MILESTONES))
    closed_key = when(first_closing_key < opened_key, opened_key).otherwise(
        first_closing_key
    )
    events = explode_records(
        [
            {"key": opened_key, "opens": lit(True)},
            {"key": closed_key, "opens": lit(False)},
        ]
    )
    all_methods = star.read(DIM_SHIP_METHOD).selectExpr(
        f"method_key_pk AS {METHOD_KEY}", f"{calendar.date_keys[0]} AS key"
    )
    daily_counts = (
        star.read(FACT_ORDER_LIFE_CYCLE)
        .select(METHOD_KEY, events)
        .filter("key IS NOT NULL")
        .unionByName(all_methods, allowMissingColumns=True)
        .groupBy(METHOD_KEY, key_to_day("key").alias("day"))
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
    )
    filled_df = fill_missing_days(
        daily_counts, [METHOD_KEY], "day", ["opened", "closed"], calendar
    )
    backlog = F.sum(expr("opened - closed")).over(
        Window.partitionBy(METHOD_KEY).orderBy("day")
    )
    return with_shipping_method(filled_df.withColumn("backlog", backlog), star).select(
        "method_id", date_key("day").alias("date_sk"), "opened", "closed", "backlog"
    )


def open_order_aging(
    spark: SparkSession, location: Location, today: date | None = None
) -> DataFrame:
    """Return open orders with their age and the days since their latest milestone.

    An order is open until it is delivered, cancelled or returned. Days are counted up to
    ``today``, which defaults to the last day of the calendar.
    """
    star = open_star(spark, location)
    report_date = lit(today or star.calendar.last)
    open_orders = star.read(FACT_ORDER_LIFE_CYCLE).filter(
        ~any_of(map(reached, CLOSING_MILESTONES))
    )
    with_customer = star.follow(
        open_orders, "fk_customer", DIM_CUSTOMER, customer_id="customer_bk"
    )
    last_updated = key_to_day(
        greatest(*(milestone.date_key for milestone in OPEN_MILESTONES))
    )
    return with_shipping_method(with_customer, star).select(
        col("order_bk").alias("order_id"),
        "customer_id",
        "method_id",
        highest_status(OPEN_MILESTONES).alias("status_id"),
        datediff(report_date, milestone_date(RECEIVED)).alias("age_days"),
        datediff(report_date, last_updated).alias("idle_days"),
    )
