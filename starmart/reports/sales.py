"""Sales reports by product, time and destination. Order status is ignored throughout.

Order lines are aggregated by key first, and dimension attributes are then joined to the much
smaller result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, min_by, year

from starmart.functions.dates import date_key, key_to_day
from starmart.functions.measures import money, money_sum, ratio
from starmart.model.period import Period
from starmart.model.tables import (
    DIM_ADDRESS,
    DIM_BOOK,
    DIM_CUST_ADD,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_SHIP_METHOD,
    DIM_TIME,
    FACT_ORDER_LINE,
)
from starmart.operators.joins import look_up, identity_mapping
from starmart.operators.series import fill_missing_days, with_subtotals
from starmart.plans.view import Location, open_star
from starmart.reports.measures import (
    SALES_MEASURES,
    WHOLE_PERIOD,
    roll_up_sales,
    grain_keys,
    item_revenue,
    order_year,
    aggregate_sales,
    units,
    fill_null_measures,
)
from starmart.storage.scratch import materialize

HOURS_PER_WEEK = 7 * 24


def sales_by_book(
    spark: SparkSession,
    location: Location,
    period: Period | None = None,
    grain: str = WHOLE_PERIOD,
) -> DataFrame:
    """Aggregate sales for each book sold, overall or per day, month, quarter or year."""
    star = open_star(spark, location, period)
    sales = aggregate_sales(
        star.read(FACT_ORDER_LINE, period), "fk_book", *grain_keys(grain)
    )
    with_book = star.follow(
        sales, "fk_book", DIM_BOOK, "title", "isbn13", book_id="book_id_bk"
    )
    return with_book.select("book_id", "title", "isbn13", *sales.columns[1:])


def sales_by_language(
    spark: SparkSession,
    location: Location,
    period: Period | None = None,
    grain: str = "month",
) -> DataFrame:
    """Aggregate sales by language and ``grain``. An order counts once per language in it."""
    star = open_star(spark, location, period)
    lines = star.lines_with("language_id", period=period)
    names = _names(star.read(DIM_BOOK), "language_id", "language_code", "language_name")
    return names.join(
        aggregate_sales(lines, "language_id", *grain_keys(grain)), "language_id"
    )


def sales_by_publisher(
    spark: SparkSession,
    location: Location,
    period: Period | None = None,
    grain: str = "year",
) -> DataFrame:
    """Aggregate sales by publisher and ``grain``. An order counts once per publisher in it."""
    star = open_star(spark, location, period)
    lines = star.lines_with("publisher_id", period=period)
    names = _names(star.read(DIM_BOOK), "publisher_id", "publisher_name")
    return names.join(
        aggregate_sales(lines, "publisher_id", *grain_keys(grain)), "publisher_id"
    )


def sales_by_period(
    spark: SparkSession, location: Location, period: Period | None = None
) -> DataFrame:
    """Aggregate sales by month, with quarterly and yearly subtotals and a grand total."""
    star = open_star(spark, location, period)
    daily_sales = star.follow(
        aggregate_sales(star.read(FACT_ORDER_LINE, period), "fk_date"),
        "fk_date",
        DIM_DATE,
        order_year="year",
        quarter_of_year="quarter",
        month_of_year="month",
    )
    levels = {
        "year": ["order_year"],
        "quarter": ["quarter_of_year"],
        "month": ["month_of_year"],
    }
    return fill_null_measures(with_subtotals(daily_sales, levels, SALES_MEASURES))


def sales_by_geography(
    spark: SparkSession, location: Location, period: Period | None = None
) -> DataFrame:
    """Return sales and revenue share by destination city and country, with a grand total.

    City names are grouped within each country by exact match, without normalisation.
    """
    star = open_star(spark, location, period)
    per_address = aggregate_sales(star.read(FACT_ORDER_LINE, period), "fk_address")
    with_geography = star.follow(
        per_address, "fk_address", DIM_ADDRESS, "country_id", "city"
    )
    levels = {"country": ["country_id"], "city": ["city"]}
    sales = materialize(
        fill_null_measures(with_subtotals(with_geography, levels, SALES_MEASURES))
    )
    grand_total = sales.filter("grain = 'total'").select("total_revenue").scalar()
    names = _names(star.read(DIM_ADDRESS), "country_id", "country_name")
    return sales.join(names, "country_id", "left").select(
        *("grain", "country_id", "country_name", "city", *SALES_MEASURES),
        ratio("total_revenue", grand_total).alias("revenue_share"),
    )


def sales_by_weekday_hour(
    spark: SparkSession, location: Location, period: Period | None = None
) -> DataFrame:
    """Aggregate sales for each of the 168 hours of the week, using ISO weekdays (Monday = 1)."""
    star = open_star(spark, location, period)
    lines = star.follow(
        star.read(FACT_ORDER_LINE, period), "fk_date", DIM_DATE, "iso_weekday"
    )
    lines = star.follow(lines, "fk_time", DIM_TIME, hour_of_day="hour")
    hour_grid = spark.range(HOURS_PER_WEEK, numPartitions=1).selectExpr(
        "int(id DIV 24 + 1) AS iso_weekday", "int(id % 24) AS hour_of_day"
    )
    sales = aggregate_sales(lines, *hour_grid.columns)
    return roll_up_sales(
        sales.unionByName(hour_grid, allowMissingColumns=True), *hour_grid.columns
    )


def sales_by_address_status(
    spark: SparkSession, location: Location, period: Period | None = None
) -> DataFrame:
    """Aggregate yearly sales by customer-address link status, which is null if no link exists."""
    star = open_star(spark, location, period)
    sales = aggregate_sales(
        star.read(FACT_ORDER_LINE, period), "fk_customer", "fk_address", order_year()
    )
    sales = star.follow(sales, "fk_customer", DIM_CUSTOMER, customer_id="customer_bk")
    sales = star.follow(sales, "fk_address", DIM_ADDRESS, address_id="address_bk")
    status_columns = {"status_id": "status_id_bk", "address_status": "address_status"}
    join_keys = identity_mapping(DIM_CUST_ADD.grain)
    with_status = look_up(
        sales, star.read(DIM_CUST_ADD), join_keys, status_columns, keep_misses=True
    )
    return roll_up_sales(with_status, "order_year", *status_columns)


def shipping_cost_analysis(
    spark: SparkSession, location: Location, period: Period | None = None
) -> DataFrame:
    """Return yearly shipping cost per method, summed both over every line and once per order.

    If an order's lines were loaded with different costs, the per-order sum uses the first loaded.
    """
    star = open_star(spark, location, period)
    per_order = (
        star.read(FACT_ORDER_LINE, period)
        .groupBy("order_id_bk", "fk_ship_method", order_year())
        .agg(
            units(),
            item_revenue(),
            F.sum("ship_method_cost").alias("on_lines"),
            min_by("ship_method_cost", "sales_order_pk").alias("once"),
        )
    )
    per_method = per_order.groupBy("fk_ship_method", "order_year").agg(
        count("*").alias("orders"),
        F.sum("units").alias("units"),
        money_sum("item_revenue").alias("item_revenue"),
        money_sum("on_lines").alias("shipping_on_lines"),
        money_sum("once").alias("shipping_on_orders"),
    )
    with_method = star.follow(
        per_method,
        "fk_ship_method",
        DIM_SHIP_METHOD,
        "method_name",
        method_id="method_id_bk",
    )
    return with_method.select(
        *("method_id", "method_name", *per_method.columns[1:]),
        ratio("shipping_on_orders", "item_revenue").alias("shipping_ratio"),
    )


def daily_sales_trend(spark: SparkSession, location: Location) -> DataFrame:
    """Return item revenue per country for every calendar day, with three trend metrics.

    The metrics are a rolling 28-day total, a year-to-date total and revenue on the same weekday
    52 weeks earlier. Window partitions have one row per day, so their size is bounded by the
    calendar rather than by sales volume.
    """
    star = open_star(spark, location)
    per_address = (
        star.read(FACT_ORDER_LINE).groupBy("fk_address", "fk_date").agg(item_revenue())
    )
    daily_df = (
        star.follow(per_address, "fk_address", DIM_ADDRESS, "country_id")
        .groupBy("country_id", key_to_day("fk_date").alias("day"))
        .agg(F.sum("item_revenue").alias("revenue"))
    )
    country_window = Window.partitionBy("country_id").orderBy("day")
    ytd_window = Window.partitionBy("country_id", year("day")).orderBy("day")
    return fill_missing_days(
        daily_df, ["country_id"], "day", ["revenue"], star.calendar
    ).select(
        "country_id",
        date_key("day").alias("date_sk"),
        money("revenue").alias("item_revenue"),
        money(F.sum("revenue").over(country_window.rowsBetween(-27, 0))).alias(
            "revenue_28_days"
        ),
        money(F.sum("revenue").over(ytd_window)).alias("revenue_year_to_date"),
        lag(money("revenue"), 52 * 7).over(country_window).alias("revenue_year_before"),
    )


def _names(dimension: DataFrame, key: str, *names: str) -> DataFrame:
    """Deduplicate a dimension to one row per ``key``, taking the maximum of each name column."""
    distinct_names = dimension.select(key, *names).distinct()
    return distinct_names.groupBy(key).agg(*(F.max(name).alias(name) for name in names))
