"""Forecast daily orders per shipping method, to plan carrier capacity."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    dayofyear,
    floor,
    least,
    lit,
    log1p,
    weekday,
    zeroifnull,
)

from starmart.functions.dates import date_key, key_to_day
from starmart.learning.models import fit
from starmart.model.period import Period
from starmart.model.tables import DIM_SHIP_METHOD, FACT_ORDER_LINE
from starmart.operators.series import fill_missing_days
from starmart.plans.view import Location, open_star
from starmart.reports.measures import aggregate_sales
from starmart.storage.scratch import materialize
from starmart.storage.star import StarSchema

PEAK_QUARTER = Period(date(2025, 10, 1), date(2025, 12, 31))


def forecast_daily_orders(
    spark: SparkSession, location: Location, horizon: Period = PEAK_QUARTER
) -> DataFrame:
    """Return forecast and actual order counts per shipping method and day of ``horizon``.

    A Poisson regression, trained on the days before the horizon, multiplies each method's baseline
    by the overall trend and the weekly and yearly seasonality. These terms are shared, so
    low-volume methods benefit from the pooled data. Forecasts 0 if there is no training data.
    """
    star = open_star(spark, location)
    period = Period(min(star.calendar.first, horizon.first), horizon.last)
    elapsed_years = datediff("day", lit(period.first)) / 365
    features = materialize(daily_orders(star, period)).withColumns(
        {
            "weekday": weekday("day"),
            "week_of_year": least(floor((dayofyear("day") - 1) / 7), lit(51)),
            "growth": log1p(elapsed_years),
            "years": elapsed_years,
        }
    )
    model = fit(
        GeneralizedLinearRegression(family="poisson", regParam=1e-4, tol=1e-2),
        features.filter(col("day") < horizon.first).withColumn("label", col("orders")),
        categories=["method_id", "weekday", "week_of_year"],
        numbers=["growth", "years"],
    )
    test_df = features.filter(col("day") >= horizon.first)
    scored = (
        model.transform(test_df)
        if model
        else test_df.withColumn("prediction", lit(0.0))
    )
    return scored.select(
        "method_id",
        date_key("day").alias("date_sk"),
        col("orders").alias("actual_orders"),
        col("prediction").alias("forecast_orders"),
    )


def daily_orders(star: StarSchema, period: Period) -> DataFrame:
    """Count ``orders`` per shipping method and ``day`` of ``period``, filling gaps with 0."""
    sales = aggregate_sales(
        star.read(FACT_ORDER_LINE, period), "fk_ship_method", "fk_date"
    )
    methods = star.read(DIM_SHIP_METHOD).withColumnRenamed(
        "method_key_pk", "fk_ship_method"
    )
    daily_counts = methods.join(sales, "fk_ship_method", "left").select(
        col("method_id_bk").alias("method_id"),
        coalesce(key_to_day("fk_date"), lit(period.first)).alias("day"),
        zeroifnull("orders").alias("orders"),
    )
    return fill_missing_days(daily_counts, ["method_id"], "day", ["orders"], period)
