"""Predict an order's delivery duration at the time it is received."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, greatest, lit, log, month, weekday

from starmart.learning.models import fit, save_and_score
from starmart.learning.orders import order_features
from starmart.plans.view import Location, open_star
from starmart.storage.scratch import materialize

DEFAULT_SPLIT = date(2025, 1, 1)

# Lower bound for durations. Clock errors produce values <= 0, whose logarithm is undefined.
MIN_DELIVERY_SECONDS = 3_600


def predict_delivery_time(
    spark: SparkSession,
    location: Location,
    split: date = DEFAULT_SPLIT,
    model_dir: str | None = None,
) -> DataFrame:
    """Return predicted and actual delivery seconds for orders received on or after ``split``.

    Shipping method, country, weekday, month and order size have multiplicative effects on delivery
    time, so the model is log-linear. The log transform also keeps outliers from inflating the
    estimate. Predicts 0 if there are no earlier deliveries to train on.
    """
    orders = materialize(order_features(open_star(spark, location))).withColumns(
        {"weekday": weekday("received_on"), "month": month("received_on")}
    )
    model = fit(
        LinearRegression(solver="normal", regParam=1e-4, standardization=False),
        past_deliveries(orders, split),
        categories=["method_id", "country_id", "weekday", "month"],
        numbers=["log_units"],
    )
    test_df = orders.filter(col("received_on") >= split)
    scored = save_and_score(model, test_df, model_dir) if model else test_df
    return scored.select(
        "order_id",
        col("delivery_seconds").alias("actual_seconds"),
        (exp("prediction") if model else lit(0.0)).alias("predicted_seconds"),
    )


def past_deliveries(orders: DataFrame, split: date) -> DataFrame:
    """Return orders received and delivered before ``split``, with log duration as ``label``."""
    train_df = orders.filter(
        (col("received_on") < split) & (col("delivered_on") < split)
    )
    return train_df.withColumn(
        "label", log(greatest("delivery_seconds", lit(MIN_DELIVERY_SECONDS)))
    )
