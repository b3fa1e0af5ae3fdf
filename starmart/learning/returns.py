"""Predict an order's return probability at the time it is delivered."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, log, when, zeroifnull

from starmart.functions.dates import SECONDS_PER_DAY
from starmart.learning.deliveries import DEFAULT_SPLIT
from starmart.learning.models import fit, save_and_score
from starmart.learning.orders import order_features
from starmart.plans.view import Location, open_star
from starmart.storage.scratch import materialize

# Pseudo-counts that smooth each customer's return rate, so that a single return in a short
# history does not inflate it.
PRIOR_RETURNS = 1
PRIOR_DELIVERIES = 12

MIN_DELIVERY_SECONDS = 3600


def predict_order_return(
    spark: SparkSession,
    location: Location,
    split: date = DEFAULT_SPLIT,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the return probability and actual outcome of orders delivered on or after ``split``.

    Uses logistic regression on shipping method, country, delivery time and the customer's return
    rate. It trains on earlier deliveries labelled as of the split date, so later returns do not
    leak into training. Predicts 0 if there is no training data.
    """
    orders = with_customer_history(
        materialize(order_features(open_star(spark, location)))
    )
    seconds = greatest("delivery_seconds", lit(MIN_DELIVERY_SECONDS))
    return_rate = (col("past_returns") + PRIOR_RETURNS) / (
        col("past_deliveries") + PRIOR_DELIVERIES
    )
    numeric_features = {
        "log_days": log(seconds / SECONDS_PER_DAY),
        "log_habit": log(return_rate),
    }
    orders = materialize(orders.withColumns(numeric_features))
    train_df = orders.filter(greatest("received_on", "delivered_on") < split)
    model = fit(
        LogisticRegression(regParam=3e-4, standardization=False, tol=1e-5, maxIter=60),
        train_df.withColumn(
            "label", when(col("returned_on") < split, 1.0).otherwise(0.0)
        ),
        categories=["method_id", "country_id"],
        numbers=list(numeric_features),
    )
    test_df = orders.filter(col("delivered_on") >= split)
    scored = save_and_score(model, test_df, model_dir) if model else test_df
    probability = 1 - vector_to_array(col("probability"))[0] if model else lit(0.0)
    return scored.select(
        "order_id",
        isnotnull("returned_on").alias("returned"),
        probability.alias("return_probability"),
    )


def with_customer_history(orders: DataFrame) -> DataFrame:
    """Return delivered orders with the customer's delivery and return counts from earlier days.

    To prevent target leakage, a return dated before its delivery is counted on the delivery date.
    The running counts use daily aggregates, so window partitions stay small even for the most
    active customers.
    """
    return_date_sql = "if(returned_on < delivered_on, delivered_on, returned_on)"
    events = orders.selectExpr(
        "fk_customer",
        f"stack(2, delivered_on, 1, 0, {return_date_sql}, 0, 1) AS (day, went, came_back)",
    )
    prior_days_window = (
        Window.partitionBy("fk_customer")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    customer_history = (
        events.filter("day IS NOT NULL")
        .groupBy("fk_customer", "day")
        .agg(F.sum("went").alias("went"), F.sum("came_back").alias("came_back"))
        .select(
            "fk_customer",
            col("day").alias("delivered_on"),
            zeroifnull(F.sum("went").over(prior_days_window)).alias("past_deliveries"),
            zeroifnull(F.sum("came_back").over(prior_days_window)).alias(
                "past_returns"
            ),
        )
    )
    return orders.join(customer_history, ["fk_customer", "delivered_on"])
