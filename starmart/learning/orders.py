"""Order-level features for the predictive models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, zeroifnull

from starmart.functions.life_cycle import milestone_date, seconds_between
from starmart.model.milestones import DELIVERED, RECEIVED, RETURNED
from starmart.model.tables import DIM_ADDRESS, FACT_ORDER_LIFE_CYCLE, FACT_ORDER_LINE
from starmart.operators.joins import look_up, identity_mapping
from starmart.reports.fulfilment import with_shipping_method
from starmart.reports.measures import units
from starmart.storage.star import StarSchema


def order_features(star: StarSchema) -> DataFrame:
    """Return one row per received order with its method, destination, size and milestone dates.

    An order without loaded lines has a null country and size 0. Categorical features use source
    ids, so a saved model remains valid after the warehouse is rebuilt.
    """
    baskets = (
        star.read(FACT_ORDER_LINE)
        .groupBy(col("order_id_bk").alias("order_bk"))
        .agg(F.min("fk_address").alias("fk_address"), units())
    )
    baskets = look_up(
        baskets,
        star.read(DIM_ADDRESS),
        {"fk_address": "address_pk"},
        identity_mapping(["country_id"]),
    )
    orders = star.read(FACT_ORDER_LIFE_CYCLE).join(baskets, "order_bk", "left")
    return with_shipping_method(orders, star).select(
        col("order_bk").alias("order_id"),
        *("fk_customer", "method_id", "country_id"),
        log1p(zeroifnull("units")).alias("log_units"),
        milestone_date(RECEIVED).alias("received_on"),
        milestone_date(DELIVERED).alias("delivered_on"),
        milestone_date(RETURNED).alias("returned_on"),
        seconds_between(RECEIVED, DELIVERED).alias("delivery_seconds"),
    )
