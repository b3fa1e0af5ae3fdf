"""Customer reports: orders, addresses, households and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, row_number

from starmart.functions.dates import key_to_day, months_between_keys
from starmart.functions.life_cycle import (
    highest_status,
    milestone_timestamp,
    status_label,
)
from starmart.functions.measures import money_sum, ratio
from starmart.model.milestones import CLOSING_MILESTONES, MILESTONES, RECEIVED
from starmart.model.tables import (
    DIM_ADDRESS,
    DIM_CUST_ADD,
    DIM_CUSTOMER,
    FACT_ORDER_LIFE_CYCLE,
    FACT_ORDER_LINE,
)
from starmart.operators.components import linked_groups
from starmart.operators.joins import look_up, identity_mapping
from starmart.operators.ordering import add_running_totals
from starmart.plans.view import Location, open_star
from starmart.reports.measures import (
    item_revenue,
    order_month,
    total_revenue,
    units,
    fill_null_measures,
)
from starmart.storage.scratch import materialize


def customer_addresses(spark: SparkSession, location: Location) -> DataFrame:
    """Return every customer-address pair with its address status."""
    star = open_star(spark, location)
    customer_cols = identity_mapping(["first_name", "last_name", "email"])
    address_cols = identity_mapping(
        ["street_number", "street_name", "city", "country_name"]
    )
    df = star.read(DIM_CUST_ADD)
    df = look_up(
        df, star.read(DIM_CUSTOMER), {"customer_id": "customer_bk"}, customer_cols
    )
    df = look_up(df, star.read(DIM_ADDRESS), {"address_id": "address_bk"}, address_cols)
    return df.select(
        "customer_id", *customer_cols, "address_id", *address_cols, "address_status"
    )


def customer_order_history(spark: SparkSession, location: Location) -> DataFrame:
    """Number each customer's received orders in sequence, with milestone times, status and value.

    The current status is the reached milestone with the highest id, regardless of timestamps.
    """
    star = open_star(spark, location)
    order_totals = (
        star.read(FACT_ORDER_LINE)
        .groupBy(col("order_id_bk").alias("order_bk"))
        .agg(units(), total_revenue())
    )
    orders = star.read(FACT_ORDER_LIFE_CYCLE).drop("order_pk", "fk_shipping_method")
    numbered_orders = add_running_totals(
        orders.join(order_totals, "order_bk", "left"),
        order_by=[*RECEIVED.keys, "order_bk"],
        totals={"order_number": lit(1)},
        group_by=["fk_customer"],
    )
    enriched = star.follow(
        numbered_orders, "fk_customer", DIM_CUSTOMER, customer_id="customer_bk"
    )
    return fill_null_measures(enriched).select(
        "customer_id",
        col("order_bk").alias("order_id"),
        "order_number",
        *(
            milestone_timestamp(milestone).alias(milestone.time_column)
            for milestone in MILESTONES
        ),
        status_label(highest_status()).alias("current_status"),
        "units",
        "total_revenue",
    )


def customer_lifetime_summary(spark: SparkSession, location: Location) -> DataFrame:
    """Summarize each customer's purchases and order outcomes from their respective fact tables."""
    star = open_star(spark, location)
    # Two distinct counts in one aggregation would expand every line into three rows. Instead, count
    # orders by flagging their first line, and books by grouping to one row per customer and book.
    order_window = Window.partitionBy("order_id_bk", "fk_customer").orderBy("fk_book")
    purchases = (
        star.read(FACT_ORDER_LINE)
        .withColumn("opens_order", row_number().over(order_window) == 1)
        .repartition(star.line_tasks, "fk_customer", "fk_book")
        .groupBy("fk_customer", "fk_book")
        .agg(
            units(),
            count_if("opens_order").alias("orders"),
            total_revenue(),
            F.min("fk_date").alias("first_date"),
            F.max("fk_date").alias("last_date"),
        )
        .groupBy("fk_customer")
        .agg(
            F.sum("units").alias("units"),
            F.sum("orders").alias("orders"),
            count("fk_book").alias("books"),
            money_sum("total_revenue").alias("total_revenue"),
            key_to_day(F.min("first_date")).alias("first_order_day"),
            key_to_day(F.max("last_date")).alias("last_order_day"),
        )
    )
    outcomes = (
        star.read(FACT_ORDER_LIFE_CYCLE)
        .groupBy("fk_customer")
        .agg(
            count("*").alias("received"),
            *(
                count(milestone.date_key).alias(milestone.stem)
                for milestone in CLOSING_MILESTONES
            ),
        )
    )
    summary = (
        star.read(DIM_CUSTOMER)
        .selectExpr("customer_pk AS fk_customer", "customer_bk AS customer_id")
        .join(purchases, "fk_customer", "left")
        .join(outcomes, "fk_customer", "left")
        .drop("fk_customer")
    )
    return fill_null_measures(summary).fillna(0, ["books", *outcomes.columns[1:]])


def customer_cohort_retention(spark: SparkSession, location: Location) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    star = open_star(spark, location)
    monthly_activity = (
        star.read(FACT_ORDER_LINE)
        .groupBy("fk_customer", order_month())
        .agg(item_revenue())
    )
    cohorts = (
        monthly_activity.withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("fk_customer"))
        )
        .groupBy(
            "cohort_month",
            months_between_keys("cohort_month", "order_month").alias("months_since"),
        )
        .agg(
            count("*").alias("customers"),
            money_sum("item_revenue").alias("item_revenue"),
        )
        # The whole cohort is active in its first month, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size", F.max("customers").over(Window.partitionBy("cohort_month"))
        )
    )
    return cohorts.select(
        *("cohort_month", "months_since", "customers", "cohort_size"),
        ratio("customers", "cohort_size").alias("retention"),
        "item_revenue",
    )


def customer_households(spark: SparkSession, location: Location) -> DataFrame:
    """Return each customer's household: their connected component in the shared-address graph.

    A household is identified by its lowest customer id. A customer with no address forms a
    single-member household.
    """
    star = open_star(spark, location)
    members, addresses = linked_groups(
        star.read(DIM_CUST_ADD), "customer_id", "address_id", "group"
    )
    households = (
        members.unionByName(addresses, allowMissingColumns=True)
        .groupBy("group")
        .agg(
            F.min("customer_id").alias("household_id"),
            count("customer_id").alias("members"),
            count("address_id").alias("addresses"),
        )
    )
    # Materialize because AQE splits a skewed join only if both sides come directly from a shuffle.
    memberships = members.join(materialize(households), "group")
    customers = star.read(DIM_CUSTOMER).selectExpr("customer_bk AS customer_id")
    return customers.join(memberships, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(household_id, customer_id) AS household_id",
        "coalesce(members, 1) AS members",
        "coalesce(addresses, 0) AS addresses",
    )
