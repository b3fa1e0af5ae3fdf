"""Date and time dimensions, which are generated rather than extracted from a source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    lit,
    month,
    quarter,
    weekday,
    year,
)

from starmart.functions.dates import SECONDS_PER_DAY, date_key
from starmart.model.period import Period


def build_date_dimension(spark: SparkSession, period: Period) -> DataFrame:
    """Generate one row per day of the period, keyed by ``YYYYMMDD``."""
    day = date_add(lit(period.first), col("id").cast("int"))
    dates_df = spark.range(period.days, numPartitions=1).select(day.alias("order_date"))
    return dates_df.select(
        date_key("order_date").alias("date_sk"),
        "order_date",
        year("order_date").alias("year"),
        quarter("order_date").alias("quarter"),
        month("order_date").alias("month"),
        dayofmonth("order_date").alias("day"),
        (weekday("order_date") + 1).alias("iso_weekday"),
    )


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """Generate one row per second of the day, keyed by seconds since midnight."""
    parts = {"hour": "id DIV 3600", "minute": "id DIV 60 % 60", "second": "id % 60"}
    padded_parts = ", ".join(f"lpad({part}, 2, '0')" for part in parts.values())
    return spark.range(SECONDS_PER_DAY, numPartitions=1).selectExpr(
        "int(id) AS time_sk",
        f"concat_ws(':', {padded_parts}) AS order_time",
        *(f"int({part}) AS {name}" for name, part in parts.items()),
    )
