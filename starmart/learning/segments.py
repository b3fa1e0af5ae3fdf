"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    expm1,
    greatest,
    lit,
    log1p,
)

from starmart.functions.dates import key_to_day
from starmart.model.tables import DIM_CUSTOMER, FACT_ORDER_LINE
from starmart.plans.view import Location, open_star
from starmart.reports.measures import total_revenue
from starmart.storage.scratch import materialize, new_scratch_path

FEATURE_COLUMNS = ("recency_days", "orders", "total_revenue")


def customer_segments(
    spark: SparkSession,
    location: Location,
    segments: int = 5,
    today: date | None = None,
    centres_dir: str | None = None,
) -> DataFrame:
    """Return the RFM features and k-means segment of each customer with at least one order.

    Segments are numbered in ascending order of spend. The features are heavily skewed, so they are
    log-transformed and standardized before clustering. Recency is relative to ``today``, which
    defaults to the calendar's last day. Each segment's size and centroid, in both standardized and
    original units, are written to ``centres_dir``, which must not already exist.
    """
    star = open_star(spark, location)
    last_order_date = key_to_day(F.max("fk_date"))
    rfm_df = (
        star.read(FACT_ORDER_LINE)
        .groupBy("fk_customer")
        .agg(
            datediff(lit(today or star.calendar.last), last_order_date).alias(
                "recency_days"
            ),
            count_distinct("order_id_bk").alias("orders"),
            total_revenue(),
        )
    )
    joined_df = star.follow(
        rfm_df, "fk_customer", DIM_CUSTOMER, customer_id="customer_bk"
    )
    customers_df = materialize(joined_df.select("customer_id", *FEATURE_COLUMNS))
    if customers_df.isEmpty():
        return customers_df.withColumn("segment", lit(None).cast("int"))

    log_features = {
        f"log_{c}": log1p(greatest(col(c).cast("double"), lit(0)))
        for c in FEATURE_COLUMNS
    }
    features_df = customers_df.withColumns(log_features)
    stages = [
        VectorAssembler(inputCols=list(log_features), outputCol="logs"),
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        # The default block solver fails if there are fewer distinct points than segments.
        KMeans(k=segments, seed=1, maxIter=100, tol=5e-3, solver="row"),
    ]
    model = Pipeline(stages=stages).fit(features_df)
    centroids = model.stages[-1].clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    segmented_df = model.transform(features_df).withColumn("segment", segment)
    _compute_centroids(segmented_df).write.parquet(
        centres_dir or new_scratch_path(spark, "segment-centres")
    )
    return segmented_df.select(*customers_df.columns, "segment")


def _compute_centroids(segmented_df: DataFrame) -> DataFrame:
    features = vector_to_array(col("features"))
    return segmented_df.groupBy("segment").agg(
        count("*").alias("customers"),
        array(*(avg(features[i]) for i in range(len(FEATURE_COLUMNS)))).alias("centre"),
        *(
            expm1(avg(f"log_{feature}")).alias(f"typical_{feature}")
            for feature in FEATURE_COLUMNS
        ),
    )
