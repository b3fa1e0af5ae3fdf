"""Reports on the raw status log, covering events that the accumulating snapshot omits.

These read only the source extracts, so they include orphaned events and apply no date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count

from starmart.functions.life_cycle import status_label
from starmart.functions.measures import ratio
from starmart.model.milestones import MILESTONES
from starmart.operators.events import pivot_first, status_sequences
from starmart.operators.groups import latest_per_key
from starmart.plans.facts import filter_status_events
from starmart.sources.tables import Sources
from starmart.storage.scratch import materialize


def pivot_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per order with the earliest timestamp of each status, unrounded."""
    columns = {milestone.time_column: milestone.status_id for milestone in MILESTONES}
    return pivot_first(
        _read_status_events(spark, source_dir),
        "order_id",
        "status_id",
        "status_date",
        columns,
    )


def latest_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's latest event and event count, breaking ties by highest status ID."""
    events = _read_status_events(spark, source_dir).drop("recorded_at").distinct()
    sort_columns = ["status_date", "status_id", "history_id"]
    latest = latest_per_key(
        events, ["order_id"], sort_columns, count("*").alias("event_count")
    )
    return latest.select(
        *("order_id", "history_id", "status_id"),
        status_label("status_id").alias("status_name"),
        *("status_date", "event_count"),
    )


def order_status_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count and share of orders for each status sequence, such as ``1>2>3>2>4``."""
    sequences = status_sequences(
        _read_status_events(spark, source_dir),
        "order_id",
        "status_id",
        "status_date",
        "statuses",
    )
    path = array_join(col("statuses").cast("array<string>"), ">").alias("status_path")
    counts = materialize(sequences.groupBy(path).agg(count("*").alias("orders")))
    return counts.withColumn(
        "order_share", ratio("orders", counts.agg(F.sum("orders")).scalar())
    )


def _read_status_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return filter_status_events(Sources.from_files(spark, source_dir)["order_history"])
