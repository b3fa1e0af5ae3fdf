"""Estimate task counts from row counts.

Spark sizes tasks by compressed bytes. A row of a few IDs compresses to about ten bytes but takes
hundreds in an aggregation hash table, so a default-sized task can need gigabytes of memory. Steps
that hold about one entry per row therefore derive their task count from the row count.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

ROWS_PER_TASK = 500_000

# A sort needs no hash table, so more rows fit in the same memory.
ROWS_PER_SORT = 2_000_000

# Fewer rows do not justify the overhead of a separate task, even if a core is idle.
_MIN_ROWS_PER_TASK = 10_000


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count (minimum two) that averages at most ``ROWS_PER_TASK`` rows per task."""
    return max(math.ceil(rows / ROWS_PER_TASK), _effective_parallelism(spark, rows), 2)


def estimate_sort_task_count(spark: SparkSession, rows: int) -> int | None:
    """Return a task count for at most ``ROWS_PER_SORT`` rows each, or ``None`` if one suffices."""
    if rows <= ROWS_PER_SORT:
        return None
    return max(math.ceil(rows / ROWS_PER_SORT), _effective_parallelism(spark, rows))


def _effective_parallelism(spark: SparkSession, rows: int) -> int:
    return min(spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK)
