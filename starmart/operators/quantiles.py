"""Exact percentiles of large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, isnotnull, shiftright, when

from starmart.functions.columns import any_of
from starmart.storage.scratch import materialize

BUCKET_BITS = 16

_SUMMARY_STATS = ("size", "least", "mean", "greatest")


def describe_integers(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    percentiles: Mapping[str, float],
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``size``, ``least``, ``mean``, ``greatest`` and exact percentiles for each group.

    ``percentiles`` maps output names to fractions and must not be empty. Results are interpolated
    like ``percentile_cont``. ``counts`` maps output names to conditions on ``value`` whose matching
    rows are also counted. Null values are ignored.

    Spark's ``percentile`` holds all of a group's values in one task's memory. This instead builds
    a histogram and rolls it up into buckets of 65,536 adjacent values. Only the buckets that
    contain a percentile are then ranked by value. A century of seconds yields fewer than 50,000
    buckets, regardless of row count.
    """
    counts = counts or {}
    histogram_df = materialize(
        df.filter(isnotnull(value))
        .groupBy(*group_by, value)
        .agg(count("*").alias("_rows"))
    ).withColumn("_bucket", shiftright(value, BUCKET_BITS))
    positions = {name: (col("size") - 1) * float(q) for name, q in percentiles.items()}
    buckets_df = _cumulative_bucket_stats(histogram_df, group_by, value, counts).filter(
        any_of(
            (col("_below") <= ceil(position)) & (col("_through") > floor(position))
            for position in positions.values()
        )
    )
    bucket_window = Window.partitionBy(*group_by, "_bucket").orderBy(value)
    ranked_df = histogram_df.join(buckets_df, [*group_by, "_bucket"]).withColumn(
        "_through", col("_below") + F.sum("_rows").over(bucket_window)
    )

    def get_value_at(rank: Column) -> Column:
        return F.min(when(col("_through") > rank, col(value))).cast("double")

    def interpolate(position: Column) -> Column:
        low = get_value_at(floor(position))
        high = get_value_at(ceil(position))
        return low + (high - low) * F.max(position - floor(position))

    summary_df = ranked_df.groupBy(*group_by, *_SUMMARY_STATS, *counts).agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )
    return summary_df.select(*group_by, *_SUMMARY_STATS, *percentiles, *counts)


def _cumulative_bucket_stats(
    histogram_df: DataFrame,
    group_by: Sequence[str],
    value: str,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Return each bucket with its cumulative row counts and its group's summary statistics.

    ``_below`` counts the rows in preceding buckets; ``_through`` also includes the bucket itself.
    """
    freq = col("_rows")
    buckets_df = histogram_df.groupBy(*group_by, "_bucket").agg(
        F.sum(freq).alias("_rows"),
        F.min(value).alias("_least"),
        F.max(value).alias("_greatest"),
        F.sum(col(value).cast("decimal(19,0)") * freq.cast("decimal(18,0)")).alias(
            "_total"
        ),
        *(
            F.sum(when(cond, freq).otherwise(0)).alias(name)
            for name, cond in counts.items()
        ),
    )
    window = Window.partitionBy(*group_by)
    cumulative_freq = F.sum(freq).over(window.orderBy("_bucket"))
    return buckets_df.select(
        *group_by,
        "_bucket",
        (cumulative_freq - freq).alias("_below"),
        cumulative_freq.alias("_through"),
        F.sum(freq).over(window).alias("size"),
        F.min("_least").over(window).alias("least"),
        (F.sum("_total").over(window).cast("double") / F.sum(freq).over(window)).alias(
            "mean"
        ),
        F.max("_greatest").over(window).alias("greatest"),
        *(F.sum(name).over(window).alias(name) for name in counts),
    )
