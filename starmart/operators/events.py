"""Aggregate a status event log into one row per key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    get,
    lag,
    sort_array,
    struct,
)

from starmart.functions.columns import ColumnOrName, as_column
from starmart.operators.ordering import SLICE, add_range_slice


def pivot_first(
    df: DataFrame,
    key: str,
    status: str,
    when: ColumnOrName,
    columns: Mapping[str, object],
) -> DataFrame:
    """Pivot events to one row per key with the earliest ``when`` for each status.

    ``columns`` maps output column names to status values. All statuses share one scan and one
    shuffle, and partial aggregation combines repeated events before the shuffle.
    """
    return df.groupBy(key).agg(
        *(
            F.min(F.when(col(status) == value, as_column(when))).alias(column)
            for column, value in columns.items()
        )
    )


def status_sequences(
    df: DataFrame, key: str, status: str, when: str, output_col: str
) -> DataFrame:
    """Collect each key's statuses into a time-ordered array without consecutive duplicates.

    Timestamp ties are broken by status. Consecutive duplicates are removed within each range
    partition and then across partition boundaries, so a hot key is never sorted by a single task
    and only the deduplicated subsequences are collected.
    """
    slice_window = Window.partitionBy(key, SLICE).orderBy(when, status)
    subsequences_df = (
        add_range_slice(df.select(key, when, status).distinct(), [key, when, status])
        .withColumn("_previous", lag(status).over(slice_window))
        .filter(~col(status).eqNullSafe(col("_previous")))
        .groupBy(key, SLICE)
        .agg(sort_array(collect_list(struct(when, status)))[status].alias("piece"))
    )
    merged = flatten(sort_array(collect_list(struct(SLICE, "piece")))["piece"])
    deduped = F.filter(output_col, lambda x, i: ~x.eqNullSafe(get(output_col, i - 1)))
    return (
        subsequences_df.groupBy(key)
        .agg(merged.alias(output_col))
        .withColumn(output_col, deduped)
    )
