"""Row numbers, running totals and top-N without a window over an unbounded group.

Spark processes each window partition in a single task. These operators instead split the rows
into range partitions (slices) of similar size, compute within each slice, and then add an offset
from the preceding slices. A skewed group simply spans many slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    struct,
    zeroifnull,
)

from starmart.functions.columns import ColumnOrName
from starmart.storage.scratch import materialize

SLICE = "_slice"
_POSITION = "_position"

Materializer = Callable[[DataFrame], DataFrame]


def add_range_slice(
    df: DataFrame, order_by: Sequence[ColumnOrName], tasks: int | None = None
) -> DataFrame:
    """Range-partition the rows by ``order_by`` and add the partition ID as ``SLICE``.

    Spark resamples the range boundaries on every execution, so materialize the result
    before reusing it. ``tasks`` sets the number of partitions.
    """
    partitioned_df = (
        df.repartitionByRange(tasks, *order_by)
        if tasks
        else df.repartitionByRange(*order_by)
    )
    return partitioned_df.withColumn(SLICE, spark_partition_id())


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    after: int = 0,
    keep: Materializer = materialize,
    tasks: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, from ``after + 1`` in ``order_by`` order.

    The sorted rows are materialized once with ``keep``, so the numbers are stable across reads
    and task retries. Only one summary row per slice is collected to the driver.
    """
    sorted_df = keep(
        add_range_slice(df, order_by, tasks)
        .sortWithinPartitions(*order_by)
        .withColumn(_POSITION, monotonically_increasing_id())
    )
    slice_stats = sorted_df.groupBy(SLICE).agg(F.min(_POSITION), count("*")).collect()
    offsets, next_number = {}, after + 1
    for slice_id, first_position, row_count in sorted(slice_stats):
        offsets[slice_id] = next_number - first_position
        next_number += row_count
    # Use a literal array instead of a join to preserve the optimizer's size estimate.
    offsets_csv = ",".join(
        str(offsets.get(i, 0)) for i in range(max(offsets, default=0) + 1)
    )
    offset = split(lit(offsets_csv), ",").cast("array<bigint>")[col(SLICE)]
    numbered_df = sorted_df.withColumn(output_col, col(_POSITION) + offset).drop(
        SLICE, _POSITION
    )
    return numbered_df if offsets else numbered_df.limit(0)


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, ColumnOrName],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running total, including the current row, for each ``{name: amount}``.

    ``order_by`` must be unique within a group, and group keys must not be null. Summing
    ``lit(1)`` gives row numbers. Only one row per slice is collected to the driver.
    """
    sliced_df = materialize(add_range_slice(df, [*group_by, *order_by]))
    running_window = (
        Window.partitionBy(SLICE, *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carry_df = _carry_over_totals(sliced_df, group_by, list(totals.values()))
    running_totals = {
        name: F.sum(amount).over(running_window) + zeroifnull(carry_col)
        for (name, amount), carry_col in zip(
            totals.items(), carry_df.columns[1 + len(group_by) :]
        )
    }
    joined_df = sliced_df.join(carry_df, [SLICE, *group_by], "left")
    return joined_df.withColumns(running_totals).select(*df.columns, *totals)


def _carry_over_totals(
    sliced_df: DataFrame, group_by: Sequence[str], amounts: Sequence[ColumnOrName]
) -> DataFrame:
    """Return each slice's starting totals for the one group that may continue into it."""
    carry_cols = [f"_carry_{index}" for index in range(len(amounts))]
    totals_df = sliced_df.groupBy(SLICE, *group_by).agg(
        *(
            zeroifnull(F.sum(amount)).alias(name)
            for amount, name in zip(amounts, carry_cols)
        )
    )
    last_groups = (
        totals_df.groupBy(SLICE).agg(F.max(struct(*group_by, *carry_cols))).collect()
    )
    rows, previous_group, carry = [], None, ()
    for slice_id, last_group in sorted(last_groups):
        if previous_group is not None:
            rows.append((slice_id, *previous_group, *carry))
        group = last_group[: len(group_by)]
        sums = last_group[len(group_by) :]
        carry = tuple(map(sum, zip(carry, sums))) if group == previous_group else sums
        previous_group = group
    return _build_slice_lookup(rows, totals_df)


def _build_slice_lookup(rows: Sequence[tuple], template_df: DataFrame) -> DataFrame:
    """Build a broadcast lookup table, bounded in size by the number of shuffle partitions."""
    if not rows:
        return template_df.limit(0)
    arrow_table = pa.table(dict(zip(template_df.columns, zip(*rows))))
    return broadcast(
        template_df.sparkSession.createDataFrame(arrow_table, template_df.schema)
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000 Spark also applies the limit before the shuffle, so a group's task
    receives at most ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
