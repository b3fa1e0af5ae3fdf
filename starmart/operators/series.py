"""Gap filling for daily time series, and hierarchical subtotals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    expr,
    grouping,
    lag,
    lead,
    lit,
    when,
)

from starmart.functions.columns import first_match
from starmart.model.period import Period


def fill_missing_days(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    measures: Sequence[str],
    period: Period,
) -> DataFrame:
    """Return a row per key for every day of ``period``, with zero measures on the missing days.

    ``df`` must have at most one row per key and day, all within the period. Each row is exploded
    over the days until the key's next row, so the period length bounds a task's rows per key.
    """
    window = Window.partitionBy(*keys).orderBy(day)
    ranges_df = df.select(
        "*",
        when(lag(day).over(window).isNull(), period.first)
        .otherwise(col(day))
        .alias("_from"),
        coalesce(date_sub(lead(day).over(window), 1), lit(period.last)).alias("_to"),
    )
    daily_df = ranges_df.withColumn(
        "_offset", expr("explode(sequence(0, datediff(_to, _from)))")
    )
    series_day = date_add("_from", "_offset")
    return daily_df.select(
        *keys,
        series_day.alias(day),
        *(when(series_day == col(day), col(m)).otherwise(0).alias(m) for m in measures),
    )


def with_subtotals(
    df: DataFrame, levels: dict[str, Sequence[str]], measures: Sequence[str]
) -> DataFrame:
    """Roll up additive ``measures`` to each level of a hierarchy and to a grand total.

    ``levels`` maps each level's name to the columns it adds, coarsest first. The ``grain`` column
    holds the level name, or ``total``. The grand total row is returned even if ``df`` is empty.
    """
    zero_df = df.sparkSession.range(1, numPartitions=1).select(
        *(lit(0).alias(measure) for measure in measures)
    )
    padded_df = df.withColumn("_real", lit(1)).unionByName(
        zero_df, allowMissingColumns=True
    )
    group_cols: list[str] = []
    grouping_sets = [[]]
    for level_cols in levels.values():
        group_cols = [*group_cols, *level_cols]
        grouping_sets.append(group_cols)
    finest_first = reversed(levels.items())
    grain = first_match((grouping(cols[0]) == 0, name) for name, cols in finest_first)
    return (
        padded_df.groupingSets(grouping_sets, *group_cols)
        .agg(
            grain.otherwise("total").alias("grain"),
            count("_real").alias("_real"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
        .filter("_real > 0 OR grain = 'total'")
        .select("grain", *group_cols, *measures)
    )
