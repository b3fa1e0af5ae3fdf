"""Lookup joins, semi joins and anti joins.

Broadcast hints are used only for tables whose size is bounded or has been counted. Otherwise Spark
decides from the measured size, shuffling tables above the threshold and splitting skewed keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    log2,
    shiftright,
    zeroifnull,
)

from starmart.functions.columns import any_of
from starmart.functions.dates import day_of, time_key
from starmart.operators.conform import project

# Keys are one or two integers, so this caps a broadcast at a few tens of megabytes.
MAX_BROADCAST_KEYS = 500_000

MAX_SPANS = 16
# A smaller gap between keys rarely covers a whole Parquet page, so skipping it saves no I/O.
MIN_GAP = 10_000

_PROBE = "_probe"
_BITS = "_bits"


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, str],
    take: Mapping[str, str],
    keep_misses: bool = False,
) -> DataFrame:
    """Enrich ``df`` with columns from the matching rows of ``lookup_df``.

    ``on`` maps join keys in ``df`` to those in ``lookup_df``, and ``take`` maps output names to
    lookup columns. Unmatched rows are dropped, or kept with nulls if ``keep_misses`` is set.
    """
    return df.join(
        project(lookup_df, {**on, **take}), list(on), "left" if keep_misses else "inner"
    )


def look_up_date(
    df: DataFrame, timestamp: str, dim_date: DataFrame, output_col: str
) -> DataFrame:
    """Add the timestamp's date key as ``output_col``, or null if the date is not in ``dim_date``.

    The standard date dimension has no gaps and is keyed by date, so ``date_key`` needs no join.
    """
    dates_df = project(dim_date, {_PROBE: "order_date", output_col: "date_sk"})
    probe_df = df.withColumn(_PROBE, day_of(timestamp))
    return probe_df.join(broadcast(dates_df), _PROBE, "left").drop(_PROBE)


def look_up_time(
    df: DataFrame, timestamp: str, dim_time: DataFrame, output_col: str
) -> DataFrame:
    """Add the time key of the timestamp's nearest second as ``output_col``, for any key scheme.

    The standard time dimension is keyed by second of day, so ``time_key`` needs no join.
    """
    second_of_day = col("hour") * 3600 + col("minute") * 60 + col("second")
    times_df = dim_time.select(
        second_of_day.alias(_PROBE), col("time_sk").alias(output_col)
    )
    probe_df = df.withColumn(_PROBE, time_key(timestamp))
    return probe_df.join(broadcast(times_df), _PROBE, "left").drop(_PROBE)


def semi_join(df: DataFrame, right_df: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Return the rows of ``df`` that have a match in ``right_df``."""
    return df.join(project(right_df, on), list(on), "left_semi")


def anti_join(df: DataFrame, right_df: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Return the rows of ``df`` with no match in ``right_df``, such as rows not yet loaded."""
    return df.join(project(right_df, on), list(on), "left_anti")


def anti_join_by_bitmap(
    df: DataFrame, right_df: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Anti join against a large table using bitmaps. The last join key must be an integer.

    Up to 64 adjacent keys of ``right_df`` are packed into one 64-bit word to reduce shuffle size.
    """
    *prefix, last_key = on
    word = shiftright(last_key, 6)
    mask = expr(f"shiftleft(1L, int({last_key} & 63))")
    bitmap_df = (
        project(right_df, on)
        .groupBy(*prefix, word.alias(_PROBE))
        .agg(bit_or(mask).alias(_BITS))
    )
    joined_df = df.withColumn(_PROBE, word).join(bitmap_df, [*prefix, _PROBE], "left")
    return joined_df.filter(zeroifnull(mask.bitwiseAND(col(_BITS))) == 0).select(
        *df.columns
    )


def prune_to_batch_keys(
    stored_df: DataFrame,
    batch_df: DataFrame,
    on: Mapping[str, str],
    exact_up_to: float = math.inf,
    derived: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Filter a large stored table to the keys present in ``batch_df``.

    Spark cannot broadcast the preserved side of an outer or anti join, so joining a small batch to
    a table would shuffle the whole table. This prunes the scan with range filters on the first join
    key, using several ranges so that one late-arriving row does not pull in every later key. A semi
    join, broadcast if there are few enough keys, then keeps only exact matches; it is skipped for
    batches over ``exact_up_to`` rows. ``derived`` maps partition columns to non-decreasing
    functions that compute them from the first key. Triggers one or two small jobs on the batch keys.
    """
    keys_df = project(batch_df, on)
    first_key = next(iter(on))
    low, high, row_count = keys_df.agg(
        F.min(first_key), F.max(first_key), count("*")
    ).first()
    may_have_gaps = (
        isinstance(low, int) and row_count <= exact_up_to and high - low > MIN_GAP
    )
    ranges = (
        _covering_key_ranges(keys_df, first_key, low, high)
        if may_have_gaps
        else [(low, high)]
    )
    pruned_df = stored_df
    for column, transform in {first_key: lambda key: key, **(derived or {})}.items():
        col_ranges = (
            (transform(lit(bound)) for bound in key_range) for key_range in ranges
        )
        pruned_df = pruned_df.filter(
            any_of(col(column).between(*bounds) for bounds in col_ranges)
        )
    if row_count > exact_up_to:
        return pruned_df
    keys_df = (
        broadcast(keys_df) if row_count <= MAX_BROADCAST_KEYS else keys_df.distinct()
    )
    return pruned_df.join(keys_df, list(on), "left_semi")


def _covering_key_ranges(
    df: DataFrame, key: str, low: int, high: int
) -> list[tuple[int, int]]:
    """Return at most ``MAX_SPANS`` ranges that cover all keys and exclude the widest gaps."""
    # Bin by log distance from the highest key, which yields at most about 4,000 bins.
    distance = greatest(high - col(key).cast("double"), lit(1))
    bins = df.dropna(subset=key).groupBy(floor(64 * log2(distance)))
    bin_ranges = sorted(row[1:] for row in bins.agg(F.min(key), F.max(key)).collect())
    gaps = [
        (end, start)
        for (_, end), (start, _) in pairwise(bin_ranges)
        if start - end > MIN_GAP
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_SPANS - 1]
    bounds = [low, *(bound for gap in sorted(widest_gaps) for bound in gap), high]
    return list(zip(bounds[::2], bounds[1::2]))


def identity_mapping(columns: Sequence[str]) -> dict[str, str]:
    """Build an ``on`` or ``take`` mapping for columns with the same name on both sides."""
    return {column: column for column in columns}
