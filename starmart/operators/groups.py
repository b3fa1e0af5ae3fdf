"""Per-key operations that tolerate data skew."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, pmod, struct, xxhash64

from starmart.functions.columns import ColumnOrName

NUM_SALTS = 4096

_SALT = "_salt"
_COPY = "_copy"


def deduplicate_details(
    df: DataFrame, header_key: str, detail_key: str, tasks: int | None = None
) -> DataFrame:
    """Keep one arbitrary row per ``header_key`` and ``detail_key``, such as order and order line.

    Rows are partitioned and sorted by ``header_key``, so a join or aggregation on it needs no
    further shuffle. Unlike the other operations here, this sorts all rows of a key in one task.
    """
    partitioned_df = (
        df.repartition(tasks, header_key) if tasks else df.repartition(header_key)
    )
    row_number = F.row_number().over(
        Window.partitionBy(header_key, detail_key).orderBy(detail_key)
    )
    return (
        partitioned_df.withColumn(_COPY, row_number).filter(col(_COPY) == 1).drop(_COPY)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, plus any extra aggregates in ``aggs``.

    Ties are broken by the greatest values in the remaining columns, so the result is independent
    of row order. Using an aggregation instead of a window lets each task shuffle one row per key.
    """
    value_cols = [column for column in df.columns if column not in {*keys, *order_by}]
    agg_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_latest"), *aggs
    )
    return agg_df.select(*keys, "_latest.*", *agg_df.columns[len(keys) + 1 :])


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, tuple[Callable[[ColumnOrName], Column], ColumnOrName]],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add a column for each ``{name: (function, value)}``, aggregated by non-null ``keys``.

    Each function must be able to merge its own partial results, like ``sum``, ``min`` and ``max``.
    Groups are salted into up to ``NUM_SALTS`` buckets by hashing ``spread_by``. Partial aggregates
    are merged and joined back on key and salt, so no task holds a whole group, unlike a window.
    """
    salted_df = df.withColumn(_SALT, pmod(xxhash64(*spread_by), lit(NUM_SALTS)))
    window = Window.partitionBy(*keys)
    agg_df = (
        salted_df.groupBy(*keys, _SALT)
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()))
        .withColumns(
            {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
        )
    )
    # Use an outer join so the optimizer can eliminate it when the aggregates are unused.
    return salted_df.join(agg_df, [*keys, _SALT], "left").select(*df.columns, *aggs)


def with_group_size(
    df: DataFrame, keys: Sequence[str], output_col: str, spread_by: Sequence[str]
) -> DataFrame:
    """Add each group's row count as ``output_col``; see ``with_group_aggregates``."""
    return with_group_aggregates(df, keys, {output_col: (F.sum, lit(1))}, spread_by)


def min_member_with_same_set(
    df: DataFrame, key: str, element: str, output_col: str
) -> DataFrame:
    """Map each ``key`` to the smallest key with the same element set, returned as ``output_col``.

    ``df`` must contain distinct ``(key, element)`` pairs. Sets are compared by an order-independent
    128-bit XOR digest, so they never need to be collected.
    """
    hashes = {f"_half_{seed}": xxhash64(lit(seed), element) for seed in (1, 2)}
    digests_df = df.groupBy(key).agg(
        *(bit_xor(h).alias(name) for name, h in hashes.items())
    )
    grouped_df = with_group_aggregates(
        digests_df, list(hashes), {output_col: (F.min, key)}, [key]
    )
    return grouped_df.select(key, output_col)
