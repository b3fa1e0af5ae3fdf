"""Test distributed operators against brute-force implementations on multi-partition data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import accumulate, groupby, permutations
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, lit, spark_partition_id

from starmart.model.period import Period
from starmart.operators.components import connected_components, linked_groups
from starmart.operators.constraints import key_uniqueness_stats
from starmart.operators.events import status_sequences
from starmart.operators.groups import latest_per_key, with_group_size
from starmart.operators.joins import (
    MAX_BROADCAST_KEYS,
    look_up_time,
    prune_to_batch_keys,
)
from starmart.operators.ordering import (
    add_row_numbers,
    add_running_totals,
    top_n_per_group,
)
from starmart.operators.quantiles import describe_integers
from starmart.operators.series import fill_missing_days, with_subtotals
from starmart.plans.calendars import build_time_dimension
from tests.comparing import collect_sorted_rows
from tests.plans import assert_scalable_plan, get_physical_plan
from tests.shops import make_dataframe

FEW_EXAMPLES = settings(max_examples=6, deadline=None, derandomize=True, database=None)
skewed_keys = st.sampled_from([5, 5, 5, 5, -1, 9, 2**62])


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(skewed_keys, st.integers(-(2**63), 2**63 - 1)),
        unique=True,
        min_size=20,
    )
)
@example([])
def test_add_row_numbers_assigns_global_row_numbers(spread, rows):
    numbered_df = add_row_numbers(
        make_dataframe(spread, "a bigint, b bigint", rows), "n", ["a", "b"], after=10
    )
    assert collect_sorted_rows(numbered_df) == [
        (*row, n) for n, row in enumerate(sorted(rows), start=11)
    ]


def test_row_numbers_do_not_depend_on_partitioning(spark, spread):
    def collect_numbered_rows(session, num_partitions):
        ids_df = session.range(500, numPartitions=num_partitions).selectExpr(
            "xxhash64(id) AS id"
        )
        return collect_sorted_rows(add_row_numbers(ids_df, "n", ["id"]))

    assert collect_numbered_rows(spark, 1) == collect_numbered_rows(spread, 13)


@FEW_EXAMPLES
@given(st.lists(st.tuples(skewed_keys, st.integers(-500, 500)), min_size=30))
@example([])
def test_running_totals_accumulate_per_group_across_partitions(spread, values):
    rows = [
        (group, position, str(amount))
        for position, (group, amount) in enumerate(values)
    ]
    df = make_dataframe(spread, "g bigint, at int, amount decimal(10,2)", rows)
    totals_df = add_running_totals(
        df, ["at"], {"n": lit(1), "sum": "amount"}, group_by=["g"]
    )
    expected = []
    for _, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        _, positions, amounts = zip(*group_rows)
        expected += zip(
            positions, range(1, len(positions) + 1), accumulate(map(Decimal, amounts))
        )
    assert collect_sorted_rows(totals_df, "at", "n", "sum") == sorted(expected)
    assert_scalable_plan(totals_df)


def test_running_totals_without_groups_in_descending_order(spread):
    totals_df = add_running_totals(spread.range(100), [desc("id")], {"sum": "id"})
    assert collect_sorted_rows(totals_df) == [
        (n, sum(range(n, 100))) for n in range(100)
    ]


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(skewed_keys, st.none() | skewed_keys | st.integers(-130, 130)),
        min_size=40,
    )
)
@example([(5, -(2**63)), (5, -1), (5, 0), (5, 63), (5, 64), (5, 2**63 - 1), (5, None)])
def test_key_uniqueness_stats_counts_duplicates_exactly(spread, rows):
    stats_df = key_uniqueness_stats(
        make_dataframe(spread, "a bigint, b bigint", rows), ["a", "b"], isnull("b")
    )
    non_null_values = [b for _, b in rows if b is not None]
    duplicate_count = len(rows) - len(set(rows))
    null_count = len(rows) - len(non_null_values)
    min_max = min(non_null_values, default=None), max(non_null_values, default=None)
    assert stats_df.first() == (len(rows), duplicate_count, null_count, *min_max)


def test_key_uniqueness_stats_supports_string_keys(spark):
    names_df = make_dataframe(spark, "name string", [("a",), ("A",), ("a",)])
    assert key_uniqueness_stats(names_df, ["name"]).first() == (3, 1, 0, "A", "a")


def test_top_n_per_group_applies_limit_before_shuffle(spread):
    df = spread.range(100).selectExpr("id < 90 AS g", "id")
    top_df = top_n_per_group(df, ["g"], [desc("id")], 2, "place")
    assert collect_sorted_rows(top_df, "id", "place") == [
        (88, 2),
        (89, 1),
        (98, 2),
        (99, 1),
    ]
    assert "Partial" in get_physical_plan(top_df)


def test_latest_per_key_takes_all_values_from_one_row(spread):
    rows = [
        (1, 5, "old", 9),
        (1, 7, None, 1),
        (2, 3, "a", 1),
        (2, 3, "b", 0),
        (2, 3, "b", 0),
    ]
    df = make_dataframe(spread, "k int, at int, name string, size int", rows)
    latest_df = latest_per_key(df, ["k"], ["at"], F.count("*").alias("n"))
    assert collect_sorted_rows(latest_df) == [(1, 7, None, 1, 2), (2, 3, "b", 0, 3)]


def test_with_group_size_distributes_skewed_group_across_partitions(spread):
    df = spread.range(3000).selectExpr("if(id < 2990, -1, id DIV 5) AS g", "id")
    result = with_group_size(df, ["g"], "size", spread_by=["id"])
    group_sizes = collect_sorted_rows(result.groupBy("g", "size").count())
    assert group_sizes == [(-1, 2990, 2990), (598, 5, 5), (599, 5, 5)]
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                result.groupBy(spark_partition_id()).count()
            )
        )
        < 1000
    )


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(skewed_keys, st.integers(-(10**8), 10**8) | st.integers(0, 2)),
        min_size=30,
    )
)
@example([(1, 7)])
def test_percentiles_are_exact(spread, rows):
    df = make_dataframe(spread, "g bigint, v bigint", [*rows, (5, None)])
    probabilities = {"p0": 0, "p50": 0.5, "p90": 0.9, "p100": 1}
    stats_df = describe_integers(
        df, ["g"], "v", probabilities, {"negative": col("v") < 0}
    )
    expected = []
    for group, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        values = np.array([value for _, value in group_rows])
        percentiles = np.quantile(values, list(probabilities.values()))
        stats = (len(values), values.min(), values.mean(), values.max(), *percentiles)
        expected.append(pytest.approx((group, *stats, (values < 0).sum())))
    assert collect_sorted_rows(stats_df) == expected


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(skewed_keys, st.integers(0, 40), st.sampled_from([1, 2, 2, 2])),
        min_size=40,
    )
)
def test_status_sequences_collapse_consecutive_duplicates_across_partitions(
    spread, rows
):
    events_df = make_dataframe(spread, "k bigint, at int, status int", rows)
    expected = [
        (key, [status for status, _ in groupby(event[2] for event in events)])
        for key, events in groupby(sorted(rows), key=lambda row: row[0])
    ]
    assert (
        collect_sorted_rows(
            status_sequences(events_df, "k", "status", "at", "statuses")
        )
        == expected
    )


def test_fill_missing_days_zero_fills_leading_interior_and_trailing_gaps(spark):
    df = make_dataframe(
        spark, "k int, day date, n int", [(1, "2024-03-09", 4), (1, "2024-03-11", 6)]
    )
    filled_df = fill_missing_days(
        df, ["k"], "day", ["n"], Period(date(2024, 3, 8), date(2024, 3, 12))
    )
    assert [(day.day, n) for _, day, n in collect_sorted_rows(filled_df)] == [
        *((8, 0), (9, 4), (10, 0), (11, 6), (12, 0))
    ]


def test_subtotals_handle_null_grouping_keys_and_empty_input(spark):
    df = make_dataframe(spark, "a int, b int, n int", [(1, None, 2), (1, 5, 3)])
    levels = {"outer": ["a"], "inner": ["b"]}
    assert collect_sorted_rows(with_subtotals(df, levels, ["n"])) == [
        ("inner", 1, None, 2),
        ("inner", 1, 5, 3),
        ("outer", 1, None, 5),
        ("total", None, None, 5),
    ]
    assert collect_sorted_rows(with_subtotals(df.limit(0), levels, ["n"])) == [
        ("total", None, None, 0)
    ]


def test_time_lookup_supports_custom_surrogate_keys(spark):
    dim_time = build_time_dimension(spark).withColumn(
        "time_sk", expr("hour * 10000 + minute * 100 + second")
    )
    timestamps_df = make_dataframe(
        spark, "t timestamp_ntz", [("2024-01-01 10:59:59.5",), (None,)]
    )
    assert collect_sorted_rows(
        look_up_time(timestamps_df, "t", dim_time, "key"), "key"
    ) == [(None,), (110000,)]


def test_prune_to_batch_keys_pushes_down_filters_without_duplicating_rows(
    spark, tmp_path
):
    spark.range(100).write.parquet(str(tmp_path / "table"))
    table_df = spark.read.parquet(str(tmp_path / "table"))
    batch_df = make_dataframe(spark, "key bigint", [(40,), (40,), (None,), (42,)])
    pruned_df = prune_to_batch_keys(table_df, batch_df, {"id": "key"})
    assert collect_sorted_rows(pruned_df) == [(40,), (42,)]
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,42)" in get_physical_plan(
        pruned_df, "formatted"
    )
    assert prune_to_batch_keys(table_df, batch_df.limit(0), {"id": "key"}).isEmpty()


@pytest.mark.parametrize("excess", [0, 1])
def test_prune_to_batch_keys_broadcasts_only_up_to_key_limit(spread, excess):
    batch_df = spread.range(MAX_BROADCAST_KEYS + excess).selectExpr("id * 2 AS key")
    pruned_df = prune_to_batch_keys(spread.range(5), batch_df, {"id": "key"})
    assert ("BroadcastHashJoin" in get_physical_plan(pruned_df)) == (excess == 0)
    assert collect_sorted_rows(pruned_df) == [(0,), (2,), (4,)]


def group_by_label(node_labels):
    groups = defaultdict(set)
    for node, label in node_labels:
        groups[label].add(node)
    return sorted(map(sorted, groups.values()))


def test_connected_components_on_long_chain_star_and_random_edges(spread):
    rng = Random(3)
    chain = rng.sample(range(10_000, 20_000), 1_500)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, -leaf) for leaf in range(2, 900)),
        (5_000, 5_000),
    ]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    components = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b and components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    actual = connected_components(
        make_dataframe(spread, "a bigint, b bigint", edges)
    ).collect()
    assert len(actual) == len(components)
    assert group_by_label(actual) == group_by_label(
        (node, min(group)) for node, group in components.items()
    )


def test_linked_groups_treats_equal_ids_in_different_columns_as_distinct_nodes(spark):
    edges_df = make_dataframe(
        spark, "who bigint, what bigint", [(1, 3), (2, 3), (2, 4), (3, 1)]
    )
    members_df, items_df = linked_groups(edges_df, "who", "what", "g")
    assert group_by_label(members_df.collect()) == [[1, 2], [3]]
    assert collect_sorted_rows(members_df.join(items_df, "g"), "who", "what") == [
        *((1, 3), (1, 4), (2, 3), (2, 4), (3, 1))
    ]


def test_linked_groups_handles_empty_input(spark):
    members_df, items_df = linked_groups(
        make_dataframe(spark, "a bigint, b bigint", []), "a", "b", "g"
    )
    assert members_df.isEmpty() and items_df.isEmpty()


def brute_force_top_cooccurrences(basket_items, top_n):
    baskets = defaultdict(set)
    for basket, item in basket_items:
        baskets[basket].add(item)
    support = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )
    ranked = sorted(
        (item, -count, other_item) for (item, other_item), count in pair_counts.items()
    )
    return [
        (item, rank, other_item, -negated_count, support[item])
        for item, item_pairs in groupby(ranked, key=lambda row: row[0])
        for rank, (_, negated_count, other_item) in zip(range(1, top_n + 1), item_pairs)
    ]
