"""Test the shuffles, writes and partition sizes of the large jobs using synthetic data."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from starmart.learning import recommendations
from starmart.model.milestones import MILESTONES
from starmart.model.period import Period
from starmart.model.tables import FACT_ORDER_LIFE_CYCLE, FACT_ORDER_LINE
from starmart.operators import tasks
from starmart.operators.joins import anti_join, anti_join_by_bitmap
from starmart.plans import facts, refreshes, table_loads
from starmart.plans.loader import Loader
from starmart.plans.view import SourceView
from starmart.quality import audits
from starmart.reports import authors, customers, marts, sales
from starmart.sources.tables import Sources
from starmart.storage.quarantine import Quarantine
from starmart.storage.scratch import COMPACT_PARQUET_OPTIONS, Workspace
from tests.comparing import assert_results_equal, run_reference_sql, collect_sorted_rows
from tests.plans import get_physical_plan, recorded_writes, shuffle_keys
from tests.shops import SMALL_SHOP, make_dataframe, write_extracts


def test_blockwise_vote_aggregation_gives_exact_recommendations(
    spark, shop, monkeypatch
):
    rng, (_, *book_fields) = Random(3), SMALL_SHOP["book"][0]
    books_by_order = {
        order: set(rng.sample(range(40), rng.randint(1, 4))) for order in range(60)
    }
    books_by_order |= {60 + book: {book} for book in range(30)}
    buyer_by_order = {
        order: order % 20 if order < 60 else 7 for order in books_by_order
    }
    lines = [(order, book) for order, books in books_by_order.items() for book in books]
    extracts = shop(
        book=[(book, *book_fields) for book in range(40)],
        store_customer=[
            (customer_id, "Cy", "Customer", "cy@example.com")
            for customer_id in range(20)
        ],
        cust_order=[
            (order, "2024-01-02", buyer_by_order[order], 30, 700)
            for order in books_by_order
        ],
        order_line=[(line_id, *line, "1.00") for line_id, line in enumerate(lines)],
    )
    purchases = {(buyer_by_order[order], book) for order, book in lines}
    buyer_counts = Counter(book for _, book in purchases)
    expected = []
    for customer in range(20):
        purchased_books, votes = {
            book for buyer, book in purchases if buyer == customer
        }, Counter()
        for book in purchased_books:
            baskets = [books for books in books_by_order.values() if book in books]
            cooccurrences = Counter(
                other for books in baskets for other in books - {book}
            )
            for other in sorted(
                cooccurrences, key=lambda other: (-cooccurrences[other], other)
            )[:2]:
                votes[other] += (
                    cooccurrences[other]
                    * 10**6
                    // (len(baskets) + recommendations.SHRINKAGE)
                )
        top_books = sorted(
            set(buyer_counts) - purchased_books,
            key=lambda book: (-votes[book], -buyer_counts[book], book),
        )[:10]
        expected += [
            (customer, rank, book, votes[book] / 1e6)
            for rank, book in enumerate(top_books, start=1)
        ]

    monkeypatch.setattr(recommendations, "VOTES_PER_BLOCK", 30)
    assert (
        collect_sorted_rows(
            recommendations.recommend_books(spark, extracts, neighbours=2)
        )
        == expected
    )


@pytest.fixture(scope="module")
def busy_shop(tmp_path_factory) -> str:
    """Write extracts with two same-day orders and twelve order lines (six, each duplicated).

    One of the six lines references an unknown book.
    """
    (_, *book_fields), (_, *order_fields) = (
        SMALL_SHOP["book"][0],
        SMALL_SHOP["cust_order"][0],
    )
    order_book_pairs = [(10, 40), (10, 40), (10, 41), (11, 40), (11, 41), (11, 99)]
    tables = {
        "author": [(90, "Ann"), (91, "Ann")],
        "book": [(40, *book_fields), (41, *book_fields)],
        "book_author": [
            (*pair, "2022-01-01") for pair in [(40, 90), (41, 90), (41, 91)]
        ],
        "cust_order": [(10, *order_fields), (11, *order_fields)],
        "order_line": [
            (line_id, *line, "3.00") for line_id, line in enumerate(order_book_pairs)
        ]
        * 2,
    }
    return write_extracts(tmp_path_factory.mktemp("busy"), SMALL_SHOP | tables)


def assert_tasks_scale_with_line_count(report, spark, extracts, monkeypatch):
    for rows_per_task, expected_partitions in [(1, 12), (4, 3)]:
        monkeypatch.setattr(tasks, "ROWS_PER_TASK", rows_per_task)
        result = report(spark, extracts)
        assert re.search(
            rf"\(order_id#\w+, {expected_partitions}\), REPARTITION_BY_NUM",
            get_physical_plan(result),
        )
        assert "order_id, line_id" not in shuffle_keys(result)
    assert_results_equal(result, run_reference_sql(report.__name__, extracts))


def test_sales_by_book_partitions_scale_with_line_count(spread, busy_shop, monkeypatch):
    assert_tasks_scale_with_line_count(
        sales.sales_by_book, spread, busy_shop, monkeypatch
    )


@pytest.fixture(scope="module")
def sales_load(spread, busy_shop):
    """Load the sales fact table and return the loader and the screened, sorted order lines."""
    loader = table_loads.open_loader(spread, busy_shop)
    table_loads.load_parent_dimensions(loader, table_loads.ORDER_LINE_PARENTS)
    with recorded_writes() as written_dfs:
        loader.load_order_lines()
    return loader, written_dfs[0]


def test_load_deduplicates_without_extra_shuffle(sales_load):
    loader, screened_df = sales_load
    assert "order_id, line_id" not in shuffle_keys(screened_df)
    fact_df = loader.warehouse.read(FACT_ORDER_LINE)
    assert collect_sorted_rows(fact_df, "sales_order_pk", "order_line_bk") == [
        (n + 1, n) for n in range(5)
    ]


def test_fact_keys_use_delta_encoding(sales_load):
    table_dir = Path(
        sales_load[0].warehouse.storage(FACT_ORDER_LINE).path.removeprefix("file:")
    )
    key_metadata = (
        pq.read_metadata(next(table_dir.rglob("*.parquet"))).row_group(0).column(0)
    )
    assert (
        key_metadata.compression == "ZSTD"
        and "DELTA_BINARY_PACKED" in key_metadata.encodings
    )


def test_sales_by_author_sizes_partitions_for_books_with_few_authors(
    spark, busy_shop, monkeypatch
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 2)
    result = authors.sales_by_author(spark, busy_shop)
    assert re.search(
        r"\(author_id#\w+, part#\w+, 4\), REPARTITION_BY_NUM", get_physical_plan(result)
    )
    assert_results_equal(result, run_reference_sql("sales_by_author", busy_shop))


def test_sales_by_author_matches_reference_when_grouping_coauthors(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(authors, "MOST_PAIRS_PER_LINE", 0)
    result = authors.sales_by_author(spark, awkward_dir)
    assert_results_equal(result, run_reference_sql("sales_by_author", awkward_dir))


def test_sales_mart_aggregates_without_shuffling_by_grain(
    spark, busy_shop, monkeypatch
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 3)
    with recorded_writes() as written_dfs:
        mart_df = marts.build_sales_mart(spark, busy_shop)
    shuffles = shuffle_keys(written_dfs[-1])
    assert shuffles.count("fk_date, part") == 1 and not any(
        "grain" in keys for keys in shuffles
    )
    assert_results_equal(mart_df, run_reference_sql("build_sales_mart", busy_shop))


def test_bitmap_anti_join_matches_regular_anti_join(spread):
    line_ids = [None, -(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 127, 2**63 - 1]
    keys = [(order, line) for order in (None, 1, 2) for line in line_ids]
    batch_df = make_dataframe(spread, "order_id bigint, line_id bigint", keys * 2)
    existing_df = make_dataframe(
        spread, "a bigint, b bigint", [*keys[:24:2], *keys[25::2]] * 2
    )
    join_keys = {"order_id": "a", "line_id": "b"}
    assert collect_sorted_rows(
        anti_join_by_bitmap(batch_df, existing_df, join_keys)
    ) == collect_sorted_rows(anti_join(batch_df, existing_df, join_keys))


def test_as_of_read_shuffles_order_lines_once(spread, busy_shop):
    lines_df = Sources.from_files(spread, busy_shop).as_of(date(2025, 1, 1))[
        "order_line"
    ]
    assert shuffle_keys(lines_df) == ["order_id", "order_id"]
    assert collect_sorted_rows(lines_df, "line_id") == [
        (line_id,) for line_id in range(6)
    ]


def test_order_line_sort_excludes_derived_columns(sales_load):
    loader, screened_df = sales_load
    assert "total_price" not in screened_df.columns
    fact_df = loader.warehouse.read(FACT_ORDER_LINE)
    assert collect_sorted_rows(fact_df, "total_price") == [(Decimal("8.90"),)] * 5
    rejected_df = Quarantine(loader.warehouse, FACT_ORDER_LINE, "order_line").read()
    assert collect_sorted_rows(rejected_df, "book_id", "reason") == [(99, "no_book")]


def test_customer_lifetime_summary_avoids_expand_operator(spark, busy_shop):
    result = customers.customer_lifetime_summary(spark, busy_shop)
    assert "Expand" not in get_physical_plan(result)
    assert_results_equal(
        result, run_reference_sql("customer_lifetime_summary", busy_shop)
    )


def test_order_lines_stay_colocated_until_last_lookup(sales_load):
    lines_df = table_loads.lines_with_source_ids(sales_load[0].warehouse)
    assert shuffle_keys(lines_df)[0] == "fk_book"
    assert (
        collect_sorted_rows(lines_df, "book_id_bk", "customer_bk")
        == [(40, 50)] * 3 + [(41, 50)] * 2
    )


def test_audit_partitions_scale_with_key_count(sales_load, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 1)
    plan = get_physical_plan(audits.summarize_key_constraints(sales_load[0].warehouse))
    assert re.search(r"\(sales_order_pk#\w+, 5\), REPARTITION_BY_NUM", plan)


def test_only_rejected_events_are_shuffled(spark, shop):
    _, _, *event_fields = SMALL_SHOP["order_history"][0]
    events = [
        (201, 10, *event_fields),
        (202, 11, *event_fields),
        (203, None, *event_fields),
    ] * 2
    sources = Sources.from_files(spark, shop(order_history=events))
    history_df = sources["order_history"]
    orders_df = sources["cust_order"]
    rejected_df = facts.get_rejected_events(history_df, orders_df, SourceView(sources))
    plan = get_physical_plan(rejected_df)
    assert plan.rindex("Exchange hashpartitioning") < plan.index("Filter")
    assert collect_sorted_rows(rejected_df, "history_id", "reason") == [
        (202, "no_order"),
        (203, "no_order"),
    ]


def test_incremental_load_does_not_shuffle_existing_lines_by_line_key(sales_load):
    unloaded_df = sales_load[0].unloaded_lines()
    assert "order_id, line_id" not in shuffle_keys(unloaded_df)
    assert set(collect_sorted_rows(unloaded_df, "line_id")) == {(5,)}


def test_load_sort_partitions_scale_with_line_count(spark, busy_shop, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_SORT", 4)
    with recorded_writes() as written_dfs:
        result = refreshes.fact_order_line_incremental(spark, busy_shop)
    plan = get_physical_plan(
        next(df for df in written_dfs if "order_line_bk" in df.columns)
    )
    assert re.search(r"rangepartitioning\(.*, 3\), REPARTITION_BY_NUM", plan)
    assert len(re.findall(r"\(order_id#\w+, 3\), REPARTITION_BY_NUM", plan)) == 1
    assert_results_equal(
        result, run_reference_sql("fact_order_line_incremental", busy_shop)
    )


def test_materialized_partition_size_stays_bounded_as_batch_grows(spark):
    parallelism = spark.sparkContext.defaultParallelism
    for num_partitions in (2 * parallelism, 6 * parallelism + 1):
        with Workspace(spark, COMPACT_PARQUET_OPTIONS) as workspace:
            df = workspace.materialize_in_parts(
                spark.range(0, 10 * num_partitions, 1, num_partitions)
            )
            assert collect_sorted_rows(df) == [
                (row_id,) for row_id in range(10 * num_partitions)
            ]
            assert (
                max(
                    Counter(
                        collect_sorted_rows(df.select(spark_partition_id()))
                    ).values()
                )
                <= 20
            )


def test_backfill_merges_only_orders_with_new_milestones(spark, shop, monkeypatch):
    _, *order_fields = SMALL_SHOP["cust_order"][0]
    old_date, new_date = "2025-12-30", "2026-01-02"
    events = [
        (10, 1, old_date),
        (10, 1, new_date),
        (11, 1, old_date),
        (11, 2, new_date),
        (12, 1, new_date),
    ]
    events += [(13, 2, new_date), (14, 1, new_date), (15, 1, new_date)]
    extracts = shop(
        cust_order=[
            *((order_id, *order_fields) for order_id in range(10, 14)),
            (14, old_date, 999, 30, 700),
        ],
        order_history=[
            (history_id, *event, new_date) for history_id, event in enumerate(events)
        ],
    )
    loader = table_loads.open_loader(spark, extracts)
    merged_order_ids = []
    original_life_cycle_changes = facts.life_cycle_changes
    table_loads.load_snapshot(loader)

    def spy_life_cycle_changes(stored, batch):
        merged_order_ids.extend(
            [
                collect_sorted_rows(stored, "order_bk"),
                collect_sorted_rows(batch, "order_bk"),
            ]
        )
        return original_life_cycle_changes(stored, batch)

    monkeypatch.setattr(facts, "life_cycle_changes", spy_life_cycle_changes)
    loader.load_calendars(Period(date(2026, 1, 1), date(2026, 1, 31)))
    loader.load_life_cycle()
    assert merged_order_ids == [[(11,)], [(11,), (12,)]]
    date_key_columns = (milestone.date_key for milestone in MILESTONES[:2])
    assert collect_sorted_rows(
        loader.warehouse.read(FACT_ORDER_LIFE_CYCLE),
        "order_pk",
        "order_bk",
        *date_key_columns,
    ) == [
        (1, 10, 20251230, None),
        (2, 11, 20251230, 20260102),
        (3, 12, 20260102, None),
    ]


def test_incremental_load_resolves_only_orders_with_unloaded_lines(
    spark, busy_shop, monkeypatch
):
    loader = table_loads.open_loader(spark, busy_shop)
    screened_order_ids = []
    original_screen_lines = facts.screen_lines
    table_loads.load_sales(loader)

    def spy_screen_lines(lines, orders, *args, **kwargs):
        screened_order_ids.extend(collect_sorted_rows(orders, "order_id"))
        return original_screen_lines(lines, orders, *args, **kwargs)

    monkeypatch.setattr(facts, "screen_lines", spy_screen_lines)
    Loader(loader.sources, loader.warehouse, batch="again").load_order_lines()
    assert screened_order_ids == [(11,)]
    assert loader.warehouse.read(FACT_ORDER_LINE).count() == 5
    rejected_df = Quarantine(loader.warehouse, FACT_ORDER_LINE, "order_line").read(
        "again"
    )
    assert collect_sorted_rows(rejected_df, "line_id", "reason") == [(5, "no_book")]
