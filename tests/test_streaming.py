"""Tests that streaming results are independent of batch boundaries, restarts and crashes."""

from __future__ import annotations

import os
from datetime import datetime
from itertools import count, pairwise

import pytest
from pyspark.errors import StreamingQueryException

from starmart.model.milestones import PENDING, RECEIVED
from starmart.model.tables import (
    DIM_ADDRESS,
    DIM_BOOK,
    FACT_ORDER_LIFE_CYCLE,
    FACT_ORDER_LINE,
)
from starmart.plans import table_loads
from starmart.plans.dimensions import ADDRESSES
from starmart.storage.published import VersionedTable
from starmart.storage.quarantine import Quarantine
from starmart.storage.warehouse import Warehouse
from starmart.streaming import alerts, loads, summaries
from starmart.streaming.feeds import read_source_stream
from starmart.streaming.surroundings import surroundings_of
from tests.comparing import assert_results_equal, run_reference_sql, collect_sorted_rows
from tests.shops import (
    SMALL_SHOP,
    generate_edge_case_tables,
    make_change_row,
    write_rows,
)

EDGE_CASE_TABLES = generate_edge_case_tables(seed=1)
# Many events share a recorded timestamp, so splitting into thirds spreads ties across batches.
HISTORY_IN_RECORDED_ORDER = sorted(
    EDGE_CASE_TABLES["order_history"], key=lambda row: row[-1]
)


class StreamingJobHarness:
    """Write batches to a source table's landing directory and restart the job for each run."""

    def __init__(self, spark, base_dir, table, start):
        self.folder = base_dir / "landing"
        self.table = table
        self.numbers = count()
        self.folder.mkdir()
        self.start = lambda: start(
            read_source_stream(spark, str(self.folder), table, files_per_batch=1)
        )

    def deliver(self, *batches):
        for rows in batches:
            file_index = next(self.numbers)
            write_rows(self.folder / f"{file_index}.parquet", self.table, rows)
            os.utime(
                self.folder / f"{file_index}.parquet",
                (1e9 + file_index, 1e9 + file_index),
            )
        self.start().awaitTermination()

    def deliver_with_a_crash(self, rows, after_writing):
        """Run three batches. The second crashes after the given table commits and is replayed."""
        bounds = [len(rows) * i // 3 for i in range(4)]
        first_batch, second_batch, third_batch = (
            rows[start:stop] for start, stop in pairwise(bounds)
        )
        original_publish = VersionedTable._publish

        def publish_then_fail(table, version):
            original_publish(table, version)
            if table.path.endswith(after_writing):
                raise OSError("connection lost")

        self.deliver(first_batch)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(VersionedTable, "_publish", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="connection lost"):
                self.deliver(second_batch)
        self.deliver(third_batch)


def prepare_loader(spark, extracts_dir, dimensions):
    loader = table_loads.open_loader(spark, extracts_dir)
    table_loads.load_parent_dimensions(loader, dimensions)
    return loader


def create_lifecycle_harness(spark, base_dir, loader):
    def start_query(events_df):
        return loads.stream_life_cycle(events_df, loader.sources, loader.warehouse)

    return StreamingJobHarness(spark, base_dir, "order_history", start_query)


def test_order_lines_are_written_exactly_once(spark, awkward_dir, tmp_path):
    loader = prepare_loader(spark, awkward_dir, table_loads.ORDER_LINE_PARENTS)
    warehouse = loader.warehouse

    def start_query(lines_df):
        return loads.stream_order_lines(lines_df, loader.sources, warehouse)

    harness = StreamingJobHarness(spark, tmp_path, "order_line", start_query)
    harness.deliver_with_a_crash(
        EDGE_CASE_TABLES["order_line"], after_writing="/fact_order_line"
    )
    lines_df = table_loads.lines_with_source_ids(warehouse)
    assert_results_equal(
        lines_df,
        run_reference_sql("fact_order_line", awkward_dir),
        ignoring=["sales_order_pk"],
    )
    assert collect_sorted_rows(lines_df, "sales_order_pk") == [
        (key + 1,) for key in range(lines_df.count())
    ]
    rejected_df = Quarantine(warehouse, FACT_ORDER_LINE, "order_line").read()
    assert rejected_df.count() == rejected_df.distinct().count()
    assert_results_equal(
        rejected_df.drop("batch").distinct(),
        run_reference_sql("rejected_order_lines", awkward_dir),
    )


@pytest.mark.parametrize("after_writing", ["/seen", "/dim_address"])
def test_address_upsert_applies_latest_change(
    spark, awkward_dir, tmp_path, after_writing
):
    loader = table_loads.open_loader(spark, awkward_dir)
    loader.load_masters(ADDRESSES)
    warehouse = loader.warehouse
    keys_before = set(
        collect_sorted_rows(warehouse.read(DIM_ADDRESS), "address_pk", "address_bk")
    )

    def start_query(changes_df):
        return loads.stream_master_changes(
            changes_df, ADDRESSES, loader.sources, warehouse
        )

    harness = StreamingJobHarness(spark, tmp_path, "source_change", start_query)
    harness.deliver_with_a_crash(EDGE_CASE_TABLES["source_change"], after_writing)
    addresses_df = warehouse.read(DIM_ADDRESS)
    assert_results_equal(
        addresses_df,
        run_reference_sql("changed_addresses", awkward_dir),
        ignoring=["address_pk"],
    )
    assert keys_before <= set(
        collect_sorted_rows(addresses_df, "address_pk", "address_bk")
    )
    assert not Quarantine(warehouse, DIM_ADDRESS, "source_change").read().isEmpty()


@pytest.mark.parametrize("after_writing", ["/seen", "/fact_order_life_cycle"])
def test_first_recorded_event_sets_milestone(
    spark, awkward_dir, tmp_path, after_writing
):
    loader = prepare_loader(spark, awkward_dir, table_loads.LIFE_CYCLE_PARENTS)
    harness = create_lifecycle_harness(spark, tmp_path, loader)
    harness.deliver_with_a_crash(HISTORY_IN_RECORDED_ORDER, after_writing)
    orders_df = table_loads.life_cycle_with_source_ids(loader.warehouse)
    assert_results_equal(
        orders_df,
        run_reference_sql("first_recorded_life_cycle", awkward_dir),
        ignoring=["order_pk"],
    )


def test_stream_corrects_streamed_but_not_batch_loaded_milestones(
    spark, shop, tmp_path
):
    loader = prepare_loader(spark, shop(), table_loads.LIFE_CYCLE_PARENTS)
    loader.load_life_cycle()
    create_lifecycle_harness(spark, tmp_path, loader).deliver(
        [
            (1, 10, 1, "2023-12-30", "2024-02-01"),
            (2, 10, 2, "2024-01-06", "2024-02-01"),
        ],
        [
            (3, 10, 1, "2023-12-29", "2024-02-01"),
            (4, 10, 2, "2024-01-05", "2024-02-01"),
        ],
        [(5, 10, 2, "2024-01-04", "2024-02-02")],
    )
    lifecycle_df = loader.warehouse.read(FACT_ORDER_LIFE_CYCLE)
    assert collect_sorted_rows(lifecycle_df, RECEIVED.date_key, PENDING.date_key) == [
        (20240102, 20240105)
    ]


def test_hourly_counts_include_each_event_exactly_once(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def start_query(events_df):
        return summaries.stream_hourly_status_counts(events_df, warehouse)

    harness = StreamingJobHarness(spark, tmp_path, "order_history", start_query)
    harness.deliver_with_a_crash(
        EDGE_CASE_TABLES["order_history"], after_writing="/seen"
    )
    counts_df = summaries.hourly_status_counts(warehouse).read()
    assert_results_equal(
        counts_df, run_reference_sql("hourly_status_counts", awkward_dir)
    )


@pytest.fixture
def overdue(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def start_query(events_df):
        return alerts.stream_overdue_orders(events_df, warehouse)

    return StreamingJobHarness(
        spark, tmp_path, "order_history", start_query
    ), alerts.overdue_orders(warehouse)


@pytest.mark.parametrize("after_writing", ["/seen", "/overdue_orders"])
def test_emits_one_alert_per_overdue_order(overdue, awkward_dir, after_writing):
    harness, alerts_table = overdue
    harness.deliver_with_a_crash(HISTORY_IN_RECORDED_ORDER, after_writing)
    assert_results_equal(
        alerts_table.read(), run_reference_sql("overdue_orders", awkward_dir)
    )


def test_emits_alert_only_after_deadline(overdue):
    harness, alerts_table = overdue
    received_events = [
        (order_id, order_id, 1, None, "2024-01-01") for order_id in (1, 2)
    ]
    harness.deliver(
        [*received_events, (3, 1, 2, None, "2024-01-15")],
        [],
        [(4, 2, 4, None, "2024-01-15")],
    )
    assert alerts_table.read().isEmpty()
    harness.deliver([(5, None, None, None, "2024-01-15 00:00:00.000001")])
    expected_alert = (1, datetime(2024, 1, 1), datetime(2024, 1, 15), 2)
    assert collect_sorted_rows(alerts_table.read()) == [expected_alert]
    harness.deliver([(6, 1, 1, None, "2024-02-01")], [(7, 1, 4, None, "2024-03-01")])
    assert collect_sorted_rows(alerts_table.read()) == [expected_alert]


def test_late_event_rewrites_only_affected_summary_partition(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    summary = summaries.hourly_status_counts(warehouse)

    def start_query(events_df):
        return summaries.stream_hourly_status_counts(events_df, warehouse)

    harness = StreamingJobHarness(spark, tmp_path, "order_history", start_query)
    harness.deliver(
        [(month, 1, 1, f"2024-{month:02}-01", "2024-12-31") for month in range(1, 13)]
    )
    files_before = set(summary.read().inputFiles())
    harness.deliver([(99, 1, 1, "2024-02-01", "2025-01-01")])
    (new_file,) = set(summary.read().inputFiles()) - files_before
    assert "month_key=202402" in new_file and collect_sorted_rows(
        summary.read(), "event_count"
    )[-2:] == [(1,), (2,)]


def test_stale_streamed_change_does_not_overwrite_newer_batch_change(
    spark, shop, tmp_path
):
    def make_address_change(change_id, change_date, city):
        return make_change_row(
            change_id, change_date, "address", (700, "1", "High Street", city, 5)
        )

    loader = table_loads.open_loader(
        spark, shop(source_change=[make_address_change(2, "2025-09-01", "Newer")])
    )
    loader.with_changes = True
    loader.load_masters(ADDRESSES)

    def start_query(changes_df):
        return loads.stream_master_changes(
            changes_df, ADDRESSES, loader.sources, loader.warehouse
        )

    harness = StreamingJobHarness(spark, tmp_path, "source_change", start_query)
    harness.deliver([make_address_change(3, "2025-07-01", "Older")])
    assert collect_sorted_rows(loader.warehouse.read(DIM_ADDRESS), "city") == [
        ("Newer",)
    ]
    harness.deliver([make_address_change(1, "2025-10-01", "Newest")])
    loader.load_masters(ADDRESSES)
    assert collect_sorted_rows(loader.warehouse.read(DIM_ADDRESS), "city") == [
        ("Newest",)
    ]


def test_small_batch_joins_only_referenced_lookup_rows(spark, shop):
    books = [(book_id, *SMALL_SHOP["book"][0][1:]) for book_id in range(100)]
    lines = [(101, 10, 7, "1.00"), (102, 10, 93, "1.00"), (103, 10, 404, "1.00")]
    orders = [(order_id, "2024-01-02", 50, 30, 700) for order_id in range(20)]
    extracts_dir = shop(book=books, order_line=lines, cust_order=orders)
    loader = prepare_loader(spark, extracts_dir, table_loads.ORDER_LINE_PARENTS)
    sources = loader.sources
    warehouse = loader.warehouse
    with surroundings_of(
        sources["order_line"], sources["cust_order"], warehouse
    ) as lookups:
        assert collect_sorted_rows(lookups.orders, "order_id") == [(10,)]
        assert collect_sorted_rows(lookups.read(DIM_BOOK), "book_id_bk") == [
            (7,),
            (93,),
        ]
        loader.load_order_lines(lookups)
    assert collect_sorted_rows(warehouse.read(FACT_ORDER_LINE), "fk_book") == [
        (8,),
        (94,),
    ]
