"""Tests for the warehouse load rules, using datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from shutil import copytree

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get_json_object, lit

from starmart.model.milestones import DELIVERED, MILESTONES, PENDING, RECEIVED
from starmart.model.period import Period
from starmart.model.tables import (
    DIM_ADDRESS,
    DIM_AUTHOR,
    DIM_BOOK,
    DIM_BOOK_AUTHOR,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_SHIP_METHOD,
    FACT_ORDER_LIFE_CYCLE,
    FACT_ORDER_LINE,
    TABLES,
)
from starmart.plans import facts
from starmart.plans.dimensions import ADDRESSES, AUTHORS, BOOKS, CUSTOMERS, SHIP_METHODS
from starmart.plans.loader import Loader
from starmart.plans.refreshes import refresh_warehouse
from starmart.plans.steps import stamped_credits
from starmart.plans.table_loads import (
    LIFE_CYCLE_PARENTS,
    load_parent_dimensions,
    open_loader,
)
from starmart.plans.warehouse_loads import (
    cluster_warehouse_tables,
    load_warehouse,
    resume_load,
    strict_dimension_load,
)
from starmart.quality.audits import (
    audit_warehouse_keys,
    bridge_weight_audit,
    find_key_violations,
    offending_rows,
    reconcile_source_to_fact,
)
from starmart.quality.masters import missing_dimension_rows
from starmart.quality.rejects import rejected_order_lines
from starmart.sources.tables import Sources
from starmart.storage.published import VersionedTable
from starmart.storage.quarantine import Quarantine
from starmart.storage.warehouse import Warehouse
from tests.comparing import assert_results_equal, run_reference_sql, collect_sorted_rows
from tests.plans import longest_generated_method
from tests.shops import SMALL_SHOP, make_change_row, write_extracts

RECEIVED_EVENT = SMALL_SHOP["order_history"][0]
SOURCE_CHANGES = [
    make_change_row(
        1, "2025-08-01", "store_customer", (50, "NEW", "Customer", "cy@example.com")
    ),
    make_change_row(2, "2025-08-01", "shipping_method", (30, "Standard", "9.00")),
]


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    source_dir = write_extracts(tmp_path_factory.mktemp("shop"), SMALL_SHOP)
    loader = open_loader(spark, source_dir, str(tmp_path_factory.mktemp("warehouse")))
    loader.load_all()
    return loader.warehouse.location


@pytest.fixture
def warehouse(spark, first_load, tmp_path):
    """Return a per-test copy of the warehouse loaded from ``SMALL_SHOP``."""
    return Warehouse.open(spark, str(copytree(first_load, tmp_path / "warehouse")))


@pytest.fixture
def later_load(spark, shop, warehouse):
    """Return a factory for ``warehouse`` loaders that read ``SMALL_SHOP`` with table overrides."""
    return lambda **overrides: Loader(
        Sources.from_files(spark, shop(**overrides)), warehouse, True
    )


def make_event_row(history_id, order_id, milestone, event_time):
    return history_id, order_id, milestone.status_id, event_time, "2026-01-10"


def collect_milestone_date_keys(warehouse, *milestones):
    keys = (milestone.date_key for milestone in milestones)
    return collect_sorted_rows(warehouse.read(FACT_ORDER_LIFE_CYCLE), "order_bk", *keys)


def test_order_lines_have_surrogate_keys_and_full_shipping_cost(warehouse):
    shipping_cost = Decimal("5.90")
    keys = (1, 1, 1, 1, 20240102, 36930)
    assert collect_sorted_rows(warehouse.read(FACT_ORDER_LINE)) == [
        (1, 101, 10, *keys, shipping_cost, Decimal("10.00"), 1, Decimal("15.90")),
        (2, 102, 10, *keys, shipping_cost, Decimal("20.00"), 1, Decimal("25.90")),
    ]


def test_stored_tables_match_declared_schemas(warehouse):
    for table in TABLES:
        assert warehouse.read(table).dtypes == [
            (field.name, field.type) for field in table.fields
        ]
    assert collect_sorted_rows(warehouse.read(DIM_BOOK), "language_code") == [
        ("eng     ",)
    ]


def test_reload_publishes_no_new_versions(spark, awkward_dir, awkward_warehouse):
    versions_before = [awkward_warehouse.storage(table).version() for table in TABLES]
    open_loader(spark, awkward_dir, awkward_warehouse.location).load_all()
    assert [
        awkward_warehouse.storage(table).version() for table in TABLES
    ] == versions_before


@pytest.mark.parametrize(
    ("table", "source", "statement"),
    [
        (FACT_ORDER_LINE, "order_line", "rejected_order_lines"),
        (FACT_ORDER_LIFE_CYCLE, "order_history", "rejected_status_events"),
    ],
)
def test_load_quarantines_all_rejected_rows(
    awkward_dir, awkward_warehouse, table, source, statement
):
    rejected_df = Quarantine(awkward_warehouse, table, source).read()
    (first_batch,) = rejected_df.agg(F.min("batch")).first()
    expected = run_reference_sql(statement, awkward_dir)
    assert_results_equal(
        rejected_df.filter(col("batch") == first_batch), expected, ignoring=["batch"]
    )


def test_existing_lines_keep_original_shipping_cost(warehouse, later_load):
    loader = later_load(
        shipping_method=[(30, "Standard", "7.00")],
        order_line=[*SMALL_SHOP["order_line"], (100, 10, 40, "1.00")],
    )
    loader.load_masters(SHIP_METHODS)
    loader.load_order_lines()
    lines = collect_sorted_rows(
        warehouse.read(FACT_ORDER_LINE), "sales_order_pk", "ship_method_cost"
    )
    assert lines == [(1, Decimal("5.90")), (2, Decimal("5.90")), (3, Decimal("7.00"))]
    assert collect_sorted_rows(
        warehouse.read(DIM_SHIP_METHOD), "method_key_pk", "cost"
    ) == [(1, Decimal(7))]


def test_rejected_line_loads_after_late_arriving_book(warehouse, later_load):
    lines = [(103, 10, 41, "9.00"), (104, 10, 40, "99999999.99")]
    first_loader = later_load(order_line=lines)
    first_loader.load_order_lines()
    second_loader = later_load(
        order_line=lines, book=[(41, "New", None, 5, None, None, 5)]
    )
    second_loader.load_masters(BOOKS)
    second_loader.load_order_lines()
    quarantine = Quarantine(warehouse, FACT_ORDER_LINE, "order_line")
    assert collect_sorted_rows(quarantine.read(first_loader.batch), "reason") == [
        ("no_book",),
        ("overflow",),
    ]
    assert collect_sorted_rows(quarantine.read(second_loader.batch), "line_id") == [
        (104,)
    ]
    assert collect_sorted_rows(
        warehouse.read(FACT_ORDER_LINE), "sales_order_pk", "fk_book"
    )[-1] == (3, 2)


def test_applies_latest_valid_change_and_quarantines_invalid_change(
    warehouse, later_load
):
    loader = later_load(
        source_change=[
            make_change_row(
                2, "2025-08-01", "book", (40, "Second", None, 5, None, None, 6)
            ),
            make_change_row(
                1, "2025-08-01", "book", (40, "First", None, 5, 1, None, 5)
            ),
            make_change_row(3, "2025-09-01", "book", (40, None, None, 5, 1, None, 5)),
        ]
    )
    loader.load_masters(BOOKS)
    books = collect_sorted_rows(
        warehouse.read(DIM_BOOK), "book_key_pk", "title", "num_pages", "publisher_name"
    )
    assert books == [(1, "Second", None, "Inkwell")]
    rejected_df = Quarantine(warehouse, DIM_BOOK, "source_change").read()
    assert collect_sorted_rows(rejected_df, "change_id", "reason") == [
        (3, "null_value")
    ]
    version_before = warehouse.storage(DIM_BOOK).version()
    loader.load_masters(BOOKS)
    assert warehouse.storage(DIM_BOOK).version() == version_before


def test_customer_update_preserves_address_until_newer_address_record_loads(
    warehouse, later_load
):
    change = make_change_row(
        1, "2025-08-01", "store_customer", (50, "Di", "", ""), address_id=999
    )
    loader = later_load(
        source_change=[change],
        address=[(600, "2", "Low Street", "Newtown", 5)],
        customer_address=[(50, 700, 5, "2022-01-01"), (50, 600, 6, "2023-01-01")],
    )
    loader.load_masters(CUSTOMERS, ADDRESSES)
    assert collect_sorted_rows(
        warehouse.read(DIM_CUSTOMER), "first_name", "address_id"
    ) == [("Di", 700)]
    loader.load_customers_with_address()
    assert collect_sorted_rows(
        warehouse.read(DIM_CUSTOMER), "address_id", "status_id"
    ) == [(600, 6)]
    assert collect_sorted_rows(
        warehouse.read(DIM_ADDRESS), "address_pk", "address_bk"
    ) == [(1, 700), (2, 600)]


def test_new_authors_update_bridge_weights_and_preserve_insert_date(
    warehouse, later_load
):
    (original_row,) = warehouse.read(DIM_BOOK_AUTHOR).collect()
    loader = later_load(
        author=[(80, "Bo"), (81, "Cal")],
        book_author=[(40, author_id, "2025-01-01") for author_id in (80, 81, 81, 404)],
    )
    loader.load_masters(AUTHORS)
    loader.load_bridge()
    updated_row, *inserted_rows = (
        warehouse.read(DIM_BOOK_AUTHOR).orderBy("book_author_pk").collect()
    )
    assert updated_row.asDict() == original_row.asDict() | {
        "weighting_factor": Decimal("0.33")
    }
    assert [row.author_bk for row in inserted_rows] == [80, 81]
    assert all(
        row.dwh_insert_date > original_row.dwh_insert_date for row in inserted_rows
    )


def test_refresh_of_existing_warehouse_reports_change_counts(spark, shop, warehouse):
    source_dir = shop(
        source_change=[
            make_change_row(1, "2025-08-01", "author", (90, "Ann B. Author"))
        ],
        order_line=[(103, 10, 40, "9.00")],
        order_history=[make_event_row(1, 10, PENDING, "2024-01-04")],
    )
    counts_df = refresh_warehouse(spark, source_dir, warehouse.location)
    assert collect_sorted_rows(counts_df.filter("inserted + updated > 0")) == [
        ("dim_author", 0, 1, 0),
        ("fact_order_life_cycle", 0, 1, 0),
        ("fact_order_line", 1, 0, 2),
    ]
    assert collect_sorted_rows(warehouse.read(DIM_AUTHOR), "author_name") == [
        ("Ann B. Author",)
    ]


def test_populated_milestone_ignores_backdated_correction(warehouse, later_load):
    later_load(
        order_history=[make_event_row(1, 10, PENDING, "2024-01-04")]
    ).load_life_cycle()
    corrections = [
        make_event_row(2, 10, PENDING, "2024-01-03"),
        make_event_row(3, 10, DELIVERED, "2024-01-09"),
    ]
    later_load(order_history=corrections, cust_order=[]).load_life_cycle()
    assert collect_milestone_date_keys(warehouse, PENDING, DELIVERED) == [
        (10, 20240104, 20240109)
    ]


def test_events_load_only_after_order_has_received_event(warehouse, later_load):
    orders = [(11, None, 50, 30, None)]
    pending_event = make_event_row(1, 11, PENDING, "2024-02-02")
    later_load(cust_order=orders, order_history=[pending_event]).load_life_cycle()
    assert collect_milestone_date_keys(warehouse) == [(10,)]
    history = [pending_event, make_event_row(2, 11, RECEIVED, "2024-02-03")]
    later_load(cust_order=orders, order_history=history).load_life_cycle()
    assert collect_milestone_date_keys(warehouse, RECEIVED, PENDING)[-1] == (
        11,
        20240203,
        20240202,
    )


def test_calendar_extension_appends_dates_and_allows_milestone_to_load(
    warehouse, later_load
):
    loader = later_load(
        order_history=[RECEIVED_EVENT, make_event_row(1, 10, DELIVERED, "2026-01-02")]
    )
    loader.load_life_cycle()
    assert collect_milestone_date_keys(warehouse, DELIVERED) == [(10, None)]
    files_before = set(warehouse.read(DIM_DATE).inputFiles())
    loader.load_calendars(Period(date(2025, 12, 1), date(2026, 1, 31)))
    loader.load_life_cycle()
    assert collect_milestone_date_keys(warehouse, DELIVERED) == [(10, 20260102)]
    assert warehouse.read(DIM_DATE).count() == warehouse.calendar.days == 1461 + 31
    assert files_before < set(warehouse.read(DIM_DATE).inputFiles())


def test_calendar_extension_leaves_no_gaps(warehouse, later_load):
    later_load().load_calendars(Period(date(2020, 1, 1), date(2020, 1, 31)))
    assert warehouse.calendar == Period(date(2020, 1, 1), date(2025, 12, 31))
    assert warehouse.read(DIM_DATE).count() == warehouse.calendar.days


def test_per_milestone_loads_match_single_pass_load(
    spark, awkward_dir, awkward_warehouse
):
    loader = open_loader(spark, awkward_dir)
    load_parent_dimensions(loader, LIFE_CYCLE_PARENTS)
    for milestone in MILESTONES:
        loader.load_life_cycle([milestone])
    table = FACT_ORDER_LIFE_CYCLE
    assert collect_sorted_rows(loader.warehouse.read(table)) == collect_sorted_rows(
        awkward_warehouse.read(table)
    )


def test_milestone_merge_codegen_stays_below_jit_method_size_limit(
    spark, shop, warehouse
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    sources = Sources.from_files(session, shop())
    session_warehouse = Warehouse(session, warehouse.location)
    milestone_keys_df = facts.pivot_milestone_keys(
        facts.filter_events_in_calendar(sources["order_history"], session_warehouse)
    )
    batch_df = facts.build_life_cycle_batch(
        milestone_keys_df, sources["cust_order"], session_warehouse
    )
    changes_df = facts.life_cycle_changes(
        session_warehouse.read(FACT_ORDER_LIFE_CYCLE), batch_df
    )
    assert longest_generated_method(changes_df) < 8000


def test_load_resumes_after_failure_between_write_and_publish(
    spark, shop, warehouse, monkeypatch
):
    source_dir = shop(order_line=[*SMALL_SHOP["order_line"], (103, 10, 40, "9.00")])

    def fail_publish(table, version):
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(VersionedTable, "_publish", fail_publish)
        open_loader(spark, source_dir, warehouse.location).load_order_lines()
    report_df = resume_load(spark, source_dir, warehouse.location)
    counts_by_table = {name: counts for name, *counts in report_df.collect()}
    assert counts_by_table.pop(FACT_ORDER_LINE.name) == [2, 3, 0]
    assert all(
        before == after and lost == 0
        for before, after, lost in counts_by_table.values()
    )


def test_strict_load_logs_rejected_batch_and_loads_other_dimensions(
    spark, shop, caplog
):
    result = strict_dimension_load(spark, shop(author=[(1, "Ann"), (2, None)]))
    row_counts = dict(collect_sorted_rows(result, "table_name", "stored_rows"))
    assert row_counts.pop(DIM_AUTHOR.name) == 0 and set(row_counts.values()) == {1}
    assert "dim_author refused a batch: null_value" in caplog.text


def test_audit_detects_key_violations_in_rows_that_bypass_validation(
    spark, shop, warehouse
):
    assert find_key_violations(warehouse).isEmpty()
    storage = warehouse.storage(FACT_ORDER_LINE)
    orphan_keys = {
        "fk_book": lit(404).cast("bigint"),
        "order_line_bk": lit(999).cast("bigint"),
    }
    storage.append(storage.read().filter("sales_order_pk = 1").withColumns(orphan_keys))
    failed_checks_df = audit_warehouse_keys(spark, shop(), warehouse.location).filter(
        "violations > 0"
    )
    assert collect_sorted_rows(failed_checks_df, "column_name", "violations") == [
        ("fk_book", 1),
        ("sales_order_pk", 2),
    ]
    violations = collect_sorted_rows(
        find_key_violations(warehouse), "constraint", "key"
    )
    assert violations == [("foreign_key fk_book", "404"), ("primary_key", "1")]
    order_line_bk = get_json_object("stored_row", "$.order_line_bk")
    reported_rows = collect_sorted_rows(
        offending_rows(warehouse).read().select("column_name", order_line_bk)
    )
    assert reported_rows == [
        ("fk_book", "999"),
        ("sales_order_pk", "101"),
        ("sales_order_pk", "999"),
    ]


def test_bridge_weight_audit_uses_stored_weights(spark, warehouse):
    incorrect_weight = lit("0.25").cast("decimal(3,2)")
    bridge_df = warehouse.read(DIM_BOOK_AUTHOR)
    warehouse.write(
        DIM_BOOK_AUTHOR, bridge_df.withColumn("weighting_factor", incorrect_weight)
    )
    audit_df = bridge_weight_audit(spark, warehouse.location)
    assert collect_sorted_rows(audit_df, "weight_sum", "revenue_gap") == [
        (Decimal("0.25"), Decimal("-31.35"))
    ]


def test_non_refresh_jobs_preserve_applied_changes(spark, shop, warehouse, later_load):
    later_load(source_change=SOURCE_CHANGES).load_masters(CUSTOMERS, SHIP_METHODS)
    versions_before = [warehouse.storage(table).version() for table in TABLES]
    for job in (load_warehouse, strict_dimension_load):
        job(spark, shop(), warehouse.location)
    assert [warehouse.storage(table).version() for table in TABLES] == versions_before
    cluster_warehouse_tables(
        spark, shop(author=[(90, "Not loaded")]), warehouse.location
    )
    column_by_table = {
        "dim_customer": "first_name",
        "dim_ship_method": "cost",
        "dim_author": "author_name",
    }
    values = [
        spark.table(f"{warehouse.database}.{name}").first()[c]
        for name, c in column_by_table.items()
    ]
    assert values == ["NEW", 9, "Ann Author"]


def test_interrupted_refresh_resumes_in_refresh_mode(
    spark, shop, warehouse, monkeypatch
):
    source_dir = shop(source_change=SOURCE_CHANGES, order_line=[(103, 10, 40, "1.00")])

    def fail_load(*args):
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(Loader, "load_masters", fail_load)
        refresh_warehouse(spark, source_dir, warehouse.location)
    resume_load(spark, source_dir, warehouse.location)
    assert collect_sorted_rows(warehouse.read(DIM_CUSTOMER), "first_name") == [("NEW",)]
    assert collect_sorted_rows(
        warehouse.read(FACT_ORDER_LINE), "order_line_bk", "total_price"
    )[-1] == (103, 10)


def test_missing_dimension_report_counts_only_recoverable_lines(spark, shop):
    orders = [*SMALL_SHOP["cust_order"], (11, "1900-01-01", 50, 30, 700)]
    prices = ["7.00", None, "99999999.99"]
    lines = [
        *((line_id, 10, 41, price) for line_id, price in enumerate(prices)),
        (9, 11, 41, "1.00"),
    ]
    missing_df = missing_dimension_rows(
        spark, shop(cust_order=orders, order_line=lines)
    )
    assert collect_sorted_rows(missing_df) == [("dim_book", 41, "absent", 1, 7, False)]


def test_book_author_insert_date_is_load_timestamp(spark, shop):
    def now():
        return spark.sql("SELECT localtimestamp()").first()[0]

    assert now() <= stamped_credits(spark, shop()).first().dwh_insert_date <= now()


def test_reconciliation_detects_source_to_fact_price_mismatch(spark, shop, warehouse):
    source_dir = shop(order_line=[(101, 10, 40, "11.00"), (102, 10, 40, "20.00")])
    month_totals = reconcile_source_to_fact(
        spark, source_dir, warehouse.location
    ).first()
    assert (
        month_totals.source_price,
        month_totals.loaded_price,
        month_totals.rejected_price,
    ) == (31, 30, 0)
