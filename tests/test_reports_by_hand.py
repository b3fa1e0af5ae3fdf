"""Test one report per family, and report options, against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date

import pytest

from starmart.learning.deliveries import MIN_DELIVERY_SECONDS, past_deliveries
from starmart.model.period import Period
from starmart.reports import authors, marts, sales
from tests.comparing import collect_sorted_rows
from tests.shops import SMALL_SHOP, make_dataframe, write_extracts
from tests.test_cli import command

YEAR_2026 = Period(date(2026, 1, 1), date(2026, 12, 31))


@pytest.fixture(scope="module")
def extracts(tmp_path_factory):
    """Write extracts where book 40 has author 90 and book 41 has authors 90 and 91.

    The shipping cost is 1 per order line.
    """
    tables = {
        "shipping_method": [(30, "Standard", "1.00")],
        "author": [(90, "Ann"), (91, "Bo")],
        "book": [(40, "A", None, 5, None, None, 5), (41, "B", None, 5, None, None, 6)],
        "book_author": [
            (*pair, "2022-01-01") for pair in [(40, 90), (41, 90), (41, 91)]
        ],
        "cust_order": [
            (10, "2024-03-31 10:00:00", 50, 30, 700),
            (11, "2024-04-01 11:00:00", 50, 30, 700),
            (12, "2026-01-02 12:00:00", 50, 30, 700),
        ],
        "order_line": [
            (1, 10, 40, "10"),
            (2, 10, 41, "19"),
            (3, 11, 40, "30"),
            (4, 12, 40, "50"),
        ],
        "order_history": [
            (1, 10, 1, "2024-03-31 10:00:00", "2024-05-01"),
            (2, 10, 4, "2024-04-02 11:30:00", "2024-05-01"),
            (3, 11, 1, "2024-04-01 11:00:00", "2024-05-01"),
        ],
    }
    return write_extracts(tmp_path_factory.mktemp("shop"), SMALL_SHOP | tables)


def test_sales_by_quarter_and_day(spark, extracts):
    quarterly_df = sales.sales_by_publisher(spark, extracts, grain="quarter")
    actual = collect_sorted_rows(
        quarterly_df, "publisher_id", "order_quarter", "total_revenue"
    )
    assert actual == [(5, 20241, 11), (5, 20242, 31), (6, 20241, 20)]
    daily_df = sales.sales_by_language(spark, extracts, grain="day")
    assert collect_sorted_rows(daily_df, "order_day", "units", "orders") == [
        (20240331, 2, 1),
        (20240401, 1, 1),
    ]


def test_report_on_extracts_supports_dates_outside_default_calendar(
    spark, extracts, capsys
):
    monthly_df = sales.sales_by_book(spark, extracts, YEAR_2026, "month")
    assert collect_sorted_rows(
        monthly_df, "book_id", "order_month", "item_revenue"
    ) == [(40, 202601, 50)]
    calendar_args = "--calendar", "2024-04-01", "2026-12-31"
    command(spark, "run", "sales_by_book", extracts, *calendar_args, "--grain", "month")
    stdout = capsys.readouterr().out
    assert "202601" in stdout and "202404" in stdout and "202403" not in stdout


def test_author_reports_attribute_revenue_and_count_distinct_orders(spark, extracts):
    full_credit_df = authors.sales_by_author(spark, extracts, grain="all")
    assert collect_sorted_rows(full_credit_df) == [
        (90, "Ann", 3, 2, 59, 62),
        (91, "Bo", 1, 1, 19, 20),
    ]
    weighted_df = authors.author_revenue_attribution(spark, extracts)
    assert collect_sorted_rows(weighted_df, "author_id", "weighted_revenue") == [
        (90, 52),
        (91, 10),
    ]


def test_drill_across_supports_custom_dimensions_and_period(spark, extracts):
    april = Period(date(2024, 4, 1), date(2024, 4, 30))
    result = marts.drill_across(spark, extracts, april, ["customer", "time"])
    assert collect_sorted_rows(result) == [(11, 50, 1, 1, 31, 1, 1, 0, 0)]
    assert collect_sorted_rows(marts.drill_across(spark, extracts, dimensions=[])) == [
        (3, 2, 62, 2, 1, 0, 0)
    ]


def test_sales_mart_contains_only_requested_period_subjects_and_grains(spark, extracts):
    mart_df = marts.build_sales_mart(spark, extracts, YEAR_2026, ["book"], ["quarter"])
    assert collect_sorted_rows(mart_df) == [
        ("book", 40, "quarter", date(2026, 1, 1), 1, 1, 50, 51)
    ]
    assert all("/subject=book/grain=quarter/" in file for file in mart_df.inputFiles())


def test_delivery_training_data_includes_all_past_deliveries(spark):
    rows = [
        ("2024-01-01", "2024-01-02", 86_400),
        ("2024-01-01", "2024-01-01", 0),
        ("2024-01-02", "2024-01-01", -86_400),
        ("2025-01-01", "2024-12-31", -86_400),
        ("2024-12-31", None, None),
    ]
    orders_df = make_dataframe(
        spark, "received_on date, delivered_on date, delivery_seconds bigint", rows
    )
    labels = [
        row.label for row in past_deliveries(orders_df, date(2025, 1, 1)).collect()
    ]
    assert list(map(math.exp, labels)) == pytest.approx(
        [86_400, *[MIN_DELIVERY_SECONDS] * 2]
    )
