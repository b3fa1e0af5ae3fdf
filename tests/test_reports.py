"""Test report period filters, approximation error bounds and physical plans."""

from __future__ import annotations

import re
from datetime import date

import numpy as np
import pytest

from starmart.jobs import JOBS, accepts_parameter
from starmart.model.period import Period
from starmart.plain_sql import load_sql_statement
from starmart.plans.view import open_star
from starmart.reports import authors, estimates, marts, sales
from tests.accuracy import query_to_pandas
from tests.comparing import assert_results_equal, run_reference_sql, run_sql
from tests.plans import assert_scalable_plan, get_physical_plan
from tests.shops import SMALL_SHOP, write_extracts

PERIOD = Period(date(2024, 2, 29), date(2025, 6, 30))
SALES_PERIOD_REPLACEMENT = (
    "sale_of_any_date WHERE order_year BETWEEN 2022 AND 2025",
    "sale_of_any_date WHERE fk_date BETWEEN 20240229 AND 20250630",
)
RECEIPTS_PERIOD_REPLACEMENT = (
    "FROM usable_event WHERE status_id = 1)",
    "FROM usable_event WHERE status_id = 1 "
    "GROUP BY ALL HAVING min(date_key) BETWEEN 20240229 AND 20250630)",
)
JOBS_WITH_PERIOD = [
    name
    for name, job in JOBS.items()
    if accepts_parameter(job, "period")
    and job.__module__ not in (estimates.__name__, marts.__name__)
]


def test_report_on_extracts_filters_by_period(spark, awkward_dir):
    expected = run_sql(
        load_sql_statement("sales_by_period").replace(*SALES_PERIOD_REPLACEMENT),
        awkward_dir,
    )
    assert_results_equal(sales.sales_by_period(spark, awkward_dir, PERIOD), expected)


@pytest.mark.parametrize(
    "name",
    [
        *(
            "sales_by_period",
            "sales_by_geography",
            "sales_by_weekday_hour",
            "customer_households",
        ),
    ],
)
def test_reports_handle_empty_extracts(spark, tmp_path, name):
    extracts = write_extracts(tmp_path, {})
    assert_results_equal(JOBS[name](spark, extracts), run_reference_sql(name, extracts))


def test_report_prunes_unused_fact_columns(spark, awkward_warehouse):
    plan = get_physical_plan(
        sales.sales_by_book(spark, awkward_warehouse.location), "formatted"
    )
    (schema,) = re.findall(r"ReadSchema: struct<(order_id_bk.*)>", plan)
    columns = re.findall(r"(\w+):", schema)
    assert columns == ["order_id_bk", "fk_book", "price", "qty", "total_price"]


def test_report_on_extracts_joins_books_once(spark, awkward_dir):
    sketches_df = estimates.buyer_sketches(open_star(spark, awkward_dir))
    assert get_physical_plan(sketches_df, "formatted").count("/book.parquet") == 1


def test_report_on_extracts_broadcasts_books_not_order_lines(spark, data_dir):
    plan = get_physical_plan(sales.sales_by_period(spark, str(data_dir / "sf0.1")))
    assert re.findall(r"BroadcastHashJoin \[book_id.*(Build\w+)", plan) == [
        "BuildRight"
    ]


@pytest.mark.parametrize("second_book", ["shared", "own"])
def test_bestsellers_with_many_authors_avoid_join_explosion(spark, shop, second_book):
    size, (_, *book_fields) = 100_000, SMALL_SHOP["book"][0]
    second_book_pairs = list(
        enumerate(range(size) if second_book == "own" else [-2] * size)
    )
    author_book_pairs = [*second_book_pairs, *((author, -1) for author in range(size))]
    extracts = shop(
        author=[(author, "Ann") for author in range(size)],
        book=[(book, *book_fields) for book in range(-2, size)],
        book_author=[
            (book, author, "2022-01-01") for author, book in author_book_pairs
        ],
        cust_order=[(order, "2024-01-02", 50, 30, 700) for order in range(size)],
        order_line=[
            (line, order, book, "1.00")
            for line, (order, book) in enumerate(author_book_pairs)
        ],
    )
    author_counts_df = (
        authors.sales_by_author(spark, extracts).groupBy("units", "orders").count()
    )
    assert author_counts_df.collect() == [
        (size + 1 if second_book == "own" else 2 * size, size, size)
    ]


def test_approx_distinct_buyers_are_within_tolerance(
    spark, sample_warehouse, data_dir, tmp_path
):
    sketch_dir = str(tmp_path / "sketches")
    result = estimates.approx_distinct_buyers(
        spark, sample_warehouse, sketch_dir=sketch_dir
    )
    exact = query_to_pandas(
        "SELECT publisher_id, coalesce(order_year, 0) AS order_year, count(*) AS units, "
        "count(DISTINCT customer_id) AS exact FROM sale JOIN titles USING (book_id) "
        "GROUP BY publisher_id, ROLLUP (sale.order_year)",
        data_dir / "sf0.01",
    )
    merged = exact.merge(result.toPandas(), on=["publisher_id", "order_year", "units"])
    assert len(merged) == len(exact) == result.count()
    assert (
        (merged.buyers - merged.exact).abs() <= np.maximum(0.03 * merged.exact, 1)
    ).all()
    assert spark.read.parquet(sketch_dir).count() == (exact.order_year > 0).sum()


def test_approx_delivery_percentiles_are_observed_values_within_rank_error(
    spark, data_dir
):
    extracts = data_dir / "sf0.1"
    result = estimates.approx_delivery_percentiles(spark, str(extracts))
    exact = query_to_pandas(
        "SELECT method_id, date_key[1] // 100 AS received_month, count(*) AS delivered_orders, "
        "list_sort(list(datediff('second', moment[1], moment[4]))) AS durations "
        "FROM life_cycle WHERE day[4] IS NOT NULL GROUP BY ALL",
        extracts,
    )
    merged = exact.merge(
        result.toPandas(), on=["method_id", "received_month", "delivered_orders"]
    )
    assert len(merged) == len(exact) == result.count()
    for group in merged.itertuples():
        percentiles = {
            0.5: group.p50_seconds,
            0.9: group.p90_seconds,
            0.99: group.p99_seconds,
        }
        for probability, value in percentiles.items():
            ranks = np.flatnonzero(group.durations == value) + 1
            size = group.delivered_orders
            assert (
                np.abs(ranks - probability * size).min()
                <= 2 * estimates.RANK_ERROR * size + 1
            )


@pytest.mark.parametrize("share", [0.002, 0.01])
def test_approx_bestsellers_are_within_error_bounds(spark, data_dir, share):
    extracts = data_dir / "sf0.1"
    result = estimates.approx_bestsellers(spark, str(extracts), share=share)
    exact = query_to_pandas(
        "SELECT order_year, book_id, count(*) AS exact, "
        "(sum(count(*)) OVER (PARTITION BY order_year))::BIGINT AS total "
        "FROM sale GROUP BY order_year, book_id",
        extracts,
    )
    merged = exact.merge(result.toPandas(), on=["order_year", "book_id"], how="outer")
    reported = merged[merged.units.notna()]
    assert (
        merged[merged.exact >= share * merged.total].units.notna().all()
        and len(reported) > 0
    )
    assert (reported.exact >= share / 2 * reported.total).all()
    assert ((reported.units - reported.exact).abs() < share / 4 * reported.total).all()
    assert (reported.year_units == reported.total).all()
    assert_scalable_plan(result)
