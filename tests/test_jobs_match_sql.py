"""Check that jobs with a reference SQL query exactly match DuckDB's result for it."""

from __future__ import annotations

import pytest

from starmart.jobs import JOB_GROUPS, JOBS, accepts_parameter
from starmart.plans.loader import Loader
from starmart.reports.marts import MART_PERIOD, build_sales_mart
from starmart.sources.tables import Sources
from starmart.storage.warehouse import Warehouse
from tests.comparing import assert_results_equal, run_reference_sql

# Models and estimates have no exact expected result, so they are tested separately.
EXACT_JOBS = [
    name for name in JOBS if name not in JOB_GROUPS["Models"] | JOB_GROUPS["Estimates"]
]
REPORT_JOBS = [name for name in EXACT_JOBS if accepts_parameter(JOBS[name], "location")]
SQL_NAME_OVERRIDES = {"clustered_books": "dim_book"}


def test_sales_mart_matches_sql_on_warehouse_with_extended_calendar(
    spark, data_dir, tmp_path
):
    source_dir = data_dir / "sf0.01"
    warehouse = Warehouse.create(spark, str(tmp_path))
    Loader(Sources.from_files(spark, str(source_dir)), warehouse).load_all(MART_PERIOD)
    assert_results_equal(
        build_sales_mart(spark, warehouse),
        run_reference_sql("build_sales_mart", source_dir),
    )
