"""Tests for the command-line interface."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import starmart
from starmart import cli
from tests.shops import write_rows


def command(spark, *argv):
    args = cli.build_parser().parse_args(list(map(str, argv)))
    return args.command(spark, args)


def test_jobs_command_lists_jobs(capsys):
    assert cli.main(["jobs"]) == 0
    assert "sales_by_book" in capsys.readouterr().out


def test_load_stream_recluster_audit_and_query(spark, shop, tmp_path, capsys):
    source_dir = shop()
    warehouse_dir = tmp_path / "warehouse"
    feed_dir = tmp_path / "feed"
    command(
        spark,
        "load",
        source_dir,
        warehouse_dir,
        "--calendar",
        "2024-01-01",
        "2024-01-31",
    )
    feed_dir.mkdir()
    write_rows(
        feed_dir / "1.parquet",
        "order_line",
        [(103, 10, 40, "1000.00"), (104, 10, 404, "1")],
    )
    command(spark, "stream", source_dir, warehouse_dir, "order_lines", feed_dir)
    command(spark, "recluster", warehouse_dir)
    command(spark, "superseded", warehouse_dir)
    assert capsys.readouterr().out.count("/fact_order_line/load=") == 2
    assert command(spark, "audit", warehouse_dir) == 0
    capsys.readouterr()
    command(spark, "sql", warehouse_dir, "SELECT sum(total_price) FROM fact_order_line")
    assert "1047.70" in capsys.readouterr().out
    command(spark, "sql", warehouse_dir, "SELECT reason FROM rejected_order_line")
    assert "no_book" in capsys.readouterr().out


def test_rejects_unsupported_job_option(spark, shop):
    with pytest.raises(SystemExit, match="check_unique takes no period"):
        command(
            spark, "run", "check_unique", shop(), "--period", "2024-01-01", "2024-01-31"
        )


def test_module_entry_point_runs_job(shop, tmp_path):
    output_dir = tmp_path / "paths"
    subprocess.run(
        [
            sys.executable,
            "-m",
            "starmart",
            "run",
            "order_status_paths",
            shop(),
            "--output",
            output_dir,
        ],
        cwd=Path(starmart.__file__).parents[1],
        env=os.environ
        | {"PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"},
        check=True,
        capture_output=True,
        timeout=300,
    )
    status_paths = pq.read_table(output_dir).to_pylist()
    assert status_paths == [{"status_path": "1", "orders": 1, "order_share": 1}]
