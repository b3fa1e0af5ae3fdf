"""Assertions about physical plans."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as ``explain`` would print it. Thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def shuffle_keys(df: DataFrame) -> list[str]:
    """Return the partitioning columns of each hash exchange in the plan, from the top down."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(df)
    )
    return [re.sub(r"#\w+", "", keys) for keys in matches]


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames saved within the ``with`` block."""
    saved_dfs = []
    original_save = DataFrameWriter.save

    def record_and_save(writer, *args):
        saved_dfs.append(writer._df)
        original_save(writer, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "save", record_and_save)
        yield saved_dfs


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert no Cartesian or nested loop join, row-wise Python UDF or single-partition window."""
    plan = get_physical_plan(df)
    assert not re.search(r"CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Execute ``df`` and sum a metric across its Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    return sum(
        s.metrics().apply(metric).value() for s in scans if "parquet" in s.nodeName()
    )


def longest_generated_method(df: DataFrame) -> int:
    """Return the largest generated method's bytecode size in bytes. AQE must be disabled."""
    return max(
        map(
            int,
            re.findall(r"maxMethodCodeSize:(\d+)", get_physical_plan(df, "codegen")),
        )
    )
