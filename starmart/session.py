"""Spark session configuration and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

FORCE_SKEW_JOINS = "spark.sql.adaptive.forceOptimizeSkewedJoin"

RECOMMENDED_SETTINGS = {
    FORCE_SKEW_JOINS: "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load runs several hundred distinct stages; with the default 100 entries, most recompile.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Each stream runs in its own session, and isolated sessions do not share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``.

    Master, memory and partition counts are left to ``spark-submit`` or to ``settings``.
    """
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization, unless the session already sets the option.

    By default Spark leaves a hot join key in one task when the next step groups by that key,
    as in a star join followed by an aggregation. The setting adds a shuffle only for skewed
    joins and does not affect results. The built-in jobs call this; the classes and operators
    do not modify the session configuration.
    """
    if spark.conf.get(FORCE_SKEW_JOINS, None) is None:
        spark.conf.set(FORCE_SKEW_JOINS, "true")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently, wait for all of them, and return their results in order.

    The jobs inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
