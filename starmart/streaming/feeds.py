"""Helpers for reading a source table as a stream and merging its micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.schemas import enforce_schema, source_ddl
from starmart.storage.warehouse import Warehouse


def read_source_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source table from Parquet files arriving anywhere under ``path``."""
    reader = spark.readStream.schema(source_ddl(table)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_merge_stream(
    stream_df: DataFrame,
    table: str,
    warehouse: Warehouse,
    job_name: str,
    merge_batch: Callable[[DataFrame, str], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``merge_batch`` with each source micro-batch and a label that is stable across restarts.

    The checkpoint is stored in the warehouse under ``job_name``. With an ``interval`` such as
    ``"5 minutes"`` the query keeps running; otherwise it processes the available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        enforce_schema(stream_df, table)
        .writeStream.foreachBatch(
            lambda batch, batch_id: merge_batch(batch, f"{job_name}-{batch_id}")
        )
        .option(
            "checkpointLocation", f"{warehouse.location}/streams/{job_name}/checkpoint"
        )
        .trigger(**trigger)
        .start()
    )
