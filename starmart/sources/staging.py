"""Stage a schema-validated, deduplicated copy of the source tables as input for a load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from starmart.operators.conform import union_all
from starmart.session import run_concurrently
from starmart.sources.schemas import SOURCE_COLUMNS
from starmart.sources.tables import Sources
from starmart.storage.scratch import new_scratch_path, materialize_to_parquet


def stage_sources(sources: Sources, staging_dir: str) -> DataFrame:
    """Write every source table to the new directory ``staging_dir``, dropping exact duplicates.

    All schemas are validated before anything is written. Invalid rows are staged too. Returns
    the source row count, staged row count and staged null count for each table.
    """
    tables = sources.tables(*SOURCE_COLUMNS)

    def stage_table(name: str, df: DataFrame) -> DataFrame:
        staged_df = materialize_to_parquet(
            df.distinct(), f"{staging_dir}/{name}.parquet"
        )
        null_count_expr = " + ".join(
            f"count_if({column} IS NULL)" for column in staged_df.columns
        )
        return staged_df.agg(
            lit(name).alias("table_name"),
            lit(df.count()).cast("bigint").alias("source_rows"),
            count("*").alias("staged_rows"),
            expr(null_count_expr).alias("null_cells"),
        )

    jobs = (partial(stage_table, name, df) for name, df in tables.items())
    return union_all(run_concurrently(sources.spark, *jobs))


def stage_source_tables(
    spark: SparkSession, source_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Stage the Parquet extracts in ``source_dir``, writing to scratch space by default."""
    sources = Sources.from_files(spark, source_dir)
    return stage_sources(sources, staging_dir or new_scratch_path(spark, "staging"))
