"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
planner exact sizes. Unlike a cached DataFrame it is never recomputed, so the rows that are
assigned keys and validated are the same rows that get written.
"""

from __future__ import annotations

import tempfile
from collections.abc import Mapping
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starmart.storage.folder import Folder, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet options for fact tables, whose sorted keys compress well with delta encoding. Avoid them
# for key-only tables, which would shrink so much that Spark would mistakenly broadcast them.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

WriteOptions = Mapping[str, str] | None

_application_folders: dict[tuple[str, str], OwnedFolder] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> OwnedFolder:
    """Return this application's root scratch folder under the checkpoint directory.

    Job results may read from it lazily, so delete it only after they have been consumed.
    """
    cache_key = spark.sparkContext.applicationId, get_checkpoint_dir(spark)
    if cache_key not in _application_folders:
        _application_folders.setdefault(
            cache_key, OwnedFolder(spark, get_checkpoint_dir(spark), "starmart")
        )
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch folder."""
    return f"{get_application_folder(spark).path}/{prefix}-{uuid4().hex}"


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that skips dictionary encoding for bigint ids (high cardinality)."""
    id_columns = (name for name, dtype in df.dtypes if dtype == "bigint")
    options = {f"parquet.enable.dictionary#{name}": "false" for name in id_columns}
    return df.write.format("parquet").options(**options)


def materialize_to_parquet(
    df: DataFrame, path: str, options: WriteOptions = None
) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame that reads from it."""
    parquet_writer(df).options(**(options or {})).save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, options: WriteOptions = None) -> DataFrame:
    """Materialize ``df`` to scratch files, which are kept because the result reads them lazily."""
    return materialize_to_parquet(
        df, new_scratch_path(df.sparkSession, "table"), options
    )


class Workspace:
    """A context manager for scratch tables that are deleted on exit."""

    def __init__(self, spark: SparkSession, options: WriteOptions = None) -> None:
        self._options = options
        self._folder = OwnedFolder(spark, get_application_folder(spark).path, "work")

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``; the result is readable until the ``with`` block exits."""
        return materialize_to_parquet(df, self._new_path(), self._options)

    def materialize_in_parts(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, roughly preserving its partition sizes when it is read back.

        Spark packs files into tasks by byte size, so a full task of highly compressed files has
        too many rows to sort in memory. However, each scan is split across all cores, so the files
        are read as a union of scans with one file per core.
        """
        spark, path = df.sparkSession, self._new_path()
        materialized_df = materialize_to_parquet(df, path, self._options)
        files = [f"{path}/{name}" for name in Folder(spark, path).names("part-*")]
        num_cores = spark.sparkContext.defaultParallelism
        if len(files) < 1.5 * num_cores:
            return materialized_df
        file_groups = (
            files[start : start + num_cores]
            for start in range(0, len(files), num_cores)
        )
        scans = (spark.read.schema(df.schema).parquet(*group) for group in file_groups)
        return reduce(DataFrame.union, scans)

    def _new_path(self) -> str:
        return f"{self._folder.path}/{uuid4().hex}"
