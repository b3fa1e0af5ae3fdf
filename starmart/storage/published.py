"""A versioned Parquet table with atomic commits and snapshot reads.

Overwriting a Parquet folder deletes the old rows before the new ones are written, and a failed
append can leave a partial batch. To avoid both, every write goes to a new folder, and a manifest
listing the table's current folders is created only after the write succeeds::

    <table>/load=<id>/[<partition>=<value>/]part-*.parquet
    <table>/_versions/000000007.json

Published files are never overwritten or deleted, so a DataFrame stays pinned to its version.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import lru_cache
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.folder import Folder, OwnedFolder
from starmart.storage.scratch import WriteOptions, parquet_writer

VERSIONS = "_versions"

MOST_LOADS = 24

VersionMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class Version:
    """A published snapshot of a table.

    ``marks`` holds metadata that is committed atomically with the data, such as the last
    surrogate key assigned.
    """

    number: int
    schema: str
    folders: list[str] = field(default_factory=list)
    marks: VersionMetadata = field(default_factory=dict)

    def folders_of(self, partitions: Iterable) -> list[str]:
        """Return the folders for the given partition values."""
        partition_values = set(map(str, partitions))
        return [
            name
            for name in self.folders
            if unquote(name.rsplit("=", 1)[1]) in partition_values
        ]


class VersionedTable:
    """A versioned table at ``path``. ``schema`` is DDL and includes the partition column, if any.

    ``on_publish`` is called after each new version. The Parquet ``options`` apply to every write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        on_publish: Callable[[], None] | None = None,
        options: WriteOptions = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._on_publish = on_publish
        self.options = options or {}
        self._versions = Folder(spark, f"{path}/{VERSIONS}")
        self._latest = Version(0, schema)
        # Published folders are immutable, so their file listing can be cached.
        self._scan = lru_cache(maxsize=1)(self._scan_folders)

    @property
    def uri(self) -> str:
        """The fully qualified URI of the table."""
        return Folder(self.spark, self.path).uri

    def version(self) -> Version:
        """Return the latest published version, or version 0 if the table does not exist yet."""
        cached_number = self._latest.number
        if cached_number and not self._versions.has(
            _version_file_name(cached_number + 1)
        ):
            return self._latest
        if latest := _read_latest_version(self._versions):
            if latest.schema != self.schema:
                raise ValueError(
                    f"{self.path} is stored as ({latest.schema}), not ({self.schema})"
                )
            self._latest = latest
        return self._latest

    def earlier_version(self, number: int) -> Version:
        """Return the version with the given number."""
        if not number:
            return Version(0, self.schema)
        return Version(
            **json.loads(self._versions.read_text(_version_file_name(number)))
        )

    def create(self) -> None:
        """Publish an empty first version with the schema, unless the table already exists."""
        if self.version().number == 0:
            self._publish(Version(1, self.schema))

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return self._scan(tuple((version or self.version()).folders))

    def difference(self, base_version: Version) -> list[DataFrame]:
        """Return DataFrames for the folders retained, removed and added since ``base_version``."""
        old = set(base_version.folders)
        new = set(self.version().folders)
        return [
            self._scan_folders(sorted(folders))
            for folders in (old & new, old - new, new - old)
        ]

    def append(self, df: DataFrame, marks: VersionMetadata | None = None) -> None:
        """Atomically append ``df`` to the table."""
        current = self.version()
        self._advance(current, current.folders + self._write(df, {}), marks)

    def mark(self, marks: VersionMetadata) -> None:
        """Commit a metadata-only update."""
        current = self.version()
        self._advance(current, current.folders, marks)

    def replace(
        self,
        df: DataFrame,
        marks: VersionMetadata | None = None,
        partitions: Iterable | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically replace the given partitions, or by default the whole table, with ``df``."""
        current = self.version()
        removed_folders = set(
            current.folders if partitions is None else current.folders_of(partitions)
        )
        retained_folders = [
            name for name in current.folders if name not in removed_folders
        ]
        self._advance(current, retained_folders + self._write(df, options or {}), marks)

    def replace_last(self, df: DataFrame) -> None:
        """Atomically replace the most recent load with ``df``."""
        current = self.version()
        retained_folders = [
            name
            for name in current.folders
            if _get_load_dir(name) != _get_load_dir(current.folders[-1])
        ]
        self._advance(current, retained_folders + self._write(df, {}), None)

    def merge_small_loads(
        self, sort_by: Sequence[str], marks: VersionMetadata | None = None
    ) -> None:
        """Compact small loads into one sorted load once the table has ``MOST_LOADS`` loads.

        Beyond the smaller half, a load is included only if compaction at least doubles its size.
        The number of times a row is rewritten therefore grows logarithmically with the table's age.
        """
        current = self.version()
        load_dirs = set(map(_get_load_dir, current.folders))
        if len(load_dirs) < MOST_LOADS:
            return
        dirs_to_compact, total_size = set(), 0
        for size, load_dir in sorted(
            (Folder(self.spark, f"{self.path}/{name}").size, name) for name in load_dirs
        ):
            if size <= total_size or len(dirs_to_compact) <= len(load_dirs) // 2:
                dirs_to_compact.add(load_dir)
                total_size += size
        retained_folders = [
            name
            for name in current.folders
            if _get_load_dir(name) not in dirs_to_compact
        ]
        df = self._scan_folders(
            [name for name in current.folders if _get_load_dir(name) in dirs_to_compact]
        )
        self._advance(
            current,
            retained_folders + self._write(self.clustered(df, sort_by), {}),
            marks,
        )

    def clustered(self, df: DataFrame, sort_by: Sequence[str]) -> DataFrame:
        """Cluster ``df`` so that the files of a partition cover disjoint ranges of ``sort_by``."""
        columns = [self.partition_by, *sort_by] if self.partition_by else sort_by
        return df.repartitionByRange(*columns).sortWithinPartitions(*columns)

    def _scan_folders(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if not folders:
            # limit(0) marks the relation as empty, so the optimizer can eliminate joins with it.
            return reader.parquet().limit(0)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return reader.option("basePath", self.path).parquet(*paths).drop("load")

    def _write(self, df: DataFrame, options: Mapping[str, str]) -> list[str]:
        folder = OwnedFolder(self.spark, self.path, "load=x")
        load_dir = folder.path.rsplit("/", 1)[1]
        writer = parquet_writer(df).options(**{**self.options, **options})
        if self.partition_by is None:
            writer.save(folder.path)
            return [load_dir]
        writer.partitionBy(self.partition_by).save(folder.path)
        partitions = folder.names(f"{self.partition_by}=*")
        if not partitions:
            folder.discard()
        return [f"{load_dir}/{partition}" for partition in partitions]

    def _advance(
        self, base_version: Version, folders: list[str], marks: VersionMetadata | None
    ) -> None:
        marks = {**base_version.marks, **(marks or {})}
        self._publish(Version(base_version.number + 1, self.schema, folders, marks))

    def _publish(self, version: Version) -> None:
        self._versions.create_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        )
        self._latest = version
        if self._on_publish:
            self._on_publish()


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the data folders under ``path`` that the table's latest version does not reference.

    These hold replaced rows or failed writes, but the list also includes any write in progress.
    """
    table_folder = Folder(spark, path)
    version = _read_latest_version(Folder(spark, f"{path}/{VERSIONS}"))
    active_folders = set(version.folders if version else [])
    partitioned_loads = {
        _get_load_dir(folder) for folder in active_folders if "/" in folder
    }
    all_folders = [
        load_dir
        for load_dir in table_folder.names("load=*")
        if load_dir not in partitioned_loads
    ]
    all_folders += [
        f"{load_dir}/{name}"
        for load_dir in partitioned_loads
        for name in table_folder.names(f"{load_dir}/*=*")
    ]
    return [
        f"{path}/{folder}"
        for folder in sorted(all_folders)
        if folder not in active_folders
    ]


def _read_latest_version(versions_folder: Folder) -> Version | None:
    file_name = versions_folder.last_name("*.json")
    return (
        Version(**json.loads(versions_folder.read_text(file_name)))
        if file_name
        else None
    )


def _get_load_dir(folder: str) -> str:
    return folder.split("/")[0]


def _version_file_name(number: int) -> str:
    return f"{number:09d}.json"
