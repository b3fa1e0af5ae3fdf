"""Persistent warehouse of typed tables with constraints enforced on write.

Rewriting a key block to update a few rows would make the cost of a micro-batch scale with the
table size. A small batch of changes is therefore stored as a merge-on-read *revision*: a separate
partition, numbered downward from -1, whose rows override older ones at read time. Revisions of
similar size are merged, and all revisions are compacted into their key blocks once they exceed 10%
of the table or when ``recluster`` runs.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import asdict
from functools import partial, reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, expr, lit

from starmart.functions.dates import key_to_month
from starmart.model.period import Period
from starmart.model.spec import TableSpec
from starmart.model.tables import DIM_DATE, TABLES
from starmart.operators.joins import prune_to_batch_keys
from starmart.operators.merge import assign_keys
from starmart.session import run_concurrently
from starmart.storage.admission import KeyRange, validate_constraints
from starmart.storage.catalog import (
    create_database,
    create_or_update_view,
    quote_identifier,
)
from starmart.storage.folder import Folder
from starmart.storage.published import (
    VERSIONS,
    VersionedTable,
    Version,
    superseded_folders,
)
from starmart.storage.scratch import (
    COMPACT_PARQUET_OPTIONS,
    WriteOptions,
    Workspace,
    new_scratch_path,
)
from starmart.storage.star import StarSchema

log = logging.getLogger(__name__)

# Append-only facts are partitioned by month. Dimensions and accumulating facts are partitioned by
# blocks of consecutive surrogate keys, which bounds the amount of data rewritten by an update.
MONTH = "month_key"
KEY_BLOCK = "key_block"
KEYS_PER_BLOCK = 10_000_000

SMALL_BATCH_SHARE = 0.1

# Metadata key for the row count of each revision, oldest first. Each revision is at least
# REVISION_RATIO times the size of the next.
REVISIONS = "revisions"
REVISION_RATIO = 4


class Warehouse(StarSchema):
    """A warehouse stored at ``location``, with one subdirectory per table."""

    def __init__(
        self, spark: SparkSession, location: str, tables: Iterable[TableSpec] = TABLES
    ) -> None:
        super().__init__(spark)
        self._model = tuple(tables)
        self.location = str(location).rstrip("/")
        self._tables: dict[str, VersionedTable] = {}
        # An empty table whose version metadata holds the warehouse-level settings.
        self.settings = self.side_table("settings", schema="")

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str | None = None,
        tables: Iterable[TableSpec] = TABLES,
    ) -> Warehouse:
        """Open a warehouse and create any missing tables, leaving existing ones untouched.

        If ``location`` is omitted, create a new warehouse in the cluster's scratch directory.
        """
        warehouse = cls(spark, location or new_scratch_path(spark, "warehouse"), tables)
        warehouse._restore_database()
        run_concurrently(
            spark, *(warehouse.storage(table).create for table in warehouse._model)
        )
        return warehouse

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Warehouse:
        """Open an existing warehouse, or raise ``FileNotFoundError``."""
        warehouse = cls(spark, location)
        if not warehouse.exists():
            raise FileNotFoundError(f"there is no warehouse at {location}")
        warehouse._restore_database()
        return warehouse

    def exists(self) -> bool:
        """Return whether a warehouse has been created at this location."""
        return Folder(self.spark, self.location).has(DIM_DATE.name)

    def side_table(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> VersionedTable:
        """Return an auxiliary table outside the dimensional model, such as a streaming summary."""
        if name not in self._tables:
            path = f"{self.location}/{name}"
            self._tables[name] = VersionedTable(self.spark, path, schema, partition_by)
        return self._tables[name]

    def storage(self, table: TableSpec) -> VersionedTable:
        """Return a table's underlying storage. Direct writes to it bypass constraint checks."""
        if table.name not in self._tables:
            path = f"{self.location}/{table.name}"
            partition_col = _partition_column(table)
            schema = f"{table.ddl}, {partition_col} int"
            update_view = partial(self._update_view, table)
            self._tables[table.name] = VersionedTable(
                self.spark,
                path,
                schema,
                partition_col,
                update_view,
                _file_options(table),
            )
        return self._tables[table.name]

    @property
    def database(self) -> str | None:
        """The catalog database name. A copy of the warehouse directory does not inherit it."""
        names_by_uri = self.settings.version().marks.get("database")
        return names_by_uri and names_by_uri.get(self.settings.uri)

    def register_database(self, name: str | None = None) -> str:
        """Register the tables as views in a Spark catalog database and return its name.

        A warehouse has one database, whose default name is derived from its location. Once it is
        registered, every write to a table, from any job, points its view at the new version.
        """
        uri = self.settings.uri
        existing_name = self.database
        name = (
            name or existing_name or f"starmart_{sha256(uri.encode()).hexdigest()[:16]}"
        )
        if existing_name not in (None, name):
            raise ValueError(
                f"the warehouse at {self.location} has the database {existing_name} already"
            )
        create_database(
            self.spark, name, Folder(self.spark, f"{self.location}/database").uri
        )
        if not existing_name:
            self.settings.mark({"database": {uri: name}})
        run_concurrently(
            self.spark, *(partial(self._update_view, table) for table in self._model)
        )
        return name

    def _restore_database(self) -> None:
        """Re-register the database if it is missing, as happens with a session-scoped catalog."""
        if self.database and not self.spark.catalog.databaseExists(
            quote_identifier(self.database)
        ):
            self.register_database()

    def _update_view(self, table: TableSpec) -> None:
        if database := self.database:
            self._restore_database()
            storage = self.storage(table)
            version = storage.version()
            revision_dirs = [
                version.folders_of([number]) for number in _revision_numbers(version)
            ]
            base_dirs = sorted(set(version.folders).difference(*revision_dirs))
            create_or_update_view(
                self.spark, database, table, storage.uri, [base_dirs, *revision_dirs]
            )

    def read(self, table: TableSpec, period: Period | None = None) -> DataFrame:
        """Read the latest version of a table. For a fact table, ``period`` limits the scan."""
        df = self._rows(table, self.storage(table).version())
        if period:
            df = df.filter(col(table.dated_by).between(*period.date_keys))
            if _partition_column(table) == MONTH:
                df = df.filter(col(MONTH).between(*period.month_keys))
        return df.drop(_partition_column(table))

    def _rows(self, table: TableSpec, version: Version) -> DataFrame:
        stored_df = self.storage(table).read(version)
        revisions = [
            stored_df.filter(col(KEY_BLOCK) == n) for n in _revision_numbers(version)
        ]
        base_df = stored_df.filter(col(KEY_BLOCK) >= 0) if revisions else stored_df
        return reduce(partial(_upsert_rows, table), revisions, base_df)

    def difference(self, table: TableSpec, baseline: Version) -> list[DataFrame]:
        """Return the rows known to be unchanged since ``baseline``, then the rest before and after."""
        if not _revision_numbers(baseline) and not _revision_numbers(
            self.storage(table).version()
        ):
            return self.storage(table).difference(baseline)
        return [
            self.read(table).limit(0),
            self._rows(table, baseline),
            self.read(table),
        ]

    def read_near(
        self, table: TableSpec, batch: DataFrame, on: Mapping[str, str]
    ) -> DataFrame:
        """Read a superset of the rows matching ``batch``. ``on`` maps table to batch columns.

        The table is pruned to the batch keys only if the batch is small enough to justify the cost.
        """
        df = self.read(table)
        row_count = self.key_range(table).size
        return (
            prune_to_batch_keys(df, batch, on, row_count * SMALL_BATCH_SHARE)
            if row_count
            else df
        )

    def is_empty(self, table: TableSpec) -> bool:
        """Return whether the table is empty, without scanning it."""
        return not self.storage(table).version().folders

    def key_range(self, table: TableSpec) -> KeyRange:
        """Return the count and range of the table's primary keys, without scanning it."""
        metadata = self.storage(table).version().marks
        return KeyRange(
            **{name: value for name, value in metadata.items() if name != REVISIONS}
        )

    def last_key(self, table: TableSpec) -> int:
        """Return the maximum primary key, or 0 if the table is empty."""
        return self.key_range(table).highest

    def has_calendar(self) -> bool:
        """Return whether the date dimension, which every fact table requires, has been loaded."""
        return not self.is_empty(DIM_DATE)

    @property
    def calendar(self) -> Period:
        """The date range covered by the date dimension."""
        date_keys = self.key_range(DIM_DATE)
        if not date_keys.size:
            raise ValueError(f"the warehouse at {self.location} has no calendar yet")
        return Period.of_keys(date_keys.lowest, date_keys.highest)

    def save(self, table: TableSpec, changes: DataFrame) -> None:
        """Assign the next surrogate keys to new rows in ``changes``, then ``write`` all rows."""
        with Workspace(self.spark, _file_options(table)) as scratch:
            key = table.primary_key
            max_key = self.last_key(table)
            materialize = scratch.materialize_in_parts
            self.write(
                table,
                assign_keys(
                    changes, key, key_assignment_order(table), max_key, materialize
                ),
            )

    def write(self, table: TableSpec, df: DataFrame) -> None:
        """Atomically upsert ``df`` by primary key.

        Raises ``ConstraintError`` before writing if any row would violate a constraint. At most
        the partitions containing updated rows are rewritten. ``df`` is evaluated several times,
        so it should be materialized.
        """
        key = table.primary_key
        partition_col = _partition_column(table)
        df = _with_partition_column(df.select(*table.columns), table)
        batch_range = validate_constraints(df, table, self)
        if not batch_range.size:
            return
        storage = self.storage(table)
        old_range = self.key_range(table)
        storage.merge_small_loads(table.grain)
        if not old_range.overlaps(batch_range):
            sorted_df = df.sortWithinPartitions(partition_col, *table.grain)
            storage.append(sorted_df, asdict(old_range.merged(batch_range)))
            log.info("%s: %d rows inserted", table.name, batch_range.size)
            return
        if partition_col == KEY_BLOCK and old_range.is_dense:
            matched_df = df.filter(old_range.covers(key))
        else:
            stored_df = self._rows(table, storage.version()).filter(
                batch_range.covers(key)
            )
            matched_df = _with_partition_column(stored_df, table).join(
                df, key, "left_semi"
            )
        update_count, partitions = matched_df.agg(
            count("*"), collect_set(partition_col)
        ).first()
        new_range = old_range.merged(batch_range, update_count)
        total_revision_size = batch_range.size + sum(
            storage.version().marks.get(REVISIONS, [])
        )
        if (
            partition_col == KEY_BLOCK
            and total_revision_size <= SMALL_BATCH_SHARE * old_range.size
        ):
            self._add_revision(table, df, batch_range.size, new_range)
        else:
            self._rewrite(table, df, partitions, new_range)
        log.info(
            "%s: %d rows inserted, %d updated",
            table.name,
            batch_range.size - update_count,
            update_count,
        )

    def _add_revision(
        self, table: TableSpec, df: DataFrame, size: int, new_range: KeyRange
    ) -> None:
        storage = self.storage(table)
        revision_sizes = [*storage.version().marks.get(REVISIONS, [])]
        merged_revisions = []
        while revision_sizes and revision_sizes[-1] < REVISION_RATIO * size:
            merged_revisions.append(-len(revision_sizes))
            df = _upsert_rows(
                table, storage.read().filter(col(KEY_BLOCK) == merged_revisions[-1]), df
            )
            size += revision_sizes.pop()
        df = df.withColumn(KEY_BLOCK, lit(-len(revision_sizes) - 1))
        metadata = {**asdict(new_range), REVISIONS: [*revision_sizes, size]}
        storage.replace(storage.clustered(df, table.grain), metadata, merged_revisions)

    def _rewrite(
        self, table: TableSpec, df: DataFrame, partitions: list, new_range: KeyRange
    ) -> None:
        storage = self.storage(table)
        partition_col = col(_partition_column(table))
        stored_df = storage.read()
        revision_numbers = _revision_numbers(storage.version())
        if revision_numbers:
            revisions = [
                stored_df.filter(partition_col == number) for number in revision_numbers
            ]
            df = _with_partition_column(
                reduce(partial(_upsert_rows, table), [*revisions, df]), table
            )
            (partitions,) = df.agg(collect_set(partition_col)).first()
        df = _upsert_rows(table, stored_df.filter(partition_col.isin(partitions)), df)
        metadata = {**asdict(new_range), REVISIONS: []}
        storage.replace(
            storage.clustered(df, table.grain),
            metadata,
            [*partitions, *revision_numbers],
        )

    def recluster(self, table: TableSpec) -> None:
        """Rewrite a table so the files in each partition cover disjoint business key ranges.

        Appends leave small files with overlapping ranges. After reclustering, lookups can skip
        files using min/max statistics, or a Bloom filter when filtering on the second key column.
        """
        options = {
            f"parquet.bloom.filter.enabled#{column}": "true"
            for column in table.grain[1:]
        }
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
        if not self.is_empty(table):
            storage = self.storage(table)
            df = storage.clustered(
                _with_partition_column(self.read(table), table), table.grain
            )
            storage.replace(df, {REVISIONS: []}, options=options)

    def superseded_folders(self) -> list[str]:
        """List data directories not used by the latest version of any model or auxiliary table.

        The library never deletes them. They are safe to delete while no job uses the warehouse.
        The catalog views are refreshed first, in case a writer crashed before updating them.
        """
        if self.database:
            self.register_database()
        table_paths = Folder(self.spark, self.location).holders(
            f"{{*,*/*/*}}/{VERSIONS}"
        )
        return [
            folder
            for path in table_paths
            for folder in superseded_folders(self.spark, path)
        ]


def key_assignment_order(table: TableSpec) -> list[Column | str]:
    """Return the sort order for assigning surrogate keys: month (if dated), then grain.

    Each key block then spans few months, so date filters can skip other blocks using statistics.
    """
    return (
        [key_to_month(table.dated_by), *table.grain]
        if table.dated_by
        else [*table.grain]
    )


def _file_options(table: TableSpec) -> WriteOptions:
    return COMPACT_PARQUET_OPTIONS if table.dated_by else None


def _revision_numbers(version: Version) -> range:
    """Return the partition numbers of a version's revisions, oldest first."""
    return range(-1, -1 - len(version.marks.get(REVISIONS, [])), -1)


def _upsert_rows(table: TableSpec, older: DataFrame, newer: DataFrame) -> DataFrame:
    return older.join(newer, table.primary_key, "left_anti").unionByName(newer)


def _partition_column(table: TableSpec) -> str:
    return MONTH if table.dated_by and not table.accumulating else KEY_BLOCK


def _with_partition_column(df: DataFrame, table: TableSpec) -> DataFrame:
    if _partition_column(table) == MONTH:
        return df.withColumn(MONTH, key_to_month(table.dated_by))
    return df.withColumn(
        KEY_BLOCK, expr(f"int({table.primary_key} DIV {KEYS_PER_BLOCK})")
    )
