"""Read source tables as DataFrames from files, a catalog or a custom reader."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.operators.groups import deduplicate_details
from starmart.operators.tasks import estimate_sort_task_count
from starmart.session import run_concurrently
from starmart.sources.schemas import enforce_schema, source_ddl

# Text formats are untyped, so they use the declared schema and a malformed record fails the read.
_TEXT_FORMATS = {
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "nullValue": "\\N",
    },
    "json": {"mode": "FAILFAST"},
}
FILE_FORMATS = ("parquet", "orc", *_TEXT_FORMATS)

_TABLES_WITH_RECORDED_AT = ("book_author", "customer_address", "order_history")


class Sources:
    """Source tables by name. Each is opened lazily and validated against its schema.

    ``part_of`` is the parent ``Sources`` that these tables were filtered from, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        part_of: Sources | None = None,
    ) -> None:
        self.spark = spark
        self._part_of = part_of
        self._open = cache(lambda name: enforce_schema(open_table(name), name))

    @classmethod
    def from_files(
        cls, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> Sources:
        """Read extracts from ``<path>/<table>.<file_format>``, each a file or a directory."""

        def open_table(name: str) -> DataFrame:
            reader = spark.read.format(file_format)
            if file_format in _TEXT_FORMATS:
                reader = reader.schema(source_ddl(name)).options(
                    **_TEXT_FORMATS[file_format]
                )
            return reader.load(f"{path}/{name}.{file_format}")

        return cls(spark, open_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Sources:
        """Read source tables from a database in the Spark catalog."""
        return cls(spark, lambda name: spark.table(f"{database}.{name}"))

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return tables by name, opening them concurrently because each runs a small Spark job."""
        jobs = {name: partial(self._open, name) for name in names}
        return dict(zip(jobs, run_concurrently(self.spark, *jobs.values())))

    def sort_tasks(self, name: str) -> int | None:
        """Estimate the task count for sorting a table. Subsets use their parent to save a scan."""
        if self._part_of:
            return self._part_of.sort_tasks(name)
        return estimate_sort_task_count(self.spark, self[name].count())

    def lookup_list(self, list_name: str) -> DataFrame:
        """Return the ``lookup_entry`` rows for one list, such as countries or publishers."""
        return self["lookup_entry"].filter(col("list_name") == list_name)

    def replacing(self, **tables: DataFrame) -> Sources:
        """Return a copy with the given tables overridden, for example by a micro-batch."""
        return Sources(
            self.spark, lambda name: tables[name] if name in tables else self[name]
        )

    def as_of(self, cutoff_date: date) -> Sources:
        """Return a point-in-time view of the sources at the start of ``cutoff_date``.

        Only links and status events recorded before the cutoff are kept. Order lines are
        deduplicated and limited to orders dated before it. The other tables have no
        ``recorded_at`` column and are unchanged.
        """

        def open_table(name: str) -> DataFrame:
            cutoff = lit(cutoff_date.isoformat()).cast("timestamp_ntz")
            if name in _TABLES_WITH_RECORDED_AT:
                return self[name].filter(col("recorded_at") < cutoff)
            if name == "order_line":
                earlier_orders = self["cust_order"].filter(col("order_date") < cutoff)
                lines = deduplicate_details(
                    self[name], "order_id", "line_id", self.sort_tasks(name)
                )
                return lines.join(earlier_orders, "order_id", "left_semi")
            return self[name]

        return Sources(self.spark, open_table, part_of=self)
