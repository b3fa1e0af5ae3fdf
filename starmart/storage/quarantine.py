"""Warehouse side tables that store rejected source rows in full, with a rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starmart.model.spec import TableSpec
from starmart.operators.groups import latest_per_key
from starmart.operators.screening import REASON
from starmart.sources.schemas import LINK_TABLES, SOURCE_COLUMNS, id_column
from starmart.storage.warehouse import Warehouse

BATCH = "batch"

_WRITE_ID = "filing"


def get_identifying_columns(source_table: str) -> list[str]:
    """Return the columns that identify a row of a source table."""
    return (
        list(SOURCE_COLUMNS[source_table])
        if source_table in LINK_TABLES
        else [id_column(source_table)]
    )


class Quarantine:
    """Rows from ``source_table`` that were rejected while loading ``target_table``.

    For link tables, exact duplicates are stored as a single row with a ``row_count``.
    """

    def __init__(
        self, warehouse: Warehouse, target_table: TableSpec, source_table: str
    ) -> None:
        count_column = {"row_count": "bigint"} if source_table in LINK_TABLES else {}
        self._columns = {
            **SOURCE_COLUMNS[source_table],
            **count_column,
            REASON: "string",
            BATCH: "string",
        }
        schema = ", ".join(f"{name} {dtype}" for name, dtype in self._columns.items())
        name = f"quarantine/{target_table.name}/{source_table}"
        self._table = warehouse.side_table(name, f"{schema}, {_WRITE_ID} int")
        self._source = source_table

    def add(self, rejected_df: DataFrame, batch_id: str) -> None:
        """Append a batch's rejected rows. Rerunning the most recent batch replaces its rows."""
        current = self._table.version()
        df = rejected_df.withColumns(
            {BATCH: lit(batch_id), _WRITE_ID: lit(current.number)}
        )
        df = df.select(*self._columns, _WRITE_ID)
        if current.marks.get(BATCH) == batch_id:
            self._table.replace_last(df)
        else:
            self._table.merge_small_loads(
                [BATCH, *get_identifying_columns(self._source)], {BATCH: None}
            )
            self._table.append(df, {BATCH: batch_id})

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Return the rejected rows for ``batch_id``, or for all batches by default."""
        df = self._table.read().drop(_WRITE_ID)
        return df if batch_id is None else df.filter(col(BATCH) == batch_id)

    def latest(self) -> DataFrame:
        """Return the most recently quarantined record for each source key."""
        return latest_per_key(
            self._table.read(), get_identifying_columns(self._source), [_WRITE_ID]
        ).drop(_WRITE_ID)
