"""Track the change log records applied to each dimension, for both batch and streaming loads.

Master tables lag behind the change log, and changes arrive out of order. The latest change per key
is therefore stored alongside its dimension, so that neither a stale master row nor an older change
can overwrite it. Changes are recorded before they are applied; if a load crashes between the two
steps, the next load applies them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from starmart.operators.conform import union_all
from starmart.operators.groups import latest_per_key
from starmart.operators.joins import anti_join, look_up, identity_mapping
from starmart.plans.dimensions import CHANGE_ORDER, MASTERS, MasterDimension
from starmart.sources.schemas import SOURCE_COLUMNS, id_column
from starmart.sources.tables import Sources
from starmart.storage.ledger import Ledger
from starmart.storage.warehouse import Warehouse


class AppliedChanges:
    """Tracks the latest change per key for one master dimension of a warehouse."""

    def __init__(self, warehouse: Warehouse, master: MasterDimension) -> None:
        self._master = master
        self._key = id_column(master.source)
        self._columns = [*CHANGE_ORDER, *SOURCE_COLUMNS[master.source]]
        types = SOURCE_COLUMNS["source_change"]
        schema = ", ".join(f"{name} {types[name]}" for name in self._columns)
        self._ledger = Ledger(
            warehouse, f"{master.source}_changes", schema, [self._key]
        )

    def record(self, valid_df: DataFrame) -> None:
        """Record each key's latest valid ``source_change`` row if it is newer than any recorded."""
        incoming_df = latest_per_key(
            valid_df.select(*self._columns), [self._key], CHANGE_ORDER
        )
        version = struct(*CHANGE_ORDER)
        recorded_df = (
            self._ledger.about(valid_df)
            .select(self._key, version)
            .toDF("known_key", "known")
        )
        is_stale = (col("known_key") == col(self._key)) & (col("known") >= version)
        self._ledger.add(incoming_df.join(recorded_df, is_stale, "left_anti"))

    def winners(self, changes_df: DataFrame | None = None) -> DataFrame:
        """Return the latest recorded change per key, optionally only for keys in ``changes_df``."""
        recorded_df = (
            self._ledger.read()
            if changes_df is None
            else self._ledger.about(changes_df)
        )
        return latest_per_key(
            recorded_df.select(*self._columns), [self._key], CHANGE_ORDER
        )

    def rows(self, sources: Sources, changes_df: DataFrame | None = None) -> DataFrame:
        """Return the latest changes as dimension rows, enriched with current lookup values."""
        return self._master.shape(
            self._master.screen_rows(self.winners(changes_df), sources).accepted()
        )

    def unedited(self, df: DataFrame) -> DataFrame:
        """Return the dimension rows whose key has no recorded change."""
        if self._ledger.is_empty():
            return df
        return anti_join(
            df, self._ledger.read(), {self._master.table.lookup_key: self._key}
        )

    def over(self, df: DataFrame, sources: Sources) -> DataFrame:
        """Upsert the latest recorded changes into dimension rows built from a master table."""
        if self._ledger.is_empty():
            return df
        return self.unedited(df).unionByName(self.rows(sources))


def read_master_records(warehouse: Warehouse) -> DataFrame:
    """Read the rows of all five master dimensions, each with its latest ``change_id``."""
    types = SOURCE_COLUMNS["source_change"]
    null_exprs = {
        c: f"CAST(NULL AS {types[c]}) AS {c}"
        for m in MASTERS
        for c in m.own_columns[1:]
    }

    def read_dimension(master: MasterDimension) -> DataFrame:
        table = master.table
        latest_df = AppliedChanges(warehouse, master).winners()
        on = {table.lookup_key: id_column(master.source)}
        df = look_up(
            warehouse.read(table), latest_df, on, identity_mapping(["change_id"]), True
        )
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.lookup_key} AS business_key",
            f"{table.primary_key} AS surrogate_key",
            "change_id",
            *(
                c if c in master.own_columns else null_expr
                for c, null_expr in null_exprs.items()
            ),
        )

    return union_all(map(read_dimension, MASTERS))
