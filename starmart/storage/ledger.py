"""Job state that persists across batches, stored in a warehouse side table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, greatest, lit, log2

from starmart.operators.joins import prune_to_batch_keys, identity_mapping
from starmart.storage.warehouse import Warehouse

ENTRY = "entry"

_KEY_RANGE = "key_range"


class Ledger:
    """An append-only state table, looked up by ``keys``, with an increasing entry number per batch.

    The table is range-partitioned on the first key, so a lookup reads only the partitions that
    cover the batch's keys.
    """

    def __init__(
        self, warehouse: Warehouse, job_name: str, schema: str, keys: Sequence[str]
    ) -> None:
        schema = f"{schema}, {ENTRY} int, {_KEY_RANGE} int"
        self._table = warehouse.side_table(
            f"ledgers/{job_name}/seen", schema, _KEY_RANGE
        )
        self._keys = list(keys)

    def is_empty(self) -> bool:
        """Return whether the ledger is empty, without scanning any data."""
        return not self._table.version().folders

    def read(self) -> DataFrame:
        """Return all rows with their ``entry`` numbers."""
        return self._table.read().drop(_KEY_RANGE)

    def since(self, entry_number: int) -> DataFrame:
        """Return the rows added after ``entry_number``, reading only files written since then."""
        *_, added_df = self._table.difference(self._table.earlier_version(entry_number))
        return added_df.filter(col(ENTRY) > entry_number).drop(_KEY_RANGE)

    def about(
        self, batch_df: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the rows matching ``batch_df`` on all key columns, or on the prefix ``keys``."""
        if self.is_empty():
            return self.read()
        join_keys = identity_mapping(keys or self._keys)
        derived_columns = {_KEY_RANGE: _key_range_partition}
        return prune_to_batch_keys(
            self._table.read(), batch_df, join_keys, derived=derived_columns
        ).drop(_KEY_RANGE)

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate ``batch_df`` by key and drop the keys already in the ledger."""
        return batch_df.dropDuplicates(self._keys).join(
            self.about(batch_df), self._keys, "left_anti"
        )

    def add(self, df: DataFrame) -> int:
        """Append ``df`` as a new entry and return the entry number."""
        self._table.merge_small_loads(self._keys)
        entry_number = self._table.version().number + 1
        df = df.withColumns(
            {
                ENTRY: lit(entry_number),
                _KEY_RANGE: _key_range_partition(col(self._keys[0])),
            }
        )
        self._table.append(df.sortWithinPartitions(_KEY_RANGE, *self._keys))
        return entry_number


def _key_range_partition(key: Column) -> Column:
    """Bucket keys into eight ranges per doubling above 2**24, so sparse ids need few partitions."""
    return ceil(8 * log2(greatest(key / 2**24, lit(1)))).cast("int")
