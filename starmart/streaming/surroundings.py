"""Batch-scoped access to the orders and dimension rows referenced by a micro-batch."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from starmart.model.period import Period
from starmart.model.spec import TableSpec
from starmart.model.tables import DIM_ADDRESS, DIM_BOOK, DIM_CUSTOMER
from starmart.operators.joins import prune_to_batch_keys, identity_mapping
from starmart.session import run_concurrently
from starmart.storage.scratch import Workspace
from starmart.storage.star import StarSchema
from starmart.storage.warehouse import Warehouse


class BatchScopedStar(StarSchema):
    """A warehouse view with the large dimensions pruned to the keys in ``batch`` and ``orders``.

    Key lookups use outer joins, in which Spark cannot broadcast the small, preserved side. Without
    pruning, every batch would shuffle the full customer, address and book dimensions.
    """

    def __init__(
        self, warehouse: Warehouse, batch: DataFrame, orders: DataFrame
    ) -> None:
        super().__init__(warehouse.spark)
        self.orders = orders
        self._warehouse = warehouse
        key_sources = {DIM_CUSTOMER: (orders, "customer_id")}
        if "book_id" in batch.columns:
            key_sources |= {
                DIM_ADDRESS: (orders, "dest_address_id"),
                DIM_BOOK: (batch, "book_id"),
            }
        read_tasks = (
            partial(warehouse.read_near, table, df, {table.lookup_key: column})
            for table, (df, column) in key_sources.items()
        )
        self._narrowed = dict(
            zip(key_sources, run_concurrently(self.spark, *read_tasks))
        )

    @property
    def calendar(self) -> Period:
        return self._warehouse.calendar

    def read(self, table: TableSpec, period: Period | None = None) -> DataFrame:
        if table in self._narrowed:
            return self._narrowed[table]
        return self._warehouse.read(table, period)


@contextmanager
def surroundings_of(
    batch: DataFrame, orders: DataFrame, warehouse: Warehouse
) -> Iterator[BatchScopedStar]:
    """Yield a ``BatchScopedStar`` for order lines or status events, valid in the ``with`` block."""
    with Workspace(warehouse.spark) as scratch:
        batch_orders = scratch.materialize(
            prune_to_batch_keys(orders, batch, identity_mapping(["order_id"]))
        )
        yield BatchScopedStar(warehouse, batch, batch_orders)
