"""Everything that a warehouse holds, under names for use in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.model.tables import TABLES
from starmart.plans.dimensions import MASTERS
from starmart.quality.audits import offending_rows
from starmart.quality.outstanding import TARGETS, outstanding
from starmart.storage.quarantine import Quarantine
from starmart.storage.warehouse import Warehouse
from starmart.streaming import alerts, summaries


def get_tables_by_name(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The eleven tables, the streams' results, the audit's findings and each source's quarantine.

    ``rejected_book`` has what each batch rejected, and ``rejected_book_changes`` the same for
    logged edits. ``outstanding_book`` has the rows that are still missing, each once.
    """
    kept_beside = {
        summaries.DAILY_SALES: summaries.daily_sales(warehouse),
        summaries.HOURLY_STATUS_COUNTS: summaries.hourly_status_counts(warehouse),
        alerts.JOB_NAME: alerts.overdue_orders(warehouse),
        "offending_rows": offending_rows(warehouse),
    }
    for source, table in TARGETS.items():
        kept_beside[f"rejected_{source}"] = Quarantine(warehouse, table, source)
    for master in MASTERS:
        changes = Quarantine(warehouse, master.table, "source_change")
        kept_beside[f"rejected_{master.source}_changes"] = changes
    return {
        **{table.name: warehouse.read(table) for table in TABLES},
        **{name: table.read() for name, table in kept_beside.items()},
        **{
            f"outstanding_{source}": outstanding(warehouse, source)
            for source in TARGETS
        },
    }


def create_views(warehouse: Warehouse) -> None:
    """Make the ``named_tables``, as they are now, temporary views of the warehouse's session."""
    for name, rows in get_tables_by_name(warehouse).items():
        rows.createOrReplaceTempView(name)
