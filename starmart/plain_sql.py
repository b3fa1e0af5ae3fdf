"""Load the reference SQL implementation of each job.

The statements live in a ``sql`` directory next to the jobs and run on DuckDB, with the source
tables as views. They favour obvious correctness over performance, and the tests compare the
Spark jobs' output against them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_WAREHOUSE_TABLES_SQL_PATH = _PACKAGE_DIR / "plans" / "sql" / "warehouse_tables.sql"


def prepend_warehouse_tables(statement: str) -> str:
    """Prefix a statement with the definitions of the warehouse tables it may reference."""
    return f"{_WAREHOUSE_TABLES_SQL_PATH.read_text()}SELECT * FROM (\n{statement}\n)"


def load_sql_statement(name: str) -> str:
    """Load ``<name>.sql`` with the warehouse table definitions prepended."""
    paths = list(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"expected one {name}.sql, found {len(paths)}")
    return prepend_warehouse_tables(paths[0].read_text())
