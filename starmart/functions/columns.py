"""Small helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; return false if there are none."""
    return reduce(or_, conditions, lit(False))


def any_of_sql(conditions: Iterable[str]) -> Column:
    """Combine SQL predicates like ``any_of``, in a single Spark call regardless of their number."""
    return expr(" OR ".join(["false", *conditions]))


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from ordered ``(condition, value)`` pairs; null if none matches."""
    (condition, value), *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(condition, value))


def explode_records(records: Iterable[dict[str, Column]]) -> Column:
    """Build a generator expression that explodes each input row into one row per record.

    All records must have the same keys, which become the output columns.
    """
    structs = [
        struct(*(value.alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))
