"""Table schemas and constraints: types, nullability, length limits, defaults and keys.

Parquet does not enforce these, so loads use the specs to cast, filter and validate rows before
writing them.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is a SQL expression used when a load omits the column."""

    name: str
    type: str = "bigint"
    required: bool = True
    max_length: int | None = None
    padded: bool = False
    default: str | None = None


def text(
    name: str, max_length: int, *, required: bool = True, padded: bool = False
) -> Field:
    """Define a string column of at most ``max_length`` code points, fixed-width if ``padded``."""
    return Field(name, "string", required, max_length, padded)


@dataclass(frozen=True)
class ForeignKey:
    """Every non-null value of ``column`` must exist in ``parent_column`` of ``parent``."""

    column: str
    parent: TableSpec
    parent_column: str


def foreign_key_to(
    column: str, parent: TableSpec, parent_column: str | None = None
) -> ForeignKey:
    """Define a foreign key, referencing the parent's primary key by default."""
    return ForeignKey(column, parent, parent_column or parent.primary_key)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. The first field is the primary key.

    ``grain`` lists the business key columns that identify a row. Files are sorted by them, so
    the most common lookup column comes first. ``dated_by`` names the date key used to filter a
    fact table by period. ``accumulating`` marks an accumulating snapshot fact, whose rows are
    updated after they are inserted.
    """

    name: str
    fields: tuple[Field, ...]
    grain: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    dated_by: str | None = None
    accumulating: bool = False

    def __post_init__(self) -> None:
        referenced = {
            *self.grain,
            *(key.column for key in self.foreign_keys),
            self.dated_by,
        }
        unknown = referenced - {None, *self.columns}
        if unknown:
            raise ValueError(f"{self.name} has no column {', '.join(sorted(unknown))}")

    @property
    def primary_key(self) -> str:
        """The name of the primary key column."""
        return self.fields[0].name

    @property
    def lookup_key(self) -> str:
        """The leading business key column, which determines the table's file layout."""
        return self.grain[0]

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def length_limits(self) -> dict[str, int]:
        """The maximum length of each string column."""
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    def among(self, names: Collection[str]) -> list[str]:
        """Return this table's columns that appear in ``names``, in schema order."""
        return [column for column in self.columns if column in names]
