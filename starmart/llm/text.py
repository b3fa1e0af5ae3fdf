"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    translate,
)

from starmart.functions.columns import ColumnOrName, as_column

WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def null_safe_key(column: ColumnOrName) -> Column:
    """Build a null-safe join key by wrapping the column in a struct field named ``value``."""
    return struct(as_column(column).alias("value"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An expression inside the lambda of an array function is re-evaluated for every element, which
    makes the cost quadratic in the text length.
    """
    return transform(array(value), lambda x: func(x))[0]
