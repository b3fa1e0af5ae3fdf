"""Length limits and fixed-width padding. Lengths count Unicode code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, rpad, when

from starmart.functions.columns import ColumnOrName, as_column


def longer_than(text: ColumnOrName, max_length: int) -> Column:
    """Return whether the text exceeds ``max_length``; false, not null, for null input."""
    text = as_column(text)
    return text.isNotNull() & (length(text) > max_length)


def pad_code(text: ColumnOrName, width: int) -> Column:
    """Right-pad with spaces to ``width``. Longer values stay intact so validation can flag them."""
    text = as_column(text)
    return when(length(text) < width, rpad(text, width, " ")).otherwise(text)
