"""Map-side prefiltering to reduce a text table before a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

_BITMAP_WORDS = 1 << 21


def bitmap_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df``, without shuffling it, to rows whose ``key`` may be in ``keys_df``.

    The keys are hashed into a fixed-size bitmap, which bounds the broadcast size. False positives
    increase with the number of keys, so an exact join must follow.
    """
    # Cast to the same type, since equal numbers of different types hash differently.
    keys_df = keys_df.select(col(key).try_cast(df.schema[key].dataType).alias(key))
    word_index = f"pmod(xxhash64({key}) >> 6, {_BITMAP_WORDS})"
    bit_index = f"int(xxhash64({key}) & 63)"
    bitmap = keys_df.groupBy(expr(f"{word_index} AS word"))
    bitmap = bitmap.agg(expr(f"bit_or(shiftleft(1L, {bit_index})) AS bits"))
    is_set = expr(f"word = {word_index} AND bit_get(bits, {bit_index}) = 1")
    return df.join(broadcast(bitmap), is_set, "left_semi")
