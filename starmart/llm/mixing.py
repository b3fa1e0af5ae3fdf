"""Temperature-based source mixing: sample a token budget from several sources with smoothed weights.

A source with a fraction p of the tokens gets a weight proportional to p ** exponent. An exponent
of 1 keeps the original distribution, and 0 weights all sources equally. The implementation uses
only DataFrame functions and supports any number of sources.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    pmod,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.functions.columns import ColumnOrName, as_column
from starmart.llm.text import null_safe_key, sanitize_text, words
from starmart.storage.scratch import materialize

_BISECTION_PASSES = 4
_HALVINGS_PER_PASS = 6
# Sum each source's blocks in 2 ** _RUN_BITS runs so no window partition holds an entire source.
_RUN_BITS = 12


@dataclass(frozen=True)
class MixSettings:
    """Weight smoothing and token budget settings for source mixing.

    The exponent is lowered from 1 until the entropy of the weights reaches ``target_entropy``, as a
    fraction of the uniform entropy, or until a source would exceed ``max_epochs`` epochs.
    ``budget`` is the number of tokens to sample and defaults to the corpus size. ``block_tokens``
    is the approximate number of tokens per block.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")
        if self.max_epochs <= 0 or self.block_tokens <= 0 or (self.budget or 0) < 0:
            raise ValueError("max_epochs, block_tokens and budget must be positive")


def mix_sources(
    docs: DataFrame,
    settings: MixSettings = MixSettings(),
    tokens: ColumnOrName | None = None,
) -> DataFrame:
    """Sample ``docs`` (``doc_id``, ``source``, ``text``) by source and return one row per sample.

    Each source is hash-bucketed into blocks. Every epoch reads the blocks, and the documents within
    each block, in a new permutation until the next document would exceed the source's quota. Each
    quota is therefore met to within one document, and per-document sample counts within a source
    differ by at most one. ``tokens`` is the document size and defaults to the word count.

    The output has the original row as the struct ``document``, plus ``n_tokens``, the source's
    ``weight``, ``epoch``, ``block``, ``offset`` (tokens sampled from the source before this row)
    and ``progress`` (fraction of the quota sampled before this block). Ordering by ``progress``,
    source and ``offset`` interleaves the blocks so that any long range has the target mix.

    Null is treated as a separate source. Documents with no tokens (such as null or empty text) or
    more tokens than their source's quota are never sampled. Duplicate rows and rows with a null id
    are treated as regular documents. The result is independent of partitioning, and empty input
    returns no rows.
    """
    token_count = (
        size(words(sanitize_text("text"))) if tokens is None else as_column(tokens)
    )
    key_columns = ["doc_id", "text"] if "text" in docs.columns else ["doc_id"]
    keyed_docs = docs.select(
        struct("*").alias("document"),
        null_safe_key("source").alias("source"),
        xxhash64(lit(settings.seed), *key_columns).alias("key"),
        greatest(token_count.cast("long"), lit(0)).alias("n_tokens"),
    )
    sizes = materialize(keyed_docs.drop("document"))
    totals = sizes.groupBy("source").agg(
        F.sum("n_tokens").alias("tokens"), count("*").alias("n")
    )
    quotas = source_quotas(materialize(totals.filter("tokens > 0")), settings)
    block_counts = quotas.select(
        "source", ceil((col("tokens") + col("n")) / settings.block_tokens)
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        joined = df.join(block_counts.toDF("source", "blocks"), "source")
        return joined.withColumn("block", pmod("key", "blocks"))

    # Group by a single struct key, or Spark could keep all of a source's blocks in one join task.
    blocks = assign_blocks(sizes).groupBy(struct("source", "block").alias("place"))
    blocks = blocks.agg(F.sum("n_tokens").alias("size")).select("place.*", "size")
    samples = assign_blocks(keyed_docs).join(
        _schedule_blocks(blocks, quotas, settings.seed), ["source", "block"]
    )
    block_window = Window.partitionBy("source", "block", "epoch")
    offset_in_block = _exclusive_running_sum(
        "n_tokens", block_window.orderBy(xxhash64("key", "epoch"), "n_tokens")
    )
    samples = samples.withColumn("offset", col("start") + offset_in_block)
    # Use a single predicate, or Spark would push a filter down to the scan and recount the words.
    within_quota = when(col("n_tokens") > 0, col("offset") + col("n_tokens")) <= col(
        "quota"
    )
    progress = (col("start") / col("quota")).alias("progress")
    return samples.filter(within_quota).select(
        "document", "n_tokens", "weight", "epoch", "block", "offset", progress
    )


def source_quotas(totals: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``quota`` columns to the per-source ``tokens`` totals."""
    corpus_tokens = totals.agg(F.sum("tokens")).first()[0] or 0
    budget = corpus_tokens if settings.budget is None else settings.budget
    if corpus_tokens and budget > settings.max_epochs * corpus_tokens:
        raise ValueError(
            f"{settings.max_epochs} epochs of {corpus_tokens} tokens cannot fill {budget}"
        )
    exponent = _bisect_exponent(totals, settings, budget)
    raw_weight = F.pow("tokens", exponent)
    weight = raw_weight / (totals.agg(F.sum(raw_weight)).first()[0] or 1.0)
    # The epsilon stops floating-point error from rounding an exact integer quota down.
    quota = floor(weight * budget * (1 + 1e-15))
    return totals.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect_exponent(totals: DataFrame, settings: MixSettings, budget: int) -> float:
    """Find the lowest exponent that satisfies the entropy and per-source epoch limits.

    Both values increase as the exponent decreases. One aggregation evaluates every midpoint the
    next six bisection steps could visit, so 24 steps take four small jobs.
    """
    exponent = col("exponent")
    raw_weight = F.pow("tokens", "exponent")
    entropy = log(F.sum(raw_weight)) - exponent * F.sum(
        raw_weight * log("tokens")
    ) / F.sum(raw_weight)
    peak_epochs = budget * F.max(raw_weight / col("tokens")) / F.sum(raw_weight)
    is_allowed = (peak_epochs <= settings.max_epochs) & (
        entropy <= settings.target_entropy * log(count("*")) + 1e-12
    )
    high, step = 1.0, 1.0
    for _ in range(_BISECTION_PASSES):
        step = math.ldexp(step, -_HALVINGS_PER_PASS)
        steps = totals.select(
            "tokens", expr(f"explode(sequence(1, {2**_HALVINGS_PER_PASS}))")
        )
        candidates = steps.withColumn("exponent", high - step * col("col")).groupBy(
            "exponent"
        )
        allowed = candidates.agg(is_allowed.alias("allowed")).filter(
            "allowed AND exponent >= 0"
        )
        high = min((row["exponent"] for row in allowed.collect()), default=high)
    return high


def _schedule_blocks(blocks: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Return one row per block and epoch whose ``start`` token offset is within the quota."""
    epochs = explode(expr("sequence(0, int((quota - 1) div tokens))"))
    sort_key = xxhash64(lit(seed), "source", "epoch", "block")
    block_epochs = blocks.join(quotas.filter("quota > 0"), "source").withColumn(
        "epoch", epochs
    )
    block_epochs = block_epochs.withColumns(
        {"turn": sort_key, "run": shiftright(sort_key, 64 - _RUN_BITS)}
    )
    block_epochs = materialize(block_epochs)

    run_keys = ["source", "epoch", "run"]
    run_sizes = block_epochs.groupBy(*run_keys).agg(F.sum("size").alias("size"))
    run_offset = _exclusive_running_sum(
        "size", Window.partitionBy("source", "epoch").orderBy("run")
    )
    block_epochs = block_epochs.join(
        run_sizes.select(*run_keys, run_offset.alias("before_run")), run_keys
    )
    offset_in_run = _exclusive_running_sum(
        "size", Window.partitionBy(*run_keys).orderBy("turn", "block")
    )
    start = col("epoch") * col("tokens") + col("before_run") + offset_in_run
    schedule = block_epochs.select(
        "source", "block", "epoch", "weight", "quota", start.alias("start")
    )
    return materialize(schedule.filter("start < quota"))


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return zeroifnull(F.sum(column).over(preceding_rows))
