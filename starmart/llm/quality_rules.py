"""Quality rules with cutoffs calibrated to bound the rejection rate of good documents.

Implements "Learn then Test" (Angelopoulos et al., 2021). The rules and their candidate cutoffs are
fixed in advance, so the labelled documents are a holdout set on which nothing was fitted. Each
setting (one cutoff or none per rule) is a hypothesis, tested per stratum with an exact binomial
bound. After a weighted Bonferroni correction the bound holds for all accepted settings
simultaneously, so the best one can be selected without invalidating it.

Half of the weight goes to the settings that tighten all rules together. Each of these rejects
everything the less strict ones do, so they form a fixed sequence and count as a single test. This
halves the number of labels a stratum needs before any cutoff can be certified.

The implementation uses only DataFrame functions and never shuffles text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    max_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.functions.columns import ColumnOrName, any_of
from starmart.llm.prefilter import bitmap_prefilter
from starmart.llm.text import WORD, evaluate_once, null_safe_key, sanitize_text, words
from starmart.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_SYMBOL = "[#*$%&|<>]"
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ``signal`` (SQL over ``COUNT_COLUMNS``) exceeds the chosen cutoff."""

    name: str
    signal: str
    cutoffs: tuple[float, ...]


RULES = (
    Rule("symbols", "n_symbols / n_words", (0.1, 0.2, 0.5, 1.0)),
    Rule("duplicate_lines", "n_dup_lines / n_lines", (0.2, 0.3, 0.5)),
    Rule("repeated_words", "n_repeat_words / n_words", (0.2, 0.3, 0.4)),
    # The factor by which the mean word length is above or below five characters.
    Rule("word_length", "exp(abs(ln(word_chars / n_words / 5)))", (1.5, 2.0, 3.0)),
)


@dataclass(frozen=True)
class RiskBound:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``risk``.

    The bound applies to documents that pass the base rules, and assumes the labelled ones are a
    random sample of their stratum.
    """

    risk: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.risk < 1 and 0 < self.confidence < 1):
            raise ValueError("risk and confidence must lie between 0 and 1")


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: ColumnOrName = "lang",
    risk_bound: RiskBound = RiskBound(),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Evaluate the quality of each row of ``docs`` using its ``doc_id``, ``text`` and stratum.

    Returns ``doc_id``, ``COUNT_COLUMNS``, ``base_failed`` (under 50 words, or over half of them in
    repeated trigrams), ``kept``, ``broken_rules``, ``stratum`` and ``text_hash``. ``labels`` has
    ``doc_id`` and ``quality`` (1 for good, 0 for bad).

    Null or empty text has no words and fails the base rules; long text is never truncated. Null is
    treated as a separate stratum, and a stratum with too few labels for the risk bound uses only
    the base rules. Duplicate rows each get a result but are deduplicated for calibration. Null
    labels are ignored, and conflicting labels resolve to good. Other columns are ignored, and
    empty input returns no rows.
    """
    metrics = materialize(_with_quality_metrics(_with_row_identity(docs, stratum)))
    cutoffs = _calibrated_cutoffs(metrics, labels, risk_bound, rules)
    return _apply_quality_rules(metrics, cutoffs, rules).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "broken_rules",
        col("stratum.value").alias("stratum"),
        "text_hash",
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: ColumnOrName = "lang",
    risk_bound: RiskBound = RiskBound(),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged.

    Cutoffs are first calibrated on the labelled documents. Each text is then evaluated in the task
    that reads it, since joining the results back would shuffle the entire corpus.
    """
    labelled = bitmap_prefilter(_with_row_identity(docs, stratum), labels, "doc_id")
    cutoffs = _calibrated_cutoffs(
        _with_quality_metrics(labelled), labels, risk_bound, rules
    )
    df = docs.select(
        null_safe_key(stratum).alias("stratum"), "text", struct("*").alias("document")
    )
    return (
        _apply_quality_rules(_with_quality_metrics(df), cutoffs, rules)
        .filter("kept")
        .select("document.*")
    )


def _with_row_identity(docs: DataFrame, stratum: ColumnOrName) -> DataFrame:
    """Select ``text`` and the columns that identify a row even if its id is null or duplicated."""
    text_hash = xxhash64("text").alias("text_hash")
    return docs.select(
        "doc_id", null_safe_key(stratum).alias("stratum"), text_hash, "text"
    )


def _with_quality_metrics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``COUNT_COLUMNS`` and ``base_failed``."""
    # Use a generator, or Spark would recompute the counts for each reference in a later filter.
    counts = inline(array(text_counts(sanitize_text("text"))))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    too_short = col("n_words") < MIN_WORDS
    metrics = df.select("*", counts).drop("text")
    return metrics.withColumn("base_failed", too_short | too_repetitive)


def _calibrated_cutoffs(
    metrics: DataFrame, labels: DataFrame, risk_bound: RiskBound, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per stratum with enough labels, materialized so Spark knows it is small."""
    valid_labels = labels.filter(col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good")
    )
    holdout = metrics.filter("NOT base_failed").distinct().join(doc_labels, "doc_id")
    return materialize(
        calibrate_cutoffs(holdout, risk_bound, rules).select("stratum", "cutoffs")
    )


def _apply_quality_rules(
    metrics: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    violations = array(*(when(_violates_rule(rule), rule.name) for rule in rules))
    violations = when(col("base_failed"), array()).otherwise(array_compact(violations))
    evaluated = metrics.join(cutoffs, "stratum", "left").withColumn(
        "broken_rules", violations
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("broken_rules") == 0)
    )


def text_counts(text: Column) -> Column:
    """Return a struct of ``COUNT_COLUMNS`` for non-null text."""

    def build_counts(parts: Column) -> Column:
        lines = parts["lines"]
        values = (
            size(parts["words"]),
            length(array_join(parts["words"], "")),
            regexp_count(text, lit(_SYMBOL)),
            size(lines) - size(array_distinct(lines)),
            evaluate_once(parts["words"], _count_repeated_words),
            size(lines),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            )
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return evaluate_once(
        struct(words(text).alias("words"), non_blank_lines.alias("lines")), build_counts
    )


def _count_repeated_words(found: Column) -> Column:
    """Count the words in ``found`` that belong to a trigram occurring more than once.

    Trigrams are compared by 64-bit hash. Sorting makes duplicates adjacent, so the cost is
    O(n log n) in the text length.
    """
    starts = sequence(lit(0), size(found) - _NGRAM_SIZE)
    ngram_hashes = transform(
        starts, lambda i: xxhash64(*(found[i + k] for k in range(_NGRAM_SIZE)))
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            neighbours = (get(sorted_ngrams, i + offset)["hash"] for offset in (-1, 1))
            return any_of(ngram["hash"] == neighbour for neighbour in neighbours)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        newly_covered = transform(
            duplicate_starts,
            lambda start, i: least(
                start - get(duplicate_starts, i - 1), lit(_NGRAM_SIZE)
            ),
        )
        return aggregate(newly_covered, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        total = evaluate_once(
            evaluate_once(sort_array(ngrams), find_duplicate_starts),
            count_covered_words,
        )
        return when(size(array_distinct(hashes)) < size(hashes), total).otherwise(0)

    return when(
        size(found) > _NGRAM_SIZE, evaluate_once(ngram_hashes, count_from_hashes)
    ).otherwise(0)


def _violates_rule(rule: Rule) -> Column:
    return expr(rule.signal) > col("cutoffs")[rule.name]


def calibrate_cutoffs(
    holdout: DataFrame,
    risk_bound: RiskBound = RiskBound(),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Calibrate ``cutoffs`` per ``stratum`` from rows with ``COUNT_COLUMNS`` and a ``good`` flag.

    Among settings that satisfy the risk bound, selects the one with the fewest misclassifications,
    preferring the least strict on ties. An infinite cutoff disables its rule, and strata with no
    certified setting are omitted. ``n_good``, ``good_rejected`` and ``bad_rejected`` are counts on
    the holdout set.
    """
    grids = {rule.name: [*sorted(map(float, rule.cutoffs)), math.inf] for rule in rules}
    # Pre-aggregate documents that exceed the same cutoffs, since every setting treats them alike.
    exceeded = [
        sum((expr(rule.signal) > cutoff).cast("int") for cutoff in rule.cutoffs).alias(
            rule.name
        )
        for rule in rules
    ]
    buckets = holdout.groupBy("stratum", struct(*exceeded).alias("exceeded"))
    buckets = materialize(
        buckets.agg(count_if("good").alias("n_good"), count("*").alias("n"))
    )
    strata = buckets.groupBy("stratum").agg(F.sum("n_good").alias("n_good"))

    n_settings, grid_indices = 1, {}
    for name, grid in grids.items():
        grid_indices[name] = expr(f"int(setting div {n_settings} % {len(grid)})")
        n_settings *= len(grid)
    is_rejected = any_of(
        col("exceeded")[name] > index for name, index in grid_indices.items()
    )
    candidates = buckets.withColumn(
        "setting", explode(sequence(lit(0), lit(n_settings - 1)))
    )
    outcomes = candidates.groupBy("stratum", "setting").agg(
        F.sum(when(is_rejected, col("n_good")).otherwise(0)).alias("good_rejected"),
        F.sum(when(is_rejected, col("n") - col("n_good")).otherwise(0)).alias(
            "bad_rejected"
        ),
    )

    def filter_certified(df: DataFrame, alpha: float) -> DataFrame:
        with_limits = df.join(
            max_allowed_rejections(strata, risk_bound.risk, alpha), "stratum"
        )
        return with_limits.filter("good_rejected <= tolerated")

    steps = range(1, max(map(len, grids.values())) + 1)
    sequence_indices = (
        [max(0, len(grid) - step) for grid in grids.values()] for step in steps
    )
    fixed_sequence = outcomes.filter(
        any_of(
            array(*grid_indices.values()) == lit(indices)
            for indices in sequence_indices
        )
    )
    half_alpha = (1 - risk_bound.confidence) / (2 * max(1, strata.count()))
    certified = filter_certified(fixed_sequence, half_alpha).union(
        filter_certified(outcomes, half_alpha / n_settings)
    )
    cutoffs = struct(
        *(lit(grids[name])[index].alias(name) for name, index in grid_indices.items())
    )
    choice = struct(cutoffs.alias("cutoffs"), "n_good", "good_rejected", "bad_rejected")
    rank_key = struct(
        expr("bad_rejected - good_rejected"), sum(grid_indices.values()), "setting"
    )
    best = certified.groupBy("stratum").agg(max_by(choice, rank_key).alias("choice"))
    return best.select("stratum", "choice.*")


def max_allowed_rejections(strata: DataFrame, risk: float, alpha: float) -> DataFrame:
    """Return the largest k per ``stratum`` with P(Binomial(``n_good``, risk) <= k) <= alpha.

    With at most k rejections, the Clopper-Pearson upper bound on the rate stays within ``risk``.
    Probabilities are computed from the ratio of consecutive terms. Terms too small to affect a
    double-precision sum are not generated, so each stratum needs O(sqrt(n)) rows.
    """
    n, k = col("n_good"), col("k")
    margin = 15 * sqrt(n * risk * (1 - risk)) + 100
    min_k = greatest(floor(n * risk - margin), lit(0))
    max_k = ceil(n * risk + margin)
    terms = strata.withColumn("k", explode(sequence(min_k, least(max_k, n))))

    stratum_window = Window.partitionBy("stratum")
    running_window = stratum_window.orderBy("k")
    log_ratio = when(k > 0, log((n - k + 1) / k * (risk / (1 - risk)))).otherwise(0.0)
    terms = terms.withColumn("log_mass", F.sum(log_ratio).over(running_window))
    terms = terms.withColumn(
        "mass", exp(col("log_mass") - F.max("log_mass").over(stratum_window))
    )
    terms = terms.withColumn(
        "p_value",
        F.sum("mass").over(running_window) / F.sum("mass").over(stratum_window),
    )
    accepted = terms.filter(col("p_value") <= alpha)
    return accepted.groupBy("stratum", "n_good").agg(F.max("k").alias("tolerated"))
