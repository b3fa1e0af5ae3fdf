"""Classify URLs by explicit rules, falling back to a tree of path templates learned per host.

The tree is built top-down, one path level at a time, for all hosts at once. Numbers and ids are
replaced by placeholders. Rare segments, and sibling branches whose labels do not differ
significantly, are merged into the wildcard ``*``. Merged branches form a single node on the next
level, which pools their counts. Only DataFrame functions are used, and pages are first aggregated
by normalized path (``shape``), so the cost of a large host depends only on its distinct shapes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from starmart.functions.columns import first_match
from starmart.llm.text import lower_ascii, sanitize_text
from starmart.storage.scratch import Workspace, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_HEX_ID = (
    "(?i)(?<![0-9a-z])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,})"
)
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class UrlRule(NamedTuple):
    """An allow or block rule matching ``host`` and its subdomains, with ``path`` as a prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building the template tree and scoring its templates.

    A segment with siblings and fewer than ``min_pages`` pages becomes a wildcard. Other branches
    stay separate if their share of bad labels is at least ``min_z`` standard errors from that of
    their siblings. A template's ``purity`` is its share of bad labels after adding ``smoothing``
    pseudo-counts at the corpus rate, and it is blocked at ``max_purity`` or above. Paths are split
    into at most ``levels`` segments, with the remainder kept in the last one.
    """

    min_pages: int = 5
    min_z: float = 3.0
    smoothing: float = 4.0
    max_purity: float = 0.7
    levels: int = 8


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``) as allowed or blocked.

    ``labels`` has ``url`` and the flag ``bad``. Returns ``page_id``, ``host``, ``path``, ``rule``
    (the longest match, or null), ``verdict`` (from the rule, else from the tree), ``template`` and
    ``purity``. Ties between rules of equal length go to the longer host, then to a block rule.

    A URL that is null or has no ``://`` gets an empty host and path. Templates without labels are
    allowed. Null labels are ignored, and the rest are deduplicated by URL, which is bad if any of
    its labels is. Duplicate rows and rows with null ids each get a verdict. Other columns are
    ignored, and an empty table returns no rows.
    """
    parsed_pages = materialize(pages.select("page_id", *_host_and_path()))
    url_labels = (
        labels.groupBy("url").agg(bool_or("bad").cast("int").alias("bad")).dropna()
    )
    url_labels = url_labels.select(*_host_and_path(), lit(1).alias("labelled"), "bad")
    page_counts = parsed_pages.selectExpr("host", "path", "1 AS pages")
    tree = build_template_tree(
        page_counts.unionByName(url_labels, allowMissingColumns=True), settings
    )

    scored_pages = parsed_pages.withColumn("shape", _normalize_path("path")).join(
        tree, ["host", "shape"], "left"
    )
    is_rejected = (col("labelled") > 0) & (col("purity") >= settings.max_purity)
    rule = _longest_matching_rule(rules)
    verdict = coalesce(rule["verdict"], when(is_rejected, BLOCK).otherwise(ALLOW))
    verdict_columns = rule["name"].alias("rule"), verdict.alias("verdict")
    return scored_pages.select(
        "page_id", "host", "path", *verdict_columns, "template", "purity"
    )


def build_template_tree(
    path_counts: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return ``template``, ``labelled`` and ``purity`` for each ``host`` and path ``shape``.

    ``path_counts`` has ``host``, ``path`` and the counts ``pages``, ``labelled`` and ``bad``.
    """
    with Workspace(path_counts.sparkSession) as scratch:
        shapes = _sum_counts(
            path_counts, "host", _normalize_path("path").alias("shape")
        )
        # A path starts with a slash or is empty, so skip the part before the first slash.
        segments = F.slice(split("shape", "/", settings.levels + 1), 2, settings.levels)
        shapes = scratch.materialize(
            shapes.withColumns({"segments": segments, "template": lit("")})
        )
        totals = shapes.agg(
            F.max(size("segments")), F.sum("labelled"), F.sum("bad")
        ).first()
        max_depth, labelled_count, bad_count = (total or 0 for total in totals)
        for level in range(max_depth):
            shapes = scratch.materialize(
                _extend_templates(shapes, level, settings, scratch)
            )

        prior = settings.smoothing * (bad_count + 1) / (labelled_count + 2)
        purity = try_divide(col("bad") + prior, col("labelled") + settings.smoothing)
        leaves = scratch.materialize(
            _sum_counts(shapes, "host", "template").withColumn("purity", purity)
        )
        tree = shapes.select("host", "shape", "template").join(
            leaves, ["host", "template"]
        )
        return materialize(
            tree.select("host", "shape", "template", "labelled", "purity")
        )


def _extend_templates(
    shapes: DataFrame, level: int, settings: TreeSettings, scratch: Workspace
) -> DataFrame:
    """Append each shape's segment at this level, or the wildcard, to its template."""
    node_keys = ["host", "template"]
    completed = shapes.filter(size("segments") <= level)
    active = shapes.filter(size("segments") > level).withColumn(
        "segment", get("segments", level)
    )
    branch_counts = _sum_counts(active, *node_keys, "segment")
    parent_counts = active.groupBy(*node_keys).agg(
        *(F.sum(name).alias(f"all_{name}") for name in _COUNT_COLUMNS)
    )
    # Materialize first: Spark splits a skewed join key only if the join shuffles both sides.
    parent_counts = scratch.materialize(parent_counts)

    is_rare = col("pages") < settings.min_pages
    has_siblings = expr("pages + labelled < all_pages + all_labelled")
    # The z-test needs labels on both sides. Without them, only rare segments are merged.
    z = _sibling_z_score()
    should_merge = has_siblings & when(z.isNull(), is_rare).otherwise(
        is_rare | (z < settings.min_z)
    )
    segment_names = branch_counts.join(parent_counts, node_keys).select(
        *node_keys,
        "segment",
        when(should_merge, "*").otherwise(col("segment")).alias("name"),
    )
    joined = active.join(segment_names, [*node_keys, "segment"])
    extended = joined.withColumn("template", concat("template", lit("/"), "name"))
    return extended.select(*shapes.columns).unionByName(completed)


def _sibling_z_score() -> Column:
    """Return a branch's two-proportion z-score against its siblings, or null without labels."""
    n_branch = col("labelled")
    n_siblings = col("all_labelled") - col("labelled")
    pooled_rate = col("all_bad") / col("all_labelled")
    diff = F.abs(col("bad") / n_branch - (col("all_bad") - col("bad")) / n_siblings)
    std_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_branch + 1 / n_siblings))
    return when(
        (n_branch > 0) & (n_siblings > 0),
        when(diff > 0, diff / std_error).otherwise(0.0),
    )


def _sum_counts(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    )


def _host_and_path() -> list[Column]:
    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return [lower_ascii(host).alias("host"), path.alias("path")]


def _normalize_path(path: str) -> Column:
    return regexp_replace(regexp_replace(path, _HEX_ID, "{id}"), "[0-9]+", "{n}")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule as a ``name``, ``verdict`` struct; both null if none."""

    def to_struct(name: str | None, verdict: str | None) -> Column:
        return struct(lit(name), lit(verdict)).cast(
            "struct<name: string, verdict: string>"
        )

    def matches(rule: UrlRule) -> Column:
        in_domain = concat(lit("."), "host").endswith(lower_ascii(lit(f".{rule.host}")))
        return in_domain & col("path").startswith(rule.path)

    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    sorted_rules = sorted(rules, key=precedence, reverse=True)
    cases = [
        (matches(rule), to_struct(rule.host + rule.path, rule.verdict))
        for rule in sorted_rules
    ]
    return first_match([*cases, (lit(True), to_struct(None, None))])
