"""Test temperature-based source mixing: exponent selection, quotas and sampling order."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from starmart.llm.mixing import MixSettings, mix_sources, source_quotas
from tests.llm.corpora import table

TOTALS = {"hot": 900_000, "middle": 90_000, "small": 9_000, "tiny": 1_000}


def collect_quotas(spark, settings, totals=TOTALS):
    quotas_df = source_quotas(
        table(spark, totals.items(), "source string, tokens long"), settings
    )
    return {row.source: row for row in quotas_df.collect()}


def test_exponent_meets_target_entropy(spark):
    quotas = collect_quotas(spark, MixSettings(target_entropy=0.8, max_epochs=1000))
    entropy = -sum(row.weight * math.log(row.weight) for row in quotas.values())
    assert entropy == pytest.approx(0.8 * math.log(4), abs=1e-6)
    hot, middle = quotas["hot"], quotas["middle"]
    assert hot.weight / middle.weight == pytest.approx(10**hot.exponent)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    assert collect_quotas(spark, MixSettings(target_entropy=1, max_epochs=3))[
        "tiny"
    ].quota in (2999, 3000)
    with pytest.raises(ValueError, match="cannot fill"):
        collect_quotas(spark, MixSettings(max_epochs=2, budget=2_000_001))


def test_exponent_stays_between_zero_and_one(spark):
    balanced_quotas = collect_quotas(
        spark, MixSettings(), {"a": 1001, "b": 999, "c": 1003}
    )
    assert all(
        row.exponent == 1 and row.quota == row.tokens
        for row in balanced_quotas.values()
    )
    (single_source,) = collect_quotas(spark, MixSettings(), {"a": 77}).values()
    assert (single_source.exponent, single_source.quota) == (0, 77)


def test_sampling_fills_quotas_evenly_and_interleaves_sources(spark, spread):
    rng = random.Random(1)
    sources = ["hot"] * 3000 + ["middle"] * 600 + [None] * 200
    rows = [
        (doc_id, source, rng.randint(1, 40)) for doc_id, source in enumerate(sources)
    ]
    settings = MixSettings(block_tokens=200)
    schema = "doc_id long, source string, size long"
    sampled = mix_sources(table(spark, rows, schema), settings, "size").collect()
    repartitioned = mix_sources(
        table(spread, rows[::-1], schema).repartition(5), settings, "size"
    ).collect()
    assert {(r.document, r.offset) for r in sampled} == {
        (r.document, r.offset) for r in repartitioned
    }

    budget = sum(size for _, _, size in rows)
    by_source = defaultdict(list)
    for row in sorted(sampled, key=lambda row: row.offset):
        by_source[row.document.source].append(row)
    for source, samples in by_source.items():
        end_offsets = list(accumulate(row.n_tokens for row in samples))
        assert [row.offset for row in samples] == [0, *end_offsets[:-1]]
        assert 0 <= samples[0].weight * budget - end_offsets[-1] < 41
        counts_by_id = Counter(row.document.doc_id for row in samples)
        counts = [
            counts_by_id[doc_id]
            for doc_id, doc_source, _ in rows
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1 and max(counts) <= settings.max_epochs
        first_quarter_tokens = sum(
            row.n_tokens for row in samples if row.progress < 0.25
        )
        assert first_quarter_tokens == pytest.approx(end_offsets[-1] / 4, rel=0.15)
    first_epoch, second_epoch = (
        [r.document for r in by_source[None] if r.epoch == e] for e in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_edge_case_rows_are_sampled_unchanged(spark):
    valid_rows = [
        (1, "a b", None, "x"),
        (1, "a b", None, "x"),
        (None, "c " * 200_000, None, None),
    ]
    blank_rows = [(2, None, None, "y"), (3, " ", "blank", "z")]
    schema = "doc_id long, text string, source string, epoch string"
    docs_df = table(spark, valid_rows + blank_rows, schema)
    assert Counter(row.document for row in mix_sources(docs_df).collect()) == Counter(
        valid_rows
    )
