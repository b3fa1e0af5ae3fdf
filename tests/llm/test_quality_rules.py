"""Test quality counts against brute force, and the false rejection bound on unlabelled data."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest

from starmart.llm.quality_rules import (
    COUNT_COLUMNS,
    RiskBound,
    calibrate_cutoffs,
    drop_low_quality,
    evaluate_quality,
    max_allowed_rejections,
)
from starmart.storage.scratch import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    table,
    split_words,
)
from tests.plans import get_physical_plan


def compute_reference_counts(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_indices),
        len(lines),
    )


def make_text_with_symbols(rng, symbol_rate):
    return " ".join(
        word + "#" * (rng.random() < symbol_rate) for word in prose(rng, 100).split()
    )


def test_counts_and_base_rules_match_brute_force(spark):
    rng = random.Random(1)
    passage = prose(rng, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a a a", "a a a a", "x\n \nx\n \nx \n\nx\r", "<a> & $5 | 100% *#"),
        *(prose(rng, n) for n in (49, 50)),
        *(f"{passage} {prose(rng, n)} {passage}" for n in (49, 50)),
        *("".join(rng.choices("ab  \n", k=rng.randint(0, 200))) for _ in range(100)),
        " ".join(rng.choices([f"w{n}" for n in range(60)], k=100_000)),
    ]
    docs_df = table(
        spark, [(i, text, None, None) for i, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    rows = sorted(evaluate_quality(docs_df, table(spark, [], LABELS_SCHEMA)).collect())
    for row, text in zip(rows, texts, strict=True):
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_reference_counts(
            text
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept != row.base_failed


def test_false_rejection_rate_is_bounded_per_stratum(spark):
    rng = random.Random(2)
    # (stratum, is good, range of per-word symbol rates, document count, labelled count)
    group_specs = [
        (None, True, (0, 0.02), 800, 400),
        (None, False, (0.3, 0.4), 100, 50),
        ("code", True, (0, 0.4), 800, 400),
        ("code", False, (0.3, 1), 1600, 800),
        ("few labels", True, (0, 0), 40, 20),
        ("few labels", False, (0.9, 1), 40, 20),
    ]
    docs, labels, doc_groups = [], [], []
    for stratum, is_good, rate_range, n_docs, n_labelled in group_specs:
        labels += [(len(docs) + i, int(is_good), 0) for i in range(n_labelled)]
        for _ in range(n_docs):
            docs.append(
                (
                    len(docs),
                    make_text_with_symbols(rng, rng.uniform(*rate_range)),
                    stratum,
                    "s",
                )
            )
        doc_groups += [None] * n_labelled + [(stratum, is_good)] * (n_docs - n_labelled)
    quality_df = evaluate_quality(
        table(spark, docs, DOCUMENTS_SCHEMA), table(spark, labels, LABELS_SCHEMA)
    )
    rejected = Counter(
        doc_groups[row.doc_id] for row in quality_df.filter("NOT kept").collect()
    )
    assert rejected[None, True] == 0 and rejected[None, False] == 50
    # A 0.2 cutoff would minimize errors in the "code" stratum but reject half its good documents.
    assert rejected["code", True] <= 0.05 * 400 and rejected["code", False] > 500
    assert rejected["few labels", True] == rejected["few labels", False] == 0


@pytest.mark.parametrize("confidence, enough", [(0.95, 86), (0.99, 117)])
def test_calibrates_cutoffs_once_stratum_reaches_min_sample_size(
    spark, confidence, enough
):
    # Divide alpha by 4: there are two strata, and the cutoff sequence gets half the weight in each.
    assert 0.95**enough <= (1 - confidence) / 4 < 0.95 ** (enough - 1)
    good_row = (True, 100, 500, 0, 0, 0, 1)
    bad_row = (False, 100, 500, 70, 0, 0, 1)
    rows = [
        (n, *counts)
        for n in (enough - 1, enough)
        for counts in [good_row] * n + [bad_row] * 10
    ]
    schema = f"stratum int, good boolean, {', '.join(f'{name} long' for name in COUNT_COLUMNS)}"
    (result,) = calibrate_cutoffs(
        table(spark, rows, schema), RiskBound(confidence=confidence)
    ).collect()
    assert (result.stratum, result.good_rejected, result.bad_rejected) == (
        enough,
        0,
        10,
    )
    assert result.cutoffs == (0.5, 0.3, 0.3, 2.0)


@pytest.mark.parametrize("level", [1e-5, 0.05])
def test_max_allowed_rejections_matches_exact_binomial_quantiles(spark, level):
    def binomial_quantile(n):
        steps = range(n // 10)
        scaled_pmf = accumulate(
            steps, lambda mass, k: mass * (n - k) // (19 * k + 19), initial=19**n
        )
        scaled_alpha = math.floor(Fraction(level) * 20**n)
        return sum(total <= scaled_alpha for total in accumulate(scaled_pmf)) - 1

    sizes = [0, 1, 58, 59, 224, 225, 1000, 20_000]
    strata_df = table(spark, zip(sizes, sizes), "stratum long, n_good long")
    actual_df = max_allowed_rejections(strata_df, 0.05, level).select(
        "n_good", "tolerated"
    )
    assert dict(actual_df.collect()) == {
        n: k for n in sizes if (k := binomial_quantile(n)) >= 0
    }


def test_filter_preserves_rows_with_edge_case_ids_labels_and_columns(spark):
    text = prose(random.Random(3), 80)
    valid_rows = [
        (1, text, "en", 7, "k"),
        (1, text, "en", 7, "k"),
        (None, text, None, None, None),
    ]
    low_quality_rows = [(1, "short", "en", 99, "k"), (None, None, None, None, None)]
    schema = "doc_id long, text string, lang string, n_words int, key string"
    labels_df = table(
        spark, [(1, 1, 0), (1, 0, 0), (None, 1, 0), (2, None, None)], LABELS_SCHEMA
    )
    filtered_df = drop_low_quality(
        table(spark, valid_rows + low_quality_rows, schema), labels_df
    )
    assert Counter(filtered_df.collect()) == Counter(valid_rows)


def test_filter_applies_cutoffs_in_one_pass_when_most_rows_are_dropped(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    rng = random.Random(4)
    texts = [
        *(make_text_with_symbols(rng, 0 if i % 5 else 0.9) for i in range(400)),
        *["short"] * 20_000,
    ]
    rows = [(i, text, None, "clash") for i, text in enumerate(texts)]
    docs_df = materialize(
        table(session, rows, "doc_id long, text string, lang string, word string")
    )
    labels_df = table(
        session, [(i, min(i % 5, 1)) for i in range(200)], "doc_id int, quality int"
    )

    filtered_df = drop_low_quality(docs_df, labels_df)
    plan = get_physical_plan(filtered_df)
    assert "hashpartitioning" not in plan and plan.count("Generate") == 1
    assert sorted(filtered_df.collect()) == [row for row in rows[:400] if row[0] % 5]
