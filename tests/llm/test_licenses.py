"""Test license detection against brute force, and SPDX expressions against hand-written cases."""

from __future__ import annotations

import random
import re

import pytest

from starmart.llm.license_expressions import (
    COPYLEFT,
    LIMITED_USE,
    PERMISSIVE,
    RESERVED,
    UNKNOWN,
    WEAK_COPYLEFT,
    evaluate_expression,
    to_postfix,
)
from starmart.llm.licenses import BASE_PHRASES, detect_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, lower_ascii, make_text_df


def collect_license_findings(spark, texts):
    return [
        row[0]
        for row in make_text_df(spark, texts).select(detect_licenses("text")).collect()
    ]


def test_base_phrase_detection_matches_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        *BASE_PHRASES,
        "GNU",
        "General",
        "public",
        "LICENSE",
        "cc",
        "by",
        "mit",
        "é",
        "x1",
    ]
    separators = [" ", "-", "\n * ", "_", "", "\u00a0", "\x7f"]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "".join(
                rng.choice(fragments) + rng.choice(separators) for _ in range(n % 30)
            )
            for n in range(300)
        ),
        "cc by " * 50_000,
    ]
    for text, actual in zip(texts, collect_license_findings(spark, texts), strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        matches = {
            start: label
            for phrase, label in BASE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        assert actual[:5] == (
            len(words),
            len(matches),
            *match_bounds,
            ",".join(sorted({*matches.values()})),
        )
        assert (
            set(matches.values()) <= set(actual.labels.split(","))
            and 0 <= actual.score <= 1
        )


def test_detects_license_notices_and_spdx_tags(spark):
    # Synthetic test data; none of these notices is the license of this file.
    tag = "SPDX-License-Identifier:"
    cases = {
        "nothing here": ("", 0),
        "All rights\nreserved.": ("proprietary", RESERVED),
        "All rights reserved. MIT License": ("mit,proprietary", PERMISSIVE),
        "Licensed under CC BY-NC 4.0.": ("cc-by,cc-by-nc", LIMITED_USE),
        f"é /* {tag} (MIT OR GPL-3.0-only) */\nAND agpl": ("gpl,mit", PERMISSIVE),
        f"{tag} MIT {tag} LGPL-2.1+ -->": ("lgpl,mit", WEAK_COPYLEFT),
        f"{tag} MIT OR\nApache License": ("apache,other", UNKNOWN),
        tag: ("other", UNKNOWN),
    }
    assert [
        (row.labels, row.score) for row in collect_license_findings(spark, cases)
    ] == list(cases.values())


def test_to_postfix_respects_precedence_and_parentheses():
    assert (
        " ".join(to_postfix("a OR b AND c WITH d OR e")) == "a b c d with and or e or"
    )
    assert " ".join(to_postfix("(a or b) and c.")) == "a b or c and"
    assert to_postfix("(" * 50_000 + "a" + ")" * 50_000) == ["a"]


@pytest.mark.parametrize(
    "expression, restriction",
    [
        ("MIT OR GPL-2.0 AND CC-BY-NC-SA-4.0", PERMISSIVE),
        ("(MIT OR GPL-2.0) AND CC-BY-NC-SA-4.0", LIMITED_USE),
        ("GPL-2.0-only WITH Classpath-exception-2.0", WEAK_COPYLEFT),
        ("GPL-2.0-only WITH Font-exception-2.0", COPYLEFT),
        ("LicenseRef-mine AND mitigated", UNKNOWN),
    ],
)
def test_expression_evaluates_to_expected_restriction(expression, restriction):
    assert evaluate_expression(expression).restriction == restriction


@pytest.mark.parametrize(
    "expression", ["", "OR MIT", "(MIT", "()", "(MIT OR ISC) WITH x"]
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate_expression(expression)
