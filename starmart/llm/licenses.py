"""Detect license notices and SPDX tags with a single Aho-Corasick pass over normalized text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from string import ascii_letters, digits

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from starmart.functions.columns import ColumnOrName
from starmart.llm.batches import iter_texts
from starmart.llm.license_expressions import (
    RESTRICTION_SCORES,
    UNKNOWN,
    LicenseTerms,
    evaluate_expression,
)
from starmart.llm.text import sanitize_text

# The four most common notices and their labels. Their word positions are also reported.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Additional license names and characteristic opening phrases of license texts.
NOTICE_PHRASES = {
    "gnu gpl": "gpl",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache org licenses": "apache",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}

_SPDX_TAG = "spdx license identifier"

_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_base": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "base_labels": pa.string(),
        "labels": pa.string(),
        "score": pa.float64(),
        "n_tags": pa.int64(),
    }
)

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in ascii_letters + digits else ord(" ")
    for byte in range(256)
).lower()


def detect_licenses(text: ColumnOrName) -> Column:
    """Return a struct column describing the licenses detected in the text.

    Words are runs of ASCII letters, digits and non-ASCII characters, so punctuation, comment
    markers and line breaks inside a notice do not prevent a match. The fields are:

    - ``n_words``: the word count.
    - ``n_base`` and ``base_labels``: the number of ``BASE_PHRASES`` matches and their labels.
    - ``first_word`` and ``last_word``: the zero-based word positions at which the first and last
      of those matches start, or null if there are none.
    - ``n_tags``: the number of SPDX tags.
    - ``labels``: the base labels plus those of other notices and SPDX tags. Labels are distinct,
      sorted and comma-separated. A malformed or unknown expression maps to ``other``.
    - ``score``: from 0 (nothing found) to 1 (all rights reserved), the highest restriction score
      among the tags, or among the notices if there are no tags. "All rights reserved" counts only
      if no license is found, because many license texts also start with it.

    Null text is treated as empty, with no words or labels. Each row is scanned independently and
    in full, in linear time and without a shuffle.
    """

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_licenses(texts: pa.Array) -> pa.Array:
        automaton = _build_automaton()
        return pa.array(
            [_scan(automaton, raw) for raw in iter_texts(texts)], _FINDINGS_TYPE
        )

    return scan_licenses(sanitize_text(text).cast("binary"))


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *NOTICE_PHRASES, _SPDX_TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def _scan(automaton: ahocorasick.Automaton, raw: bytes) -> dict:
    normalized = raw.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    search_text = b" ".join([b"", *words, b""]).decode("latin-1")

    base_starts, tag_starts, phrases = [], [], set()
    words_read = position = 0
    for end, phrase in automaton.iter(search_text):
        words_read = words_read + search_text.count(" ", position, end)
        position = end
        start = words_read - phrase.count(" ") - 1
        phrases.add(phrase)
        if phrase in BASE_PHRASES:
            base_starts.append(start)
        elif phrase == _SPDX_TAG:
            tag_starts.append(start)

    base_labels = {BASE_PHRASES[phrase] for phrase in phrases & BASE_PHRASES.keys()}
    notice_labels = base_labels | {
        NOTICE_PHRASES[phrase] for phrase in phrases & NOTICE_PHRASES.keys()
    }
    tags = list(_parse_spdx_tags(raw, normalized, tag_starts)) if tag_starts else []
    effective_labels = notice_labels - {"proprietary"} or notice_labels
    scores = [tag.restriction for tag in tags] or [
        RESTRICTION_SCORES[label] for label in effective_labels
    ]
    return {
        "n_words": len(words),
        "n_base": len(base_starts),
        "first_word": min(base_starts, default=None),
        "last_word": max(base_starts, default=None),
        "base_labels": ",".join(sorted(base_labels)),
        "labels": ",".join(sorted(notice_labels.union(*(tag.labels for tag in tags)))),
        "score": max(scores, default=0.0),
        "n_tags": len(tags),
    }


def _parse_spdx_tags(
    raw: bytes, normalized: bytes, tag_starts: list[int]
) -> Iterator[LicenseTerms]:
    """Evaluate the expression after each SPDX tag, up to the end of the line or the next tag."""
    word_mask = np.frombuffer(normalized, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
    word_starts = np.r_[boundaries[::2], len(raw)]
    word_ends = boundaries[1::2]
    for tag_start, next_tag_start in pairwise([*tag_starts, len(word_ends)]):
        expression = raw[
            word_ends[tag_start + _SPDX_TAG.count(" ")] : word_starts[next_tag_start]
        ]
        try:
            yield evaluate_expression(expression.decode("latin-1").lstrip(" \t:=\"'"))
        except ValueError:
            yield LicenseTerms(frozenset(["other"]), UNKNOWN)
