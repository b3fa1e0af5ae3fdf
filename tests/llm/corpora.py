"""Synthetic test corpora and brute-force reference implementations of shared operator logic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

# Synthetic texts covering unusual whitespace, Unicode scripts and special-token strings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS\n",
    "no\u00a0break\u2003space \u00a0 \u0085 x\x1cy \x00 z",
    "ÉCOLE école e\u0301cole İstanbul ΣΟΦΟΣ ß 漢字かな 👩\u200d👩\u200d👧 🎉",
    "it's we'LL 'tis, a.b., 12,345.67 ...  \n\n \n end ",
    "a<|endoftext|>b <|endoftext|> <|ENDOFTEXT|> <|startoftext|>",
    "ab" * 6_000,
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame, so reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_text_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a ``text`` column, using each text's index as ``doc_id``."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def prose(rng: random.Random, n_words: int) -> str:
    """Generate text from random pseudo-words that average five letters and rarely repeat."""
    syllables = [consonant + vowel for consonant in "bdgklmnrst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with pseudo-words."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = prose(rng, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def min_node_per_component(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
