"""Test the toxicity classifier on held-out documents and edge cases."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starmart.llm import toxicity
from starmart.llm.toxicity import TrainingSettings, drop_toxic, train_toxicity
from tests.llm.corpora import LABELS_SCHEMA, EDGE_CASE_TEXTS, make_text_df, prose, table

# Synthetic test data: nonsense words used as placeholders for insults.
INSULTS = ["vrexwuzz", "jyphquax", "zwyxhopf"]


def insulting(rng, n_words, ending=""):
    words = prose(rng, n_words).split()
    for index in rng.sample(range(n_words), max(3, n_words // 40)):
        words[index] = rng.choice(INSULTS) + ending
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        (prose if i % 5 else insulting)(rng, rng.randint(30, 300)) for i in range(600)
    ]
    labels = [(i, 1, int(i % 5 == 0)) for i in range(600)]
    docs_df = make_text_df(spark, [*texts, None, ""])
    labels += [
        (600, 1, 0),
        (601, 1, None),
        (None, 1, 1),
        (999, 1, 1),
        (0, 1, 0),
        labels[1],
    ]
    return train_toxicity(
        docs_df.union(docs_df),
        table(spark, labels, LABELS_SCHEMA),
        TrainingSettings(max_rows=500),
    )


def test_classifies_unseen_texts_and_inflections_at_any_length(spark, model):
    rng = random.Random(2)
    sizes = [40, 100, 400] * 20 + [200_000]
    clean = [prose(rng, size) for size in sizes]
    toxic = [insulting(rng, size, "ed").upper() for size in sizes]
    docs_df = make_text_df(spark, [*clean, *EDGE_CASE_TEXTS, *toxic]).selectExpr(
        "*", "'x' AS score"
    )
    non_toxic_rows = drop_toxic(docs_df, model).select("doc_id", "score").collect()
    assert sorted(non_toxic_rows) == [
        (i, "x") for i in range(len(clean) + len(EDGE_CASE_TEXTS))
    ]


def test_null_and_empty_texts_get_intercept_only_score(spark, model):
    scores = [
        row[0]
        for row in make_text_df(spark, [None, ""]).select(model.score("text")).collect()
    ]
    assert scores == pytest.approx([1 / (1 + np.exp(-model.intercept))] * 2)


@pytest.mark.parametrize(
    "labels", [[], [(0, 1, 1), (1, 1, 1)]], ids=["none", "one class"]
)
def test_drops_no_rows_when_training_labels_lack_a_class(spark, labels):
    docs_df = make_text_df(spark, ["some text", "more text"])
    assert (
        drop_toxic(
            docs_df, train_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
        ).count()
        == 2
    )


def test_preserves_ngrams_across_chunk_boundaries(monkeypatch):
    text = prose(random.Random(3), 100)
    expected = np.concatenate(list(toxicity._hash_ngrams(text)))
    monkeypatch.setattr(toxicity, "_STRETCH", 37)
    assert sorted(np.concatenate(list(toxicity._hash_ngrams(text)))) == sorted(expected)
