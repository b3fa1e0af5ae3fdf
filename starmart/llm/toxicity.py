"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

Implements Wang and Manning, "Baselines and bigrams" (ACL 2012), with a logistic loss. Scaling a
feature by its ratio weakens the regularization of its weight, so the linear model favours the
n-grams that naive Bayes finds informative and corrects for their overlap. Each feature is the log
of an n-gram's rate in the text, so a word that appears once in a long page counts for less than a
frequent one. Character n-grams need no word list and generalize to inflected forms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    log,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.functions.columns import ColumnOrName
from starmart.llm.batches import iter_texts
from starmart.llm.text import sanitize_text
from starmart.operators.ordering import top_n_per_group
from starmart.storage.scratch import Workspace

THRESHOLD = 0.7

_SHORTEST, _LONGEST = 4, 7
_HASH_BITS = 22
_MULTIPLIER = np.uint32(0x9E3779B1)
# Rates are per thousand characters, smoothed by adding 500 characters to each text's length.
_RATE_UNIT, _RATE_PADDING = 1000, 500
_STRETCH = 1 << 20
# Critical value of the likelihood-ratio statistic at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the toxicity model.

    Training samples at most ``max_rows`` labelled documents by a hash of their id and selects at
    most ``max_features`` n-grams. ``penalty`` is the L2 regularization strength relative to the
    summed loss.
    """

    max_rows: int = 50_000
    max_features: int = 20_000
    penalty: float = 1.0
    max_iterations: int = 40


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted n-gram hashes, their ratio-scaled weights, and the intercept."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that each text is toxic, scoring it independently and in full.

        A null or empty text has no n-grams and is scored from the intercept alone. Scoring needs
        no shuffle, and memory use beyond the text itself is bounded.
        """
        ngrams = self.ngrams
        weights = self.weights
        intercept = self.intercept

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extractor = _FeatureExtractor(ngrams)
            for texts in batches:
                features = map(extractor.of, iter_texts(texts))
                margins = np.array(
                    [weights[indices] @ values for indices, values in features]
                )
                yield pa.array(np.exp(-np.logaddexp(0, -margins - intercept)))

        return toxicity(sanitize_text(text))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit the model to ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Labels other than 0 and 1, or with a null or unknown id, are ignored. Conflicting labels resolve
    to toxic. Documents are deduplicated by id, and a null text is treated as empty. If a class is
    missing or no n-gram is informative, as with empty tables, the model predicts the smoothed share
    of toxic labels, capped at 0.5. Other columns are ignored.
    """
    valid_labels = labels.where(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("double").alias("label")
    )
    with Workspace(docs.sparkSession) as scratch:
        sample = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sample = scratch.materialize(
            sample.orderBy(xxhash64("doc_id")).limit(settings.max_rows)
        )
        texts = docs.select("doc_id", sanitize_text("text").alias("text"))
        examples = texts.join(broadcast(sample), "doc_id")
        examples = top_n_per_group(examples, ["doc_id"], [xxhash64("text")], 1, "place")
        examples = scratch.materialize(examples.select("text", "label"))
        row_count, toxic_count = examples.agg(
            F.count("*"), count_if(col("label") == 1)
        ).first()

        if 0 < toxic_count < row_count:
            ngrams, ratios = _select_ngrams(examples, settings.max_features, scratch)
            if len(ngrams):
                return _fit(examples, row_count, ngrams, ratios, settings, scratch)
        prior_odds = min(1.0, (toxic_count + 1) / (row_count - toxic_count + 1))
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), math.log(prior_odds))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, with all columns unchanged."""
    return docs.where(model.score("text") < threshold)


def _select_ngrams(
    examples: DataFrame, max_features: int, scratch: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams that differ most significantly between classes, and their log ratios."""
    counts = examples.mapInArrow(
        _count_by_class, "ngram long, clean float, toxic float"
    )
    counts = counts.groupBy("ngram").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )
    counts = scratch.materialize(counts)
    clean, toxic = col("clean"), col("toxic")
    toxic_share = (
        counts.agg((F.sum(toxic) + 1) / (F.sum(clean + toxic) + 2)).first()[0] or 0.5
    )

    def divergence(count: Column, expected_share: float) -> Column:
        return zeroifnull(count * log(count / (clean + toxic) / expected_share))

    # Smooth with one pseudo-count, split by class share, so an unseen n-gram has a log ratio of 0.
    ratio = log((toxic / toxic_share + 1) / (clean / (1 - toxic_share) + 1)).alias(
        "ratio"
    )
    g_statistic = 2 * (
        divergence(toxic, toxic_share) + divergence(clean, 1 - toxic_share)
    )
    significant = counts.where(
        (g_statistic > _CHI_SQUARE_THRESHOLD) & (F.abs(ratio) > 1)
    )
    selected = (
        significant.orderBy(g_statistic.desc(), "ngram")
        .limit(max_features)
        .select("ngram", ratio)
    )
    selected = selected.toArrow().sort_by("ngram")
    return selected["ngram"].to_numpy(), selected["ratio"].to_numpy()


def _fit(
    examples: DataFrame,
    row_count: int,
    ngrams: np.ndarray,
    ratios: np.ndarray,
    settings: TrainingSettings,
    scratch: Workspace,
) -> ToxicityModel:
    schema = StructType().add("label", "double").add("features", VectorUDT())

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = _FeatureExtractor(ngrams)
        for batch in batches:
            sparse_vectors = [
                {
                    "type": 0,
                    "size": len(ngrams),
                    "indices": idx,
                    "values": values * ratios[idx],
                }
                for idx, values in map(extractor.of, iter_texts(batch["text"]))
            ]
            yield pa.record_batch(
                [batch["label"], sparse_vectors], schema=to_arrow_schema(schema)
            )

    vectors = scratch.materialize(examples.mapInArrow(vectorize, schema))
    # Standardizing the features would undo the log-count ratio scaling.
    regression = LogisticRegression(
        regParam=settings.penalty / row_count,
        standardization=False,
        maxIter=settings.max_iterations,
    )
    model = regression.fit(vectors.coalesce(math.ceil(row_count / 10_000)))
    return ToxicityModel(ngrams, model.coefficients.toArray() * ratios, model.intercept)


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes of the lowercased text in chunks of bounded size."""
    text = f" {text.lower()} ".replace("\n", " ").replace("\t", " ")
    for start in range(0, len(text), _STRETCH):
        chunk = text[start : start + _STRETCH + _LONGEST - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        hashes = code_points * _MULTIPLIER
        hash_arrays = []
        for length in range(2, _LONGEST + 1):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + code_points[length - 1 :]
            ) * _MULTIPLIER
            if length >= _SHORTEST:
                hash_arrays.append(hashes[:_STRETCH])
        yield np.concatenate(hash_arrays) >> (32 - _HASH_BITS)


def _log_rates(counts: np.ndarray, text: str) -> np.ndarray:
    return np.log1p(counts * (_RATE_UNIT / (len(text) + _RATE_PADDING)))


def _distinct_with_counts(
    chunks: Iterator[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    values, counts = np.unique(next(chunks), return_counts=True)
    for chunk in chunks:
        values, inverse = np.unique(np.r_[values, chunk], return_inverse=True)
        counts = np.bincount(inverse, np.r_[counts, np.ones(len(chunk))])
    return values, counts


def _count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, 1 << _HASH_BITS))
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), iter_texts(batch["text"])):
            ngrams, counts = _distinct_with_counts(_hash_ngrams(text))
            np.add.at(totals[int(label)], ngrams, _log_rates(counts, text))
    seen_ngrams = np.flatnonzero(totals.any(axis=0))
    clean, toxic = totals[:, seen_ngrams].astype(np.float32, order="C")
    yield pa.record_batch({"ngram": seen_ngrams, "clean": clean, "toxic": toxic})


class _FeatureExtractor:
    """Extracts the model's n-gram features from texts."""

    def __init__(self, ngrams: np.ndarray) -> None:
        self._is_used = np.zeros(1 << _HASH_BITS, bool)
        self._is_used[ngrams] = True
        self._ngrams = ngrams

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and log rates of the model's n-grams found in the text."""
        matched_hashes = (
            hashes[self._is_used.take(hashes)] for hashes in _hash_ngrams(text)
        )
        ngrams, counts = _distinct_with_counts(matched_hashes)
        return np.searchsorted(self._ngrams, ngrams), _log_rates(counts, text)
