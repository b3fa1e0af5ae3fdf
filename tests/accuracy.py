"""Evaluate models and estimates against ground truth, independently of Spark."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd

from starmart.plain_sql import prepend_warehouse_tables
from tests.comparing import run_sql


def query_to_pandas(statement: str, source_dir: str | Path) -> pd.DataFrame:
    """Run a SQL statement against warehouse tables derived from the extracts in ``source_dir``."""
    return run_sql(prepend_warehouse_tables(statement), source_dir).to_pandas()


def delivery_error_ratio(result: pd.DataFrame, source_dir: Path) -> float:
    """Return the mean absolute error relative to always predicting the median training duration."""
    median = query_to_pandas(
        "SELECT median(datediff('second', moment[1], moment[4])) FROM life_cycle "
        "WHERE day[1] < '2025-01-01' AND day[4] < '2025-01-01'",
        source_dir,
    ).iloc[0, 0]
    delivered = result.dropna()
    mae = (delivered.predicted_seconds - delivered.actual_seconds).abs().mean()
    return mae / (median - delivered.actual_seconds).abs().mean()


def area_under_curve(result: pd.DataFrame) -> float:
    """Return the ROC AUC: the probability that a returned order outscores a non-returned one."""
    n_positive = result.returned.sum()
    n_negative = (~result.returned).sum()
    rank_sum = result.return_probability.rank()[result.returned].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


def forecast_error_ratio(result: pd.DataFrame, source_dir: Path) -> float:
    """Return the absolute error relative to forecasting each method's daily training mean."""
    means = query_to_pandas(
        "SELECT method_id, count(DISTINCT order_id) / (DATE '2025-10-01' - DATE '2022-01-01') "
        "AS mean FROM sale WHERE order_date < '2025-10-01' GROUP BY ALL",
        source_dir,
    )
    baseline = result.method_id.map(means.set_index("method_id")["mean"]).fillna(0)
    error = (result.forecast_orders - result.actual_orders).abs().sum()
    return error / (baseline - result.actual_orders).abs().sum()


def split_purchases(
    source_dir: str | Path,
) -> tuple[set[tuple[int, int]], set[tuple[int, int]]]:
    """Split (customer, book) purchases into train and test sets at the recommender's cutoff."""
    pairs = query_to_pandas(
        "SELECT DISTINCT customer_id, book_id, order_date < '2025-07-01' AS early FROM sale",
        source_dir,
    )
    train = pairs[pairs.early]
    test = pairs[~pairs.early]
    return set(zip(train.customer_id, train.book_id)), set(
        zip(test.customer_id, test.book_id)
    )


def count_recommendation_hits(
    result: pd.DataFrame, source_dir: Path
) -> tuple[int, int]:
    """Count test-set hits for the recommendations and for a top-10 popularity baseline."""
    train, test = split_purchases(source_dir)
    buyer_counts = pd.Series([book for _, book in train]).value_counts()
    popular_books = sorted(
        buyer_counts.index, key=lambda book: (-buyer_counts[book], book)
    )
    baseline = set()
    for customer in {customer for customer, _ in train}:
        candidates = (
            (customer, book) for book in popular_books if (customer, book) not in train
        )
        baseline.update(pair for pair, _ in zip(candidates, range(10)))
    return len(test & set(zip(result.customer_id, result.book_id))), len(
        test & baseline
    )


def segment_quality(result: pd.DataFrame) -> tuple[float, float]:
    """Return the share of customers nearest their own centroid and the unexplained variance ratio."""
    features = result[["recency_days", "orders", "total_revenue"]].astype(float)
    log_features = np.log1p(features.clip(lower=0))
    scaled = ((log_features - log_features.mean()) / log_features.std(ddof=0)).fillna(0)
    own_sq_dist = (
        (scaled - scaled.groupby(result.segment).transform("mean")) ** 2
    ).sum(axis=1)
    centroids = scaled.groupby(result.segment).mean().to_numpy()
    min_sq_dist = np.min(
        [((scaled - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=0
    )
    return (own_sq_dist <= min_sq_dist + 1e-12).mean(), own_sq_dist.sum() / (
        scaled**2
    ).to_numpy().sum()
