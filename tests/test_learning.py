"""Check that the models beat simple baselines on held-out data without target leakage."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel

from starmart.jobs import JOB_GROUPS
from starmart.learning.deliveries import predict_delivery_time
from starmart.learning.demand import forecast_daily_orders
from starmart.learning.recommendations import recommend_books
from starmart.learning.returns import predict_order_return, with_customer_history
from starmart.learning.segments import customer_segments
from tests import accuracy
from tests.comparing import collect_sorted_rows
from tests.plans import assert_scalable_plan
from tests.shops import SMALL_SHOP, make_dataframe


def test_delivery_time_model_beats_median_baseline(
    spark, sample_warehouse, data_dir, tmp_path
):
    source_dir = data_dir / "sf0.01"
    model_dir = str(tmp_path / "model")
    result = predict_delivery_time(
        spark, sample_warehouse, model_dir=model_dir
    ).toPandas()
    expected = accuracy.query_to_pandas(
        "SELECT order_id, datediff('second', moment[1], moment[4]) AS actual_seconds "
        "FROM life_cycle WHERE year(day[1]) = 2025",
        source_dir,
    )
    assert len(result.merge(expected)) == len(expected) == len(result)
    assert (result.predicted_seconds > 0).all()
    assert accuracy.delivery_error_ratio(result, source_dir) < 0.65
    assert PipelineModel.load(model_dir).stages


def test_return_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    source_dir = data_dir / "sf0.1"
    result = predict_order_return(spark, str(source_dir)).toPandas()
    expected = accuracy.query_to_pandas(
        "SELECT order_id, day[6] IS NOT NULL AS returned FROM life_cycle WHERE year(day[4]) = 2025",
        source_dir,
    )
    assert len(result.merge(expected)) == len(expected) == len(result)
    assert accuracy.area_under_curve(result) > 0.65
    assert result.return_probability.mean() == pytest.approx(
        result.returned.mean(), abs=0.01
    )


def test_customer_history_counts_only_earlier_days_and_other_orders(spark):
    orders_df = make_dataframe(
        spark,
        "order_id bigint, fk_customer bigint, delivered_on date, returned_on date",
        [
            (1, 7, "2024-01-10", "2024-01-05"),
            (2, 7, "2024-01-20", "2024-01-30"),
            (3, 7, "2024-01-30", None),
            (4, 7, None, "2024-01-25"),
            (5, 8, "2024-02-01", None),
        ],
    )
    history = collect_sorted_rows(
        with_customer_history(orders_df), "order_id", "past_deliveries", "past_returns"
    )
    assert history == [(1, 0, 0), (2, 1, 1), (3, 2, 2), (5, 0, 0)]


def test_forecast_beats_per_method_mean_baseline(spark, data_dir):
    source_dir = data_dir / "sf0.1"
    result = forecast_daily_orders(spark, str(source_dir)).toPandas()
    actual_orders = accuracy.query_to_pandas(
        "SELECT method_id, fk_date AS date_sk, count(DISTINCT order_id) AS actual_orders "
        "FROM sale WHERE fk_date >= 20251001 GROUP BY ALL",
        source_dir,
    )
    assert len(result) == 92 * len(accuracy.query_to_pandas("FROM methods", source_dir))
    assert (
        len(result.merge(actual_orders))
        == len(actual_orders)
        == (result.actual_orders > 0).sum()
    )
    assert accuracy.forecast_error_ratio(result, source_dir) < 0.7


def test_orders_in_horizon_do_not_leak_into_forecast(spark, shop):
    modified_dir = shop(
        cust_order=[*SMALL_SHOP["cust_order"], (11, "2025-10-01", 50, 30, 700)],
        order_line=[*SMALL_SHOP["order_line"], (103, 11, 40, "1.00")],
    )
    baseline, modified = (
        collect_sorted_rows(forecast_daily_orders(spark, source_dir))
        for source_dir in (shop(), modified_dir)
    )
    assert (baseline[0][2], modified[0][2]) == (0, 1)
    assert [row[3] for row in modified] == pytest.approx([row[3] for row in baseline])


def test_recommendations_beat_bestseller_baseline(spark, sample_warehouse, data_dir):
    result = recommend_books(spark, sample_warehouse).toPandas()
    hits, baseline_hits = accuracy.count_recommendation_hits(
        result, data_dir / "sf0.01"
    )
    assert hits > 1.3 * baseline_hits > 130


def test_recommends_full_list_of_unpurchased_books_per_customer(spark, awkward_dir):
    result = recommend_books(spark, awkward_dir, neighbours=2).toPandas()
    train_purchases, _ = accuracy.split_purchases(awkward_dir)
    sold_books = {book for _, book in train_purchases}
    for customer in {customer for customer, _ in train_purchases}:
        candidates = {
            book for book in sold_books if (customer, book) not in train_purchases
        }
        recommendations = result[result.customer_id == customer].sort_values("place")
        assert list(recommendations.place) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert (
            set(recommendations.book_id) <= candidates
            and recommendations.book_id.is_unique
        )
        assert recommendations.score.is_monotonic_decreasing


def test_segments_are_compact_and_centroids_are_saved(
    spark, sample_warehouse, data_dir, tmp_path
):
    centroids_dir = str(tmp_path / "centres")
    result = customer_segments(
        spark, sample_warehouse, centres_dir=centroids_dir
    ).toPandas()
    expected_rfm = accuracy.query_to_pandas(
        "SELECT customer_id, DATE '2025-12-31' - max(order_date)::DATE AS recency_days, "
        "count(DISTINCT order_id) AS orders, sum(total_price) AS total_revenue "
        "FROM sale GROUP BY ALL",
        data_dir / "sf0.01",
    )
    assert len(result.merge(expected_rfm)) == len(expected_rfm) == len(result)
    converged_fraction, unexplained_variance = accuracy.segment_quality(result)
    assert converged_fraction > 0.97 and unexplained_variance < 0.4
    centroids = spark.read.parquet(centroids_dir).toPandas().sort_values("segment")
    assert list(centroids.segment) == [1, 2, 3, 4, 5]
    assert centroids.typical_total_revenue.is_monotonic_increasing


@pytest.mark.parametrize("name", JOB_GROUPS["Models"])
def test_models_handle_insufficient_training_data(spark, shop, name):
    source_dir = shop(
        cust_order=[(10, "2025-11-01", 50, 30, 700)],
        order_history=[(n, 10, n, f"2025-11-0{n}", "2025-12-01") for n in (1, 4)],
    )
    result = JOB_GROUPS["Models"][name](spark, source_dir)
    expected_count = {"recommend_books": 0, "forecast_daily_orders": 92}.get(name, 1)
    assert len(result.dropna().collect()) == expected_count
    assert_scalable_plan(result)
