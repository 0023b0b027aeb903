"""Tests that each model beats its baseline on held-out data without data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests import shops
from tests.comparing import assert_rows_equal, collect_rows, run_sql
from tests.shops import DEC, NOV, feed_review
from tillhouse.learning.demand import forecast_category_demand
from tillhouse.learning.recommender import detect_communities, recommend_products
from tillhouse.learning.repeat_purchase import predict_repeat_purchase
from tillhouse.learning.results import get_latest_run
from tillhouse.learning.review_rating import predict_review_rating
from tillhouse.learning.segments import segment_customers

LATER = datetime(2025, 9, 10)


def write_shop_from_purchases(path, purchases):
    """Write a shop dataset with one single-line order per (user, timestamp, product) tuple."""
    return shops.write_shop(
        path,
        oltp_products=[shops.product(n, str(n), category_id=n % 2) for n in range(20)],
        oltp_orders=[
            shops.order(n, user, ts, "5") for n, (user, ts, _) in enumerate(purchases)
        ],
        oltp_order_details=shops.lines(
            *((n, product, 1) for n, (_, _, product) in enumerate(purchases))
        ),
    )


def test_recommendations_beat_popularity_baseline(spark, sample_shop, target):
    _, purchases = run_sql(
        sample_shop,
        """SELECT DISTINCT user_id, product_id, created_at < DATE '2025-07-01'
           FROM oltp_orders JOIN oltp_order_details USING (order_id) WHERE created_at IS NOT NULL""",
    )
    history = defaultdict(set)
    holdout = {(user, product) for user, product, is_train in purchases if not is_train}
    for user, product, _ in filter(lambda purchase: purchase[2], purchases):
        history[user].add(product)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        (user, product) in holdout
        for user in history
        for product in [p for p in popular if p not in history[user]][:10]
    )

    recommendations = defaultdict(list)
    for user, *recommendation in sorted(
        collect_rows(recommend_products(spark, sample_shop, target))
    ):
        recommendations[user].append(recommendation)
    assert recommendations.keys() == history.keys()
    for user, rows in recommendations.items():
        ranks, products, scores = map(list, zip(*rows))
        assert ranks == list(range(1, 11)) and scores == sorted(scores, reverse=True)
        assert len(set(products) & (buyer_counts.keys() - history[user])) == 10
    hits = sum(
        (user, product) in holdout
        for user, rows in recommendations.items()
        for _, product, _ in rows
    )
    assert hits > 1.3 * baseline_hits
    assert get_latest_run(spark, target)[1] == {
        "hits": hits,
        "baseline_hits": baseline_hits,
    }


def test_small_catalog_recommends_all_unpurchased_products_seen_before_cutoff(
    spark, source
):
    before_cutoff = datetime(2025, 1, 1)
    purchases = [
        (1, before_cutoff, 1),
        (1, before_cutoff, 2),
        (1, before_cutoff, 3),
        (2, before_cutoff, 2),
        (3, before_cutoff, 2),
        (3, before_cutoff, 3),
        (3, LATER, 9),
        (4, None, 8),
    ]
    recommendations_df = recommend_products(
        spark, write_shop_from_purchases(source, purchases)
    )
    assert_rows_equal(
        recommendations_df, [(2, 1), (2, 3), (3, 1)], "user_id", "product_id"
    )


def test_ratings_predicted_from_text_beat_mean_baseline(spark, sample_shop, target):
    predictions_pdf = predict_review_rating(spark, sample_shop, target).toPandas()
    _, reviews = run_sql(
        sample_shop,
        """SELECT rating, min(load_ts) = (SELECT max(load_ts) FROM feed_reviews) FROM feed_reviews
           WHERE email NOT NULL AND sku NOT NULL AND rating BETWEEN 1 AND 5 AND comment <> ''
           GROUP BY email, sku, rating, comment""",
    )
    train_mean = np.mean([rating for rating, is_holdout in reviews if not is_holdout])
    rmse, baseline_rmse = (
        np.sqrt(np.mean((predictions_pdf.rating - pred) ** 2))
        for pred in (predictions_pdf.predicted_rating, train_mean)
    )
    assert len(predictions_pdf) == sum(is_holdout for _, is_holdout in reviews)
    assert (
        predictions_pdf.predicted_rating.between(1, 5).all()
        and rmse < 0.75 * baseline_rmse
    )
    assert predictions_pdf.groupby("comment").predicted_rating.nunique().max() == 1

    model_path, metrics = get_latest_run(spark, target)
    assert metrics == pytest.approx({"rmse": rmse, "baseline_rmse": baseline_rmse})
    rescored_df = PipelineModel.load(model_path).transform(
        spark.createDataFrame([(predictions_pdf.comment[0],)], "comment string")
    )
    assert rescored_df.first().predicted_rating == pytest.approx(
        predictions_pdf.predicted_rating[0]
    )


@pytest.mark.parametrize(
    ("earlier", "expected"),
    [([], 3.0), ([feed_review(NOV, "a", "S", 5, "?!")], 5.0)],
    ids=["nothing", "no words"],
)
def test_holdout_ratings_are_excluded_from_training(spark, source, earlier, expected):
    source_dir = shops.write_shop(
        source, feed_reviews=[*earlier, feed_review(DEC, "a", "S", 1, "awful")]
    )
    assert_rows_equal(
        predict_review_rating(spark, source_dir), [("a", "S", 1, "awful", expected)]
    )


def test_repeat_buyers_rank_above_other_customers(spark, sample_shop, target):
    predictions_df = predict_repeat_purchase(spark, sample_shop, target)
    _, expected = run_sql(
        sample_shop,
        """SELECT user_id, count(*) FILTER (age > 0), min(age) FILTER (age > 0), bool_or(age BETWEEN -89 AND 0)
           FROM (SELECT user_id, DATE '2025-07-01' - created_at::DATE AS age FROM oltp_orders)
           GROUP BY user_id HAVING max(age) > 0""",
    )
    assert_rows_equal(predictions_df.drop("probability"), expected)
    pdf = predictions_df.toPandas()
    pairwise_diffs = np.subtract.outer(
        pdf.probability[pdf.ordered_again].values,
        pdf.probability[~pdf.ordered_again].values,
    )
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert pdf.probability.between(0, 1).all() and auc > 0.8
    assert get_latest_run(spark, target)[1]["area_under_roc"] == pytest.approx(
        auc, abs=0.001
    )


def test_segments_have_low_within_cluster_variance(spark, sample_shop, target):
    segments_df = segment_customers(spark, sample_shop, target)
    _, expected = run_sql(
        sample_shop,
        """SELECT user_id, max(max(created_at)::DATE) OVER () - max(created_at)::DATE, count(*), sum(total_amount)
           FROM oltp_orders WHERE created_at IS NOT NULL GROUP BY user_id""",
    )
    assert_rows_equal(segments_df.drop("segment"), expected)
    pdf = segments_df.toPandas()
    features = np.log1p(
        pdf[["recency_days", "total_orders", "total_revenue"]].astype(float)
    )
    features = (features - features.mean()) / features.std()
    within_cluster_sse = (
        (features - features.groupby(pdf.segment).transform("mean")) ** 2
    ).values.sum()
    assert (
        set(pdf.segment) == set(range(5))
        and within_cluster_sse < 0.35 * (features**2).values.sum()
    )
    *_, scaler, cluster_model = PipelineModel.load(
        get_latest_run(spark, target)[0]
    ).stages
    assert len(scaler.mean) == 3 and len(cluster_model.clusterCenters()) == 5


def test_identical_customers_share_a_segment(spark, source):
    segments_df = segment_customers(
        spark, write_shop_from_purchases(source, [(1, LATER, 1), (2, LATER, 1)])
    )
    assert_rows_equal(segments_df, [(2, 1)], "count(*)", "count(DISTINCT segment)")


def test_forecasts_beat_weekly_seasonal_naive_baseline(spark, large_shop, target):
    _, daily_sales = run_sql(
        large_shop,
        """SELECT category_id, created_at::DATE, sum(quantity) FROM oltp_order_details
           JOIN oltp_orders USING (order_id) JOIN oltp_products USING (product_id) WHERE created_at NOT NULL
           GROUP BY ALL""",
    )
    units = Counter(
        {(category, day): quantity for category, day, quantity in daily_sales}
    )
    start = date(2025, 9, 3)
    keys = [
        (category, start + timedelta(n))
        for category in {c for c, day in units if day < start}
        for n in range(28)
    ]
    baseline_error = sum(
        abs(units[c, day] - units[c, start + timedelta((day - start).days % 7 - 7)])
        for c, day in keys
    )

    forecasts_df = forecast_category_demand(spark, large_shop, target)
    assert_rows_equal(
        forecasts_df.drop("forecast_units"), [(*key, units[key]) for key in keys]
    )
    pdf = pd.DataFrame(collect_rows(forecasts_df), columns=forecasts_df.columns)
    error = (pdf.actual_units - pdf.forecast_units).abs().sum()
    assert (pdf.forecast_units >= 0).all() and error < 0.9 * baseline_error
    assert get_latest_run(spark, target)[1] == pytest.approx(
        {"absolute_error": error, "baseline_absolute_error": baseline_error}
    )


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (predict_repeat_purchase, "ordered_again"),
        (forecast_category_demand, "actual_units"),
    ],
)
def test_future_orders_do_not_leak_into_predictions(spark, tmp_path, job, outcome):
    past = [
        (user, datetime(2025, 1, 1) + timedelta(17 * n + user), n)
        for user in range(12)
        for n in range(user % 9 + 1)
    ]
    future = [(user, LATER, 1) for user in range(5, 20)]
    expected = collect_rows(
        job(spark, write_shop_from_purchases(tmp_path / "past", past)).drop(outcome)
    )
    assert_rows_equal(
        job(spark, write_shop_from_purchases(tmp_path / "all", past + future)).drop(
            outcome
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("days", "probability"),
    [
        ([date(2025, 6, 1)], 0.5),
        ([date(2025, 1, 1)], 0.0),
        ([date(2025, 1, 1), date(2025, 6, 1)], 1.0),
    ],
    ids=["no history", "nobody returns", "everybody returns"],
)
def test_repeat_purchase_handles_empty_or_single_class_training_data(
    spark, source, days, probability
):
    source_dir = write_shop_from_purchases(
        source, [(1, datetime(day.year, day.month, day.day), 1) for day in days]
    )
    assert_rows_equal(
        predict_repeat_purchase(spark, source_dir), [(probability,)], "probability"
    )


@pytest.mark.parametrize(
    "job",
    [
        recommend_products,
        predict_review_rating,
        predict_repeat_purchase,
        segment_customers,
        forecast_category_demand,
    ],
)
def test_empty_input_returns_no_rows(spark, source, job):
    assert job(spark, shops.write_shop(source)).isEmpty()


def test_long_tail_customers_are_assigned_a_community(spark):
    edges = [(user, user // 2) for user in range(600)] + [
        (900, 900),
        (901, 901),
        (901, 902),
    ]
    purchases_df = spark.createDataFrame(edges, "user_id bigint, product_id bigint")
    customers_df, products_df = (
        purchases_df.groupBy(col).count().toDF(col, "degree")
        for col in purchases_df.columns
    )
    assert_rows_equal(
        detect_communities(purchases_df, customers_df, products_df, len(edges)),
        {edge[:1] for edge in edges},
        "user_id",
    )


def test_saves_constant_model_when_training_data_is_insufficient(spark, source, target):
    source_dir = write_shop_from_purchases(source, [(1, datetime(2025, 6, 1), 1)])
    for job, expected in [(segment_customers, 0), (predict_repeat_purchase, 0.5)]:
        job(spark, source_dir, target)
        assert collect_rows(
            PipelineModel.load(get_latest_run(spark, target)[0]).transform(
                spark.range(1)
            )
        ) == [(0, expected)]
