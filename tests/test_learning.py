"""Test that the ML models beat their baselines on held-out data without look-ahead leakage."""

import shutil
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from routemart import jobs
from routemart.learning.estimators import with_cluster, with_probability
from routemart.learning.lapse import build_lapse_features
from routemart.learning.recommendations import recommend, normalize_purchase_vectors
from routemart.sources.catalog import SALES_DATA, VISIT_PLAN_APPEND
from tests.support import DuckDBReference, data_dir, day, frame, make_sales_row


@pytest.fixture(scope="module")
def large():
    return data_dir("sf0.1")


@pytest.fixture(scope="module")
def expected(large):
    return DuckDBReference(large)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def assert_beats_baseline(
    labels: pd.Series, probabilities: pd.Series, min_auc: float
) -> None:
    assert probabilities.between(0, 1).all()
    assert area_under_curve(labels, probabilities) >= min_auc
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


def test_lapse_model_beats_recency_baseline(spark, large, expected):
    result = jobs.customer_lapse_model(spark, large).toArrow()
    expected.assert_matches(
        result.drop_columns("lapse_probability"),
        """SELECT customer_code,
            min(age) FILTER (age >= 0 AND export_date <= '2021-02-28')::INT AS days_since_order,
            1 - max((age BETWEEN -28 AND -1)::INT) AS lapsed
        FROM (SELECT *, DATE '2021-02-28' - order_date AS age FROM purchases)
        GROUP BY customer_code HAVING days_since_order < 56""",
    )
    predictions = result.to_pandas()
    recency_auc = area_under_curve(predictions.lapsed, predictions.days_since_order)
    assert_beats_baseline(
        predictions.lapsed, predictions.lapse_probability, recency_auc
    )


def test_demand_forecast_beats_four_week_mean(spark, large, expected):
    result = jobs.weekly_demand_forecast(spark, large).toArrow()
    expected.assert_matches(
        result.drop_columns("forecast_qty"),
        """WITH known AS (
            SELECT DISTINCT
                ON (order_no, customer_code, vendor_code, product_code, is_gift, quantity) *
            FROM exported_sales WHERE export_date <= '2021-02-28'
            ORDER BY export_date DESC, settle_date DESC, invoice_date DESC, invoice_code DESC,
                order_date DESC
        ), vendors AS (
            SELECT vendor_code, sum(if(d_date > '2021-01-31', quantity, 0)) / 4 AS baseline_qty
            FROM known JOIN dim_date ON d_date = order_date
            WHERE quantity > 0 AND eoweek <= '2021-02-28' AND vendor_code IS NOT NULL GROUP BY ALL
        )
        SELECT vendor_code, eoweek, coalesce(sum(quantity), 0)::BIGINT AS actual_qty, baseline_qty
        FROM vendors
        JOIN (SELECT DATE '2021-02-28' + unnest([7, 14, 21, 28]) AS eoweek) ON true
        LEFT JOIN (FROM sales_as_ordered WHERE quantity > 0) USING (vendor_code, eoweek)
        GROUP BY ALL""",
    )
    forecasts = result.to_pandas()
    assert (forecasts.forecast_qty >= 0).all()
    errors = (
        forecasts[["forecast_qty", "baseline_qty"]]
        .sub(forecasts.actual_qty, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_qty < 0.9 * errors.baseline_qty


def test_outlets_are_assigned_to_nearest_product_mix_centroid(spark, large, expected):
    purchases = expected.rows("""
        SELECT customer_code, sku_group, sum(quantity) FROM sales_latest_lines
        JOIN (SELECT DISTINCT ON (sku_code) sku_code, sku_group FROM sku_master
              WHERE sku_group IS NOT NULL ORDER BY __export_date DESC, sku_group DESC)
            ON sku_code = product_code
        WHERE customer_code IS NOT NULL AND quantity > 0 GROUP BY ALL""")
    units = pd.DataFrame(purchases).pivot(index=0, columns=1, values=2).fillna(0)
    assignments = jobs.customer_mix_clusters(spark, large).toPandas()
    assignments = assignments.set_index("customer_code").sort_index()
    assert assignments.total_qty.to_dict() == units.sum(axis=1).to_dict()
    assert assignments.top_group.to_dict() == units.idxmax(axis=1).to_dict()

    product_mix = units.div(units.sum(axis=1), axis=0)
    centroids = product_mix.groupby(assignments.cluster_id).mean()
    distances = np.linalg.norm(product_mix.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == assignments.cluster_id).mean() >= 0.99


@pytest.mark.parametrize("size", ["messy", "sf0.1"])
def test_recommendations_are_unseen_ranked_and_no_worse_than_popularity_baseline(
    spark, messy_dir, size
):
    source_dir = messy_dir if size == "messy" else data_dir(size)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_train in DuckDBReference(source_dir).rows("""
        SELECT customer_code, sku_code, min(__export_date) <= '2021-02-28' FROM sales_data
        WHERE quantity_sold > 0 AND isgift = '0' AND customer_code || sku_code IS NOT NULL
        GROUP BY ALL"""):
        (train if is_train else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(list)
    for row in sorted(jobs.product_recommendations(spark, source_dir).collect()):
        recommendations[row.customer_code].append(row)
    assert set(recommendations) <= set(train)
    hits = baseline_hits = 0
    for customer, purchased in train.items():
        candidates = [
            product for product in popular_products if product not in purchased
        ]
        recommended = {row.sku_code for row in recommendations[customer]}
        scores = [row.score for row in recommendations[customer]]
        assert recommended <= set(candidates) and len(recommended) == len(
            candidates[:5]
        )
        assert [row.place for row in recommendations[customer]] == list(
            range(1, len(recommended) + 1)
        )
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        hits += len(recommended & holdout[customer])
        baseline_hits += len(holdout[customer].intersection(candidates[:5]))
    assert hits >= baseline_hits


@pytest.mark.parametrize(
    "job, cutoff, keys, estimate",
    [
        ("customer_lapse_model", date(2021, 2, 28), 1, "lapse_probability"),
        ("month_end_ranking_model", date(2021, 2, 14), 1, "achieve_probability"),
        ("weekly_demand_forecast", date(2021, 2, 28), 2, "forecast_qty"),
        ("product_recommendations", date(2021, 2, 28), 3, "score"),
    ],
)
def test_exports_after_cutoff_do_not_leak_into_predictions(
    spark, messy_dir, tmp_path, job, cutoff, keys, estimate
):
    truncated_dir = shutil.copytree(messy_dir, tmp_path / "cut")
    for source in (SALES_DATA, VISIT_PLAN_APPEND):
        truncated_table = pq.read_table(source.path(truncated_dir)).filter(
            pc.field("__export_date") <= cutoff
        )
        pq.write_table(truncated_table, source.path(truncated_dir))
    full_predictions, truncated_predictions = (
        {
            row[:keys]: row[estimate]
            for row in getattr(jobs, job)(spark, str(source_dir)).collect()
        }
        for source_dir in (messy_dir, truncated_dir)
    )
    assert len(set(full_predictions.values())) > 1
    assert full_predictions == pytest.approx(truncated_predictions, abs=1e-6)


def test_no_empty_clusters_when_most_points_are_identical(spark):
    values_df = frame(
        spark, "x double", zip([0.0] * 200 + [0.001, 0.002, 0.003, 5.0, 9.0])
    )
    vectors_df = values_df.selectExpr(
        "struct(1 AS size, array(0) AS indices, array(x) AS values) AS p"
    )
    clustered_df = with_cluster(vectors_df, "p", 6, "cluster", tol=1e-4)
    assert sorted(row.cluster for row in clustered_df.distinct().collect()) == list(
        range(6)
    )


def test_single_class_training_returns_smoothed_base_rate(spark):
    df = frame(spark, "x int, y int", [(1, 0), (None, 0)])
    assert [row.p for row in with_probability(df, df, ["x"], "y", "p").collect()] == [
        0.25
    ] * 2


def test_recommendations_distinguish_customers_by_long_tail_purchases(spark):
    rows = []
    for customer_id in range(40):
        long_tail_products = [
            f"{'AB'[customer_id % 2]}{item}"
            for item in range(20)
            if item != customer_id // 2
        ]
        for product in [
            *long_tail_products,
            *(f"best seller {item}" for item in range(150)),
        ]:
            rows.append(
                make_sales_row("O", 0, customer_code=str(customer_id), sku_code=product)
            )
    top_recommendations = (
        recommend(frame(spark, SALES_DATA.schema, rows)).where("place = 1").collect()
    )
    expected = {
        str(customer_id): f"{'AB'[customer_id % 2]}{customer_id // 2}"
        for customer_id in range(40)
    }
    assert {row.customer_code: row.sku_code for row in top_recommendations} == expected


def test_lapse_features_use_full_order_history(spark):
    exports_df = frame(
        spark,
        SALES_DATA.schema,
        [make_sales_row("old", -200, ordered=-200), make_sales_row("new", 0)],
    )
    features = build_lapse_features(exports_df, [day(0)], day(0)).first()
    assert (features.tenure, features.orders) == (200, 2)


def test_large_purchase_vector_is_normalized_in_one_pass(spark):
    vectors_df = spark.range(1).selectExpr(
        "'chain' AS customer_code",
        "struct(array_repeat(3D + id, 250000) AS values) AS point",
    )
    normalized_df = normalize_purchase_vectors(vectors_df).selectExpr(
        "explode(profile.values) AS value"
    )
    assert normalized_df.groupBy("value").count().collect() == [(0.002, 250_000)]
