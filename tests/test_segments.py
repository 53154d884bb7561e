from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from strongroom.operators.learning import NaiveBayesRule
from strongroom.queries.customers import customer_value_clusters, predict_market_segment
from strongroom.sales.segments import predict_segments, cluster_customers_by_value
from tests.support import assert_rows_equal, collect_rows, table

ACTIVITY_SCHEMA = (
    "customer_id bigint, c_mktsegment string, c_acctbal decimal(12,2), order_count bigint, "
    "total_price decimal(38,2)"
)


def squared_distances(points, labels):
    """Return each point's squared distances to all centroids and to its assigned centroid."""
    clusters, cluster_indices = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in clusters]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances, distances[np.arange(len(points)), cluster_indices]


def best_multistart_cost(points, k):
    rng, costs = np.random.default_rng(0), []
    for _ in range(60):
        initial_centroids = points[rng.choice(len(points), k, replace=False)]
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(40):
            labels = squared_distances(points, labels)[0].argmin(axis=1)
        costs.append(squared_distances(points, labels)[1].sum())
    return min(costs)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clustering_cost_is_close_to_multistart_kmeans(spark, data_root, scale):
    clustered_rows = collect_rows(
        customer_value_clusters(spark, str(data_root / scale))
    )
    features = [
        (balance or 0, np.log1p(n), n and total / n)
        for _, balance, n, total, _ in clustered_rows
    ]
    points = np.array(features, float)
    labels = np.array([row[-1] for row in clustered_rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances, assigned_distances = squared_distances(points, labels)
    assert set(labels) == set(range(5))
    assert assigned_distances.sum() <= 1.15 * best_multistart_cost(points, 5)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.97


@pytest.mark.parametrize("balances", [[], [None, 0], [1, 1, 900]])
def test_clustering_handles_fewer_distinct_points_than_clusters(balances):
    rows = [
        (key, None, balance and Decimal(balance), 0, Decimal(0))
        for key, balance in enumerate(balances)
    ]
    labels = [
        label
        for (label,) in collect_rows(
            cluster_customers_by_value(table(ACTIVITY_SCHEMA, rows)), "cluster_id"
        )
    ]
    assert len(labels) == len(balances)
    assert len(set(labels)) == len({balance or 0 for balance in balances})


def test_holdout_accuracy_beats_majority_class_baseline(spark, data_root):
    predictions_df = predict_market_segment(spark, str(data_root / "sf0.01"))
    holdout = collect_rows(
        predictions_df.where("subset = 'holdout'"), "known_segment", "predicted_segment"
    )
    metrics = predictions_df.schema["predicted_segment"].metadata
    assert len(holdout) >= 100
    assert metrics["holdout_accuracy"] == pytest.approx(
        np.mean([a == b for a, b in holdout])
    )
    assert metrics["holdout_accuracy"] >= metrics["baseline_accuracy"] + 0.3


def test_holdout_labels_do_not_leak_and_every_customer_gets_a_prediction():
    customers = [(1, " poor", 1), (2, "POOR", 3), (3, "Poor", 2), (4, "rich", 900)]
    customers += [(6, "rich", 950), (5, "secret", 920), (7, " ", None)]
    rows = [
        (key, label, balance and Decimal(balance), 0, Decimal(0))
        for key, label, balance in customers
    ]
    predictions = predict_segments(table(ACTIVITY_SCHEMA, rows))
    non_train_df = predictions.customers.where("subset <> 'train'")
    assert_rows_equal(
        non_train_df,
        [(5, "SECRET", "holdout", "RICH"), (7, None, "unlabelled", "POOR")],
    )


@pytest.mark.parametrize("labels_per_pass", [50, 2_000])
def test_predicts_rarest_of_many_labels(labels_per_pass):
    common_label_rows = [
        (f"L{label}", float(label + offset))
        for label in range(119)
        for offset in (-1, 0, 1)
    ]
    train_df = table("label string, x double", [*common_label_rows, ("RARE", 5000.0)])
    model = NaiveBayesRule.learn(train_df, "label", [col("x")])
    test_df = table("x double", [(4990.0,), (60.0,), (60.0,)])
    predictions_df = model.propose(test_df, "label", labels_per_pass=labels_per_pass)
    assert model.labels.count() == 120
    assert_rows_equal(predictions_df, [(4990.0, "RARE"), (60.0, "L60"), (60.0, "L60")])


def test_prediction_is_null_without_training_rows():
    predictions = predict_segments(
        table(ACTIVITY_SCHEMA, [(1, None, None, 0, Decimal(0))])
    )
    assert_rows_equal(predictions.customers, [(1, None, "unlabelled", None)])
    assert predictions.holdout_accuracy is None
