"""Customer segmentation by balance and order behaviour, using ``reports.customer_activity``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    log,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from strongroom.functions.hashing import normalized
from strongroom.operators.learning import NaiveBayesRule, assign_clusters
from strongroom.runtime import materialize

# Labelled customers whose ID is divisible by this value are held out to evaluate the model.
_HOLDOUT_EVERY = 5


@dataclass(frozen=True)
class SegmentPredictions:
    """The predicted segment for each customer and the model's accuracy on the holdout set.

    ``baseline_accuracy`` is the accuracy of always predicting the most frequent segment. Both
    accuracies are None if the holdout set is empty.
    """

    customers: DataFrame
    holdout_accuracy: float | None
    baseline_accuracy: float | None


def cluster_customers_by_value(activity: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster customers by balance, order count and mean order value."""
    customers = activity.select(
        "customer_id", "c_acctbal", "order_count", "total_price"
    )
    features = [
        zeroifnull("c_acctbal"),
        log1p("order_count"),
        zeroifnull(_mean_price()),
    ]
    return assign_clusters(materialize(customers), features, num_clusters, "cluster_id")


def predict_segments(activity: DataFrame) -> SegmentPredictions:
    """Train a classifier on labelled customers and predict a segment for every customer."""
    label = col("known_segment")
    subset = (
        when(label.isNull(), "unlabelled")
        .when(col("customer_id") % _HOLDOUT_EVERY == 0, "holdout")
        .otherwise("train")
    )
    customers = materialize(
        activity.withColumn("known_segment", normalized("c_mktsegment")).select(
            "customer_id",
            label,
            subset.alias("subset"),
            "c_acctbal",
            "order_count",
            "total_price",
        )
    )
    features = [col("c_acctbal"), log(_mean_price())]
    model = NaiveBayesRule.learn(
        customers.where(col("subset") == "train"), "known_segment", features
    )
    predictions = model.propose(customers, "predicted_segment")
    predictions = predictions.select(
        "customer_id", label, "subset", "predicted_segment"
    )
    prediction_cols = (col("predicted_segment"), lit(model.commonest))
    accuracies = predictions.where(col("subset") == "holdout").agg(
        *(
            avg(label.eqNullSafe(prediction).cast("int"))
            for prediction in prediction_cols
        )
    )
    return SegmentPredictions(predictions, *accuracies.first())


def _mean_price() -> Column:
    return try_divide(col("total_price").cast("double"), "order_count")
