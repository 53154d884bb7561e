"""Customer grouping: duplicate matching, shared orders, value clustering and segment prediction."""

import logging

from pyspark.sql import DataFrame, SparkSession

from strongroom.queries.defaults import landed_warehouse
from strongroom.sales import customer_groups, segments
from strongroom.sales.feeds import LandingFeed
from strongroom.sales.reports import customer_activity

log = logging.getLogger(__name__)


def customer_same_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer to a firm by transitive matching on phone, or on name and address."""
    return customer_groups.match_duplicate_customers(
        landed_warehouse(spark, data_dir).current_customers()
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers connected by reassigned orders, which their reports double-count."""
    return customer_groups.group_by_shared_orders(LandingFeed(spark, data_dir).orders())


def customer_value_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 5
) -> DataFrame:
    """Cluster customers by account balance and order behaviour."""
    return segments.cluster_customers_by_value(
        customer_activity(landed_warehouse(spark, data_dir)), clusters
    )


def predict_market_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a market segment for each customer.

    The holdout and baseline accuracies are logged and stored in the column metadata
    of ``predicted_segment``.
    """
    predictions = segments.predict_segments(
        customer_activity(landed_warehouse(spark, data_dir))
    )
    accuracies = {
        "holdout_accuracy": predictions.holdout_accuracy,
        "baseline_accuracy": predictions.baseline_accuracy,
    }
    log.info("Market segment proposals: %s", accuracies)
    return predictions.customers.withMetadata("predicted_segment", accuracies)
