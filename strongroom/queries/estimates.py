"""Quick estimates for sizing a load before it is run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from strongroom.model import LOAD_TIME, Hub, Link
from strongroom.operators import sketches
from strongroom.operators.raw_vault import filter_valid_keys
from strongroom.operators.relations import union_with_label
from strongroom.queries.defaults import landed_warehouse
from strongroom.sales.feeds import LandingFeed
from strongroom.sales.tables import HUB_CUSTOMER, HUB_ORDER, LINK_CUSTOMER_ORDER


def approx_vault_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and total key counts for both hubs and the link from the landing tables."""
    feed = LandingFeed(spark, data_dir)
    customers = feed.staged_customers()
    orders = feed.staged_orders()

    def select_daily_keys(staged: DataFrame, table: Hub | Link) -> DataFrame:
        load_day = col(LOAD_TIME).cast("date").alias("load_day")
        key = xxhash64(*table.business_key).alias("key")
        return filter_valid_keys(staged, table).select(load_day, key)

    staged_by_table = {
        HUB_CUSTOMER: customers,
        HUB_ORDER: orders,
        LINK_CUSTOMER_ORDER: orders,
    }
    keys = {
        table.name: select_daily_keys(staged, table)
        for table, staged in staged_by_table.items()
    }
    return sketches.approx_key_growth(
        union_with_label("relation", keys), "relation", "load_day", "key"
    )


def approx_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate price quantiles of current orders per priority, to evaluate the tier thresholds."""
    orders = landed_warehouse(spark, data_dir).dim_order()
    order_prices = orders.withColumnRenamed("o_totalprice", "price")
    quantiles = sketches.approx_quantiles(
        order_prices, "o_orderpriority", "price", percentiles
    )
    order_count = col("row_count").alias("order_count")
    return quantiles.select("o_orderpriority", "percentile", order_count, "price")


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Estimate which business keys make up at least ``share`` of landed rows and would skew a load."""
    feed = LandingFeed(spark, data_dir)
    customers = feed.customers()
    orders = feed.orders()
    key_sources = {"c_custkey": customers, "o_custkey": orders, "o_orderkey": orders}
    key_values = {
        name: df.select(col(name).alias("key_value"))
        for name, df in key_sources.items()
    }
    keys = union_with_label("key_column", key_values)
    return sketches.approx_frequent_values(keys, "key_column", "key_value", share)
