"""The star schema and its current-state reports."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.plans.dimensions import merge_dimension
from strongroom.queries.defaults import CLOCK, SCHEDULE, Schedule, landed_warehouse
from strongroom.sales import reports
from strongroom.sales.build import load_feed, scheduled_feeds
from strongroom.sales.feeds import LandingFeed, TableFeed
from strongroom.sales.tables import CUSTOMER_TABLES, SAT_CUSTOMER
from strongroom.sales.warehouse import DerivedWarehouse, StoredWarehouse
from strongroom.sources.store import Store
from strongroom.sources.tables import register_temp_view

PLAIN_TABLES = ("customer", "orders", "nation", "region")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the customer dimension view: business key, current attributes, nation and region."""
    return register_temp_view(
        landed_warehouse(spark, data_dir).dim_customer(), "dim_customer"
    )


def dim_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the order dimension view: business key, current attributes and priority tier."""
    return register_temp_view(
        landed_warehouse(spark, data_dir).dim_order(), "dim_order"
    )


def fct_customer_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the factless fact view: every order-customer pair whose customer has landed."""
    facts = landed_warehouse(spark, data_dir).fct_customer_order()
    return register_temp_view(facts, "fct_customer_order")


def dim_customer_upsert(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Upsert each run's changed customers into the customer dimension table and return it."""
    store = Store.scratch(spark)
    for feed in scheduled_feeds(LandingFeed(spark, data_dir, CLOCK), schedule):
        with store.run() as run:
            new_versions = load_feed(run, feed, CUSTOMER_TABLES)[SAT_CUSTOMER.name]
            updates = (
                StoredWarehouse(run.after).customers(new_versions).drop("customer_hk")
            )
            merge_dimension(run, "dim_customer", updates, "customer_id")
    return store.read("dim_customer")


def orders_by_region_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by region, nation and tier, from the landing tables via the vault and marts."""
    return reports.orders_by_region_tier(landed_warehouse(spark, data_dir))


def orders_by_region_tier_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by region, nation and tier from Parquet tables conformed to the declared types."""
    source_tables = {
        f"source_{t}": spark.read.parquet(f"{data_dir}/{t}.parquet")
        for t in PLAIN_TABLES
    }
    feed = TableFeed(spark, data_dir, CLOCK).conforming(**source_tables)
    return reports.orders_by_region_tier(DerivedWarehouse(feed))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, value and latest order, ranked within their nation."""
    return reports.customer_order_summary(landed_warehouse(spark, data_dir))


def price_rounding_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many order prices were rounded in landing, the error and resulting tier changes."""
    warehouse = landed_warehouse(spark, data_dir)
    return reports.price_rounding_loss(warehouse, warehouse.feed.table("source_orders"))
