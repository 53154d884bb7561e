"""Vault history queries: validity intervals, audit trails and daily reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.model import LOAD_TIME
from strongroom.operators import history
from strongroom.operators.marts import EFFECTIVE_TIME
from strongroom.operators.raw_vault import filter_valid_keys
from strongroom.operators.skew import salted_join
from strongroom.queries.defaults import CLOCK, landed_warehouse
from strongroom.runtime import materialize_if_large
from strongroom.sales import reports
from strongroom.sales.feeds import LandingFeed
from strongroom.sales.tables import LINK_CUSTOMER_ORDER, SAT_CUSTOMER
from strongroom.sales.warehouse import Warehouse


def customer_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer satellite as an SCD Type 2 dimension with validity intervals."""
    warehouse = landed_warehouse(spark, data_dir)
    intervals = history.add_validity_intervals(
        warehouse.timeline(SAT_CUSTOMER, SAT_CUSTOMER.payload)
    )
    return _with_customer_id(intervals, warehouse).select(
        "customer_id",
        "version_no",
        "valid_from",
        "valid_to",
        "is_current",
        *SAT_CUSTOMER.payload
    )


def customer_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with the old and new value of each customer attribute change."""
    warehouse = landed_warehouse(spark, data_dir)
    versions = warehouse.timeline(SAT_CUSTOMER, SAT_CUSTOMER.payload)
    changes = history.get_attribute_changes(versions, SAT_CUSTOMER.payload)
    audit_trail = _with_customer_id(changes, warehouse).withColumnRenamed(
        LOAD_TIME, "changed_at"
    )
    return audit_trail.select(
        "customer_id", "version_no", "attribute", "changed_at", "old_value", "new_value"
    )


def orders_with_customer_as_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact row to its customer's attributes as of the order's load time."""
    warehouse = landed_warehouse(spark, data_dir)
    facts = warehouse.facts(
        customer_hk=warehouse.customer_ids(), order_hk=warehouse.order_ids()
    )
    events = materialize_if_large(
        facts.select("customer_hk", "customer_id", "order_id", EFFECTIVE_TIME)
    )
    joined = history.as_of_join(
        events,
        EFFECTIVE_TIME,
        warehouse.scannable(SAT_CUSTOMER),
        SAT_CUSTOMER,
        columns=["c_nationkey", "c_mktsegment", "c_acctbal"],
    )
    return joined.withColumnRenamed(LOAD_TIME, "customer_version_dts").drop(
        "customer_hk"
    )


def order_owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective periods of each order-customer pair, which the insert-only link lacks."""
    valid_orders = filter_valid_keys(
        LandingFeed(spark, data_dir).staged_orders(), LINK_CUSTOMER_ORDER
    )
    assignments = valid_orders.withColumnsRenamed(
        {"o_orderkey": "order_id", "o_custkey": "customer_id"}
    )
    return history.get_effective_periods(assignments, "order_id", "customer_id")


def order_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily order tier transitions and the time spent in the previous tier."""
    return reports.tier_transitions_daily(landed_warehouse(spark, data_dir))


def orders_by_region_tier_as_of(
    spark: SparkSession, data_dir: str, *, clock: datetime = CLOCK
) -> DataFrame:
    """Count orders by region, nation and tier as of the end of each day."""
    return reports.orders_by_region_tier_daily(landed_warehouse(spark, data_dir, clock))


def daily_segment_balances(
    spark: SparkSession, data_dir: str, *, clock: datetime = CLOCK
) -> DataFrame:
    """Report daily customer counts and account balances by region and market segment."""
    return reports.segment_balances_daily(landed_warehouse(spark, data_dir, clock))


def orphan_backlog_daily(
    spark: SparkSession, data_dir: str, *, clock: datetime = CLOCK
) -> DataFrame:
    """Return the daily count of orphan order links whose customer has not landed yet."""
    return reports.orphan_backlog_daily(landed_warehouse(spark, data_dir, clock))


def _with_customer_id(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    versions = warehouse.keyed_like(SAT_CUSTOMER)
    return salted_join(
        df, warehouse.customer_ids(), ["customer_hk"], keyed_like=versions
    )
