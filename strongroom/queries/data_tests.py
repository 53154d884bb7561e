"""Data quality tests that return their violations. An empty result means the test passed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strongroom.model import LOAD_TIME
from strongroom.operators import quality
from strongroom.operators.landing_audit import ROW_KEY_COLUMNS
from strongroom.operators.marts import EFFECTIVE_TIME
from strongroom.operators.raw_vault import get_current_versions
from strongroom.operators.relations import union_with_label, with_hex_hashes
from strongroom.operators.spine import AS_OF
from strongroom.queries.defaults import landed_warehouse
from strongroom.runtime import materialize_if_large
from strongroom.sales.data_tests import tier_1_violations
from strongroom.sales.feeds import LandingFeed
from strongroom.sales.tables import (
    BV_SAT_ORDER,
    HUB_CUSTOMER,
    HUB_ORDER,
    LINK_CUSTOMER_ORDER,
    ORDER_PRIORITIES,
    ORDER_STATUSES,
    SAT_CUSTOMER,
    SAT_ORDER,
    TIER,
    TIERS,
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order keys in the staging table, the hub or the link."""
    warehouse = landed_warehouse(spark, data_dir)
    relations = {
        "stage_orders": warehouse.feed.stage_of(HUB_ORDER),
        HUB_ORDER.name: warehouse[HUB_ORDER],
        LINK_CUSTOMER_ORDER.name: warehouse[LINK_CUSTOMER_ORDER],
    }
    duplicates = {
        name: quality.unique(df, "order_hk") for name, df in relations.items()
    }
    return with_hex_hashes(union_with_label("relation", duplicates))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file and row of each landed record excluded from the vault by a null hash key."""
    feed = LandingFeed(spark, data_dir)
    link = LINK_CUSTOMER_ORDER
    null_key_rows = {
        "stage_customer": quality.not_null(
            feed.staged_customers(), HUB_CUSTOMER.hash_key
        ),
        "stage_orders": quality.not_null(
            feed.staged_orders(), *link.foreign_keys, link.hash_key
        ),
    }
    violations = union_with_label("relation", null_key_rows).withColumnRenamed(
        LOAD_TIME, "ldts"
    )
    return violations.select("relation", "column_name", *ROW_KEY_COLUMNS)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links missing their customer or order hub row, and customers with unknown nations."""
    warehouse = landed_warehouse(spark, data_dir)
    links = warehouse.scannable(LINK_CUSTOMER_ORDER)
    link_key = LINK_CUSTOMER_ORDER.hash_key
    current_versions = get_current_versions(
        warehouse[SAT_CUSTOMER], SAT_CUSTOMER.hash_key, SAT_CUSTOMER.hashdiff
    )
    customers = current_versions.select("customer_hk", "c_nationkey", LOAD_TIME)

    def find_orphans(
        child: DataFrame, child_key: str, foreign_key: str, parent: DataFrame
    ) -> DataFrame:
        orphans = with_hex_hashes(quality.relationships(child, foreign_key, parent))
        missing_value = col(foreign_key).cast("string").alias("missing_value")
        return orphans.select(
            col(child_key).alias("child_hk"), missing_value, LOAD_TIME
        )

    nations = warehouse["ref_nation"].withColumnRenamed("n_nationkey", "c_nationkey")
    tests = {
        "link_to_customer": find_orphans(
            links, link_key, "customer_hk", warehouse[HUB_CUSTOMER]
        ),
        "link_to_order": find_orphans(
            links, link_key, "order_hk", warehouse[HUB_ORDER]
        ),
        "customer_to_nation": find_orphans(
            materialize_if_large(customers), "customer_hk", "c_nationkey", nations
        ),
    }
    return union_with_label("test_name", tests)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tiers, priorities and statuses in the order dimension that are not accepted values."""
    accepted_values = {
        TIER: TIERS,
        "o_orderpriority": ORDER_PRIORITIES,
        "o_orderstatus": ORDER_STATUSES,
    }
    return quality.accepted_values(
        landed_warehouse(spark, data_dir).dim_order(), accepted_values
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (hash key, timestamp) pairs in the satellites and point-in-time table."""
    warehouse = landed_warehouse(spark, data_dir)
    grains = {
        SAT_CUSTOMER.name: ["customer_hk", LOAD_TIME],
        SAT_ORDER.name: ["order_hk", LOAD_TIME],
        "pit_customer": ["customer_hk", AS_OF],
    }
    duplicates = {
        name: quality.unique_combination(warehouse[name], grain).toDF(
            "hk", "instant", "n"
        )
        for name, grain in grains.items()
    }
    return with_hex_hashes(union_with_label("relation", duplicates))


def check_duplicate_hashdiff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return versions stored more than once for the same key in either satellite."""
    warehouse = landed_warehouse(spark, data_dir)
    satellites = {table: warehouse[table] for table in (SAT_CUSTOMER, SAT_ORDER)}
    return with_hex_hashes(quality.duplicate_hashdiffs(satellites))


def check_tier1_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Tier-1 orders whose stored or source values violate the Tier-1 rule."""
    warehouse = landed_warehouse(spark, data_dir)
    rule_columns = ["o_orderpriority", "o_totalprice"]
    source = warehouse.feed.table("source_orders").withColumnRenamed(
        "o_orderkey", "order_id"
    )
    tier_labels = (
        warehouse.orders()
        .drop(*rule_columns)
        .withColumnRenamed(EFFECTIVE_TIME, LOAD_TIME)
    )
    orders_by_basis = {
        "stored": warehouse[BV_SAT_ORDER],
        "source": tier_labels.join(
            source.select("order_id", *rule_columns), "order_id"
        ),
    }
    violations = tier_1_violations(union_with_label("basis", orders_by_basis))
    return with_hex_hashes(
        violations.select("basis", "order_hk", LOAD_TIME, *rule_columns, TIER)
    )


def check_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashdiff collisions where the delimiter or null placeholder masks a real change."""
    feed = LandingFeed(spark, data_dir)
    collisions = {
        "stage_customer": quality.hash_collisions(
            feed.staged_customers(), SAT_CUSTOMER
        ),
        "stage_orders": quality.hash_collisions(feed.staged_orders(), SAT_ORDER),
    }
    return with_hex_hashes(union_with_label("relation", collisions))
