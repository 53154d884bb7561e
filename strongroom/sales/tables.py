"""Vault table definitions and the vault's only business rule, order tier classification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from strongroom.model import (
    LOAD_TIME,
    RECORD_SOURCE,
    BusinessSatellite,
    Hub,
    Link,
    Satellite,
)
from strongroom.operators.business_vault import classify
from strongroom.sales.schemas import CUSTOMER, ORDER

# The order system's code lists, and the tier names and price thresholds.
ORDER_STATUSES = ("F", "O", "P")
ORDER_PRIORITIES = ("1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED", "5-LOW")
TIERS = TIER_1, TIER_2, TIER_3 = ("Tier-1", "Tier-2", "Tier-3")
TIER_1_PRIORITIES = ("1-URGENT", "2-HIGH")
TIER_2_PRIORITIES = ("1-URGENT", "2-HIGH", "3-MEDIUM")
TIER_1_PRICE = 200_000
TIER_2_PRICE = 150_000

TIER = "order_priority_bucket"


def meets_tier_1(priority: Column, price: Column) -> Column:
    """Check the Tier-1 priority and price criteria. The result is null if undetermined."""
    return priority.isin(*TIER_1_PRIORITIES) & (price >= TIER_1_PRICE)


def order_tier(priority: Column, price: Column) -> Column:
    """Return an order's tier, never null. Medium priority above the Tier-1 price is Tier-3."""
    meets_tier_2 = priority.isin(*TIER_2_PRIORITIES) & price.between(
        TIER_2_PRICE, TIER_1_PRICE
    )
    return classify(
        {TIER_1: meets_tier_1(priority, price), TIER_2: meets_tier_2}, TIER_3
    )


def with_tier(orders: DataFrame) -> DataFrame:
    """Add each order's tier as ``order_priority_bucket``."""
    return orders.withColumn(
        TIER, order_tier(col("o_orderpriority"), col("o_totalprice"))
    )


def _derive_tiered_versions(versions: DataFrame) -> DataFrame:
    columns = [
        SAT_ORDER.hash_key,
        LOAD_TIME,
        *SAT_ORDER.payload,
        SAT_ORDER.hashdiff,
        RECORD_SOURCE,
    ]
    return with_tier(versions.select(*columns))


HUB_CUSTOMER = Hub("hub_customer", "customer_hk", ("c_custkey",))
HUB_ORDER = Hub("hub_order", "order_hk", ("o_orderkey",))
# The customer hub keyed by the orders' foreign key. Orders reference the hub but never populate it.
ORDERING_CUSTOMER = Hub("hub_customer", "customer_hk", ("o_custkey",))

LINK_CUSTOMER_ORDER = Link(
    "link_customer_order",
    "customer_order_hk",
    hubs=(ORDERING_CUSTOMER, HUB_ORDER),
    key_order=("o_orderkey", "o_custkey"),
)
SAT_CUSTOMER = Satellite(
    "sat_customer_details",
    HUB_CUSTOMER,
    "customer_hashdiff",
    payload=tuple(
        name for name in CUSTOMER.names if name not in HUB_CUSTOMER.business_key
    ),
)
SAT_ORDER = Satellite(
    "sat_order_details",
    HUB_ORDER,
    "order_hashdiff",
    payload=tuple(
        name for name in ORDER.names if name not in LINK_CUSTOMER_ORDER.business_key
    ),
    by_load_day=True,
)
BV_SAT_ORDER = BusinessSatellite("bv_sat_order", SAT_ORDER, _derive_tiered_versions)

CUSTOMER_TABLES = (HUB_CUSTOMER, SAT_CUSTOMER)
RAW_ORDER_TABLES = (HUB_ORDER, LINK_CUSTOMER_ORDER, SAT_ORDER)
ORDER_TABLES = (*RAW_ORDER_TABLES, BV_SAT_ORDER)
RAW_TABLES = (*CUSTOMER_TABLES, *RAW_ORDER_TABLES)
VAULT_TABLES = (*CUSTOMER_TABLES, *ORDER_TABLES)

# Maps each reference table to the source table it snapshots.
REFERENCE_TABLES = {"ref_nation": "source_nation", "ref_region": "source_region"}
