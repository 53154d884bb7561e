"""Data quality tests that run on every warehouse build."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strongroom.operators import quality
from strongroom.operators.quality import DataTest
from strongroom.operators.spine import AS_OF
from strongroom.plans.integrity import (
    WHOLE_ROW,
    foreign_key_test,
    primary_key_tests,
    structure_tests,
)
from strongroom.runtime import materialize_if_large
from strongroom.sales.tables import (
    BV_SAT_ORDER,
    HUB_CUSTOMER,
    RAW_TABLES,
    SAT_CUSTOMER,
    TIER,
    TIER_1,
    TIERS,
    meets_tier_1,
)
from strongroom.sales.warehouse import Warehouse


def tier_1_violations(orders: DataFrame) -> DataFrame:
    """Return Tier-1 rows that fail the priority or price rule. A null alone is not a violation."""
    is_eligible = meets_tier_1(col("o_orderpriority"), col("o_totalprice"))
    return quality.implies(orders, col(TIER) == TIER_1, is_eligible)


def data_tests(warehouse: Warehouse) -> Iterator[DataTest]:
    """Yield key, relationship, grain and business rule tests, from raw vault to dimensions."""
    yield from structure_tests({table: warehouse[table] for table in RAW_TABLES})

    order_tiers = warehouse[BV_SAT_ORDER]
    yield DataTest(
        BV_SAT_ORDER.name, WHOLE_ROW, "tier1_rule", tier_1_violations(order_tiers)
    )

    pit_df = warehouse["pit_customer"]
    customers = warehouse[HUB_CUSTOMER]
    grain = [HUB_CUSTOMER.hash_key, AS_OF]
    duplicates = quality.unique_combination(
        quality.find_daily_duplicate_candidates(pit_df, *grain), grain
    )
    foreign_key = f"{SAT_CUSTOMER.name}_pk"
    yield from primary_key_tests("as_of_dates", warehouse["as_of_dates"], AS_OF)
    yield DataTest("pit_customer", WHOLE_ROW, "unique_combination", duplicates)
    yield foreign_key_test(
        "pit_customer", pit_df, foreign_key, customers, HUB_CUSTOMER.hash_key
    )

    # The dimensions are views, so materialize large ones to avoid recomputing them for each test.
    orders = materialize_if_large(warehouse.dim_order().select("order_id", TIER))
    customer_ids = materialize_if_large(warehouse.dim_customer().select("customer_id"))
    invalid_tiers = quality.accepted_values(orders, {TIER: TIERS})
    yield from primary_key_tests("dim_customer", customer_ids, "customer_id")
    yield from primary_key_tests("dim_order", orders, "order_id")
    yield DataTest("dim_order", TIER, "accepted_values", invalid_tiers)
