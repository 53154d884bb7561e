"""Reconciliation queries for datasets that should match. An empty result means that they do."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, when

from strongroom.functions.hashing import to_hex, normalized
from strongroom.functions.json_records import extract_json_members
from strongroom.model import RECORD_SOURCE, Hub, RawTable
from strongroom.operators.marts import EFFECTIVE_TIME
from strongroom.operators.quality import reconcile
from strongroom.operators.relations import (
    with_column_evaluated_once,
    union_with_label,
    with_hex_hashes,
)
from strongroom.plans.loading import select_identity_columns
from strongroom.queries.defaults import (
    CLOCK,
    SCHEDULE,
    Schedule,
    landed_warehouse,
    scheduled_store,
)
from strongroom.runtime import run_in_parallel
from strongroom.sales.feeds import TableFeed
from strongroom.sales.tables import HUB_CUSTOMER, HUB_ORDER, RAW_TABLES
from strongroom.sales.warehouse import DerivedWarehouse


def reconcile_vaults(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Return the rows that differ between a full load and an incremental load of the vault."""
    schedules = {"one_pass": [None], "scheduled": schedule}
    loads = (
        partial(scheduled_store, spark, data_dir, RAW_TABLES, s)
        for s in schedules.values()
    )
    stores = dict(zip(schedules, run_in_parallel(spark, loads), strict=True))

    def reconcile_table(table: RawTable) -> tuple[str, DataFrame]:
        sides = {side: store.read(table.name) for side, store in stores.items()}
        return table.name, select_identity_columns(
            reconcile(sides, keys=[table.hash_key]), table, "side"
        )

    differences = dict(
        run_in_parallel(
            spark, (partial(reconcile_table, table) for table in RAW_TABLES)
        )
    )
    return with_hex_hashes(union_with_label("relation", differences))


def reconcile_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    exclude: Collection[str] = (EFFECTIVE_TIME, RECORD_SOURCE),
) -> DataFrame:
    """Return the customer dimension rows that differ between the landing and table feeds."""
    sides = {
        "landing": landed_warehouse(spark, data_dir).dim_customer(),
        "source": DerivedWarehouse(TableFeed(spark, data_dir, CLOCK)).dim_customer(),
    }
    return reconcile(sides, exclude)


def reconcile_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order keys found only in the hub or only in the source, each with a ``finding``.

    Hub-only keys are ``gone_from_source``. Source-only keys are ``awaiting_export`` above the
    high-water mark (the maximum landed key), or ``never_landed`` below it, where no keyset export
    will ever pick them up.
    """
    warehouse = landed_warehouse(spark, data_dir)
    key = col("o_orderkey")
    sides = {
        "hub": warehouse[HUB_ORDER],
        "source": warehouse.feed.table("source_orders"),
    }
    high_water_mark = warehouse.feed.table("landing_orders").agg(F.max(key)).scalar()
    finding = when(col("side") == "hub", "gone_from_source").when(
        key < high_water_mark, "never_landed"
    )
    unmatched_df = reconcile({side: df.select(key) for side, df in sides.items()})
    return unmatched_df.select(
        key, finding.otherwise("awaiting_export").alias("finding")
    )


def reconcile_hub_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between hub hash keys and an external system's hash of the landed key text.

    The external hash does not parse the key as a number, so it distinguishes "007" from 7 while
    the hub does not.
    """
    warehouse = landed_warehouse(spark, data_dir)
    customer_key = extract_json_members(col("raw_json"), ["C_CUSTKEY"])["C_CUSTKEY"]
    landed_keys = {
        HUB_CUSTOMER: with_column_evaluated_once(
            warehouse.feed.table("landing_customer"), "key", customer_key
        ),
        HUB_ORDER: warehouse.feed.table("landing_orders").withColumnRenamed(
            "o_orderkey", "key"
        ),
    }

    def reconcile_hub(hub: Hub, landing_df: DataFrame) -> DataFrame:
        hub_key_text = col(hub.business_key[0]).cast("string")
        landed_key_text = normalized(col("key").cast("string"))
        non_null_df = landing_df.where(landed_key_text.isNotNull())
        sides = {
            "hub": warehouse[hub].select(to_hex(hub.hash_key), hub_key_text),
            "recipe": non_null_df.select(sha1(landed_key_text), landed_key_text),
        }
        unmatched_df = reconcile(
            {side: df.toDF("hk", "key_text") for side, df in sides.items()}
        )
        return unmatched_df.select("hk", "side", "key_text")

    differences = {hub.name: reconcile_hub(hub, df) for hub, df in landed_keys.items()}
    return union_with_label("relation", differences)
