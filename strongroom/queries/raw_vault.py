"""Full and incremental loads of hubs, links and satellites from the landing tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from strongroom.model import AUDIT_COLUMNS, Hub, Link, RawTable, Satellite
from strongroom.operators.raw_vault import satellite
from strongroom.operators.relations import union_with_label, with_hex_hashes
from strongroom.plans.loading import (
    Offer,
    select_identity_columns,
    build_row_inventory,
    load_vault,
)
from strongroom.queries.defaults import (
    SCHEDULE,
    Schedule,
    landed_warehouse,
    scheduled_store,
)
from strongroom.sales.feeds import LandingFeed
from strongroom.sales.tables import (
    HUB_CUSTOMER,
    HUB_ORDER,
    LINK_CUSTOMER_ORDER,
    ORDERING_CUSTOMER,
    SAT_CUSTOMER,
    SAT_ORDER,
)
from strongroom.sources.store import RUN_NO, Store

HUB_CLERK = Hub("hub_clerk", "clerk_hk", ("o_clerk",))
CLERK_TABLES = (
    HUB_CLERK,
    Link(
        "link_order_customer_clerk",
        "order_customer_clerk_hk",
        hubs=(HUB_ORDER, ORDERING_CUSTOMER, HUB_CLERK),
    ),
    Satellite(
        "sat_order_status", HUB_ORDER, "status_hashdiff", payload=("o_orderstatus",)
    ),
)


def hub_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer hub: each parseable key with its first load time and record source."""
    return _run_initial_load(LandingFeed(spark, data_dir).customers(), HUB_CUSTOMER)


def hub_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order hub: each order key with its first load time and record source."""
    return _run_initial_load(LandingFeed(spark, data_dir).orders(), HUB_ORDER)


def link_customer_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the link: each customer-order pair with its first load time and record source."""
    return _run_initial_load(LandingFeed(spark, data_dir).orders(), LINK_CUSTOMER_ORDER)


def sat_customer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer satellite: one row per change to a customer's attributes."""
    store = scheduled_store(spark, data_dir, [SAT_CUSTOMER], schedule=[None])
    return with_hex_hashes(store.read(SAT_CUSTOMER.name))


def sat_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order satellite: one row per change to an order's attributes."""
    return _run_initial_load(LandingFeed(spark, data_dir).orders(), SAT_ORDER)


def hubs_incremental(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Load both hubs incrementally, tagging each row with the run that inserted it."""
    hubs = (HUB_CUSTOMER, HUB_ORDER)
    store = scheduled_store(spark, data_dir, hubs, schedule)
    columns = ["hk", "business_key", *AUDIT_COLUMNS, RUN_NO]
    hub_dfs = {hub.name: _read_with_run_no(store, hub).toDF(*columns) for hub in hubs}
    return union_with_label("relation", hub_dfs)


def link_incremental(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Load the link incrementally, tagging each row with the run that inserted it."""
    store = scheduled_store(spark, data_dir, [LINK_CUSTOMER_ORDER], schedule)
    return _read_with_run_no(store, LINK_CUSTOMER_ORDER)


def sat_customer_incremental(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Load the customer satellite incrementally, replaying the full history on each run."""
    return _read_with_run_no(
        scheduled_store(spark, data_dir, [SAT_CUSTOMER], schedule), SAT_CUSTOMER
    )


def sat_order_incremental(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Load the order satellite incrementally, replaying the full history on each run."""
    return _read_with_run_no(
        scheduled_store(spark, data_dir, [SAT_ORDER], schedule), SAT_ORDER
    )


def sat_customer_unfiltered(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Load the customer satellite, processing each record once and keeping late arrivals."""
    table = replace(SAT_CUSTOMER, source_filter=False)
    return _read_with_run_no(
        scheduled_store(spark, data_dir, [table], schedule, only_new=True), table
    )


def sat_replay_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing versions that each rerun would reinsert without the source filter.

    Nothing is appended. An empty result means that the filter can safely be disabled.
    """
    warehouse = landed_warehouse(spark, data_dir)
    duplicates = {}
    for table in (SAT_CUSTOMER, SAT_ORDER):
        staged_df = warehouse.feed.stage_of(table)
        existing_df = warehouse.scannable(table)
        reinserted_df = satellite(
            staged_df, replace(table, source_filter=False), existing_df
        )
        duplicates[table.name] = select_identity_columns(reinserted_df, table)
    return with_hex_hashes(union_with_label("relation", duplicates))


def vault_from_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a clerk hub, a three-way link and a status satellite from their metadata alone."""
    store = Store.scratch(spark)
    with store.run() as run:
        load_vault(run, Offer.of(LandingFeed(spark, data_dir).orders(), CLERK_TABLES))
    return build_row_inventory(store.snapshot(), CLERK_TABLES)


def _run_initial_load(source_df: DataFrame, table: RawTable) -> DataFrame:
    store = Store.scratch(source_df.sparkSession)
    with store.run() as run:
        load_vault(run, Offer.of(source_df, [table]))
    return with_hex_hashes(store.read(table.name))


def _read_with_run_no(store: Store, table: RawTable) -> DataFrame:
    return with_hex_hashes(store.read(table.name, with_run_no=True))
