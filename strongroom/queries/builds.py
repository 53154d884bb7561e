"""End-to-end loads: initial builds, scheduled runs, backfills and restarts."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from strongroom.model import LOAD_TIME
from strongroom.operators.batching import filter_above_max_key, take_first_n
from strongroom.operators.marts import EFFECTIVE_TIME
from strongroom.operators.quality import relationships
from strongroom.operators.relations import summarize_parts, union_with_label
from strongroom.operators.spine import AS_OF
from strongroom.plans.loading import build_row_inventory, build_load_report, load_vault
from strongroom.queries.defaults import CLOCK, SCHEDULE, Schedule
from strongroom.runtime import create_scratch_folder
from strongroom.sales.build import build_warehouse, load_in_runs, scheduled_feeds
from strongroom.sales.feeds import LandingFeed, TableFeed
from strongroom.sales.tables import (
    HUB_CUSTOMER,
    HUB_ORDER,
    LINK_CUSTOMER_ORDER,
    ORDER_TABLES,
    RAW_ORDER_TABLES,
    RAW_TABLES,
    SAT_CUSTOMER,
    SAT_ORDER,
    VAULT_TABLES,
)
from strongroom.sales.warehouse import RELATIONS, StoredWarehouse
from strongroom.sources.store import RUN_NO, Store


def warehouse_build_from_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: datetime = CLOCK,
    location: str | None = None,
) -> DataFrame:
    """Build the full warehouse from the landing tables and count each relation's rows by day."""
    location = location or create_scratch_folder(spark).path
    build = build_warehouse(LandingFeed(spark, data_dir), clock, location)
    timestamps = union_with_label(
        "relation",
        {name: _select_time_column(build.relation(name)) for name in RELATIONS},
    )
    by_day = timestamps.groupBy("relation", col("time").cast("date").alias("load_day"))
    return by_day.agg(count("*").alias("row_count"))


def warehouse_build_from_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    clocks: Sequence[datetime] = (CLOCK - timedelta(days=2), CLOCK),
    location: str | None = None,
) -> DataFrame:
    """Build from the source tables at each time in ``clocks`` and summarize each relation per run.

    If the sources are unchanged, only the date spine and the point-in-time table grow.
    """
    location = location or create_scratch_folder(spark).path
    parts = {}
    for clock in clocks:
        build = build_warehouse(TableFeed(spark, data_dir), clock, location)
        run_no = build.warehouse.snapshot.run_no
        parts |= {
            (run_no, name): _select_time_column(build.relation(name))
            for name in RELATIONS
        }
    return summarize_parts([RUN_NO, "relation"], parts, latest_time=F.max("time"))


def warehouse_quality_report(
    spark: SparkSession, data_dir: str, *, clock: datetime = CLOCK, strict: bool = False
) -> DataFrame:
    """Build from the landing tables and return the failures of each data test.

    If ``strict`` is set, a failed test raises ``DataQualityError`` instead.
    """
    build = build_warehouse(
        LandingFeed(spark, data_dir), clock, create_scratch_folder(spark).path
    )
    if strict:
        build.raise_if_failed()
    return build.test_results


def warehouse_scheduled_runs(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = (*SCHEDULE, None)
) -> DataFrame:
    """Load the vault incrementally and report the inserts per run and table.

    The default schedule repeats its last run, and that rerun inserts nothing.
    """
    feeds = scheduled_feeds(LandingFeed(spark, data_dir), schedule)
    return build_load_report(load_in_runs(Store.scratch(spark), feeds), VAULT_TABLES)


def vault_backfill_late_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    early_customers: int = 10,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Backfill orders in two batches before most customers arrive, and count rows after each run.

    The third run repeats the second and inserts nothing. The fourth loads all customers, which
    resolves orphan links into fact rows without reloading the first batch of orders.
    """
    feed = TableFeed(spark, data_dir)
    customers = feed.table("source_customer")
    orders = feed.table("source_orders")
    initial_customers = take_first_n(customers, "c_custkey", early_customers)
    first_half = take_first_n(orders, "o_orderkey", (orders.count() + 1) // 2)
    second_half = filter_above_max_key(orders, "o_orderkey", first_half)
    batches = [
        (initial_customers, first_half),
        (initial_customers, second_half),
        (initial_customers, second_half),
        (customers, second_half),
    ]
    feeds = (
        feed.using(source_customer=customer_batch, source_orders=order_batch).at(
            clock + timedelta(hours=hour)
        )
        for hour, (customer_batch, order_batch) in enumerate(batches)
    )
    parts = {
        (snapshot.run_no, measure): df
        for snapshot in load_in_runs(Store.scratch(spark), feeds, RAW_TABLES)
        for measure, df in _backfill_measures(StoredWarehouse(snapshot)).items()
    }
    measures = list(dict.fromkeys(measure for _, measure in parts))
    counts = summarize_parts([RUN_NO, "measure"], parts)
    return counts.groupBy(RUN_NO).pivot("measure", measures).sum("row_count")


def vault_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order tables' rows after three runs, where the second is interrupted and restarted.

    At the interruption, the hub and link are committed, the satellite's files are written but
    uncommitted, and the tier table load has not started. The restart uses only persisted state.
    """
    first_feed, second_feed, third_feed = scheduled_feeds(
        LandingFeed(spark, data_dir), SCHEDULE
    )
    store = Store.scratch(spark)
    load_in_runs(store, [first_feed], ORDER_TABLES)
    load_in_runs(store, [second_feed], [HUB_ORDER, LINK_CUSTOMER_ORDER])
    load_vault(store.begin(), *second_feed.offers([SAT_ORDER]))

    reopened_store = Store(spark, store.root)
    load_in_runs(reopened_store, [second_feed, third_feed], ORDER_TABLES)
    return build_row_inventory(reopened_store.snapshot(), ORDER_TABLES)


def vault_load_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data visible to a new reader before, during and after an interrupted run."""
    first_feed, second_feed, third_feed = scheduled_feeds(
        LandingFeed(spark, data_dir), SCHEDULE
    )
    root = create_scratch_folder(spark).path
    parts = {}

    def capture_snapshot(label: str) -> None:
        snapshot = Store(spark, root).snapshot()
        parts.update(
            {
                (label, t.name): _select_time_column(snapshot.read(t.name))
                for t in RAW_ORDER_TABLES
            }
        )

    load_in_runs(Store(spark, root), [first_feed], RAW_ORDER_TABLES)
    capture_snapshot("after_run_1")
    load_vault(
        Store(spark, root).begin(),
        *second_feed.offers([HUB_ORDER, LINK_CUSTOMER_ORDER]),
    )
    capture_snapshot("after_stop")
    load_in_runs(Store(spark, root), [second_feed], RAW_ORDER_TABLES)
    capture_snapshot("after_restart")
    load_in_runs(Store(spark, root), [third_feed], RAW_ORDER_TABLES)
    capture_snapshot("after_run_3")
    return summarize_parts(["moment", "relation"], parts, latest_time=F.max("time"))


def _select_time_column(df: DataFrame) -> DataFrame:
    """Select the relation's load, effective or as-of time column, aliased to ``time``."""
    (time_column,) = {LOAD_TIME, EFFECTIVE_TIME, AS_OF}.intersection(df.columns)
    return df.select(col(time_column).alias("time"))


def _backfill_measures(warehouse: StoredWarehouse) -> dict[str, DataFrame]:
    links = warehouse[LINK_CUSTOMER_ORDER]
    customers = warehouse[HUB_CUSTOMER]
    return {
        "hub_customer_rows": customers,
        "hub_order_rows": warehouse[HUB_ORDER],
        "link_rows": links,
        "sat_customer_rows": warehouse[SAT_CUSTOMER],
        "sat_order_rows": warehouse[SAT_ORDER],
        "fact_rows": warehouse.fct_customer_order(),
        "orphan_links": relationships(links, "customer_hk", customers),
    }
