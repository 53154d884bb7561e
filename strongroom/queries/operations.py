"""Routine warehouse operations: export cycles, build reconciliation and delivery rollbacks."""

from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit

from strongroom.model import LOAD_TIME
from strongroom.operators.marts import EFFECTIVE_TIME
from strongroom.operators.relations import summarize_parts, union_with_label
from strongroom.plans.withdrawals import Withdrawal
from strongroom.queries.defaults import CLOCK, SCHEDULE, Schedule
from strongroom.queries.extracts import BATCH_SIZE
from strongroom.runtime import create_scratch_folder
from strongroom.sales.build import (
    build_warehouse,
    get_feed_store,
    load_in_runs,
    scheduled_feeds,
)
from strongroom.sales.corrections import (
    DIFFERENCES,
    back_out_orders,
    control_vault_tests,
)
from strongroom.sales.deliveries import (
    copy_landing,
    export_and_load,
    landing_freshness,
    with_stored_landing,
)
from strongroom.sales.feeds import LandingFeed
from strongroom.sales.successive import build_snapshot_warehouses
from strongroom.sales.tables import ORDER_TABLES, RAW_TABLES
from strongroom.sources.store import RUN_NO

FAULTY_DELIVERIES = Withdrawal("DEALER_LINK", date(2024, 3, 10), date(2024, 3, 12))

# Relations in the export cycle report, each with its time column and optional price column.
_MONITORED_TABLES = {
    "landing_customer": {"time": "ldts"},
    "landing_orders": {"time": "ldts"},
    "hub_order": {"time": LOAD_TIME},
    "link_customer_order": {"time": LOAD_TIME},
    "sat_order_details": {"time": LOAD_TIME, "price": "o_totalprice"},
    "dim_order": {"time": EFFECTIVE_TIME, "price": "o_totalprice"},
    "fct_customer_order": {"time": EFFECTIVE_TIME},
}


def warehouse_export_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    location: str | None = None,
    cycles: Sequence[datetime] = (datetime(2024, 4, 1, 6), datetime(2024, 4, 1, 9)),
    now: datetime = datetime(2024, 4, 1, 12),
    warn_after: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Build a warehouse, then export, land and load new orders at each time in ``cycles``.

    Returns the row count, latest timestamp, total price and freshness of the stored tables after
    the build (cycle 0) and after each cycle. The CSV files are kept in ``folder`` and the warehouse
    under ``location``; both default to scratch space.
    """
    folder = folder or create_scratch_folder(spark).path
    location = location or create_scratch_folder(spark).path
    feed = LandingFeed(spark, data_dir)
    snapshots = []
    freshness = {}
    store = get_feed_store(feed, location)

    def capture_cycle_state(cycle_no: int) -> None:
        snapshots.append(store.snapshot())
        freshness[cycle_no] = landing_freshness(
            with_stored_landing(feed, location), now, warn_after
        )

    with store.run() as run:
        copy_landing(run, feed)
    build_warehouse(with_stored_landing(feed, location), CLOCK, location)
    capture_cycle_state(0)
    for cycle_no, clock in enumerate(cycles, start=1):
        export_and_load(feed.at(clock), location, folder, BATCH_SIZE)
        capture_cycle_state(cycle_no)

    parts = {
        (cycle_no, name): warehouse[name].select(*columns.values()).toDF(*columns)
        for cycle_no, warehouse in enumerate(build_snapshot_warehouses(snapshots))
        for name, columns in _MONITORED_TABLES.items()
    }
    grain = ["cycle_no", "relation"]
    price = col("price").cast("decimal(38,2)")
    totals = summarize_parts(
        grain, parts, latest_time=F.max("time"), total_price=F.sum(price)
    )
    statuses = union_with_label("cycle_no", freshness).select(
        "cycle_no", "source_name", "status"
    )
    return totals.join(statuses.toDF(*grain, "freshness"), grain, "left")


def warehouse_reconciliation_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = SCHEDULE,
    exclude: Collection[str] = (),
    location: str | None = None,
) -> DataFrame:
    """Build incrementally, reconciling the stored vault against a full reload on each run.

    A mismatch in any column not in ``exclude`` marks that build as failed, but does not reject rows
    or block later runs. Returns the outcome for each run and raw table.
    """
    location = location or create_scratch_folder(spark).path
    reconciliation_tests = partial(control_vault_tests, exclude=exclude)
    parts = {}
    for feed in scheduled_feeds(LandingFeed(spark, data_dir), schedule):
        build = build_warehouse(
            feed, feed.until or CLOCK, location, more_tests=reconciliation_tests
        )
        snapshot = build.warehouse.snapshot
        differences = snapshot.appended(DIFFERENCES, [snapshot.run_no])
        for table in RAW_TABLES:
            sides = differences.where(col("relation") == table.name).select("side")
            stored = snapshot.read(table.name).select(lit("table"))
            parts[snapshot.run_no, table.name] = sides.union(stored)

    sides = {"stored_rows": "table", "only_stored": "stored", "only_control": "control"}
    counts = {name: count_if(col("side") == side) for name, side in sides.items()}
    outcomes = summarize_parts([RUN_NO, "relation"], parts, **counts).drop("row_count")
    passed = col("only_stored") + col("only_control") == 0
    run_reconciled = bool_and(passed).over(Window.partitionBy(RUN_NO))
    return outcomes.withColumns({"passed": passed, "run_reconciled": run_reconciled})


def vault_back_out_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    withdrawal: Withdrawal = FAULTY_DELIVERIES,
    location: str | None = None,
) -> DataFrame:
    """Load the order tables, roll back a record source's deliveries and return the corrections."""
    location = location or create_scratch_folder(spark).path
    feed = LandingFeed(spark, data_dir)
    load_in_runs(get_feed_store(feed, location), [feed], ORDER_TABLES)
    return back_out_orders(feed, location, withdrawal)
