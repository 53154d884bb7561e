"""End-to-end ingestion of daily file deliveries, from landing to the marts."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strongroom.functions.instants import timestamp_literal
from strongroom.operators.batching import filter_above_max_key
from strongroom.operators.marts import EFFECTIVE_TIME
from strongroom.operators.quality import freshness
from strongroom.operators.relations import union_with_label
from strongroom.operators.skew import salted_join
from strongroom.runtime import run_in_parallel, materialize_if_large
from strongroom.sales.build import get_feed_store, load_feed
from strongroom.sales.feeds import CUSTOMER_SOURCE, ORDER_SOURCE, Feed, LandingFeed
from strongroom.sales.schemas import LANDED_ORDER
from strongroom.sales.tables import TIER
from strongroom.sales.warehouse import StoredWarehouse
from strongroom.sources.export import export_batches
from strongroom.sources.files import (
    LandingTable,
    import_landed_rows,
    list_delivered_files,
    land_folder,
    get_rows_to_load,
)
from strongroom.sources.line_formats import csv_lines, json_lines
from strongroom.sources.store import Run

CUSTOMER_LANDING = LandingTable(
    "landing_customer", CUSTOMER_SOURCE, json_lines("raw_json")
)
ORDER_LANDING = LandingTable("landing_orders", ORDER_SOURCE, csv_lines(LANDED_ORDER))
LANDING_TABLES = (CUSTOMER_LANDING, ORDER_LANDING)


def bootstrap_from_landing(feed: LandingFeed, location: str) -> None:
    """Initialize a store by copying another loader's landing tables and loading the vault."""
    with get_feed_store(feed, location).run() as run:
        run_in_parallel(
            run.spark, [partial(copy_landing, run, feed), partial(load_feed, run, feed)]
        )


def copy_landing(run: Run, feed: LandingFeed) -> None:
    """Copy the feed's landing tables into the store. Load them before any further delivery."""

    def copy_table(table: LandingTable) -> None:
        import_landed_rows(run, feed.table(table.name).drop("visible_at"), table)

    run_in_parallel(run.spark, (partial(copy_table, table) for table in LANDING_TABLES))


def export_new_orders(feed: Feed, export_dir: str, batch_size: int) -> str:
    """Export source orders above the maximum landed key, in CSV batches of ``batch_size`` rows.

    Files are written to a new subdirectory of ``export_dir`` named after ``feed.clock``, so earlier
    exports are preserved. Returns the path of that subdirectory.
    """
    new_orders = filter_above_max_key(
        feed.table("source_orders"), "o_orderkey", feed.table(ORDER_LANDING.name)
    )
    output_path = f"{export_dir}/orders-{feed.clock:%Y%m%dT%H%M%S}"
    export_batches(new_orders, "o_orderkey", batch_size, output_path)
    return output_path


def export_and_load(
    feed: LandingFeed, location: str, export_dir: str, batch_size: int
) -> None:
    """Export the orders not yet landed in the store, land them at ``feed.clock`` and load them.

    If a cycle fails before its load is published, the next cycle lands the leftover files.
    """
    output_path = export_new_orders(
        with_stored_landing(feed, location), export_dir, batch_size
    )
    delivery_log = list_delivered_files(feed.spark, output_path).withColumn(
        "delivered_at", timestamp_literal(feed.clock)
    )
    load_deliveries(
        feed, location, {ORDER_LANDING: export_dir}, {ORDER_LANDING: delivery_log}
    )


def load_deliveries(
    feed: LandingFeed,
    location: str,
    input_dirs: Mapping[LandingTable, str],
    delivery_logs: Mapping[LandingTable, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Land new files from each table's directory, load the vault and return the published views.

    ``feed`` supplies the lookup tables and settings; the landing tables come from the store.
    Landing and loading share one run, so no file is ever landed without being loaded.
    ``delivery_logs`` provides an optional delivery log per table.
    """
    logs = delivery_logs or {}
    with get_feed_store(feed, location).run() as run:
        landing_steps = (
            partial(land_folder, run, path, t, logs.get(t))
            for t, path in input_dirs.items()
        )
        run_in_parallel(run.spark, landing_steps)
        load_feed(
            run,
            feed.using(**{t.name: get_rows_to_load(run, t) for t in LANDING_TABLES}),
        )
    return StoredWarehouse(run.after).publish(f"{feed.name}_")


def with_stored_landing(feed: Feed, location: str) -> Feed:
    """Return a copy of the feed that reads landing tables from its store where they exist."""
    snapshot = get_feed_store(feed, location).snapshot()
    existing_tables = [
        table.name for table in LANDING_TABLES if table.name in snapshot.tables
    ]
    return feed.using(**{name: snapshot.read(name) for name in existing_tables})


def landing_freshness(feed: Feed, now: datetime, warn_after: timedelta) -> DataFrame:
    """Return the age of the latest row in each landing table, with a warning if it is stale."""
    ages = {
        t.name: freshness(feed.table(t.name), "ldts", now, warn_after)
        for t in LANDING_TABLES
    }
    return union_with_label("source_name", ages)


def join_order_dimensions(
    views: Mapping[str, DataFrame], landed_orders: DataFrame | None = None
) -> DataFrame:
    """Join the published fact table to the main customer and order dimension attributes.

    If given, ``landed_orders`` is sampled to detect hot keys. The fact table then does not need to
    be materialized for sampling, and it shares the order hub's shuffle with the order dimension.
    """
    customers = views["dim_customer"].select(
        "customer_id",
        "c_name",
        "c_acctbal",
        "nation_name",
        "region_name",
        col(EFFECTIVE_TIME).alias("customer_effective_dts"),
    )
    orders = views["dim_order"].select(
        "order_id",
        "o_totalprice",
        TIER,
        col(EFFECTIVE_TIME).alias("order_effective_dts"),
    )
    facts = views["fct_customer_order"].select(
        "customer_id", "order_id", EFFECTIVE_TIME
    )
    if landed_orders is None:
        facts = sample_source_df = materialize_if_large(facts)
    else:
        sample_source_df = landed_orders.select("o_custkey", "o_orderkey").toDF(
            "customer_id", "order_id"
        )
    joined_df = salted_join(facts, orders, ["order_id"], keyed_like=sample_source_df)
    joined_df = salted_join(
        joined_df, customers, ["customer_id"], keyed_like=sample_source_df
    )
    return joined_df.select(*facts.columns, *customers.columns[1:], *orders.columns[1:])
