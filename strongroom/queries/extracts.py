"""Source table extracts: lookups, limited loads, backfill batches and exports."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from strongroom.model import AUDIT_COLUMNS
from strongroom.operators.batching import take_first_n, assign_batches
from strongroom.operators.relations import union_with_label
from strongroom.queries.defaults import CLOCK
from strongroom.runtime import create_scratch_folder
from strongroom.sales.build import refresh_references
from strongroom.sales.deliveries import export_new_orders
from strongroom.sales.feeds import TableFeed
from strongroom.sales.schemas import ORDER
from strongroom.sources.export import read_export
from strongroom.sources.store import Store

BATCH_SIZE = 1000


def reference_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    clocks: Sequence[datetime] = (CLOCK - timedelta(days=1), CLOCK),
) -> DataFrame:
    """Overwrite nations and regions at each time in ``clocks`` and return the final snapshot."""
    store = Store.scratch(spark)
    for clock in clocks:
        with store.run() as run:
            refresh_references(run, TableFeed(spark, data_dir, clock))
    output_columns = {
        "ref_nation": [
            "ref_key",
            "ref_name",
            "region_key",
            "ref_comment",
            *AUDIT_COLUMNS,
        ],
        "ref_region": ["ref_key", "ref_name", "ref_comment", *AUDIT_COLUMNS],
    }
    stored = {
        name: store.read(name).toDF(*columns)
        for name, columns in output_columns.items()
    }
    return union_with_label("relation", stored)


def first_customers_by_key(
    spark: SparkSession, data_dir: str, *, limit: int = 10, clock: datetime = CLOCK
) -> DataFrame:
    """Return the first ``limit`` customers by key, with audit columns for an initial load.

    A ``limit`` below 1 returns all customers.
    """
    return take_first_n(
        TableFeed(spark, data_dir, clock).customers(), "c_custkey", limit
    )


def order_backfill_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = BATCH_SIZE,
    batch_no: int | None = None,
) -> DataFrame:
    """Return source orders with key rank and backfill batch, filtered to ``batch_no`` if given."""
    orders = TableFeed(spark, data_dir).table("source_orders")
    return assign_batches(orders, "o_orderkey", size, only=batch_no)


def keyset_export(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    size: int = BATCH_SIZE,
    clock: datetime | None = None,
) -> DataFrame:
    """Export source orders above the highest landed key to CSV batches and read them back.

    Files are written to a subfolder of ``folder`` named after ``clock`` (default: the current time).
    If ``folder`` is omitted, they go to scratch space and last only until the application exits.
    """
    feed = TableFeed(spark, data_dir).at(clock or datetime.now(UTC))
    exported = export_new_orders(
        feed, folder or create_scratch_folder(spark).path, size
    )
    return read_export(spark, exported, ORDER)
