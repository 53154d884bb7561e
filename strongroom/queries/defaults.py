"""Default clock and schedule for the built-in jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from strongroom.model import VaultTable
from strongroom.sales.build import load_in_runs, scheduled_feeds
from strongroom.sales.feeds import LandingFeed
from strongroom.sales.warehouse import DerivedWarehouse
from strongroom.sources.store import Store

type Schedule = Sequence[datetime | None]

CLOCK = datetime(2024, 3, 31, 6)
# Each run reads the rows that were visible before its cutoff; the last run reads all rows.
SCHEDULE = (datetime(2024, 3, 11), datetime(2024, 3, 21), None)


def landed_warehouse(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DerivedWarehouse:
    """Return a warehouse over all landed rows, with its relations derived lazily."""
    return DerivedWarehouse(LandingFeed(spark, data_dir, clock))


def scheduled_store(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[VaultTable],
    schedule: Schedule = SCHEDULE,
    *,
    only_new: bool = False,
) -> Store:
    """Return a scratch store with ``tables`` loaded by the scheduled runs."""
    store = Store.scratch(spark)
    feeds = scheduled_feeds(
        LandingFeed(spark, data_dir, CLOCK), schedule, only_new=only_new
    )
    load_in_runs(store, feeds, tables)
    return store
