"""Initial and incremental builds of the stored warehouse, through a single entry point."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from strongroom.functions.instants import timestamp_literal
from strongroom.model import VaultTable
from strongroom.operators.business_vault import build_reference_table
from strongroom.operators.quality import DataTest, assert_tests_passed, run_data_tests
from strongroom.operators.spine import AS_OF, Spine
from strongroom.plans.loading import AUDIT_LAYER, BUSINESS_VAULT_LAYER, load_vault
from strongroom.runtime import run_in_parallel, scratch_scope
from strongroom.sales.data_tests import data_tests
from strongroom.sales.feeds import Feed, LandingFeed
from strongroom.sales.tables import (
    CUSTOMER_TABLES,
    ORDER_TABLES,
    REFERENCE_TABLES,
    SAT_CUSTOMER,
    VAULT_TABLES,
)
from strongroom.sales.warehouse import StoredWarehouse, build_customer_pit
from strongroom.sources.store import Run, Snapshot, Store

STAGING_LAYER = "staging"

# Callback that takes a loaded run and its feed and returns additional data tests for the build.
type MoreTests = Callable[[Run, Feed], Iterable[DataTest]]


@dataclass(frozen=True)
class Build:
    """A published build: the warehouse, its registered views and its data test results."""

    warehouse: StoredWarehouse
    views: dict[str, DataFrame]
    test_results: DataFrame

    def relation(self, name: str) -> DataFrame:
        """Return a published view or stored table by name."""
        return self.views[name] if name in self.views else self.warehouse[name]

    def raise_if_failed(self) -> None:
        """Raise ``DataQualityError`` if any data test of this build failed."""
        assert_tests_passed(self.test_results)


def build_warehouse(
    feed: Feed,
    clock: datetime,
    location: str,
    *,
    more_tests: MoreTests = lambda run, feed: (),
) -> Build:
    """Load a feed's new records, rebuild derived tables, run data tests and publish atomically.

    Each feed has its own store under ``location``, with a directory per layer, and its own views,
    such as ``landing_dim_order``. Failed data tests mark the build as failed in the ``builds``
    table but do not block any rows: an order with a late-arriving customer is still valid.
    """
    feed = feed.at(clock)

    def load_customers() -> None:
        load_vault(run, *feed.offers(CUSTOMER_TABLES))
        rebuild_point_in_time(run, feed.clock)

    def load_orders() -> None:
        load_vault(run, *feed.offers(ORDER_TABLES))

    with get_feed_store(feed, location).run() as run, scratch_scope():
        load_lookups = partial(refresh_references, run, feed)
        run_in_parallel(run.spark, [load_customers, load_orders, load_lookups])
        warehouse = StoredWarehouse(run.after)
        tests = [*data_tests(warehouse), *more_tests(run, feed)]
        test_results = run.append("test_results", run_data_tests(tests), AUDIT_LAYER)
        run.append(
            "builds", _summarize_build_status(test_results, feed.clock), AUDIT_LAYER
        )
    return Build(warehouse, warehouse.publish(f"{feed.name}_"), test_results)


def get_feed_store(feed: Feed, location: str) -> Store:
    """Return the feed's dedicated store, so that two feeds never share a table."""
    return Store(feed.spark, f"{location}/{feed.name}")


def load_feed(
    run: Run, feed: Feed, tables: Sequence[VaultTable] = VAULT_TABLES
) -> dict[str, DataFrame]:
    """Refresh the lookup tables and load the vault, which are the views' only dependencies.

    Returns the appended rows by table name.
    """
    steps = [
        partial(_load_tables, run, feed, tables),
        partial(refresh_references, run, feed),
    ]
    return run_in_parallel(run.spark, steps)[0]


def refresh_references(run: Run, feed: Feed) -> None:
    """Overwrite the lookup tables with snapshots timestamped with ``feed.clock``."""

    def refresh_table(name: str, source: str) -> None:
        run.replace(
            name, build_reference_table(feed.table(source), feed.clock), STAGING_LAYER
        )

    run_in_parallel(
        run.spark,
        (partial(refresh_table, *names) for names in REFERENCE_TABLES.items()),
    )


def rebuild_point_in_time(run: Run, clock: datetime) -> None:
    """Overwrite ``as_of_dates`` and ``pit_customer``, since late data can restate any past day."""
    warehouse = StoredWarehouse(run.after)
    spine = Spine.covering(warehouse[SAT_CUSTOMER], clock.date())
    overwrite_table = partial(run.replace, layer=BUSINESS_VAULT_LAYER)
    write_dates = partial(overwrite_table, "as_of_dates", spine.dates(run.spark))
    pit_df = build_customer_pit(warehouse, spine)
    write_pit = partial(
        overwrite_table, "pit_customer", pit_df, day_of=AS_OF, by_week=True
    )
    run_in_parallel(run.spark, [write_dates, write_pit])


def scheduled_feeds(
    feed: LandingFeed, cutoffs: Sequence[datetime | None], *, only_new: bool = False
) -> Iterator[LandingFeed]:
    """Yield one feed per run, limited to the rows visible before its cutoff (all rows for None).

    With ``only_new``, each feed excludes the rows that were visible to earlier runs.
    """
    for since, until in pairwise([None, *cutoffs]):
        yield feed.visible(since if only_new else None, until)


def load_in_runs(
    store: Store, feeds: Iterable[Feed], tables: Sequence[VaultTable] = VAULT_TABLES
) -> list[Snapshot]:
    """Load vault tables from each feed in a separate run; return the snapshot after each run."""
    snapshots = []
    for feed in feeds:
        with store.run() as run:
            _load_tables(run, feed, tables)
        snapshots.append(store.snapshot())
    return snapshots


def _load_tables(
    run: Run, feed: Feed, tables: Sequence[VaultTable]
) -> dict[str, DataFrame]:
    with scratch_scope():
        # Copy the feed, because its cached staging data is deleted when this scope exits.
        return load_vault(run, *replace(feed).offers(tables))


def _summarize_build_status(test_results: DataFrame, clock: datetime) -> DataFrame:
    failed_count = count_if(~col("passed"))
    return test_results.agg(
        timestamp_literal(clock).alias("built_at"),
        failed_count.alias("failed_tests"),
        when(failed_count == 0, "passed").otherwise("failed").alias("status"),
    )
