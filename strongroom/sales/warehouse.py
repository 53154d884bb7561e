"""Read interface for the warehouse's tables and views.

Reports accept any ``Warehouse``, whether it was persisted by a build or is derived from a feed
on demand.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strongroom.model import (
    LOAD_TIME,
    RECORD_SOURCE,
    BusinessSatellite,
    Satellite,
    VaultTable,
)
from strongroom.operators.business_vault import (
    get_business_satellite_inserts,
    enrich,
    build_reference_table,
)
from strongroom.operators.history import timeline
from strongroom.operators.marts import EFFECTIVE_TIME, build_dimension, build_fact
from strongroom.operators.ordered import SlicedWindow
from strongroom.operators.point_in_time import build_point_in_time, get_state_as_of
from strongroom.operators.raw_vault import (
    get_current_versions,
    filter_valid_keys,
    get_rows_to_insert,
)
from strongroom.operators.spine import AS_OF, END_OF_DAY, Spine
from strongroom.runtime import materialize_if_large
from strongroom.sales.feeds import Feed
from strongroom.sales.tables import (
    BV_SAT_ORDER,
    HUB_CUSTOMER,
    HUB_ORDER,
    LINK_CUSTOMER_ORDER,
    REFERENCE_TABLES,
    SAT_CUSTOMER,
    SAT_ORDER,
    TIER,
    VAULT_TABLES,
)
from strongroom.sources.store import Snapshot
from strongroom.sources.tables import register_temp_view

_CUSTOMER_ATTRIBUTES = tuple(
    name for name in SAT_CUSTOMER.payload if name != "c_nationkey"
)
GEOGRAPHY = ("nation_name", "region_name")


class Warehouse(ABC):
    """Provides access to tables and views by name or definition: ``warehouse["dim_order"]``."""

    def __getitem__(self, relation: VaultTable | str) -> DataFrame:
        name = relation if isinstance(relation, str) else relation.name
        return VIEWS[name](self) if name in VIEWS else self._table(name)

    @abstractmethod
    def _table(self, name: str) -> DataFrame:
        """Return a vault, reference or point-in-time table."""

    @property
    @abstractmethod
    def spine(self) -> Spine:
        """The date spine covering the days in ``as_of_dates``."""

    def scannable(self, table: VaultTable) -> DataFrame:
        """Return a vault table suitable for repeated scans."""
        return self[table]

    def keyed_like(self, table: VaultTable) -> DataFrame:
        """Return a DataFrame that is cheap to sample and has the same hot keys as ``table``."""
        return self[table]

    def timeline(
        self, table: Satellite | BusinessSatellite, attributes: Sequence[str]
    ) -> SlicedWindow:
        """Return a satellite's ordered versions for use with the ``history`` operators."""
        return timeline(
            self[table], table, attributes, keyed_like=self.keyed_like(table)
        )

    def pointers_on(self, day: date) -> DataFrame:
        """Return the customer point-in-time rows for ``day``; empty if it is outside the spine."""
        return build_customer_pit(self, self.spine.between(day, day))

    def customers_as_of(self, day: date) -> DataFrame:
        """Return each customer's attributes as of the end of a day in the spine."""
        versions = self.scannable(SAT_CUSTOMER)
        end_of_day = datetime.combine(day, END_OF_DAY)
        state = get_state_as_of(
            self.pointers_on(day), versions, SAT_CUSTOMER, end_of_day
        )
        customers = state.join(self.customer_ids(), "customer_hk")
        return customers.select(
            "customer_id", AS_OF, *SAT_CUSTOMER.payload, LOAD_TIME, RECORD_SOURCE
        )

    def publish(self, prefix: str = "") -> dict[str, DataFrame]:
        """Register the views as session temp views and return them keyed by unprefixed name."""
        return {name: register_temp_view(self[name], prefix + name) for name in VIEWS}

    def current_customers(self, versions: DataFrame | None = None) -> DataFrame:
        """Return each customer's keys and current attributes from ``versions`` (default: all)."""
        versions = self[SAT_CUSTOMER] if versions is None else versions
        latest = get_current_versions(
            versions, SAT_CUSTOMER.hash_key, SAT_CUSTOMER.hashdiff
        )
        return build_dimension(self.customer_ids(), latest, "customer_hk")

    def customers(self, versions: DataFrame | None = None) -> DataFrame:
        """Return the customer dimension with its hash key from ``versions`` (default: all)."""
        return self.with_geography(self.current_customers(versions)).select(
            "customer_hk",
            "customer_id",
            *_CUSTOMER_ATTRIBUTES,
            *GEOGRAPHY,
            EFFECTIVE_TIME,
            RECORD_SOURCE,
        )

    def orders(self) -> DataFrame:
        """Return the order dimension with its hash key."""
        latest = get_current_versions(
            self[BV_SAT_ORDER], SAT_ORDER.hash_key, SAT_ORDER.hashdiff
        )
        return build_dimension(self.order_ids(), latest, "order_hk").select(
            "order_hk",
            "order_id",
            *SAT_ORDER.payload,
            TIER,
            EFFECTIVE_TIME,
            RECORD_SOURCE,
        )

    def customer_ids(self) -> DataFrame:
        return self[HUB_CUSTOMER].select(
            "customer_hk", col("c_custkey").alias("customer_id")
        )

    def order_ids(self) -> DataFrame:
        return self[HUB_ORDER].select("order_hk", col("o_orderkey").alias("order_id"))

    def facts(self, **dimensions: DataFrame) -> DataFrame:
        """Return the fact table with its hash keys, joined to each dimension on the named key."""
        link = LINK_CUSTOMER_ORDER
        return build_fact(self[link], dimensions, keyed_like=self.keyed_like(link))

    def with_geography(self, customers: DataFrame) -> DataFrame:
        """Look up ``nation_name`` and ``region_name`` by ``c_nationkey``; null if unmatched."""
        nations = self["ref_nation"].select("n_nationkey", "n_name", "n_regionkey")
        regions = self["ref_region"].select("r_regionkey", "r_name")
        lookups = [
            ("c_nationkey", nations.toDF("c_nationkey", "nation_name", "_regionkey")),
            ("_regionkey", regions.toDF("_regionkey", "region_name")),
        ]
        return enrich(customers, lookups).drop("_regionkey")

    def bv_sat_customer(self) -> DataFrame:
        """Return the current version for each customer hash key, with nation and region names."""
        columns = [
            LOAD_TIME,
            *_CUSTOMER_ATTRIBUTES,
            "c_nationkey",
            RECORD_SOURCE,
            *GEOGRAPHY,
        ]
        latest = get_current_versions(
            self[SAT_CUSTOMER], SAT_CUSTOMER.hash_key, SAT_CUSTOMER.hashdiff
        )
        return self.with_geography(latest).select("customer_hk", *columns)

    def dim_customer(self) -> DataFrame:
        """Return each customer's business key and current attributes."""
        return self.customers().drop("customer_hk")

    def dim_order(self) -> DataFrame:
        """Return each order's business key, current attributes and tier."""
        return self.orders().drop("order_hk")

    def fct_customer_order(self) -> DataFrame:
        """Return each customer-order pair whose customer exists in the hub."""
        resolved = self.facts(
            customer_hk=self.customer_ids(), order_hk=self.order_ids()
        )
        return resolved.select("customer_id", "order_id", EFFECTIVE_TIME, RECORD_SOURCE)


VIEWS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "bv_sat_customer": Warehouse.bv_sat_customer,
    "dim_customer": Warehouse.dim_customer,
    "dim_order": Warehouse.dim_order,
    "fct_customer_order": Warehouse.fct_customer_order,
}
RELATIONS = (
    *(table.name for table in VAULT_TABLES),
    "as_of_dates",
    "pit_customer",
    *VIEWS,
)


def build_customer_pit(warehouse: Warehouse, spine: Spine) -> DataFrame:
    """Build the customer point-in-time table for the given date spine."""
    satellites = {SAT_CUSTOMER.name: warehouse[SAT_CUSTOMER]}
    return build_point_in_time(
        warehouse[HUB_CUSTOMER], satellites, HUB_CUSTOMER.hash_key, spine
    )


class StoredWarehouse(Warehouse):
    """A warehouse backed by a single run's snapshot."""

    def __init__(self, snapshot: Snapshot) -> None:
        self.snapshot = snapshot

    def _table(self, name: str) -> DataFrame:
        return self.snapshot.read(name)

    @cached_property
    def spine(self) -> Spine:
        return Spine.listed_in(self["as_of_dates"])

    def pointers_on(self, day: date) -> DataFrame:
        return self.snapshot.read_days("pit_customer", day, day)


class DerivedWarehouse(Warehouse):
    """A warehouse equivalent to an initial load from a feed. Tables are computed lazily."""

    def __init__(self, feed: Feed) -> None:
        self.feed = feed
        self._plans: dict[str, DataFrame] = {}
        self._scannable: set[str] = set()

    def _table(self, name: str) -> DataFrame:
        if name not in self._plans:
            self._plans[name] = self._derive(name)
        return self._plans[name]

    def scannable(self, table: VaultTable) -> DataFrame:
        if table.name not in self._scannable:
            self._plans[table.name] = materialize_if_large(self[table])
            self._scannable.add(table.name)
        return self[table]

    def keyed_like(self, table: VaultTable) -> DataFrame:
        raw_table = table.source if isinstance(table, BusinessSatellite) else table
        return filter_valid_keys(self.feed.stage_of(raw_table), raw_table)

    @cached_property
    def spine(self) -> Spine:
        # The earliest staged record with a valid key gives the satellite's start without a shuffle.
        return Spine.covering(self.keyed_like(SAT_CUSTOMER), self.feed.clock.date())

    def _derive(self, name: str) -> DataFrame:
        if name in REFERENCE_TABLES:
            return build_reference_table(
                self.feed.table(REFERENCE_TABLES[name]), self.feed.clock
            )
        if name == "as_of_dates":
            return self.spine.dates(self.feed.spark)
        if name == "pit_customer":
            return build_customer_pit(self, self.spine)
        table = {table.name: table for table in VAULT_TABLES}[name]
        if isinstance(table, BusinessSatellite):
            return get_business_satellite_inserts(self[table.source], table)
        return get_rows_to_insert(self.feed.stage_of(table), table)
