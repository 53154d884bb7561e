"""Warehouse tables maintained by streaming queries."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col
from pyspark.sql.streaming import StreamingQuery

from strongroom.model import AUDIT_COLUMNS, LOAD_TIME, RECORD_SOURCE
from strongroom.sales.feeds import LandingFeed
from strongroom.sales.reports import REPORT_GROUPS
from strongroom.sales.tables import (
    HUB_CUSTOMER,
    HUB_ORDER,
    LINK_CUSTOMER_ORDER,
    SAT_CUSTOMER,
    SAT_ORDER,
    TIER,
    with_tier,
)
from strongroom.sales.warehouse import GEOGRAPHY, DerivedWarehouse
from strongroom.streaming.counts import COUNT, Grouping, stream_link_counts
from strongroom.streaming.landing import stream_monitor
from strongroom.streaming.marts import stream_fact, stream_latest_records
from strongroom.streaming.sink import StoreSink

_KEY_NAMES = {"o_custkey": "customer_id", "o_orderkey": "order_id"}


@dataclass(frozen=True)
class StreamingTable(ABC):
    """A table in the sink's store, updated from a feed of streaming landing tables."""

    name: ClassVar[str]

    feed: LandingFeed
    sink: StoreSink

    @abstractmethod
    def start(self) -> StreamingQuery:
        """Start the streaming query, or resume it from the sink's checkpoint."""

    def read(self) -> DataFrame:
        """Read the table's latest state."""
        return self.sink.store.read(self.name)


class CurrentOrders(StreamingTable):
    """The latest record and tier for each order, even if records arrive out of order."""

    name = "current_orders"

    def start(self) -> StreamingQuery:
        columns = ["o_orderkey", SAT_ORDER.hashdiff, *SAT_ORDER.payload, *AUDIT_COLUMNS]
        records = with_tier(self.feed.stage_of(SAT_ORDER).select(*columns))
        return stream_latest_records(records, SAT_ORDER, self.name, self.sink)

    def read(self) -> DataFrame:
        renamed = (
            super().read().withColumnsRenamed({**_KEY_NAMES, LOAD_TIME: "last_seen"})
        )
        return renamed.select(
            "order_id", *SAT_ORDER.payload, TIER, "last_seen", RECORD_SOURCE
        )


class CustomerOrders(StreamingTable):
    """The customer-order fact table. Each order is emitted once its customer has arrived."""

    name = "fct_customer_order"

    def start(self) -> StreamingQuery:
        staged_records = self.feed.offers(
            [HUB_CUSTOMER, HUB_ORDER, LINK_CUSTOMER_ORDER]
        )
        return stream_fact(staged_records, LINK_CUSTOMER_ORDER, self.name, self.sink)

    def read(self) -> DataFrame:
        return super().read().withColumnsRenamed(_KEY_NAMES)


class RegionTierCounts(StreamingTable):
    """Order counts by region, nation and tier, updated as orders and customers change."""

    name = "orders_by_region_tier"

    def start(self) -> StreamingQuery:
        with_geography = DerivedWarehouse(self.feed).with_geography
        groupings = [
            Grouping(SAT_ORDER, with_tier, (TIER,)),
            Grouping(SAT_CUSTOMER, with_geography, GEOGRAPHY),
        ]
        staged_records = self.feed.offers(
            [SAT_CUSTOMER, SAT_ORDER, LINK_CUSTOMER_ORDER]
        )
        return stream_link_counts(
            staged_records, LINK_CUSTOMER_ORDER, groupings, self.name, self.sink
        )

    def read(self) -> DataFrame:
        counts = super().read().select(*REPORT_GROUPS, col(COUNT).alias("cnt_orders"))
        return counts.orderBy(*(asc_nulls_last(name) for name in REPORT_GROUPS))


class LandingMonitor(StreamingTable):
    """Counts of landed, missing-key and delayed rows by feed, record source and load hour."""

    name = "landing_monitor"

    def start(self) -> StreamingQuery:
        feeds = {
            "customer": (self.feed.customers(), "c_custkey"),
            "orders": (self.feed.orders(), "o_orderkey"),
        }
        return stream_monitor(feeds, self.name, self.sink)
