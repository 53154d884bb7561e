"""Warehouse input feeds, which read from landing tables or directly from source tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import cached_property
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strongroom.functions.hashing import DEFAULT_HASH_CONFIG, HashConfig
from strongroom.functions.instants import to_naive_utc, in_time_range
from strongroom.model import LOAD_TIME, RECORD_SOURCE, VaultTable
from strongroom.operators.staging import (
    cast_to_schema,
    stage_for,
    unpack_json,
    with_audit_columns,
)
from strongroom.plans.loading import Offer
from strongroom.runtime import materialize_if_large
from strongroom.sales.schemas import CUSTOMER, INPUTS, ORDER
from strongroom.sales.tables import (
    CUSTOMER_TABLES,
    HUB_CUSTOMER,
    ORDER_TABLES,
    VAULT_TABLES,
)
from strongroom.sources.tables import align_to_schema, read_table

CUSTOMER_SOURCE = "CUSTOMER_SYSTEM"
ORDER_SOURCE = "ORDERS_SYSTEM"

_LANDING_AUDIT = {"ldts": LOAD_TIME, "rsrc": RECORD_SOURCE}


def parse_landed_customers(landing_df: DataFrame) -> DataFrame:
    """Parse landed customer JSON (batch or streaming) into typed columns with audit columns."""
    return unpack_json(landing_df, "raw_json", CUSTOMER).withColumnsRenamed(
        _LANDING_AUDIT
    )


def parse_landed_orders(landing_df: DataFrame) -> DataFrame:
    """Cast landed orders (batch or streaming) to the source schema, with audit columns."""
    return cast_to_schema(landing_df, ORDER).withColumnsRenamed(_LANDING_AUDIT)


def _is_customer_table(table: VaultTable) -> bool:
    return table.hash_key == HUB_CUSTOMER.hash_key


@dataclass(frozen=True)
class Feed(ABC):
    """A source of typed customer and order records, with the load's timestamp and hash config.

    Input tables are read from ``<folder>/<name>.parquet`` unless overridden with ``using``.
    """

    name: ClassVar[str]
    arrival: ClassVar[str | None] = None

    spark: SparkSession
    folder: str
    clock: datetime = field(default_factory=lambda: to_naive_utc(datetime.now(UTC)))
    hashing: HashConfig = DEFAULT_HASH_CONFIG
    supplied: Mapping[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Return an input table by name."""
        if name in self.supplied:
            return self.supplied[name]
        return read_table(self.spark, f"{self.folder}/{name}.parquet", INPUTS[name])

    def using(self, **tables: DataFrame) -> Self:
        """Return a copy with the given inputs overridden by catalog tables, batches or streams."""
        return replace(self, supplied={**self.supplied, **tables})

    def at(self, clock: datetime) -> Self:
        """Return a copy with ``clock`` set to the given time, normalized to UTC."""
        return replace(self, clock=to_naive_utc(clock))

    @abstractmethod
    def customers(self) -> DataFrame:
        """Return customer records with their declared types and audit columns."""

    @abstractmethod
    def orders(self) -> DataFrame:
        """Return order records with their declared types and audit columns."""

    def staged_customers(self) -> DataFrame:
        """Return customer records with their hashes, for single-pass consumers."""
        return stage_for(self.customers(), CUSTOMER_TABLES, self.hashing)

    def staged_orders(self) -> DataFrame:
        """Return order records with their hashes, for single-pass consumers."""
        return stage_for(self.orders(), ORDER_TABLES, self.hashing)

    def stage_of(self, table: VaultTable) -> DataFrame:
        """Return the staged records for a vault table, prepared for reuse by multiple loaders."""
        return self._customer_stage if _is_customer_table(table) else self._order_stage

    def offers(self, tables: Sequence[VaultTable] = VAULT_TABLES) -> list[Offer]:
        """Return one ``Offer`` for each staged dataset that feeds any of ``tables``."""
        groups = [
            [t for t in tables if _is_customer_table(t) == is_customer]
            for is_customer in (True, False)
        ]
        rehashable = all(table in VAULT_TABLES for table in tables)
        return [
            Offer(
                self.stage_of(group[0]), group, self.hashing, rehashable, self.arrival
            )
            for group in groups
            if group
        ]

    @cached_property
    def _customer_stage(self) -> DataFrame:
        return self.staged_customers()

    @cached_property
    def _order_stage(self) -> DataFrame:
        # Keep this lazy so that hubs and links scan only four columns and never compute the hashdiff.
        return self.staged_orders()


@dataclass(frozen=True)
class LandingFeed(Feed):
    """A feed of all landed records, with their actual load time, record source and file lineage."""

    name = "landing"
    arrival = "visible_at"

    since: datetime | None = None
    until: datetime | None = None

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        if (self.since or self.until) and "visible_at" in INPUTS[name].names:
            return df.where(in_time_range(col("visible_at"), self.since, self.until))
        return df

    def customers(self) -> DataFrame:
        return parse_landed_customers(self.table("landing_customer"))

    def orders(self) -> DataFrame:
        return parse_landed_orders(self.table("landing_orders"))

    def visible(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> Self:
        """Return a copy limited to rows where ``since <= visible_at < until``."""
        return replace(self, since=since, until=until)

    @cached_property
    def _customer_stage(self) -> DataFrame:
        # Reading any column requires parsing the JSON, which costs more than materializing the result.
        # The hashes are cheaper to recompute than to store.
        typed_df = self.customers()
        parsed_df = typed_df if typed_df.isStreaming else materialize_if_large(typed_df)
        return stage_for(parsed_df, CUSTOMER_TABLES, self.hashing)


class TableFeed(Feed):
    """A feed of the source systems' current rows, all with ``clock`` as their load time."""

    name = "tables"

    def customers(self) -> DataFrame:
        return with_audit_columns(
            self.table("source_customer"), CUSTOMER_SOURCE, self.clock
        )

    def orders(self) -> DataFrame:
        return with_audit_columns(self.table("source_orders"), ORDER_SOURCE, self.clock)

    def conforming(self, **tables: DataFrame) -> Self:
        """Like ``using``, but align mismatched types and missing columns to the declared schema."""
        return self.using(
            **{name: align_to_schema(df, INPUTS[name]) for name, df in tables.items()}
        )
