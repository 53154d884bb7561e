"""Declarative Data Vault table definitions.

Each definition describes a table's contents. They drive staging, loading, testing and re-keying,
so a new hub, link or satellite needs no table-specific code.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

LOAD_TIME = "load_datetime"
RECORD_SOURCE = "record_source"
AUDIT_COLUMNS = (LOAD_TIME, RECORD_SOURCE)


@dataclass(frozen=True)
class Hub:
    """A table with one row per business key, recording its first load time and record source."""

    name: str
    hash_key: str
    business_key: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.hash_key, *self.business_key, *AUDIT_COLUMNS)


@dataclass(frozen=True)
class Link:
    """A table with one row per combination of hub keys, taken from its first occurrence.

    The link's hash key is computed from the hubs' business keys in the order of ``hubs``, unless
    ``key_order`` lists the same columns in another order. Each hub is declared with the column
    names of the link's source records, so only its name has to match the stored hub.
    """

    name: str
    hash_key: str
    hubs: tuple[Hub, ...]
    key_order: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.key_order and sorted(self.key_order) != sorted(self._hub_columns):
            raise ValueError(
                f"{self.name}: key_order must rearrange {self._hub_columns}"
            )

    @property
    def _hub_columns(self) -> tuple[str, ...]:
        return tuple(column for hub in self.hubs for column in hub.business_key)

    @property
    def business_key(self) -> tuple[str, ...]:
        return self.key_order or self._hub_columns

    @property
    def foreign_keys(self) -> tuple[str, ...]:
        return tuple(hub.hash_key for hub in self.hubs)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.hash_key, *self.foreign_keys, *AUDIT_COLUMNS)


@dataclass(frozen=True)
class Satellite:
    """The attribute history of a hub or link, with one row per change.

    ``source_filter`` ignores records that are not newer than their key's latest stored row. Disable
    it only for a feed that delivers each record exactly once: late-arriving records are then kept,
    but replayed history would be duplicated. ``by_load_day`` partitions the table by load date, so
    that a downstream business satellite reads only the latest partitions.
    """

    name: str
    parent: Hub | Link
    hashdiff: str
    payload: tuple[str, ...]
    source_filter: bool = True
    by_load_day: bool = False

    @property
    def hash_key(self) -> str:
        return self.parent.hash_key

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.hash_key, self.hashdiff, *self.payload, *AUDIT_COLUMNS)


@dataclass(frozen=True)
class BusinessSatellite:
    """A satellite extended with the columns computed by the row-level business rule ``derive``."""

    name: str
    source: Satellite
    derive: Callable[[DataFrame], DataFrame]

    @property
    def hash_key(self) -> str:
        return self.source.hash_key

    @property
    def hashdiff(self) -> str:
        return self.source.hashdiff


type RawTable = Hub | Link | Satellite
type VaultTable = RawTable | BusinessSatellite


def record_columns(table: RawTable) -> tuple[str, ...]:
    """Return the source columns needed to compute a table's columns, including its hashes."""
    is_satellite = isinstance(table, Satellite)
    hashed_cols = (
        (*table.parent.business_key, *table.payload)
        if is_satellite
        else table.business_key
    )
    return tuple(dict.fromkeys((*hashed_cols, *AUDIT_COLUMNS)))


def required_hash_keys(table: RawTable) -> tuple[str, ...]:
    """Return the hash keys that a record must have to be loaded into a table."""
    hub_or_link = table.parent if isinstance(table, Satellite) else table
    return (
        hub_or_link.hash_key,
        *(hub_or_link.foreign_keys if isinstance(hub_or_link, Link) else ()),
    )
