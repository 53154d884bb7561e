"""Read the marts of multiple runs in one job without reshuffling all orders for each run."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from strongroom.model import VaultTable
from strongroom.operators.narrowing import KeyBloomFilter
from strongroom.operators.relations import union_all
from strongroom.runtime import is_small
from strongroom.sales.tables import HUB_ORDER, ORDER_TABLES
from strongroom.sales.warehouse import StoredWarehouse
from strongroom.sources.store import Snapshot

_TABLES = tuple(table.name for table in ORDER_TABLES)
# Views that can be computed independently for each order.
_VIEWS = ("dim_order", "fct_customer_order")


def build_snapshot_warehouses(snapshots: Sequence[Snapshot]) -> list[StoredWarehouse]:
    """Build a warehouse for each snapshot. Snapshots must come from one store, oldest first.

    Orders unchanged since the first snapshot share a query plan, so Spark shuffles them only once.
    This requires append-only tables; otherwise each snapshot is read independently.
    """
    first, last = snapshots[0], snapshots[-1]
    has_removed_parts = any(
        _get_unshared_parts(earlier, later, name)
        for earlier, later in pairwise(snapshots)
        for name in _TABLES
    )
    if has_removed_parts or is_small(first.read(HUB_ORDER.name)):
        return [StoredWarehouse(snapshot) for snapshot in snapshots]
    key_cols = [HUB_ORDER.hash_key]
    changed_keys = union_all(
        last.read_parts(name, _get_unshared_parts(last, first, name)).select(*key_cols)
        for name in _TABLES
    )
    change_filter = KeyBloomFilter.of(changed_keys, key_cols, changed_keys.count())
    return [_UnionWarehouse(snapshot, first, change_filter) for snapshot in snapshots]


class _OrderSubsetWarehouse(StoredWarehouse):
    """A warehouse whose order tables are read from ``orders`` and filtered by ``filter_fn``."""

    def __init__(
        self,
        snapshot: Snapshot,
        orders: Snapshot,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(snapshot)
        self._chosen = {name: filter_fn(orders.read(name)) for name in _TABLES}

    def _table(self, name: str) -> DataFrame:
        return self._chosen[name] if name in self._chosen else super()._table(name)


class _UnionWarehouse(StoredWarehouse):
    """A full warehouse whose order marts are the union of unchanged and possibly changed orders."""

    def __init__(
        self, snapshot: Snapshot, baseline: Snapshot, change_filter: KeyBloomFilter
    ) -> None:
        super().__init__(snapshot)
        unchanged = _OrderSubsetWarehouse(snapshot, baseline, change_filter.refused)
        self._shares = (
            unchanged,
            _OrderSubsetWarehouse(snapshot, snapshot, change_filter.passed),
        )

    def __getitem__(self, relation: VaultTable | str) -> DataFrame:
        if relation in _VIEWS:
            return union_all(subset[relation] for subset in self._shares)
        return super().__getitem__(relation)


def _get_unshared_parts(snapshot: Snapshot, other: Snapshot, name: str) -> list[str]:
    return [
        part
        for part in snapshot.tables[name].parts
        if part not in other.tables[name].parts
    ]
