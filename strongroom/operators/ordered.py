"""Skew-tolerant window functions over each key's history.

A standard window sorts all rows of a key in one task. ``SlicedWindow`` splits a hot key into
consecutive slices, evaluates the window within each slice, and carries over the one value that each
slice needs from the others, such as the previous row's value or the running total. Those values
come from a pre-aggregated table with one row per slice. Without hot keys, the plan is a standard
window.

    SlicedWindow.of(versions, ["customer_hk"], ["load_datetime"]).add(
        version_no=row_number(), valid_to=lead("load_datetime")
    ).rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from strongroom.operators.relations import nulls_last_sort_key
from strongroom.operators.skew import HotKeys
from strongroom.runtime import materialize

_SLICE = "_slice"


class WindowOperation(Protocol):
    """A window function that can be evaluated over a whole key or slice by slice."""

    def within(self, window: WindowSpec) -> Column:
        """Evaluate over a window that contains all rows of the key."""

    def summary(self, sort_key: Column) -> Column:
        """Aggregate one slice into the value that other slices need."""

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the summaries of the key's other slices."""

    def across(self, window: WindowSpec, carry: Column) -> Column:
        """Evaluate over a window that contains one slice, applying its carry-over value."""


@dataclass(frozen=True)
class _OffsetOperation:
    value: Column | str
    shift: Callable[[Column | str], Column]
    edge: Callable[[Column | str, Column], Column]

    def within(self, window: WindowSpec) -> Column:
        return self.shift(self.value).over(window)

    def summary(self, sort_key: Column) -> Column:
        return self.edge(self.value, sort_key)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return self.shift(summary).over(summary_window)

    def across(self, window: WindowSpec, carry: Column) -> Column:
        has_adjacent_row = self.shift(lit(True)).over(window)
        return when(has_adjacent_row, self.within(window)).otherwise(carry)


@dataclass(frozen=True)
class _RunningAggregate:
    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    def within(self, window: WindowSpec) -> Column:
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key: Column) -> Column:
        return self.aggregate(self.value)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return self.aggregate(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def across(self, window: WindowSpec, carry: Column) -> Column:
        return self.combine(self.within(window), carry)


def lag(value: Column | str) -> WindowOperation:
    """Return the value from the key's previous row, or null for its first row."""
    return _OffsetOperation(value, F.lag, max_by)


def lead(value: Column | str) -> WindowOperation:
    """Return the value from the key's next row, or null for its last row."""
    return _OffsetOperation(value, F.lead, min_by)


def running_sum(value: Column | str) -> WindowOperation:
    """Return the sum of the key's non-null values up to the current row."""
    return _RunningAggregate(
        value,
        F.sum,
        lambda subtotal, carry: coalesce(subtotal + carry, subtotal, carry),
    )


def running_max(value: Column | str) -> WindowOperation:
    """Return the maximum of the key's non-null values up to the current row."""
    return _RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> WindowOperation:
    """Return the minimum of the key's non-null values up to the current row."""
    return _RunningAggregate(value, F.min, least)


def row_number() -> WindowOperation:
    """Return the 1-based row number within the key, as a bigint."""
    return running_sum(lit(1))


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, ascending with nulls last.

    Rows with equal ``keys`` and ``order`` values stay in one slice and are sorted by the
    tie-breaker columns in ``ties``. Deduplicate or aggregate them first if there can be very many.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    ties: Sequence[str] = ()
    hot: HotKeys | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        keyed_like: DataFrame | None = None,
    ) -> Self:
        """Build a window over ``df``, slicing hot keys. With empty ``keys`` the window is global.

        If ``df`` is expensive to compute, pass a cheaper table with the same keys as ``keyed_like``.
        ``df`` is then materialized for the extra slicing passes only if that table has a hot key.
        """
        if keyed_like is not None:
            if HotKeys.find(keyed_like, keys) is None:
                return cls(df, keys, order_by)
            df = materialize(df)
        hot_keys = HotKeys.find(df, keys) if keys else HotKeys.whole_table(df)
        return cls(
            df if hot_keys is None else hot_keys.sliced(df, order_by, _SLICE),
            keys,
            order_by,
            hot=hot_keys,
        )

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE)

    def where(self, condition: Column) -> Self:
        """Filter the rows. Subsequent operations see only those that match."""
        return replace(self, frame=self.frame.where(condition))

    def changes(self, column: str) -> Self:
        """Keep each key's first row and every row where ``column`` differs from the previous row."""
        # Wrap in a struct to distinguish a missing previous row from a null previous value.
        wrapped = struct(column)
        changed = self.add(_before=lag(wrapped)).where(
            ~col("_before").eqNullSafe(wrapped)
        )
        return replace(self, frame=changed.frame.drop("_before"))

    def add(self, **operations: WindowOperation) -> Self:
        """Add one column per operation. Successive calls share a single shuffle."""
        order_by = [asc_nulls_last(name) for name in (*self.order, *self.ties)]
        if self.hot is None:
            window = Window.partitionBy(*self.keys).orderBy(*order_by)
            columns = {name: op.within(window) for name, op in operations.items()}
            return replace(self, frame=self.frame.withColumns(columns))

        window = Window.partitionBy(*self.keys, _SLICE).orderBy(*order_by)
        carry = col("_carried")
        columns = {
            name: op.across(window, carry[name]) for name, op in operations.items()
        }
        df = (
            self.frame.withColumn("_address", self._address)
            .join(broadcast(self._carried_values(operations)), "_address", "left")
            .withColumns(columns)
            .drop("_address", "_carried")
        )
        return replace(self, frame=df)

    @property
    def _address(self) -> Column:
        """The join key that identifies a slice. Using a struct makes the join null-safe."""
        return struct(*self.keys, _SLICE)

    def _carried_values(self, operations: dict[str, WindowOperation]) -> DataFrame:
        """Return one carry-over row per hot key slice, at most a few per shuffle partition."""
        sort_key = nulls_last_sort_key(self.order)
        summaries = (
            self.frame.where(self.hot.covers)
            .groupBy(*self.keys, _SLICE)
            .agg(*(op.summary(sort_key).alias(name) for name, op in operations.items()))
        )
        # Without keys, the few summaries form one partition. An always-true partition expression
        # avoids Spark's warning about unpartitioned windows, which is meant for whole tables.
        summary_window = Window.partitionBy(*self.keys or [col(_SLICE) >= 0]).orderBy(
            _SLICE
        )
        values = (
            op.carried(col(name), summary_window).alias(name)
            for name, op in operations.items()
        )
        return summaries.select(
            self._address.alias("_address"), struct(*values).alias("_carried")
        )


def with_rank(
    df: DataFrame, keys: Sequence[str], value: Column, row_id: str
) -> DataFrame:
    """Add ``rank``: one plus the number of the key's rows with a smaller ``value``.

    The unique ``row_id`` allows large groups of tied rows to be split across slices.
    """
    window = SlicedWindow.of(df.withColumn("_value", value), keys, ["_value", row_id])
    numbered = window.add(_position=row_number(), _before=lag("_value"))
    is_new_rank = (col("_position") == 1) | ~col("_before").eqNullSafe(col("_value"))
    ranked = numbered.add(rank=running_max(when(is_new_rank, col("_position"))))
    return ranked.rows.drop("_value", "_position", "_before")
