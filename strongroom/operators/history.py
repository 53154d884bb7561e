"""Query satellite history: validity intervals, audit trails, transitions and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when, xxhash64

from strongroom.functions.hashing import normalized
from strongroom.model import LOAD_TIME, BusinessSatellite, Satellite
from strongroom.operators.ordered import (
    SlicedWindow,
    lead,
    row_number,
    lag,
    running_max,
)
from strongroom.operators.relations import explode_findings, union_all


def timeline(
    versions_df: DataFrame,
    table: Satellite | BusinessSatellite,
    attributes: Sequence[str],
    *,
    keyed_like: DataFrame | None = None,
) -> SlicedWindow:
    """Build a window over each key's versions in load order, selecting the given ``attributes``."""
    key_cols = [table.hash_key]
    order_cols = [LOAD_TIME, table.hashdiff]
    return SlicedWindow.of(
        versions_df.select(*key_cols, *order_cols, *attributes),
        key_cols,
        order_cols,
        keyed_like=keyed_like,
    )


def add_validity_intervals(versions: SlicedWindow) -> DataFrame:
    """Add ``version_no``, ``valid_from``, ``valid_to`` (exclusive) and ``is_current``.

    When several versions share a load time, all but the last get an empty interval.
    """
    numbered = versions.add(version_no=row_number(), valid_to=lead(LOAD_TIME))
    return numbered.rows.withColumns(
        {"valid_from": col(LOAD_TIME), "is_current": isnull("valid_to")}
    )


def get_attribute_changes(
    versions: SlicedWindow, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per version and changed ``attribute``, with ``old_value`` and ``new_value``.

    Values are normalized as they are for hashing, so case and surrounding spaces are ignored.
    """

    def compare_attribute(name: str) -> tuple[Column, Column]:
        old = col("_before")[name].cast("string")
        new = col(name).cast("string")
        fields = [
            lit(name).alias("attribute"),
            old.alias("old_value"),
            new.alias("new_value"),
        ]
        return ~normalized(old).eqNullSafe(normalized(new)), struct(*fields)

    lagged_df = versions.add(
        version_no=row_number(), _before=lag(struct(*attributes))
    ).rows
    changes = explode_findings(compare_attribute(name) for name in attributes)
    updates_df = lagged_df.where(col("version_no") > 1)
    return updates_df.select(*versions.keys, LOAD_TIME, "version_no", changes)


def get_transitions(versions: SlicedWindow, attribute: str) -> DataFrame:
    """Return the versions where an attribute changes, with its ``old_value`` and ``old_since``."""
    change_points = versions.changes(attribute)
    transitions_df = change_points.add(
        old_value=lag(attribute), old_since=lag(LOAD_TIME)
    ).rows
    return transitions_df.where(isnotnull("old_since"))


def get_effective_periods(
    records_df: DataFrame, driving_key: str, secondary_key: str
) -> DataFrame:
    """Return each ``driving_key``'s effective periods, one per run of the same ``secondary_key``.

    Links are insert-only, so effectivity has to be derived from their source records. Ties on load
    time are ordered by the secondary key.
    """
    pairs_df = records_df.select(driving_key, secondary_key, LOAD_TIME)
    window = SlicedWindow.of(
        pairs_df.distinct(),
        [driving_key],
        [LOAD_TIME, secondary_key],
        keyed_like=pairs_df,
    )
    periods = window.changes(secondary_key).add(
        period_no=row_number(), effective_to=lead(LOAD_TIME)
    )
    return periods.rows.select(
        driving_key,
        "period_no",
        secondary_key,
        col(LOAD_TIME).alias("effective_from"),
        "effective_to",
        isnull("effective_to").alias("is_current"),
    )


def as_of_join(
    events_df: DataFrame,
    event_time_col: str,
    versions_df: DataFrame,
    table: Satellite,
    columns: Sequence[str],
) -> DataFrame:
    """Add the ``load_datetime`` and ``columns`` of the key's version in effect at each event time.

    They are null if the key had no version yet. Events and versions are unioned and the latest
    version is forward-filled, which avoids joining each event to its key's full history.
    """
    key = table.hash_key
    version = struct(LOAD_TIME, table.hashdiff, *columns).alias("_version")
    # Versions sort before events on ties. The salt lets rows with the same timestamp be split
    # across slices.
    order_cols = ["_time", "_is_event", "_spread"]

    def add_sort_keys(
        df: DataFrame, time_col: str, is_event: bool, salt_cols: Sequence[str]
    ) -> DataFrame:
        values = [col(time_col), lit(is_event), xxhash64(*salt_cols)]
        return df.withColumns(dict(zip(order_cols, values, strict=True)))

    changes_df = add_sort_keys(versions_df, LOAD_TIME, False, [table.hashdiff]).select(
        key, *order_cols, version
    )
    combined_df = union_all(
        [add_sort_keys(events_df, event_time_col, True, events_df.columns), changes_df]
    )
    filled_df = (
        SlicedWindow.of(combined_df, [key], order_cols)
        .add(_version=running_max("_version"))
        .rows
    )
    matched_version = when(isnotnull(event_time_col), col("_version"))
    return filled_df.where("_is_event").select(
        *events_df.columns,
        *(matched_version[name].alias(name) for name in (LOAD_TIME, *columns)),
    )
