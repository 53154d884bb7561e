"""Loaders for raw vault hubs, links and satellites.

Each loader takes staged rows and the stored table (None for an initial load) and returns the rows
to append. Loads are insert-only and idempotent: reloading the same rows appends nothing.

Hashes do not compress and are larger than their source values. Given the ``hashing`` config used
by ``stage_for``, a loader shuffles integer-keyed records without hashes and recomputes them after.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    isnull,
    lit,
    when,
)

from strongroom.functions.hashing import (
    HashConfig,
    hash_key,
    normalize_for_hash,
    has_unambiguous_hash_input,
)
from strongroom.model import (
    AUDIT_COLUMNS,
    LOAD_TIME,
    RECORD_SOURCE,
    Hub,
    Link,
    RawTable,
    Satellite,
    record_columns,
    required_hash_keys,
)
from strongroom.operators.ordered import SlicedWindow, lag
from strongroom.operators.relations import (
    first_per_key,
    drop_null_keys,
    nulls_last_sort_key,
    union_all,
)
from strongroom.operators.skew import HotKeys, salted_join
from strongroom.operators.staging import stage_for
from strongroom.runtime import materialize


def get_rows_to_insert(
    staged: DataFrame,
    table: RawTable,
    stored: DataFrame | None = None,
    hashing: HashConfig | None = None,
) -> DataFrame:
    """Return the rows to append to a hub, link or satellite."""
    loader = {Hub: hub, Link: link, Satellite: satellite}[type(table)]
    return loader(staged, table, stored, hashing)


def filter_valid_keys(staged: DataFrame, table: RawTable) -> DataFrame:
    """Drop rows with a null required hash key. Links and their satellites need every foreign key."""
    return drop_null_keys(staged, required_hash_keys(table))


def hub(
    staged: DataFrame,
    table: Hub,
    stored: DataFrame | None = None,
    hashing: HashConfig | None = None,
) -> DataFrame:
    """Return the earliest record for each business key that is not yet stored."""
    return _get_first_seen_rows(
        filter_valid_keys(staged, table), table, table.business_key, stored, hashing
    )


def link(
    staged: DataFrame,
    table: Link,
    stored: DataFrame | None = None,
    hashing: HashConfig | None = None,
) -> DataFrame:
    """Return the earliest record for each new relationship that has no null foreign keys.

    Foreign keys are not checked against the hubs, as a relationship may arrive before its hub keys.
    """
    return _get_first_seen_rows(
        filter_valid_keys(staged, table), table, table.foreign_keys, stored, hashing
    )


def satellite(
    staged: DataFrame,
    table: Satellite,
    stored: DataFrame | None = None,
    hashing: HashConfig | None = None,
) -> DataFrame:
    """Return the records whose hashdiff differs from that of the key's previous record.

    A key's records are ordered by load time, hashdiff, record source and payload, and the first
    is compared with the key's latest stored row. For example, A, A, B, A is stored as A, B, A.
    """
    keys = [table.hash_key]
    order_by = [LOAD_TIME, table.hashdiff]
    tie_breakers = _tie_breakers(table)
    valid_df = filter_valid_keys(staged, table)
    records = valid_df.select(*table.columns)
    latest = None if stored is None else _get_latest_stored(stored, table)
    hot_keys = HotKeys.find(records, keys)
    unskewed_df = valid_df if hot_keys is None else valid_df.where(~hot_keys.covers)
    if _can_defer_hashing(staged, table.parent, hashing):
        unskewed_df = _repartition_and_hash(unskewed_df, table, hashing)
    unskewed_changes = _detect_changes_since(
        SlicedWindow(unskewed_df, keys, order_by, tie_breakers), table, latest
    )
    if hot_keys is None:
        return unskewed_changes

    # Duplicates cannot be split across slices, so deduplicate hot keys before any shuffle.
    # The broadcast holds one row per hot key.
    hot_latest = None if latest is None else broadcast(latest.where(hot_keys.covers))
    candidates = _get_insert_candidates(
        records.where(hot_keys.covers), table, hot_latest
    )
    deduplicated = materialize(
        first_per_key(candidates, keys + order_by, [*map(asc_nulls_last, tie_breakers)])
    )
    lagged = SlicedWindow.of(deduplicated, keys, order_by).add(
        _before=lag(table.hashdiff)
    )
    return union_all([unskewed_changes, _filter_changed_rows(lagged.rows, table)])


def find_late_records(
    staged: DataFrame, table: Satellite, stored: DataFrame | None
) -> DataFrame:
    """Return the distinct records that are not newer than their key's latest stored row."""
    records = filter_valid_keys(staged, table).select(*table.columns)
    if stored is None:
        return records.where(lit(False))
    watermarks = stored.groupBy(table.hash_key).agg(
        F.max(LOAD_TIME).alias("_stored_time")
    )
    matched = salted_join(records, watermarks, [table.hash_key])
    return (
        matched.where(col(LOAD_TIME) <= col("_stored_time"))
        .drop("_stored_time")
        .distinct()
    )


def get_current_versions(
    versions: DataFrame, hash_key: str, hashdiff: str
) -> DataFrame:
    """Return each key's latest version, breaking load time ties by the greatest hashdiff."""
    return first_per_key(versions, [hash_key], [desc(LOAD_TIME), desc(hashdiff)])


def newest_records(
    staged: DataFrame, table: Satellite, keys: Sequence[str]
) -> DataFrame:
    """Return each key's last record in the satellite's sort order, even if it is unchanged."""
    order_by = [desc(LOAD_TIME), desc(table.hashdiff)]
    order_by += [desc_nulls_first(name) for name in _tie_breakers(table)]
    return first_per_key(drop_null_keys(staged, keys), keys, order_by)


def _get_first_seen_rows(
    valid_df: DataFrame,
    table: Hub | Link,
    columns: Sequence[str],
    stored: DataFrame | None,
    hashing: HashConfig | None,
) -> DataFrame:
    keys = [table.hash_key]
    if not _can_defer_hashing(valid_df, table, hashing):
        first_seen = _get_earliest_per_key(valid_df, keys, columns)
    elif isinstance(table, Link) and stored is not None:
        # A stored link has no business key columns, so the join must use the hash key.
        first_seen = _repartition_and_hash(
            _get_earliest_per_key(valid_df, table.business_key), table, hashing
        )
    else:
        keys = list(table.business_key)
        first_seen = stage_for(_get_earliest_per_key(valid_df, keys), [table], hashing)
    if stored is not None:
        first_seen = first_seen.join(stored.select(*keys), keys, "left_anti")
    return first_seen.select(*table.columns)


def _get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    earliest = F.min(nulls_last_sort_key([*AUDIT_COLUMNS, *columns])).alias("_first")
    fields = [f"_first.{name}" for name in (*columns, *AUDIT_COLUMNS)]
    return df.groupBy(*keys).agg(earliest).select(*keys, *fields)


def _can_defer_hashing(
    staged: DataFrame, key_table: Hub | Link, hashing: HashConfig | None
) -> bool:
    if hashing is None:
        return False
    return has_unambiguous_hash_input(
        [staged.schema[name] for name in key_table.business_key], hashing
    )


def _repartition_and_hash(
    records: DataFrame, table: RawTable, hashing: HashConfig
) -> DataFrame:
    """Repartition by hash key, then add the hash columns. Joins on that key reuse the shuffle."""
    key_table = table.parent if isinstance(table, Satellite) else table
    key = hash_key(
        [normalize_for_hash(records.schema[name]) for name in key_table.business_key],
        hashing,
    )
    return stage_for(
        records.select(*record_columns(table)).repartition(key), [table], hashing
    )


def _get_latest_stored(stored: DataFrame, table: Satellite) -> DataFrame:
    return get_current_versions(stored, table.hash_key, table.hashdiff).select(
        table.hash_key,
        col(LOAD_TIME).alias("_stored_time"),
        col(table.hashdiff).alias("_stored_hashdiff"),
    )


def _get_insert_candidates(
    records: DataFrame, table: Satellite, latest: DataFrame | None
) -> DataFrame:
    """Return the records eligible for insert, each with its key's latest stored hashdiff."""
    if latest is None:
        return records.withColumn("_stored_hashdiff", lit(None).cast("binary"))
    records = records.join(latest, table.hash_key, "left")
    return records.where(_is_newer(LOAD_TIME)) if table.source_filter else records


def _is_newer(load_time: str) -> Column:
    return isnull("_stored_hashdiff") | (col(load_time) > col("_stored_time"))


def _detect_changes_since(
    window: SlicedWindow, table: Satellite, latest: DataFrame | None
) -> DataFrame:
    """Return changed records, computing lags before the join so that both share one sort."""
    lagged = window.add(_before=lag(table.hashdiff), _time_before=lag(LOAD_TIME))
    candidates = _get_insert_candidates(lagged.rows, table, latest)
    if latest is not None and table.source_filter:
        candidates = candidates.withColumn(
            "_before", when(_is_newer("_time_before"), col("_before"))
        )
    return _filter_changed_rows(candidates, table)


def _filter_changed_rows(candidates: DataFrame, table: Satellite) -> DataFrame:
    is_unchanged = coalesce("_before", "_stored_hashdiff").eqNullSafe(
        col(table.hashdiff)
    )
    return candidates.where(~is_unchanged).select(*table.columns)


def _tie_breakers(table: Satellite) -> list[str]:
    return [RECORD_SOURCE, *table.payload]
