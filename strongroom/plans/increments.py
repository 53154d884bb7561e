"""Prefilter stored rows so that an incremental load's shuffles scale with the new data."""

from pyspark.sql import DataFrame

from strongroom.model import Hub, RawTable
from strongroom.operators.narrowing import KeyBloomFilter
from strongroom.runtime import is_small
from strongroom.sources.store import Snapshot


def read_stored_for_staged_keys(
    snapshot: Snapshot, table: RawTable, staged_df: DataFrame
) -> DataFrame | None:
    """Return a superset of the stored rows for the staged keys, the only rows a load compares.

    A Bloom filter costs about as much per staged record as it saves per stored link row, so it is
    built only when there are far fewer staged than stored rows, and never for a hub's short keys.
    """
    stored_df = snapshot.find(table.name)
    if stored_df is None or isinstance(table, Hub) or is_small(stored_df):
        return stored_df
    staged_count = staged_df.count()
    if 2 * staged_count > stored_df.count():
        return stored_df
    return KeyBloomFilter.of(staged_df, [table.hash_key], staged_count).passed(
        stored_df
    )
