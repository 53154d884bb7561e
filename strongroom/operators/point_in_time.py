"""Point-in-time (PIT) tables: pointers to the satellite rows in effect for each key and day."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from strongroom.functions.instants import timestamp_literal
from strongroom.model import LOAD_TIME, Satellite
from strongroom.operators.raw_vault import get_current_versions
from strongroom.operators.relations import union_all
from strongroom.operators.skew import salted_join
from strongroom.operators.spine import AS_OF, FROM_DAY, TO_DAY, Spine


def build_point_in_time(
    hub: DataFrame, satellites: Mapping[str, DataFrame], hash_key: str, spine: Spine
) -> DataFrame:
    """Build one row per hub key and day, with ``<name>_pk`` and ``<name>_ldts`` for each satellite.

    Both pointers are null until the key has a version. Versions are first aggregated to one row per
    key and day, so the work per key is bounded by the date spine regardless of history length.
    """
    ldts_cols = {name: f"{name}_ldts" for name in satellites}
    hub_keys = hub.select(hash_key, lit(0).alias(FROM_DAY), lit(True).alias("_in_hub"))
    day = spine.day_of(LOAD_TIME).alias(FROM_DAY)
    satellite_changes = [
        versions.select(hash_key, day, col(LOAD_TIME).alias(ldts_cols[name]))
        for name, versions in satellites.items()
    ]
    state_cols = ["_in_hub", *ldts_cols.values()]
    running_window = Window.partitionBy(hash_key).orderBy(FROM_DAY)
    states = (
        union_all([hub_keys, *satellite_changes])
        .groupBy(hash_key, FROM_DAY)
        .agg(*(F.max(column).alias(column) for column in state_cols))
        .withColumns(
            {column: F.max(column).over(running_window) for column in state_cols}
        )
    )
    pointers = []
    for name, ldts_col in ldts_cols.items():
        pointers += [
            when(isnotnull(ldts_col), col(hash_key)).alias(f"{name}_pk"),
            col(ldts_col),
        ]
    periods = spine.until_next(states, [hash_key]).where("_in_hub")
    snapshots = spine.each_day(
        periods.select(hash_key, FROM_DAY, TO_DAY, *ldts_cols.values())
    )
    return snapshots.select(hash_key, AS_OF, *pointers)


def get_state_as_of(
    pit: DataFrame, versions: DataFrame, table: Satellite, as_of: datetime
) -> DataFrame:
    """Return each key's satellite row at ``as_of``, a timestamp on the PIT table's date spine."""
    pointers = pit.where(col(AS_OF) == timestamp_literal(as_of)).select(
        col(f"{table.name}_pk").alias(table.hash_key),
        col(f"{table.name}_ldts").alias(LOAD_TIME),
        AS_OF,
    )
    candidates = versions.where(col(LOAD_TIME) <= timestamp_literal(as_of))
    matched = salted_join(candidates, pointers, [table.hash_key, LOAD_TIME])
    return get_current_versions(matched, table.hash_key, table.hashdiff)


def find_restatements(
    old_pit: DataFrame, new_pit: DataFrame, table: Satellite
) -> DataFrame:
    """Return the keys and days in ``new_pit`` whose satellite pointer differs from ``old_pit``."""
    grain = [table.hash_key, AS_OF]
    pointer = col(f"{table.name}_ldts")
    old_pointers = old_pit.select(*grain, pointer.alias("old_ldts"))
    new_pointers = new_pit.select(*grain, pointer.alias("new_ldts"))
    # Force a sort-merge join to avoid a broadcast: Spark's size estimates miss the per-day expansion.
    joined = old_pointers.hint("merge").join(new_pointers, grain, "right")
    return joined.where(~col("old_ldts").eqNullSafe(col("new_ldts")))
