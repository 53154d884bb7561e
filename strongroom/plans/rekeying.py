"""Migrate a stored vault to a new hash config without rereading its sources.

Hubs store their business keys and satellites their attributes, so every hash can be recomputed.
No row is added, merged or dropped, even if the new config gives it a null key.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from strongroom.functions.hashing import DEFAULT_HASH_CONFIG, HashConfig
from strongroom.model import LOAD_TIME, Hub, Link, RawTable, Satellite, record_columns
from strongroom.operators.relations import union_with_label
from strongroom.operators.skew import salted_join
from strongroom.operators.staging import stage_for
from strongroom.plans.loading import (
    AUDIT_LAYER,
    RAW_VAULT_LAYER,
    day_partition_column,
    pin_hash_config,
)
from strongroom.runtime import run_in_parallel, materialize, scratch_scope
from strongroom.sources.store import Run, Snapshot, Store


def rekey_vault(
    source: Snapshot,
    tables: Sequence[RawTable],
    target: Store,
    config: HashConfig = DEFAULT_HASH_CONFIG,
) -> DataFrame:
    """Rehash ``tables`` with ``config`` into ``target`` and return the old-to-new hash mapping.

    ``source`` must also contain every hub that the tables reference. Each table's mapping is stored
    as ``<table>_key_map`` for downstream consumers that still hold the old keys.
    """
    with target.run() as run:
        tasks = (partial(_rekey_table, run, source, table, config) for table in tables)
        key_maps = run_in_parallel(run.spark, tasks)
    return union_with_label(
        "relation", {t.name: m for t, m in zip(tables, key_maps, strict=True)}
    )


def _rekey_table(
    run: Run, source: Snapshot, table: RawTable, config: HashConfig
) -> DataFrame:
    pin_hash_config(run, table, config)
    has_hashdiff = isinstance(table, Satellite)
    hashdiff = col(table.hashdiff) if has_hashdiff else lit(None).cast("binary")
    keyed_df = _with_business_key(source, table).select(
        *record_columns(table),
        col(table.hash_key).alias("old_hk"),
        hashdiff.alias("old_hashdiff"),
    )
    with scratch_scope():
        # Only join results are worth materializing for the two writes, and hubs need no joins.
        joined_df = keyed_df if isinstance(table, Hub) else materialize(keyed_df)
        rehashed_df = stage_for(joined_df, [table], config)
        key_map = rehashed_df.select(
            "old_hk",
            "old_hashdiff",
            LOAD_TIME,
            col(table.hash_key).alias("new_hk"),
            hashdiff.alias("new_hashdiff"),
        )
        output_df = rehashed_df.select(*table.columns)
        run.replace(
            table.name, output_df, RAW_VAULT_LAYER, day_of=day_partition_column(table)
        )
        return run.replace(f"{table.name}_key_map", key_map, AUDIT_LAYER)


def _with_business_key(source: Snapshot, table: RawTable) -> DataFrame:
    """Return a table's stored rows with the business key columns used to compute its hash keys.

    A link's foreign keys are dropped as they are resolved.
    """
    df = stored_df = source.read(table.name)
    if isinstance(table, Hub):
        return stored_df.toDF(*table.columns)
    for parent in table.hubs if isinstance(table, Link) else [table.parent]:
        parent_keys = _with_business_key(source, parent).select(
            parent.hash_key, *parent.business_key
        )
        df = salted_join(
            df, parent_keys, [parent.hash_key], "left", keyed_like=stored_df
        )
        if isinstance(table, Link):
            df = df.drop(parent.hash_key)
    return df
