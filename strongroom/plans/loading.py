"""Load declared vault tables into a store."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from strongroom.functions.hashing import DEFAULT_HASH_CONFIG, HashConfig
from strongroom.model import (
    AUDIT_COLUMNS,
    LOAD_TIME,
    BusinessSatellite,
    Hub,
    Link,
    Satellite,
    VaultTable,
    record_columns,
    required_hash_keys,
)
from strongroom.operators.business_vault import (
    get_business_satellite_inserts,
    find_missing_versions,
)
from strongroom.operators.raw_vault import get_rows_to_insert
from strongroom.operators.relations import (
    summarize_parts,
    union_with_label,
    with_hex_hashes,
)
from strongroom.operators.staging import stage_for
from strongroom.plans.increments import read_stored_for_staged_keys
from strongroom.plans.receipts import IncrementalBatch
from strongroom.plans.withdrawals import exclude_withdrawn
from strongroom.runtime import run_in_parallel, scratch_scope
from strongroom.sources.store import RUN_NO, Run, Snapshot

RAW_VAULT_LAYER = "raw_vault"
BUSINESS_VAULT_LAYER = "business_vault"
MARTS_LAYER = "marts"
AUDIT_LAYER = "audit"


@dataclass(frozen=True)
class Offer:
    """Input to a load: staged rows from a table or stream, their target tables and hash config.

    ``rehashable`` means the hashes came from ``stage_for``, so a load may drop and recompute them
    instead of shuffling them. ``arrival`` names an arrival timestamp column, which a rehashable
    load can use to identify rows it has already processed.
    """

    staged: DataFrame
    tables: Sequence[VaultTable]
    hashing: HashConfig = DEFAULT_HASH_CONFIG
    rehashable: bool = False
    arrival: str | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        tables: Sequence[VaultTable],
        config: HashConfig = DEFAULT_HASH_CONFIG,
    ) -> Self:
        """Stage typed rows that already have audit columns."""
        return cls(stage_for(df, tables, config), tables, config, rehashable=True)

    def needed(self) -> DataFrame:
        """Prune the staged rows to the columns the tables read, for persisting before a load.

        Hashes that ``restored`` can recompute are replaced by their input columns.
        """
        raw_tables = [
            table for table in self.tables if not isinstance(table, BusinessSatellite)
        ]
        required_cols = {
            name
            for table in raw_tables
            for name in (*table.columns, *required_hash_keys(table))
        }
        if self.rehashable:
            input_cols = {
                name for table in raw_tables for name in record_columns(table)
            }
            required_cols = (
                required_cols.difference(*(table.columns for table in raw_tables))
                | input_cols
            )
        return self.staged.select(
            *(name for name in self.staged.columns if name in required_cols)
        )

    def restored(self, pruned_df: DataFrame) -> Self:
        """Rebuild this offer from the persisted output of ``needed``."""
        staged_df = (
            stage_for(pruned_df, self.tables, self.hashing)
            if self.rehashable
            else pruned_df
        )
        return replace(self, staged=staged_df)


def load_vault(run: Run, *offers: Offer) -> dict[str, DataFrame]:
    """Append the new rows from each offer and return them by table name.

    Raw tables are independent of one another and load in parallel. Business satellites load after
    their sources.
    """
    table_names = [table.name for offer in offers for table in offer.tables]
    if len(table_names) != len(set(table_names)):
        raise ValueError(
            "a table can take one offer per load; unite the offers' rows instead"
        )
    for offer in offers:
        for table in offer.tables:
            pin_hash_config(run, table, offer.hashing)

    def load_table(table: VaultTable, offer: Offer) -> DataFrame:
        if isinstance(table, BusinessSatellite):
            inserts = _get_rows_above_watermark(run.after, table)
            return run.append(
                table.name,
                inserts,
                BUSINESS_VAULT_LAYER,
                day_of=day_partition_column(table),
            )
        with scratch_scope():
            valid_df = exclude_withdrawn(offer.staged, table, run.after)
            hash_config = offer.hashing if offer.rehashable else None
            batch = IncrementalBatch.of(
                run.after, table, valid_df, hash_config, offer.arrival
            )
            stored_df = read_stored_for_staged_keys(run.after, table, batch.records)
            inserts = get_rows_to_insert(batch.records, table, stored_df, hash_config)
            appended_df = run.append(
                table.name, inserts, RAW_VAULT_LAYER, day_of=day_partition_column(table)
            )
            batch.acknowledge(run)
            return appended_df

    appended_by_table = {}
    for is_derived in (False, True):
        tasks = {
            table.name: partial(load_table, table, offer)
            for offer in offers
            for table in offer.tables
            if isinstance(table, BusinessSatellite) == is_derived
        }
        appended_by_table.update(
            zip(tasks, run_in_parallel(run.spark, tasks.values()), strict=True)
        )
    return appended_by_table


def day_partition_column(table: VaultTable) -> str | None:
    """Return the daily partition column, if any. A business satellite inherits its source's."""
    source = table.source if isinstance(table, BusinessSatellite) else table
    return LOAD_TIME if isinstance(source, Satellite) and source.by_load_day else None


def _get_rows_above_watermark(
    snapshot: Snapshot, table: BusinessSatellite
) -> DataFrame:
    """Return a business satellite's new rows, pruning any daily partitions before its watermark."""
    table_names = (table.source.name, table.name)
    if all(map(snapshot.last_day, table_names)):
        versions, stored_df = (
            snapshot.read_days(name, snapshot.last_day(table.name))
            for name in table_names
        )
    else:
        versions = snapshot.read(table.source.name)
        stored_df = snapshot.find(table.name)
    return get_business_satellite_inserts(versions, table, stored_df)


def pin_hash_config(run: Run, table: VaultTable, config: HashConfig) -> None:
    """Record a table's hash config, or raise ValueError if it differs from the recorded one.

    With a different config, every key and version would look new and be inserted again.
    """
    requested = {**asdict(config), "algorithm": config.algorithm.upper()}
    recorded = run.after.notes.setdefault(f"hashing of {table.name}", requested)
    if recorded != requested:
        raise ValueError(
            f"{table.name} is hashed with {recorded}, not {requested}; re-key it first"
        )


def backfill_late_versions(run: Run, table: BusinessSatellite) -> DataFrame:
    """Append and return the late-arriving versions skipped by a business satellite's watermark."""
    versions = run.after.read(table.source.name)
    stored_df = run.after.read(table.name)
    return run.append(
        table.name,
        find_missing_versions(versions, table, stored_df),
        BUSINESS_VAULT_LAYER,
    )


def build_load_report(
    snapshots: Sequence[Snapshot], tables: Sequence[VaultTable]
) -> DataFrame:
    """Report the number of rows ``inserted`` and the resulting ``row_count`` per run and table."""
    parts = {}
    for snapshot in snapshots:
        for table in tables:
            df = snapshot.read(table.name, with_run_no=True)
            parts[snapshot.run_no, table.name] = df.select(
                (col(RUN_NO) == snapshot.run_no).alias("is_new")
            )
    counts = summarize_parts([RUN_NO, "relation"], parts, inserted=count_if("is_new"))
    return counts.select(RUN_NO, "relation", "inserted", "row_count")


def select_identity_columns(
    df: DataFrame, table: VaultTable, *extra_cols: str
) -> DataFrame:
    """Project a vault table to the common schema: ``hk``, ``hashdiff`` and the audit columns."""
    is_key_only = isinstance(table, Hub | Link)
    hashdiff = lit(None).cast("binary") if is_key_only else col(table.hashdiff)
    return df.select(
        *extra_cols,
        col(table.hash_key).alias("hk"),
        hashdiff.alias("hashdiff"),
        *AUDIT_COLUMNS,
    )


def build_row_inventory(snapshot: Snapshot, tables: Sequence[VaultTable]) -> DataFrame:
    """Union the tables' identity columns, labeled by ``relation``, with hex-encoded hashes."""
    parts = {
        table.name: select_identity_columns(snapshot.read(table.name), table)
        for table in tables
    }
    return with_hex_hashes(union_with_label("relation", parts))
