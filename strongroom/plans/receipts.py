"""Detect records processed by a table's previous load to avoid shuffling them again.

Each load saves a checkpoint, or *receipt*, in the run's notes: the latest arrival timestamp, the
record count and the sum of the records' 64-bit checksums. The next load still scans its full input.
It skips records up to that watermark only if they match the receipt and the table is unchanged.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, xxhash64

from strongroom.functions.hashing import HashConfig, has_unambiguous_hash_input
from strongroom.model import LOAD_TIME, RawTable, Satellite, record_columns
from strongroom.operators.narrowing import KeyBloomFilter
from strongroom.runtime import is_small
from strongroom.sources.store import Run, Snapshot


@dataclass(frozen=True)
class IncrementalBatch:
    """A subset of staged ``records`` that produces the same inserts as the full input."""

    table: RawTable
    records: DataFrame
    receipt: dict | None = None

    @classmethod
    def of(
        cls,
        snapshot: Snapshot,
        table: RawTable,
        staged_df: DataFrame,
        hash_config: HashConfig | None,
        arrival_col: str | None,
    ) -> Self:
        """Filter records by arrival time. Expects ``stage_for`` output built with ``hash_config``."""
        is_satellite = isinstance(table, Satellite)
        keeps_duplicates = is_satellite and not table.source_filter
        has_arrival_time = dict(staged_df.dtypes).get(arrival_col) == "timestamp_ntz"
        if (
            hash_config is None
            or keeps_duplicates
            or not has_arrival_time
            or is_small(staged_df)
        ):
            return cls(table, staged_df)

        previous_receipt = _get_valid_receipt(snapshot, table)
        watermark = lit(previous_receipt.get("until")).cast("timestamp_ntz")
        is_known = (col(arrival_col) <= watermark).eqNullSafe(True)
        columns = record_columns(table)
        # Spark's hash functions skip nulls, so add null flags to detect values that change columns.
        checksum = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20,0)")
        group_stats = (
            staged_df.where(isnotnull(arrival_col))
            .groupBy(is_known.alias("is_known"))
            .agg(
                count("*").alias("records"),
                F.sum(checksum).alias("checksum"),
                F.max(arrival_col).cast("string").alias("until"),
            )
            .collect()
        )
        receipt = _build_receipt(group_stats)
        if (
            not previous_receipt
            or _build_receipt([row for row in group_stats if row.is_known])
            != previous_receipt
        ):
            return cls(table, staged_df, receipt)
        records = staged_df.where(~is_known)
        if is_satellite:
            records = records.union(
                _find_records_to_reprocess(staged_df, is_known, table, hash_config)
            )
        return cls(table, records, receipt)

    def acknowledge(self, run: Run) -> None:
        """Save the receipt. Call this after the run has appended the batch's new rows."""
        if self.receipt is not None:
            parts = run.after.tables[self.table.name].parts
            run.after.notes[_receipt_key(self.table)] = {
                "offer": self.receipt,
                "parts": parts,
            }


def _build_receipt(group_stats: list) -> dict:
    return {
        "records": sum(row.records for row in group_stats),
        "checksum": str(sum(int(row.checksum) for row in group_stats)),
        "until": max((row.until for row in group_stats), default=None),
    }


def _get_valid_receipt(snapshot: Snapshot, table: RawTable) -> dict:
    """Return the saved receipt, or an empty dict if it is missing or the table has since changed."""
    note = snapshot.notes.get(_receipt_key(table))
    return (
        note["offer"]
        if note and note["parts"] == snapshot.tables[table.name].parts
        else {}
    )


def _find_records_to_reprocess(
    staged_df: DataFrame, is_known: Column, table: Satellite, hash_config: HashConfig
) -> DataFrame:
    """Return a superset of the processed records that sort after a late record with the same key.

    Only these can turn from unchanged duplicates into new versions.
    """
    processed_df = staged_df.where(is_known)
    late_df = staged_df.where(
        ~is_known & (col(LOAD_TIME) <= processed_df.agg(F.max(LOAD_TIME)).scalar())
    )
    if (late_count := late_df.count()) == 0:
        return processed_df.where(lit(False))
    keys = table.parent.business_key
    if not has_unambiguous_hash_input(
        [staged_df.schema[name] for name in keys], hash_config
    ):
        keys = [table.hash_key]
    return KeyBloomFilter.of(late_df, keys, late_count).passed(processed_df)


def _receipt_key(table: RawTable) -> str:
    return f"receipt of {table.name}"
