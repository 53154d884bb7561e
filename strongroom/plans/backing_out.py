"""Back out deliveries from a vault, restating its history as if they had never been loaded."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from strongroom.model import BusinessSatellite, VaultTable
from strongroom.operators.narrowing import split_by_code
from strongroom.operators.quality import reconcile
from strongroom.operators.raw_vault import get_rows_to_insert
from strongroom.operators.skew import salted_join
from strongroom.plans.loading import AUDIT_LAYER, Offer, pin_hash_config
from strongroom.plans.withdrawals import Withdrawal, exclude_withdrawn
from strongroom.runtime import run_in_parallel, materialize, scratch_scope
from strongroom.sources.store import Run

ACTION = "action"
REMOVED, ADDED = "removed", "added"


def corrections_table_name(table: VaultTable) -> str:
    """Return the name of the audit table for rows ``removed`` from or ``added`` to a table."""
    return f"{table.name}_corrections"


def back_out_deliveries(
    run: Run, history: Offer, withdrawal: Withdrawal
) -> dict[str, DataFrame]:
    """Back out deliveries from ``history.tables`` and return the corrections by table name.

    ``history`` must contain every record delivered so far. Deleting the withdrawn rows is not
    enough: without them, a key may have a later first-seen time, and a resend that looked unchanged
    may become a new version. Only the affected keys are reloaded from their remaining records.
    """

    def correct_table(table: VaultTable) -> DataFrame:
        join_keys = [table.hash_key]
        with scratch_scope():
            affected_keys = materialize(
                history.staged.where(withdrawal.covers).select(*join_keys).distinct()
            )

            def filter_to_affected_keys(df: DataFrame) -> DataFrame:
                candidates, _ = split_by_code(
                    df, F.hash(*join_keys), affected_keys.select(F.hash(*join_keys))
                )
                matched_df = salted_join(
                    candidates, affected_keys, join_keys, "left_semi", keyed_like=df
                )
                return matched_df.select(*df.columns)

            if isinstance(table, BusinessSatellite):
                expected_df = table.derive(
                    filter_to_affected_keys(run.after.read(table.source.name))
                )
            else:
                remaining_df = exclude_withdrawn(history.staged, table, run.after)
                expected_df = get_rows_to_insert(
                    filter_to_affected_keys(remaining_df), table
                )
            sides = {
                REMOVED: filter_to_affected_keys(run.after.read(table.name)),
                ADDED: expected_df,
            }
            changes = reconcile(sides).withColumnRenamed("side", ACTION)
            changes = run.append(corrections_table_name(table), changes, AUDIT_LAYER)
            if not changes.isEmpty():
                _apply_corrections(run, table, changes)
        return changes

    for table in history.tables:
        pin_hash_config(run, table, history.hashing)
        withdrawal.record(run, table)
    corrections = {}
    for is_derived in (False, True):
        tables = [
            t for t in history.tables if isinstance(t, BusinessSatellite) == is_derived
        ]
        changes = run_in_parallel(
            run.spark, (partial(correct_table, table) for table in tables)
        )
        corrections.update(zip((table.name for table in tables), changes, strict=True))
    return corrections


def _apply_corrections(run: Run, table: VaultTable, changes: DataFrame) -> None:
    removed_df, added_df = (
        changes.where(col(ACTION) == a).drop(ACTION) for a in (REMOVED, ADDED)
    )
    stored_df = run.after.read(table.name, with_run_no=True)
    hash_code = F.hash(table.hash_key)
    candidates, unaffected_df = split_by_code(
        stored_df, hash_code, removed_df.select(hash_code)
    )
    join_condition = [
        col(f"near.`{n}`").eqNullSafe(col(f"removed.`{n}`")) for n in removed_df.columns
    ]
    retained_df = candidates.alias("near").join(
        removed_df.alias("removed"), join_condition, "left_anti"
    )
    run.correct(table.name, unaffected_df.unionByName(retained_df), added_df)
