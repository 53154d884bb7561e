"""Reconciliation of a stored vault against its feed, and rollback of faulty deliveries."""

from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json

from strongroom.operators.quality import DataTest, reconcile
from strongroom.operators.raw_vault import get_rows_to_insert
from strongroom.operators.relations import union_with_label, with_hex_hashes
from strongroom.plans.backing_out import ACTION, back_out_deliveries
from strongroom.plans.integrity import WHOLE_ROW
from strongroom.plans.loading import AUDIT_LAYER, select_identity_columns
from strongroom.plans.withdrawals import Withdrawal, exclude_withdrawn
from strongroom.sales.build import get_feed_store
from strongroom.sales.feeds import Feed
from strongroom.sales.tables import ORDER_TABLES, RAW_TABLES
from strongroom.sources.store import Run

DIFFERENCES = "vault_differences"


def control_vault_tests(
    run: Run, feed: Feed, exclude: Collection[str] = ()
) -> Iterator[DataTest]:
    """Yield one test per raw table, checking that it matches a single full load of the feed.

    Use with ``build_warehouse(more_tests=...)``. Late-arriving records cause differences, since
    stored rows are never updated. Rows found on only one ``side`` are appended to
    ``vault_differences`` as JSON.
    """
    differences = {}
    for table in RAW_TABLES:
        valid_df = exclude_withdrawn(feed.stage_of(table), table, run.after)
        control_df = get_rows_to_insert(valid_df, table, hashing=feed.hashing)
        sides = {"stored": run.after.read(table.name), "control": control_df}
        unmatched_df = reconcile(sides, exclude, keys=[table.hash_key])
        row_json = to_json(struct(*unmatched_df.drop("side").columns)).alias("row")
        differences[table.name] = with_hex_hashes(unmatched_df).select("side", row_json)
    audit_df = run.append(
        DIFFERENCES, union_with_label("relation", differences), AUDIT_LAYER
    )
    for name in differences:
        yield DataTest(
            name, WHOLE_ROW, "reconciles", audit_df.where(col("relation") == name)
        )


def back_out_orders(feed: Feed, location: str, withdrawal: Withdrawal) -> DataFrame:
    """Roll back order deliveries from the feed's vault and return the rows removed or added.

    The landing table is unchanged, and later loads skip the withdrawn rows.
    """
    with get_feed_store(feed, location).run() as run:
        corrections = back_out_deliveries(run, *feed.offers(ORDER_TABLES), withdrawal)
    changes = {
        t.name: select_identity_columns(corrections[t.name], t, ACTION)
        for t in ORDER_TABLES
    }
    return with_hex_hashes(union_with_label("relation", changes))
