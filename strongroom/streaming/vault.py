"""Streaming loaders for vault tables.

A stream delivers each record once. The result matches a single batch load as long as each key's
records arrive in load time order, with equal load times in the same micro-batch.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strongroom.model import AUDIT_COLUMNS, BusinessSatellite, Satellite
from strongroom.operators.raw_vault import find_late_records
from strongroom.operators.relations import union_with_label
from strongroom.plans.loading import (
    AUDIT_LAYER,
    BUSINESS_VAULT_LAYER,
    Offer,
    load_vault,
)
from strongroom.runtime import run_in_parallel
from strongroom.sources.store import RUN_NO, Run, Snapshot, Store
from strongroom.streaming.sink import StoreSink

_RUNS_PER_MICRO_BATCH = 1_000


def get_late_table_name(table: Satellite) -> str:
    """Return the name of the side table for a satellite's late-arriving records."""
    return f"{table.name}_late"


def get_record_outcomes(snapshot: Snapshot, table: Satellite) -> DataFrame:
    """Return a satellite's distinct versions, each with an outcome of ``stored`` or ``late``."""
    version_columns = [table.hash_key, table.hashdiff, *AUDIT_COLUMNS]
    outcomes = {
        "stored": snapshot.read(table.name).select(*version_columns),
        "late": snapshot.read(get_late_table_name(table))
        .select(*version_columns)
        .distinct(),
    }
    return union_with_label("outcome", outcomes)


def stream_vault(
    offers: Sequence[Offer], sink: StoreSink, *, keep_late: bool = False
) -> StreamingQuery:
    """Append the new records in each micro-batch of the offers' streams to their target tables.

    A record that is not newer than its key's latest stored version cannot be added to an
    insert-only history. With ``keep_late`` it goes to the table named by ``get_late_table_name``.
    """

    def append_late_records(run: Run, staged_df: DataFrame, table: Satellite) -> None:
        late_df = find_late_records(staged_df, table, run.before.find(table.name))
        run.append(get_late_table_name(table), late_df, AUDIT_LAYER)

    def process_batch(run: Run, batch_offers: list[Offer]) -> None:
        late_record_tasks = [
            partial(append_late_records, run, offer.staged, table)
            for offer in batch_offers
            for table in offer.tables
            if keep_late and isinstance(table, Satellite) and table.source_filter
        ]
        run_in_parallel(
            run.spark, [partial(load_vault, run, *batch_offers), *late_record_tasks]
        )

    return sink.start_offers(offers, process_batch)


def stream_business_satellite(
    source: Store, table: BusinessSatellite, sink: StoreSink
) -> StreamingQuery:
    """Stream a satellite from ``source`` and append each new version with its derived columns.

    The stream reads the satellite run by run as runs commit, so it sees neither uncommitted writes
    nor compaction rewrites, and needs no high-water mark: late-arriving versions are included too.
    """
    if source.root == sink.store.root:
        raise ValueError(
            "a store takes one writer; give the business satellite its own"
        )

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        run_nos = [manifest[RUN_NO] for manifest in batch_df.collect()]
        snapshot = source.snapshot(max(run_nos))
        if table.source.name in snapshot.tables:
            versions_df = snapshot.appended(table.source.name, run_nos)
            run.append(table.name, table.derive(versions_df), BUSINESS_VAULT_LAYER)

    source.records.create()
    reader = source.spark.readStream.schema(f"{RUN_NO} int")
    manifests_df = reader.option("maxFilesPerTrigger", _RUNS_PER_MICRO_BATCH).json(
        source.records.path
    )
    return sink.start(manifests_df, process_batch)
