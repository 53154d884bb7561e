"""Current-state and fact tables maintained incrementally from streams."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from strongroom.model import LOAD_TIME, RECORD_SOURCE, Link, Satellite
from strongroom.operators.marts import EFFECTIVE_TIME
from strongroom.operators.raw_vault import newest_records
from strongroom.operators.skew import salted_join
from strongroom.plans.loading import (
    BUSINESS_VAULT_LAYER,
    MARTS_LAYER,
    Offer,
    load_vault,
)
from strongroom.runtime import materialize
from strongroom.sources.store import Run, Snapshot
from strongroom.streaming.sink import StoreSink


def stream_latest_records(
    staged_df: DataFrame, table: Satellite, name: str, sink: StoreSink
) -> StreamingQuery:
    """Upsert the latest record per business key. Late records never overwrite newer ones."""
    keys = table.parent.business_key
    get_latest = partial(newest_records, table=table, keys=keys)

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        run.upsert(
            name, materialize(get_latest(batch_df)), MARTS_LAYER, keys, get_latest
        )

    return sink.start(staged_df, process_batch)


def stream_fact(
    offers: Sequence[Offer], link: Link, name: str, sink: StoreSink
) -> StreamingQuery:
    """Append each link row, with its business keys, as soon as all of its hub rows have arrived.

    The offers must feed the link and its hubs. These may already exist, but from the first
    micro-batch onward only this stream may load them. ``<name>_waiting`` holds exactly the link
    rows that still lack a hub row. Each is removed in the run that emits it, so the fact table is
    never read.
    """
    pending_table = f"{name}_waiting"
    business_keys = [column for hub in link.hubs for column in hub.business_key]

    def process_batch(run: Run, batch_offers: list[Offer]) -> None:
        new_links_df = load_vault(run, *batch_offers)[link.name]
        if (pending_df := run.before.find(pending_table)) is None:
            candidates_df = run.after.read(link.name)
        else:
            candidates_df = new_links_df.unionByName(pending_df)
        resolved_df = materialize(
            _join_hub_business_keys(candidates_df, link, run.after)
        )
        facts_df = resolved_df.where("_is_complete").withColumnRenamed(
            LOAD_TIME, EFFECTIVE_TIME
        )
        unmatched_df = resolved_df.where("NOT _is_complete").select(*link.columns)
        run.append(
            name,
            facts_df.select(*business_keys, EFFECTIVE_TIME, RECORD_SOURCE),
            MARTS_LAYER,
        )
        run.replace(pending_table, unmatched_df, BUSINESS_VAULT_LAYER)

    return sink.start_offers(offers, process_batch)


def _join_hub_business_keys(
    links_df: DataFrame, link: Link, snapshot: Snapshot
) -> DataFrame:
    """Add each hub's business keys and an ``_is_complete`` flag for rows that match every hub."""
    resolved_df = links_df.withColumn("_is_complete", lit(True))
    is_complete = col("_is_complete") & isnotnull("_has_arrived")
    for hub in link.hubs:
        hub_df = snapshot.read(hub.name).toDF(*hub.columns)
        hub_keys_df = hub_df.select(
            hub.hash_key, *hub.business_key, lit(True).alias("_has_arrived")
        )
        joined_df = salted_join(
            resolved_df, hub_keys_df, [hub.hash_key], "left", keyed_like=links_df
        )
        resolved_df = joined_df.withColumn("_is_complete", is_complete).drop(
            "_has_arrived"
        )
    return resolved_df
