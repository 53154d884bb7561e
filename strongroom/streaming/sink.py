"""A streaming sink that writes each micro-batch to a store exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from strongroom.operators.relations import union_all
from strongroom.plans.loading import Offer
from strongroom.runtime import materialize, scratch_scope
from strongroom.sources.store import Run, Store

# Set by Spark while a micro-batch is processed. The checkpoint preserves the id across restarts.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class StoreSink:
    """A streaming query's target store, checkpoint location and trigger interval.

    With an ``interval`` such as ``"1 minute"`` the query keeps running. Without one it processes
    the available data and stops, resuming from ``checkpoint`` on the next start.
    """

    store: Store
    checkpoint: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[Run, DataFrame], object]
    ) -> StreamingQuery:
        """Start a query that processes each micro-batch in its own run.

        The run commits the batch id along with its rows. If the job fails after the commit but
        before Spark updates the checkpoint, the replayed micro-batch is skipped.
        """

        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.store.spark.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            )
            run = self.store.begin()
            last_batch_key = f"last delivery of stream {query_id}"
            if run.before.notes.get(last_batch_key, -1) < batch_id:
                with scratch_scope():
                    process_batch(run, batch_df)
                run.after.notes[last_batch_key] = batch_id
                run.publish()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch_once).trigger(
            **trigger
        )
        return writer.option("checkpointLocation", self.checkpoint).start()

    def start_offers(
        self,
        offers: Sequence[Offer],
        process_batch: Callable[[Run, list[Offer]], object],
    ) -> StreamingQuery:
        """Multiplex several staged streams into one query, so that the store has a single writer.

        Each micro-batch is parsed once and materialized, and every loader reads only its own
        columns. A feed with no new rows is passed as an empty offer.
        """
        feeds = {f"feed_{index}": offer for index, offer in enumerate(offers)}
        struct_dfs = (
            offer.needed().select(struct("*").alias(name))
            for name, offer in feeds.items()
        )

        def demultiplex_batch(run: Run, batch_df: DataFrame) -> None:
            materialized_df = materialize(batch_df)
            batch_offers = [
                offer.restored(
                    materialized_df.where(isnotnull(name)).select(f"{name}.*")
                )
                for name, offer in feeds.items()
            ]
            process_batch(run, batch_offers)

        return self.start(union_all(struct_dfs), demultiplex_batch)
