"""Streaming file ingestion into landing tables, and feed monitoring."""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from strongroom.functions.instants import start_of_hour
from strongroom.model import LOAD_TIME, RECORD_SOURCE
from strongroom.operators.relations import union_with_label
from strongroom.plans.loading import AUDIT_LAYER
from strongroom.runtime import materialize
from strongroom.sources.files import (
    LandingTable,
    land_lines,
    read_lines,
    reject_hidden_files,
)
from strongroom.sources.store import Run
from strongroom.streaming.sink import StoreSink

# By default, Spark skips files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"


def stream_files(
    folder: str,
    table: LandingTable,
    sink: StoreSink,
    read_arrivals: Callable[[], DataFrame | None] = lambda: None,
) -> StreamingQuery:
    """Ingest each new file under ``folder`` exactly once, quarantining invalid lines.

    Files must appear atomically. ``read_arrivals`` reloads the delivery log for every micro-batch.
    """
    reject_hidden_files(sink.store.spark, folder)
    reader = sink.store.spark.readStream.option("maxFileAge", _MAX_FILE_AGE)

    def process_batch(run: Run, lines_df: DataFrame) -> None:
        reject_hidden_files(run.spark, folder)
        land_lines(run, lines_df, table, read_arrivals())

    return sink.start(read_lines(reader, folder), process_batch)


def stream_monitor(
    feeds: Mapping[str, tuple[DataFrame, str]],
    name: str,
    sink: StoreSink,
    delay_threshold: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Maintain total, null-key and delayed row counts per feed, record source and load hour.

    ``feeds`` maps each feed to its typed stream and key column. A row is delayed if ``visible_at``
    is more than ``delay_threshold`` after its load time; it is still counted in its load hour.
    """
    group_columns = ["feed", "rsrc", "load_hour"]
    count_columns = ["row_count", "no_key_rows", "delayed_rows"]
    load_time = col(LOAD_TIME)
    deadline = load_time + make_dt_interval(secs=lit(delay_threshold.total_seconds()))

    def compute_row_metrics(df: DataFrame, key: str) -> DataFrame:
        flags = [lit(True), isnull(key), col("visible_at") > deadline]
        return df.select(
            col(RECORD_SOURCE).alias("rsrc"),
            start_of_hour(load_time).alias("load_hour"),
            *(
                flag.cast("bigint").alias(column)
                for column, flag in zip(count_columns, flags, strict=True)
            ),
            load_time.alias("newest_ldts"),
        )

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        sums = [F.sum(column).alias(column) for column in count_columns]
        return df.groupBy(*group_columns).agg(
            *sums, F.max("newest_ldts").alias("newest_ldts")
        )

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        run.upsert(
            name,
            materialize(aggregate_metrics(batch_df)),
            AUDIT_LAYER,
            group_columns,
            aggregate_metrics,
        )

    streams = {feed: compute_row_metrics(df, key) for feed, (df, key) in feeds.items()}
    return sink.start(union_with_label("feed", streams), process_batch)
