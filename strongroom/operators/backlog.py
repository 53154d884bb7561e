"""Track the daily backlog of orphan links whose hub key has not been loaded yet."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from strongroom.model import LOAD_TIME
from strongroom.operators.spine import AS_OF, FROM_DAY, TO_DAY, Spine

_COUNT_COLUMNS = ("link_rows", "orphan_links", "missing_keys")


def orphan_backlog(
    link_df: DataFrame, hub_df: DataFrame, key: str, spine: Spine
) -> DataFrame:
    """Compute daily ``link_rows``, ``orphan_links``, ``missing_keys`` and ``oldest_orphan``.

    Links are counted from their load date and leave the backlog on their hub key's load date.
    These deltas are aggregated first, so only the totals are expanded over the date spine.
    """
    hub_loads_df = hub_df.select(key, col(LOAD_TIME).alias("_arrival"))
    start_day = col(FROM_DAY)
    link_count = col("_links")
    cohorts_df = (
        link_df.groupBy(key, spine.day_of(LOAD_TIME).alias(FROM_DAY))
        .agg(count("*").alias("_links"), F.min(LOAD_TIME).alias("_oldest"))
        .join(hub_loads_df, key, "left")
        .withColumn(
            "_is_first", start_day == F.min(start_day).over(Window.partitionBy(key))
        )
    )
    resolved_day = greatest(start_day, spine.day_of("_arrival"))
    key_count = col("_is_first").cast("int")
    zero, end_day = lit(0), lit(spine.days)
    deltas = array(
        _build_backlog_interval(
            start_day, end_day, [link_count, link_count, key_count]
        ),
        _build_backlog_interval(resolved_day, end_day, [zero, -link_count, -key_count]),
        # This can start at day 0: on a day with orphans, the oldest link that resolves later is
        # always one of them.
        _build_backlog_interval(zero, resolved_day, [zero, zero, zero], col("_oldest")),
    )
    agg_exprs = [
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.min("_oldest").alias("_oldest"),
    ]
    intervals_df = (
        cohorts_df.select(inline(deltas)).groupBy(FROM_DAY, TO_DAY).agg(*agg_exprs)
    )
    daily_df = spine.each_day(intervals_df).groupBy(AS_OF).agg(*agg_exprs)
    oldest_orphan = when(col("orphan_links") > 0, col("_oldest")).alias("oldest_orphan")
    all_days_df = spine.dates(link_df.sparkSession).join(daily_df, AS_OF, "left")
    return all_days_df.select(
        AS_OF, *(zeroifnull(name).alias(name) for name in _COUNT_COLUMNS), oldest_orphan
    )


def _build_backlog_interval(
    start: Column, end: Column, counts: list[Column], oldest: Column | None = None
) -> Column:
    names = (FROM_DAY, TO_DAY, *_COUNT_COLUMNS, "_oldest")
    values = (start, end, *counts, lit(oldest))
    return struct(
        *(value.alias(name) for name, value in zip(names, values, strict=True))
    )
