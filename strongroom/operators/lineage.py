"""Lineage metrics that track the outcome of each staged record in a satellite load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from strongroom.model import LOAD_TIME, RECORD_SOURCE, Satellite
from strongroom.operators.ordered import SlicedWindow, lag, running_max
from strongroom.operators.relations import drop_null_keys

OUTCOME_COLUMNS = (
    "landed_rows",
    "no_key_rows",
    "first_rows",
    "changed_rows",
    "unchanged_rows",
)


def compute_load_outcomes(
    staged: DataFrame, table: Satellite, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the additive ``OUTCOME_COLUMNS`` counts for each group of duplicate records.

    A record is dropped for a null key, inserted as its key's first version, inserted as a change,
    or skipped as unchanged. The result includes the audit columns and ``group_cols`` for grouping.
    """
    key = table.hash_key
    order_by = [LOAD_TIME, table.hashdiff, RECORD_SOURCE, *group_cols]
    has_key = isnotnull(key)
    hashdiff = col(table.hashdiff)
    total = col("count")
    records = staged.withColumn(table.hashdiff, when(has_key, hashdiff))
    window = SlicedWindow.of(
        records.groupBy(key, *order_by).count(), [key], order_by, keyed_like=records
    )

    def to_indicator(condition: Column) -> Column:
        return when(has_key & condition, 1).otherwise(0).cast("bigint")

    no_key = when(has_key, 0).otherwise(total)
    first = to_indicator(isnull("_before"))
    changed = to_indicator(col("_before") != hashdiff)
    counts = (total, no_key, first, changed, total - no_key - first - changed)
    return window.add(_before=lag(hashdiff)).rows.select(
        LOAD_TIME,
        RECORD_SOURCE,
        *group_cols,
        *(
            count.alias(name)
            for name, count in zip(OUTCOME_COLUMNS, counts, strict=True)
        ),
    )


def build_version_lineage(
    staged: DataFrame, table: Satellite, origin: Sequence[str]
) -> DataFrame:
    """Return the origin and delivery count of each version that the satellite stores.

    ``deliveries`` counts the records from the start of a version up to the key's next change, and
    ``last_seen`` is their latest load time. The ``origin`` columns come from the earliest record.
    """
    key = table.hash_key
    order_by = [LOAD_TIME, table.hashdiff]
    records = drop_null_keys(staged, [key])
    record_counts = records.groupBy(key, *order_by).agg(
        F.count("*").alias("_copies"),
        F.min(struct(LOAD_TIME, *origin)).alias("_origin"),
    )
    window = SlicedWindow.of(record_counts, [key], order_by, keyed_like=records)
    is_new_version = ~col("_before").eqNullSafe(col(table.hashdiff))
    versioned = window.add(_before=lag(table.hashdiff)).add(
        _stored_at=running_max(when(is_new_version, col(LOAD_TIME)))
    )
    versions = versioned.rows.groupBy(key, "_stored_at", table.hashdiff).agg(
        F.min("_origin").alias("_origin"),
        F.sum("_copies").alias("deliveries"),
        F.max(LOAD_TIME).alias("last_seen"),
    )
    return versions.select(
        key,
        col("_stored_at").alias(LOAD_TIME),
        table.hashdiff,
        *(f"_origin.{name}" for name in origin),
        "deliveries",
        "last_seen",
    )
