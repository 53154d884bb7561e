"""Soft business rules and lookups on top of the raw vault."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from strongroom.functions.instants import timestamp_literal
from strongroom.model import LOAD_TIME, BusinessSatellite
from strongroom.operators.staging import with_audit_columns

REFERENCE_SOURCE = "STATIC_REFERENCE"
_INITIAL_HIGH_WATER_MARK = datetime(1900, 1, 1)


def build_reference_table(df: DataFrame, load_time: datetime) -> DataFrame:
    """Build a non-historized snapshot of a lookup table, with audit columns."""
    return with_audit_columns(df, REFERENCE_SOURCE, load_time)


def classify(rules: Mapping[str, Column], default: str) -> Column:
    """Return the label of the first matching rule, or ``default``. Null conditions do not match."""
    return coalesce(*(when(rule, label) for label, rule in rules.items()), lit(default))


def enrich(df: DataFrame, lookups: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Left join each ``(join_key, table)`` lookup in order; unmatched rows get nulls.

    No broadcast hint is used because Spark decides whether to broadcast from the lookup's size.
    """
    for join_key, table in lookups:
        df = df.join(table, join_key, "left")
    return df


def filter_above_high_water_mark(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows loaded strictly after every row in ``existing_df``, regardless of key."""
    high_water_mark_df = existing_df.agg(
        coalesce(F.max(LOAD_TIME), timestamp_literal(_INITIAL_HIGH_WATER_MARK))
    )
    return df.where(col(LOAD_TIME) > high_water_mark_df.scalar())


def get_business_satellite_inserts(
    versions_df: DataFrame,
    table: BusinessSatellite,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Derive the rows to append from the source versions above the table's high-water mark.

    A table-level high-water mark avoids a shuffle but misses late-arriving versions.
    Use ``find_missing_versions`` to backfill those.
    """
    return table.derive(
        versions_df
        if existing_df is None
        else filter_above_high_water_mark(versions_df, existing_df)
    )


def find_missing_versions(
    versions_df: DataFrame, table: BusinessSatellite, existing_df: DataFrame
) -> DataFrame:
    """Derive the rows to append for all source versions missing from a business satellite."""
    join_keys = [table.hash_key, LOAD_TIME, table.hashdiff]
    return table.derive(
        versions_df.join(existing_df.select(*join_keys), join_keys, "left_anti")
    )
