"""Audits of the two landing tables and their load outcomes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from strongroom.model import LOAD_TIME, RECORD_SOURCE
from strongroom.operators import anomalies, landing_audit
from strongroom.operators.lineage import (
    OUTCOME_COLUMNS,
    compute_load_outcomes,
    build_version_lineage,
)
from strongroom.operators.relations import union_with_label, with_hex_hashes
from strongroom.runtime import materialize
from strongroom.sales.deliveries import landing_freshness
from strongroom.sales.feeds import LandingFeed
from strongroom.sales.schemas import CUSTOMER, CUSTOMER_LENGTHS, ORDER
from strongroom.sales.tables import SAT_CUSTOMER, SAT_ORDER

LANDING_TABLES = {"customer": "landing_customer", "orders": "landing_orders"}
_SATELLITES = {"customer": SAT_CUSTOMER, "orders": SAT_ORDER}


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = datetime(2024, 3, 31, 12),
    warn_after: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return the age of each landing table's latest row, with a warning status for stale feeds."""
    return landing_freshness(LandingFeed(spark, data_dir), now, warn_after)


def landing_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed field that violates its declared type or length, with its file and row."""
    feed = LandingFeed(spark, data_dir)
    violations = {
        "customer": landing_audit.find_json_violations(
            feed.table("landing_customer"), "raw_json", CUSTOMER, CUSTOMER_LENGTHS
        ),
        "orders": landing_audit.find_number_violations(
            feed.table("landing_orders"), ORDER
        ),
    }
    return union_with_label("feed", violations)


def json_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON members and types in the customer feed, and flag the mapped members."""
    raw_customers = LandingFeed(spark, data_dir).table("landing_customer")
    return landing_audit.profile_json_members(
        raw_customers, "raw_json", [c.upper() for c in CUSTOMER.names]
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each landed file for duplicate rows, missing rows and out-of-order arrival."""
    feed = LandingFeed(spark, data_dir)
    audits = {
        name: landing_audit.audit_files(feed.table(t))
        for name, t in LANDING_TABLES.items()
    }
    return union_with_label("feed", audits)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files redelivered under a different name, each paired with its original."""
    feed = LandingFeed(spark, data_dir)
    redeliveries = {
        "customer": landing_audit.find_redelivered_files(
            feed.table("landing_customer"), ["raw_json"]
        ),
        "orders": landing_audit.find_redelivered_files(
            feed.table("landing_orders"), ORDER.names
        ),
    }
    return union_with_label("feed", redeliveries)


def load_outcome_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, new, changed and deduplicated rows per feed, day and record source."""
    feed = LandingFeed(spark, data_dir)
    outcomes = {
        name: compute_load_outcomes(feed.stage_of(t), t)
        for name, t in _SATELLITES.items()
    }
    load_day = col(LOAD_TIME).cast("date")
    record_source = col(RECORD_SOURCE)
    return (
        union_with_label("feed", outcomes)
        .groupBy("feed", load_day.alias("load_day"), record_source.alias("rsrc"))
        .agg(*(F.sum(outcome).alias(outcome) for outcome in OUTCOME_COLUMNS))
    )


def order_version_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored order version with its source file, source row and deliveries."""
    staged = LandingFeed(spark, data_dir).staged_orders()
    return with_hex_hashes(
        build_version_lineage(staged, SAT_ORDER, ["filename", "file_row_seq"])
    )


def landing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each landed file's size, nulls and changes against its record source's baseline."""
    feed = LandingFeed(spark, data_dir)
    profiles_by_feed = {
        name: anomalies.profile_files(feed.stage_of(table), table)
        for name, table in _SATELLITES.items()
    }
    profiles = materialize(union_with_label("feed", profiles_by_feed))
    group_keys = ["feed", "rsrc"]
    return anomalies.score_files(
        profiles, anomalies.compute_baselines(profiles, group_keys), group_keys
    )
