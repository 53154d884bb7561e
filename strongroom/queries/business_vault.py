"""The business vault: enriched and tiered satellites, the date spine and point-in-time tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from strongroom.model import LOAD_TIME, Satellite
from strongroom.operators.point_in_time import build_point_in_time, find_restatements
from strongroom.operators.relations import with_hex_hashes
from strongroom.operators.skew import salted_join
from strongroom.operators.spine import AS_OF, END_OF_DAY, Spine
from strongroom.operators.staging import stage_for
from strongroom.plans.loading import (
    BUSINESS_VAULT_LAYER,
    Offer,
    backfill_late_versions,
    load_vault,
)
from strongroom.queries.defaults import (
    CLOCK,
    SCHEDULE,
    Schedule,
    landed_warehouse,
    scheduled_store,
)
from strongroom.runtime import materialize_if_large
from strongroom.sales.feeds import LandingFeed
from strongroom.sales.tables import BV_SAT_ORDER, HUB_CUSTOMER, SAT_CUSTOMER, SAT_ORDER
from strongroom.sources.store import Store
from strongroom.sources.tables import register_temp_view

# Split by rate of change: contact details rarely change, while balances change often.
SPLIT_SATELLITES = (
    Satellite(
        "sat_contact",
        HUB_CUSTOMER,
        "contact_hashdiff",
        payload=("c_name", "c_address", "c_nationkey", "c_phone"),
    ),
    Satellite(
        "sat_account",
        HUB_CUSTOMER,
        "account_hashdiff",
        payload=("c_acctbal", "c_mktsegment", "c_comment"),
    ),
)


def bv_sat_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a temp view of each customer's current attributes, with nation and region names."""
    view = register_temp_view(
        landed_warehouse(spark, data_dir).bv_sat_customer(), "bv_sat_customer"
    )
    return with_hex_hashes(view)


def bv_sat_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every order version with its priority tier."""
    tiered_orders = landed_warehouse(spark, data_dir)[BV_SAT_ORDER]
    with Store.scratch(spark).run() as run:
        return with_hex_hashes(
            run.append(BV_SAT_ORDER.name, tiered_orders, BUSINESS_VAULT_LAYER)
        )


def bv_sat_order_incremental(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Return the tier table after scheduled runs that append rows above its high-water mark."""
    store = scheduled_store(spark, data_dir, [SAT_ORDER, BV_SAT_ORDER], schedule)
    return with_hex_hashes(store.read(BV_SAT_ORDER.name, with_run_no=True))


def bv_sat_order_catch_up(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Backfill and return the late-arriving versions that scheduled tier table loads missed.

    ``order_was_absent`` flags versions whose order was missing from the dimension entirely.
    """
    with scheduled_store(
        spark, data_dir, [SAT_ORDER, BV_SAT_ORDER], schedule
    ).run() as run:
        late_versions = backfill_late_versions(run, BV_SAT_ORDER)
    existing_counts = run.before.read(BV_SAT_ORDER.name).groupBy("order_hk").count()
    joined = salted_join(late_versions, existing_counts, ["order_hk"], "left")
    was_absent = isnull("count").alias("order_was_absent")
    return with_hex_hashes(joined.select(*late_versions.columns, was_absent))


def as_of_dates(
    spark: SparkSession, data_dir: str, *, today: date = CLOCK.date()
) -> DataFrame:
    """Rebuild the spine of end-of-day timestamps from the first customer load through ``today``."""
    return _rebuild_table(
        "as_of_dates", landed_warehouse(spark, data_dir, _end_of(today))["as_of_dates"]
    )


def pit_customer(
    spark: SparkSession, data_dir: str, *, today: date = CLOCK.date()
) -> DataFrame:
    """Rebuild the point-in-time table that maps each customer and day to the version in effect."""
    warehouse = landed_warehouse(spark, data_dir, _end_of(today))
    return _rebuild_table("pit_customer", warehouse["pit_customer"], day_of=AS_OF)


def pit_multi_satellite(
    spark: SparkSession, data_dir: str, *, today: date = CLOCK.date()
) -> DataFrame:
    """Rebuild one point-in-time table over the customer contact and account satellites."""
    tables = (HUB_CUSTOMER, *SPLIT_SATELLITES)
    staged = materialize_if_large(
        stage_for(LandingFeed(spark, data_dir).customers(), tables)
    )
    with Store.scratch(spark).run() as run:
        satellites = load_vault(run, Offer(staged, tables))
        hub = satellites.pop(HUB_CUSTOMER.name)
        pit = build_point_in_time(
            hub, satellites, HUB_CUSTOMER.hash_key, Spine.covering(hub, today)
        )
        stored = run.replace(
            "pit_customer_split", pit, BUSINESS_VAULT_LAYER, day_of=AS_OF
        )
    return with_hex_hashes(stored)


def customer_state_as_of(
    spark: SparkSession, data_dir: str, *, day: date = date(2024, 3, 15)
) -> DataFrame:
    """Return each customer's attributes as of the end of ``day``, using point-in-time pointers."""
    return landed_warehouse(spark, data_dir, _end_of(day)).customers_as_of(day)


def pit_restatements(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = SCHEDULE,
    today: date = CLOCK.date()
) -> DataFrame:
    """Return past point-in-time rows restated by late-arriving records in the last scheduled run.

    A pointer can only change for a customer with a new version on a past day, so the before and
    after tables are built for those customers only.
    """
    store = scheduled_store(spark, data_dir, [SAT_CUSTOMER], schedule)
    snapshot = store.snapshot()
    table_name = SAT_CUSTOMER.name
    hash_key = SAT_CUSTOMER.hash_key
    sat_before = store.snapshot(snapshot.run_no - 1).read(table_name)
    sat_after = snapshot.read(table_name)
    last_closed_day = schedule[-2].date() - timedelta(days=1)
    past_spine = Spine.covering(sat_after, today).between(date.min, last_closed_day)
    late_versions = snapshot.appended(table_name, [snapshot.run_no]).where(
        past_spine.day_of(LOAD_TIME) < past_spine.days
    )
    affected_keys = late_versions.select(hash_key).distinct()

    def build_pit(versions: DataFrame, spine: Spine) -> DataFrame:
        return build_point_in_time(
            affected_keys, {table_name: versions}, hash_key, spine
        )

    pit_before = build_pit(sat_before, Spine.covering(sat_before, last_closed_day))
    pit_after = build_pit(sat_after, past_spine)
    return with_hex_hashes(find_restatements(pit_before, pit_after, SAT_CUSTOMER))


def _end_of(day: date) -> datetime:
    return datetime.combine(day, END_OF_DAY)


def _rebuild_table(name: str, df: DataFrame, day_of: str | None = None) -> DataFrame:
    with Store.scratch(df.sparkSession).run() as run:
        return with_hex_hashes(
            run.replace(name, df, BUSINESS_VAULT_LAYER, day_of=day_of)
        )
