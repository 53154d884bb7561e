"""Physical plan checks for properties that affect performance at scale."""

import re
import shutil

import pytest

from strongroom.operators.raw_vault import get_current_versions, get_rows_to_insert
from strongroom.queries import extracts, history, marts, staging
from strongroom.queries.defaults import landed_warehouse
from strongroom.sales.feeds import LandingFeed
from strongroom.sales.tables import (
    HUB_ORDER,
    LINK_CUSTOMER_ORDER,
    SAT_CUSTOMER,
    SAT_ORDER,
)
from tests.support import day, get_executed_plan, settings

SHUFFLE_EXCHANGE = "Exchange hashpartitioning"

pytestmark = pytest.mark.usefixtures("any_size")


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def warehouse(spark, folder):
    return landed_warehouse(spark, folder)


def test_staging_does_not_shuffle(spark, folder):
    assert "Exchange" not in get_executed_plan(staging.stage_orders(spark, folder))


@pytest.mark.parametrize(
    "table", [HUB_ORDER, LINK_CUSTOMER_ORDER, SAT_ORDER], ids=lambda t: t.name
)
def test_load_shuffles_each_side_once(warehouse, store, table):
    assert get_executed_plan(warehouse[table]).count(SHUFFLE_EXCHANGE) == 1
    existing_df = store.begin().append(table.name, warehouse[table], "raw")
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_executed_plan(
                get_rows_to_insert(warehouse.feed.stage_of(table), table, existing_df)
            ).count(SHUFFLE_EXCHANGE)
            == 2
        )


@pytest.mark.parametrize(
    "table", [HUB_ORDER, LINK_CUSTOMER_ORDER], ids=lambda t: t.name
)
def test_planning_incremental_load_triggers_no_jobs(spark, warehouse, store, table):
    existing_df = store.begin().append(table.name, warehouse[table], "raw")
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", store.root)
    try:
        get_executed_plan(
            get_rows_to_insert(warehouse.feed.stage_of(table), table, existing_df)
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not get_job_ids(store.root)


def test_hub_reads_three_columns_and_hashes_once(warehouse):
    plan = get_executed_plan(warehouse[HUB_ORDER])
    assert (
        "ReadSchema: struct<o_orderkey:bigint,ldts:timestamp_ntz,rsrc:string>" in plan
    )
    assert "PushedFilters: [IsNotNull(o_orderkey)]" in plan
    assert plan.count("sha1(") == 1 and "partial_min" in plan


def test_json_is_parsed_once_per_row(warehouse):
    assert get_executed_plan(warehouse.feed.staged_customers()).count("from_json") == 1
    is_materialized = "from_json" not in get_executed_plan(
        warehouse.feed.stage_of(SAT_CUSTOMER)
    )
    assert get_executed_plan(warehouse[SAT_CUSTOMER]).count("from_json") == (
        0 if is_materialized else 1
    )


def test_current_versions_apply_window_group_limit_before_shuffle(warehouse):
    plan = get_executed_plan(
        get_current_versions(
            warehouse.feed.stage_of(SAT_ORDER), "order_hk", "order_hashdiff"
        )
    )
    assert re.search(rf"{SHUFFLE_EXCHANGE}.*\n.*WindowGroupLimit.*Partial", plan)


def test_key_ranking_avoids_single_partition(spark, folder):
    plan = get_executed_plan(extracts.order_backfill_batches(spark, folder))
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "job",
    [
        marts.orders_by_region_tier,
        history.orders_by_region_tier_as_of,
        history.orders_with_customer_as_loaded,
        history.orphan_backlog_daily,
        history.daily_segment_balances,
    ],
)
def test_reports_use_equi_joins_and_no_python_udfs(spark, folder, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", get_executed_plan(job(spark, folder))
    )


def test_point_in_time_plan_has_no_join(warehouse):
    assert "Join" not in get_executed_plan(warehouse["pit_customer"])


def test_run_reads_only_required_landing_table_with_predicate_pushdown(
    spark, folder, tmp_path
):
    shutil.copy(f"{folder}/landing_orders.parquet", tmp_path)
    feed = LandingFeed(spark, str(tmp_path)).visible(until=day(11))
    (offer,) = feed.offers([HUB_ORDER])
    assert "LessThan(visible_at,2024-03-11T00:00)" in get_executed_plan(offer.staged)
