"""Test routine operations on a persisted warehouse using the supplied input tables."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strongroom.cli import main
from strongroom.operators.relations import with_hex_hashes
from strongroom.plans.backing_out import corrections_table_name
from strongroom.queries import business_vault, extracts, operations
from strongroom.queries.defaults import CLOCK
from strongroom.queries.definitions import sql_definition
from strongroom.sales.build import build_warehouse, get_feed_store, load_in_runs
from strongroom.sales.corrections import control_vault_tests
from strongroom.sales.feeds import LandingFeed
from strongroom.sales.tables import ORDER_TABLES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    day,
    get_executed_plan,
    collect_rows,
)
from tests.test_build import feed_of, make_landing_customer


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.001"


def copy_landing_with_orders(folder: Path, target: Path, query: str) -> Path:
    """Copy the landing tables to ``target``, replacing the orders with the result of ``query``."""
    target.mkdir()
    with connect_duckdb(folder) as connection:
        connection.execute(f"COPY ({query}) TO '{target}/landing_orders.parquet'")
        connection.execute(
            f"COPY (FROM landing_customer) TO '{target}/landing_customer.parquet'"
        )
    return target


def query_relation(
    folder: Path, columns: str, relation: str, extra_clauses: str = ""
) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        query = f"SELECT {columns} FROM ({sql_definition(relation)}) {extra_clauses}"
        return connection.sql(query).fetchall()


def test_export_cycle_ingests_each_new_order_once(spark, folder, tmp_path):
    export_dir = tmp_path / "exports"
    cycles = operations.warehouse_export_cycle(
        spark, str(folder), folder=str(export_dir)
    )
    actual = {
        (cycle, relation): tuple(metrics)
        for cycle, relation, *metrics in collect_rows(cycles)
    }
    post_export_sql = """
        FROM landing_orders UNION ALL BY NAME
        SELECT * REPLACE (o_totalprice::DECIMAL(38, 0) AS o_totalprice),
            TIMESTAMP '2024-04-01 06:00' AS ldts, 'ORDERS_SYSTEM' AS rsrc
        FROM source_orders WHERE o_orderkey > (SELECT max(o_orderkey) FROM landing_orders)"""
    post_export_dir = copy_landing_with_orders(
        folder, tmp_path / "after", post_export_sql
    )
    measures = {
        "hub_order": "max(load_datetime), NULL",
        "link_customer_order": "max(load_datetime), NULL",
        "sat_order_details": "max(load_datetime), sum(o_totalprice)",
        "dim_order": "max(effective_dts), sum(o_totalprice)",
        "fct_customer_order": "max(effective_dts), NULL",
    }
    for cycle, input_dir in enumerate([folder, post_export_dir]):
        for name, columns in measures.items():
            assert [actual[cycle, name]] == query_relation(
                input_dir, f"count(*), {columns}, NULL", name
            )
        assert [actual[cycle, "landing_orders"][:1]] == query_relation(
            input_dir, "count(*)", "base_orders"
        )
    assert [actual[cycle, "landing_orders"][-1] for cycle in range(3)] == [
        "warn",
        "pass",
        "pass",
    ]
    assert len(actual) == 21 and all(
        actual[2, name] == actual[1, name] for _, name in actual
    )
    assert list(export_dir.glob("orders-20240401T060000/*/*/*.csv"))


def test_export_preserves_previously_exported_files(spark, folder, tmp_path):
    first_export = extracts.keyset_export(
        spark, str(folder), folder=str(tmp_path), clock=CLOCK
    )
    path_args = [
        "--location",
        str(tmp_path / "warehouse"),
        "--order-files",
        str(tmp_path),
    ]
    main(["export", "--inputs", str(folder), *path_args])
    assert len(list(tmp_path.glob("orders-*"))) == 2
    assert_matches_sql(first_export, sql_definition("keyset_export"), folder)


def test_control_vault_mismatch_alone_fails_build(spark, tmp_path):
    on_time = make_landing_customer(7, "Same", 2)
    late = make_landing_customer(7, "Same", 1)
    lenient_tests = partial(control_vault_tests, exclude=["load_datetime"])
    runs = [([on_time, late], control_vault_tests), ([on_time, late], lenient_tests)]
    make_feed = partial(feed_of, LandingFeed, spark, landing_orders=[])
    store = get_feed_store(make_feed(), str(tmp_path))
    load_in_runs(store, [make_feed(landing_customer=[on_time])])
    for customers, tests in runs:
        build_warehouse(
            make_feed(landing_customer=customers),
            day(3),
            str(tmp_path),
            more_tests=tests,
        )
    builds = store.read("builds", with_run_no=True).select(
        "run_no", "failed_tests", "status"
    )
    assert_rows_equal(builds, [(2, 2, "failed"), (3, 0, "passed")])


def test_backed_out_deliveries_are_removed_and_not_reloaded(
    spark, data_root, tmp_path, capsys
):
    folder = data_root / "sf0.01"
    location = str(tmp_path)
    corrections = operations.vault_back_out_delivery(
        spark, str(folder), location=location
    )
    back_out_predicate = (
        "rsrc = 'DEALER_LINK' AND ldts::DATE BETWEEN '2024-03-10' AND '2024-03-12'"
    )
    remaining_sql = f"FROM landing_orders WHERE NOT ({back_out_predicate})"
    remaining_dir = copy_landing_with_orders(
        folder, tmp_path / "remaining", remaining_sql
    )

    rerun_args = [
        "--sender",
        "DEALER_LINK",
        "--first-day",
        "2024-03-10",
        "--last-day",
        "2024-03-12",
    ]
    main(["withdraw", "--inputs", str(folder), "--location", location, *rerun_args])
    assert len(capsys.readouterr().out.splitlines()) == 1
    feed = LandingFeed(spark, str(folder))
    (reloaded,) = load_in_runs(get_feed_store(feed, location), [feed], ORDER_TABLES)

    expected = []
    for table in ORDER_TABLES:
        stored_df = with_hex_hashes(reloaded.read(table.name))
        assert_matches_sql(stored_df, sql_definition(table.name), remaining_dir)
        before, after = (
            set(query_relation(input_dir, "*", table.name))
            for input_dir in (folder, remaining_dir)
        )
        changes = [("removed", *row) for row in before - after]
        changes += [("added", *row) for row in after - before]
        assert_rows_equal(
            with_hex_hashes(reloaded.read(corrections_table_name(table))), changes
        )
        expected += [(table.name, *change[:2]) for change in changes]
    assert {action for _, action, _ in expected} == {"removed", "added"}
    assert_rows_equal(corrections.select("relation", "action", "hk"), expected)


def test_build_cleans_up_checkpoints_and_as_of_reads_prune_partitions(
    spark, folder, tmp_path, as_if_large
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    warehouse = build_warehouse(
        LandingFeed(spark, str(folder)), CLOCK, str(tmp_path)
    ).warehouse
    assert set(checkpoint_dir.iterdir()) == before
    state = warehouse.customers_as_of(date(2024, 3, 15))
    assert "PartitionFilters: [isnotnull(stored_day" in get_executed_plan(state)
    assert_matches_sql(state, sql_definition("customer_state_as_of"), folder)


def test_customer_state_as_of_supports_later_dates(spark, folder):
    state = business_vault.customer_state_as_of(
        spark, str(folder), day=date(2024, 4, 1)
    )
    ((customer_count,),) = query_relation(folder, "count(*)", "hub_customer")
    assert (
        collect_rows(state, "as_of_date")
        == [(datetime(2024, 4, 1, 23, 59, 59, 999000),)] * customer_count
    )


def test_each_run_loads_only_tiers_above_high_water_mark(spark, data_root):
    tiers = business_vault.bv_sat_order_incremental(spark, str(data_root / "sf0.01"))
    load_ranges = tiers.groupBy("run_no").agg(
        F.min("load_datetime"), F.max("load_datetime")
    )
    timestamps = [
        ts for _, *bounds in sorted(collect_rows(load_ranges)) for ts in bounds
    ]
    assert len(timestamps) == 6 and timestamps == sorted(set(timestamps))
