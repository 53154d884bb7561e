import json
from decimal import Decimal
from pathlib import Path

import pytest

from strongroom.cli import main
from strongroom.operators.quality import DataQualityError
from strongroom.sales import streams
from strongroom.sales.build import build_warehouse, get_feed_store, load_feed
from strongroom.sales.deliveries import (
    CUSTOMER_LANDING,
    load_deliveries,
    join_order_dimensions,
    bootstrap_from_landing,
)
from strongroom.sales.feeds import LandingFeed, TableFeed
from strongroom.sales.reports import orphan_backlog_daily
from strongroom.sales.schemas import INPUTS
from strongroom.streaming.sink import StoreSink
from tests.support import assert_rows_equal, day, collect_rows, table

LOOKUPS = {
    "source_nation": [(1, "NORLAND", 2, None)],
    "source_region": [(2, "NORTH", None)],
}


def feed_of(kind, spark, **tables):
    input_dfs = {
        name: table(INPUTS[name], rows) for name, rows in (LOOKUPS | tables).items()
    }
    return kind(spark, folder="").using(**input_dfs)


def order(order_key, customer_key):
    return (
        order_key,
        customer_key,
        "O",
        Decimal(250_000),
        None,
        "1-URGENT",
        None,
        0,
        None,
    )


def make_lineage(day_number):
    return (day(day_number), "SHOP", f"day-{day_number}", 1, day(day_number))


def make_landing_customer(customer_key, name, day_number):
    return (
        json.dumps({"C_CUSTKEY": customer_key, "C_NAME": name, "C_NATIONKEY": 1}),
        *make_lineage(day_number),
    )


def test_orphan_orders_fail_build_until_customer_is_loaded(spark, tmp_path):
    orders = [(*order(1, 7), *make_lineage(1)), (*order(2, 8), *make_lineage(1))]
    customers = [
        make_landing_customer(7, "Ash", 1),
        make_landing_customer(8, "Birch", 2),
    ]
    feed = feed_of(
        LandingFeed, spark, landing_orders=orders, landing_customer=customers
    )

    first_build = build_warehouse(feed.visible(until=day(2)), day(1.5), str(tmp_path))
    with pytest.raises(
        DataQualityError, match="relationships on link_.*customer_hk: 1"
    ):
        first_build.raise_if_failed()
    assert first_build.relation("dim_order").count() == 2

    second_build = build_warehouse(feed, day(2.5), str(tmp_path))
    second_build.raise_if_failed()
    assert_rows_equal(
        second_build.relation("builds"),
        [(day(1.5), 1, "failed"), (day(2.5), 0, "passed")],
    )
    assert_rows_equal(
        spark.sql("SELECT order_id FROM landing_fct_customer_order"), [(1,), (2,)]
    )
    assert_rows_equal(
        orphan_backlog_daily(second_build.warehouse).select("orphan_links"),
        [(1,), (0,)],
    )
    layers = {path.name for path in (tmp_path / "landing").iterdir()}
    assert layers == {"staging", "raw_vault", "business_vault", "audit", "runs"}


def test_table_feed_stores_new_version_only_when_source_changes(spark, tmp_path):
    for day_number, name in enumerate(["Ash", "ASH ", "Birch"], start=1):
        customer = (7, name, None, 99, None, None, None, None)
        feed = feed_of(TableFeed, spark, source_customer=[customer], source_orders=[])
        build = build_warehouse(feed, day(day_number), str(tmp_path))
    versions_df = build.relation("sat_customer_details").select(
        "c_name", "load_datetime"
    )
    assert_rows_equal(versions_df, [("Ash", day(1)), ("Birch", day(3))])
    assert collect_rows(
        spark.table("tables_dim_customer"), "c_name", "nation_name"
    ) == [("Birch", None)]
    assert [path.name for path in tmp_path.iterdir()] == ["tables"]


def test_late_arriving_customer_joins_earlier_order_in_star_schema(spark, tmp_path):
    orders = [(*order(1, 8), *make_lineage(1))]
    customers = [make_landing_customer(7, "Ash", 1)]
    feed = feed_of(
        LandingFeed, spark, landing_orders=orders, landing_customer=customers
    )
    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "warehouse")
    input_dir.mkdir()
    (input_dir / "day-1").write_text(make_landing_customer(9, "landed before", 1)[0])
    (input_dir / "day-2").write_text(make_landing_customer(8, "Birch", 2)[0])
    bootstrap_from_landing(feed, location)
    views = load_deliveries(feed, location, {CUSTOMER_LANDING: str(input_dir)})
    assert_rows_equal(views["dim_customer"].select("customer_id"), [(7,), (8,)])
    joined_df = join_order_dimensions(views).select(
        "order_id", "effective_dts", "c_name"
    )
    assert_rows_equal(joined_df, [(1, day(1), "Birch")])


def test_late_delivery_restores_version_previously_skipped_as_unchanged(
    spark, tmp_path
):
    customers = [make_landing_customer(7, "Ash", 1), make_landing_customer(7, "Ash", 3)]
    feed = feed_of(LandingFeed, spark, landing_orders=[], landing_customer=customers)
    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "warehouse")
    input_dir.mkdir()
    (input_dir / "day-2").write_text(make_landing_customer(7, "Birch", 2)[0])
    delivery_log_df = table(
        "filename string, delivered_at timestamp_ntz", [("day-2", day(2))]
    )
    bootstrap_from_landing(feed, location)
    load_deliveries(
        feed,
        location,
        {CUSTOMER_LANDING: str(input_dir)},
        {CUSTOMER_LANDING: delivery_log_df},
    )
    versions_df = get_feed_store(feed, location).read("sat_customer_details")
    expected = [("Ash", day(1)), ("Birch", day(2)), ("Ash", day(3))]
    assert_rows_equal(versions_df.select("c_name", "load_datetime"), expected)


@pytest.mark.parametrize(
    ("kind", "columns", "expected"),
    [
        (streams.CurrentOrders, ["order_id", "order_priority_bucket"], [(1, "Tier-1")]),
        (streams.CustomerOrders, ["customer_id", "order_id"], [(7, 1)]),
        (streams.RegionTierCounts, [], [("NORTH", "NORLAND", "Tier-1", 1)]),
        (
            streams.LandingMonitor,
            ["feed", "row_count"],
            [("customer", 1), ("orders", 2)],
        ),
    ],
)
def test_streaming_table_ingests_from_landing_directories(
    spark, store, tmp_path, kind, columns, expected
):
    landing_tables = {
        "landing_orders": [(*order(1, 7), *make_lineage(1))] * 2,
        "landing_customer": [make_landing_customer(7, "Ash", 2)],
    }
    feed = feed_of(LandingFeed, spark, **landing_tables)
    for name in landing_tables:
        landing_dir = str(tmp_path / name)
        feed.table(name).write.parquet(landing_dir)
        feed = feed.using(
            **{name: spark.readStream.schema(INPUTS[name]).parquet(landing_dir)}
        )
    streaming_table = kind(feed, StoreSink(store, str(tmp_path / "progress")))
    streaming_table.start().awaitTermination()
    assert sorted(collect_rows(streaming_table.read(), *columns)) == expected


def test_cli_runs_deliver_build_report_and_freshness_commands(
    data_root: Path, tmp_path, capsys
):
    input_args = ["--inputs", str(data_root / "sf0.001")]
    location_args = ["--location", str(tmp_path / "warehouse")]
    lines = {
        "customer": '{"C_CUSTKEY": 7}',
        "order": "1,7,O,199999.50,2024-03-31,2-HIGH,,0,",
    }
    file_args = []
    for feed, line in lines.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "delivery").write_text(line)
        file_args += [f"--{feed}-files", str(tmp_path / feed)]
    main(["deliver", *input_args, *location_args, *file_args])
    main(["build", *input_args, *location_args])
    main(["report", *location_args])
    main(["freshness", *input_args, *location_args, "--clock", "2999-01-01"])
    stdout = capsys.readouterr().out
    assert stdout.count("Tier-1") == 1 and stdout.count("warn") == 2
    main(["freshness", *input_args, *location_args])
    assert capsys.readouterr().out.count("pass") == 2


def test_report_command_prints_every_row(spark, tmp_path, capsys):
    keys = range(1_200)
    feed = feed_of(
        TableFeed,
        spark,
        source_nation=[(key, f"NATION {key}", 2, None) for key in keys],
        source_customer=[
            (key, None, None, key, None, None, None, None) for key in keys
        ],
        source_orders=[order(key, key) for key in keys],
    )
    with get_feed_store(feed, str(tmp_path)).run() as run:
        load_feed(run, feed)
    main(["report", "--location", str(tmp_path), "--feed", "tables"])
    assert capsys.readouterr().out.count("Tier-1") == len(keys)


def test_build_command_exits_with_failed_data_quality_checks(data_root: Path, tmp_path):
    options = ["--inputs", str(data_root / "sf0.001"), "--location", str(tmp_path)]
    with pytest.raises(SystemExit, match="duplicate_hashdiff"):
        main(["build", *options, "--clock", "2024-03-31T06:00"])
