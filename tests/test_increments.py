"""Test that incremental loads and reads of a large vault limit shuffling without changing results."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from strongroom.operators import narrowing, quality
from strongroom.operators.raw_vault import get_rows_to_insert
from strongroom.operators.relations import union_with_label
from strongroom.sales.build import load_in_runs, rebuild_point_in_time
from strongroom.sales.feeds import LandingFeed
from strongroom.sales.successive import build_snapshot_warehouses
from strongroom.sales.tables import CUSTOMER_TABLES, HUB_ORDER
from strongroom.sales.warehouse import StoredWarehouse
from tests.support import (
    COLOUR_SATELLITE,
    OWNERSHIP_LINK,
    assert_rows_equal,
    day,
    collect_rows,
    sha1,
    staged,
    table,
)
from tests.test_build import feed_of, make_landing_customer, make_lineage, order
from tests.test_volumes import (
    make_customer_feed,
    make_hashed_range,
    load,
    find_shuffle_exchanges,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def count_shuffled_rows(df):
    df.collect()
    return sum(
        exchange.metrics().apply("shuffleRecordsWritten").value()
        for exchange in find_shuffle_exchanges(df)
    )


def track_shuffled_rows(monkeypatch):
    """Return a list that records the shuffled row count of each subsequent Parquet write."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, path, **options):
        shuffle_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return shuffle_counts


def make_landing_order(order_key, customer_key, day_number, status="O"):
    return (
        order_key,
        customer_key,
        status,
        *order(order_key, customer_key)[3:],
        *make_lineage(day_number),
    )


def make_order_feed(spark, orders):
    customers = [
        make_landing_customer(key, "Same", 1 + key // 99) for key in range(100)
    ]
    return feed_of(
        LandingFeed, spark, landing_customer=customers, landing_orders=orders
    )


@pytest.mark.parametrize(("most_blocks", "most_passed"), [(1, 2000), (100, 400)])
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, most_blocks, most_passed
):
    monkeypatch.setattr(narrowing, "MOST_FILTER_BLOCKS", most_blocks)
    df = make_hashed_range(spark, 0, 2000)
    bloom_filter = narrowing.KeyBloomFilter.of(
        make_hashed_range(spark, 0, 300), ["hk"], 300
    )
    passed, rejected = (
        collect_rows(filter_fn(df), "id")
        for filter_fn in (bloom_filter.passed, bloom_filter.refused)
    )
    assert sorted(passed + rejected) == [(key,) for key in range(2000)]
    assert all(key >= 300 for (key,) in rejected)
    assert len(passed) <= most_passed and bloom_filter.blocks.count() <= most_blocks


@pytest.mark.parametrize(
    "loaded", [OWNERSHIP_LINK, COLOUR_SATELLITE], ids=lambda t: t.name
)
def test_small_incremental_load_shuffles_few_existing_rows(store, monkeypatch, loaded):
    initial_rows = [(item, 7, "a", 1) for item in range(2000)]
    new_rows = [(1, 7, "a", 2), (2, 8, "b", 2), (2000, 7, "a", 2), (None, 7, "a", 2)]
    load(store, staged(*initial_rows), [loaded])
    shuffle_counts = track_shuffled_rows(monkeypatch)
    load(store, staged(*new_rows), [loaded])
    assert sum(shuffle_counts) < 20
    assert_rows_equal(
        store.read(loaded.name),
        collect_rows(get_rows_to_insert(staged(*initial_rows, *new_rows), loaded)),
    )


def test_point_in_time_is_partitioned_by_week_and_read_by_day(spark, store):
    load_in_runs(store, [make_customer_feed(spark)], CUSTOMER_TABLES)
    with store.run() as run:
        rebuild_point_in_time(run, day(12))
    with store.run() as run:
        run.compact("pit_customer")
    for snapshot in (store.snapshot(2), store.snapshot()):
        partitions = {
            Path(file).parent.name
            for file in snapshot.read("pit_customer").inputFiles()
        }
        assert partitions == {
            f"stored_day=2024-{week_start}"
            for week_start in ("02-26", "03-04", "03-11")
        }
        for day_number in (1, 10, 11):
            pointers = StoredWarehouse(snapshot).pointers_on(day(day_number).date())
            as_of_dates = pointers.selectExpr("CAST(as_of_date AS date)")
            assert_rows_equal(as_of_dates, [(day(day_number).date(),)] * 200)


def test_daily_duplicate_check_avoids_full_shuffle(monkeypatch):
    daily_rows = [
        (sha1(key), day(day_number)) for key in range(20) for day_number in range(100)
    ]
    duplicates = [(sha1(1), day(5)), *[(sha1(2), None), (None, day(1))] * 2]
    df = table(
        "hk binary, at timestamp_ntz", [*daily_rows, *duplicates, (sha1(3), day(5.5))]
    )
    shuffle_counts = track_shuffled_rows(monkeypatch)
    candidates = quality.find_daily_duplicate_candidates(df, "hk", "at")
    assert 0 < sum(shuffle_counts) < 200 and candidates.count() < 200
    expected = [(*row, 2) for row in set(duplicates)]
    assert_rows_equal(quality.unique_combination(candidates, ["hk", "at"]), expected)


def test_marts_across_snapshots_shuffle_unchanged_orders_once(spark, store):
    orders = [make_landing_order(key, key % 100, 1) for key in range(600)]
    orders += [
        make_landing_order(1, 1, 2, "F"),
        make_landing_order(2, 7, 2),
        make_landing_order(600, 99, 2),
    ]
    feed = make_order_feed(spark, orders)
    snapshots = load_in_runs(store, [feed.visible(until=day(2)), feed])

    def union_runs(warehouses, view):
        return union_with_label(
            "run", {n: warehouse[view] for n, warehouse in enumerate(warehouses)}
        )

    for view in ("dim_order", "fct_customer_order"):
        incremental_df = union_runs(build_snapshot_warehouses(snapshots), view)
        recomputed_df = union_runs(map(StoredWarehouse, snapshots), view)
        assert count_shuffled_rows(incremental_df) < 0.75 * count_shuffled_rows(
            recomputed_df
        )
        assert_rows_equal(incremental_df, collect_rows(recomputed_df))

    with store.run() as run:
        run.replace(
            HUB_ORDER.name,
            store.read(HUB_ORDER.name).where("o_orderkey < 9"),
            "raw_vault",
        )
    _, corrected = build_snapshot_warehouses([snapshots[0], store.snapshot()])
    assert corrected["dim_order"].count() == 9
