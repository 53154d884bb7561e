"""Test the shuffle and write volumes of loads, data quality tests and corrections."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import sha1, unhex

from strongroom import HashConfig, Offer, Store, load_vault
from strongroom.operators import narrowing, quality
from strongroom.operators.raw_vault import get_current_versions, get_rows_to_insert
from strongroom.plans.backing_out import back_out_deliveries
from strongroom.plans.integrity import primary_key_tests
from strongroom.plans.rekeying import rekey_vault
from strongroom.plans.withdrawals import Withdrawal
from strongroom.sales.build import load_in_runs
from strongroom.sales.corrections import control_vault_tests
from strongroom.sales.feeds import LandingFeed
from strongroom.sales.tables import CUSTOMER_TABLES
from strongroom.streaming.sink import StoreSink
from strongroom.streaming.vault import stream_vault
from tests.support import (
    COLOUR_SATELLITE,
    ITEM_HUB,
    OWNER_HUB,
    OWNERSHIP_LINK,
    assert_rows_equal,
    day,
    get_executed_plan,
    collect_rows,
    staged,
)
from tests.test_build import feed_of, make_landing_customer

TABLES = (ITEM_HUB, OWNER_HUB, OWNERSHIP_LINK, COLOUR_SATELLITE)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written to Parquet, keyed by output path."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path, **options):
        dfs_by_path[path] = writer._df
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return dfs_by_path


def find_shuffle_exchanges(df):
    """Return the physical plan's shuffle exchanges. After collect(), these are the ones that ran."""

    def walk_plan(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        elif node.nodeName() == "Exchange":
            yield node
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def hashes_in(exchange):
    return exchange.schema().catalogString().count(":binary")


def count_shuffled_hashed_rows(df):
    df.collect()
    write_metrics = (
        e.metrics().apply("shuffleRecordsWritten")
        for e in find_shuffle_exchanges(df)
        if hashes_in(e)
    )
    return sum(metric.value() for metric in write_metrics)


def make_hashed_range(spark, start, stop):
    return spark.range(start, stop).select("id", unhex(sha1(F.hex("id"))).alias("hk"))


def count_scratch_hash_columns(dfs_by_path):
    """Return the number of hash columns in each scratch table, in ascending order."""
    scratch_dfs = (df for path, df in dfs_by_path.items() if path.endswith("/rows"))
    return sorted(df.schema.simpleString().count(":binary") for df in scratch_dfs)


def make_customer_feed(spark):
    customers = [make_landing_customer(key, "Same", 1) for key in range(200)]
    return feed_of(LandingFeed, spark, landing_customer=customers, landing_orders=[])


def load(store, source_df, tables=TABLES):
    with store.run() as run:
        load_vault(run, Offer.of(source_df, tables))


def test_source_records_are_shuffled_without_hash_columns(store, written):
    load(store, staged((1, 7, "a", 1), (2, 7, "b", 2)))
    assert [
        list(map(hashes_in, find_shuffle_exchanges(df))) for df in written.values()
    ] == [[0]] * 4


@pytest.mark.parametrize(
    "config", [HashConfig(), HashConfig("MD5", "")], ids=["plain", "joined"]
)
def test_hashing_after_shuffle_produces_same_rows(config):
    first_batch = [
        (1, 23, "a", 2),
        (12, 3, "b", 1),
        (-1, -1, None, 1),
        (None, 7, "a", 1),
    ]
    second_batch = [
        (1, 23, "A ", 3),
        (1, 23, "b", 1),
        (1, None, "c", None),
        (5, 7, "a", 4, None),
    ] * 2
    initial_df, combined_df = (
        Offer.of(staged(*rows), TABLES, config).staged
        for rows in (first_batch, first_batch + second_batch)
    )
    for table in (ITEM_HUB, OWNERSHIP_LINK, COLOUR_SATELLITE):
        for existing_df in (None, get_rows_to_insert(initial_df, table)):
            expected = collect_rows(get_rows_to_insert(combined_df, table, existing_df))
            assert_rows_equal(
                get_rows_to_insert(combined_df, table, existing_df, config), expected
            )


def test_reconcile_shuffles_full_rows_only_for_mismatched_keys(spark):
    dfs_by_side = {
        "ours": make_hashed_range(spark, 0, 500),
        "theirs": make_hashed_range(spark, 1, 501),
    }
    diff_df = quality.reconcile(dfs_by_side, keys=["hk"])
    assert count_shuffled_hashed_rows(diff_df) == 2
    assert_rows_equal(diff_df.drop("hk"), [("ours", 0), ("theirs", 500)])


@pytest.mark.parametrize("most_codes", [1, 100], ids=["too many to broadcast", "few"])
def test_checksums_distinguish_null_positions_and_ignore_duplicates(
    spark, monkeypatch, most_codes
):
    monkeypatch.setattr(narrowing, "MOST_BROADCAST_CODES", most_codes)
    shared_rows = [(1, "a", "b"), (3, None, None)]
    unmatched_rows = {
        "ours": [(1, "x", None), (None, "", "c")],
        "theirs": [(1, None, "x"), (None, "c", "")],
    }
    dfs_by_side = {
        side: spark.createDataFrame(
            rows + shared_rows * len(side), "id int, a string, b string"
        )
        for side, rows in unmatched_rows.items()
    }
    expected = [(side, *row) for side, rows in unmatched_rows.items() for row in rows]
    assert_rows_equal(quality.reconcile(dfs_by_side, keys=["id"]), expected)


def test_uniqueness_check_shuffles_only_duplicate_hashes(spark):
    df = make_hashed_range(spark, 0, 500).union(make_hashed_range(spark, 499, 900))
    uniqueness_test, _ = primary_key_tests("hub", df, "hk")
    assert count_shuffled_hashed_rows(uniqueness_test.violations) == 2
    assert_rows_equal(
        uniqueness_test.violations,
        [(*collect_rows(make_hashed_range(spark, 499, 500), "hk")[0], 2)],
    )


def test_load_writes_hashes_only_to_vault_tables_and_uses_zstd(spark, store, written):
    load_in_runs(store, [make_customer_feed(spark)], CUSTOMER_TABLES)
    assert count_scratch_hash_columns(written) == [0]
    assert {file.suffixes[-2] for file in Path(store.root).rglob("*.parquet")} == {
        ".zstd"
    }


def test_successful_vault_reconciliation_does_not_shuffle_hashes(spark, store, written):
    customers = [make_landing_customer(key, "Same", 1) for key in range(200)]
    orders = [
        (key, key, *[None] * 7, day(1), "SHOP", "a.csv", key, day(1))
        for key in range(200)
    ]
    feed = feed_of(
        LandingFeed, spark, landing_customer=customers, landing_orders=orders
    )
    load_in_runs(store, [feed])
    written.clear()
    quality.assert_tests_passed(
        quality.run_data_tests(control_vault_tests(store.begin(), feed))
    )
    assert {
        hashes_in(exchange)
        for df in written.values()
        for exchange in find_shuffle_exchanges(df)
    } == {0}


def test_back_out_shuffles_only_affected_keys(store, monkeypatch):
    source_df = staged(
        *((item, 7, "a", 1) for item in range(300)), (0, 7, "b", 2, "FAULTY")
    )
    load(store, source_df, [COLOUR_SATELLITE])
    shuffled_row_counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, path, **options):
        shuffled_row_counts.append(count_shuffled_hashed_rows(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    withdrawal = Withdrawal("FAULTY", day(2).date(), day(2).date())
    with store.run() as run:
        back_out_deliveries(run, Offer.of(source_df, [COLOUR_SATELLITE]), withdrawal)
    assert sum(shuffled_row_counts) < 30
    assert collect_rows(store.read(COLOUR_SATELLITE.name), "colour") == [("a",)] * 300


def test_micro_batch_is_written_to_scratch_without_hash_columns(
    spark, store, tmp_path, written
):
    source_df = staged((1, 7, "a", 1), (1, 8, "b", 2))
    input_dir = str(tmp_path / "inbox")
    source_df.write.parquet(input_dir)
    offer = Offer.of(
        spark.readStream.schema(source_df.schema).parquet(input_dir), TABLES
    )
    stream_vault(
        [offer], StoreSink(store, str(tmp_path / "progress"))
    ).awaitTermination()
    assert count_scratch_hash_columns(written) == [0]
    for table in TABLES:
        assert_rows_equal(
            store.read(table.name), collect_rows(get_rows_to_insert(source_df, table))
        )


def test_rekeying_writes_only_old_key_map_hashes_to_scratch(spark, store, written):
    load(store, staged((1, 7, "a", 1), (2, 7, "b", 2)))
    rekey_vault(
        store.snapshot(), TABLES, Store(spark, f"{store.root}-md5"), HashConfig("MD5")
    )
    assert count_scratch_hash_columns(written) == [2, 2]


def test_incremental_satellite_load_sorts_source_records_once(store):
    source_df = staged((1, 7, "a", 1), (1, 7, "b", 2))
    load(store, source_df, [COLOUR_SATELLITE])
    existing_df = store.read(COLOUR_SATELLITE.name)
    baseline_sort_count = get_executed_plan(
        get_current_versions(
            existing_df, COLOUR_SATELLITE.hash_key, COLOUR_SATELLITE.hashdiff
        )
    ).count("Sort [")
    assert (
        get_executed_plan(
            get_rows_to_insert(source_df, COLOUR_SATELLITE, existing_df)
        ).count("Sort [")
        == baseline_sort_count + 1
    )


def test_restarted_load_does_not_shuffle_hashes_of_replayed_records(store, written):
    source_df = staged((1, 7, "a", 1), (2, 7, "b", 2))
    load(store, source_df)
    written.clear()
    load(store, source_df)
    hash_column_counts = {
        path.split("/")[-2]: sorted(map(hashes_in, find_shuffle_exchanges(df)))
        for path, df in written.items()
    }
    assert [hash_column_counts[table.name] for table in TABLES] == [
        [0, 0],
        [0, 0],
        [0, 0, 1],
        [0, 2],
    ]
