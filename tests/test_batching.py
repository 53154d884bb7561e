from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from strongroom.operators.batching import (
    get_batch,
    filter_above_max_key,
    take_first_n,
    assign_batches,
)
from strongroom.sources.export import export_batches, read_export
from strongroom.sources.files import LandingTable, land_folder
from strongroom.sources.line_formats import csv_lines
from tests.support import assert_rows_equal, collect_rows, table

KEYS = [100, -5, 9, 10, 2**40, 0, 33]
EXPORT_SCHEMA = "key bigint, note string, price decimal(12,2), day date"
EDGE_CASE_NOTES = [
    " padded ",
    'a "quote", a comma',
    '"',
    "back\\slash\\",
    '\\"',
    "#森é",
    "\t",
    "x" * 40_000,
]


def collect_sorted_keys(df):
    return sorted(key for (key,) in collect_rows(df, "key"))


@pytest.fixture
def keyed():
    return table("key bigint", [(key,) for key in KEYS])


@pytest.mark.parametrize(("n", "expected"), [(3, 3), (99, 7), (0, 7), (-1, 7)])
def test_take_first_n_returns_lowest_keys_or_all_rows(keyed, n, expected):
    assert collect_sorted_keys(take_first_n(keyed, "key", n)) == sorted(KEYS)[:expected]


@pytest.mark.parametrize(("n", "expected"), [(50, 50), (51, 51), (100, 52), (101, 52)])
def test_take_first_n_sorts_nulls_last_for_any_limit(n, expected):
    df = table("key bigint", [(key,) for key in (None, *range(50), None)])
    assert_rows_equal(
        take_first_n(df, "key", n),
        [(key,) for key in (*range(50), None, None)][:expected],
    )


def test_null_key_rows_appear_in_exactly_one_batch():
    records = [(1, "a"), (None, "b"), (None, "c"), (None, "d")]
    df = table("key bigint, note string", records)
    assert_rows_equal(
        get_batch(df, "key", 1, 2).union(get_batch(df, "key", 2, 2)), records
    )


def test_assign_batches_uses_key_rank_regardless_of_gaps(keyed):
    expected = [
        (index // 3 + 1, index + 1, key) for index, key in enumerate(sorted(KEYS))
    ]
    assert_rows_equal(assign_batches(keyed, "key", 3), expected)
    assert_rows_equal(assign_batches(keyed, "key", 3, only=2), expected[3:6])


def test_get_batch_handles_large_offsets(spark):
    df = spark.range(25_000).select((col("id") * 3).alias("key"))
    assert collect_sorted_keys(get_batch(df, "key", 13, 2_000)) == list(
        range(72_000, 75_000, 3)
    )
    assert collect_sorted_keys(get_batch(df, "key", 14, 2_000)) == []


def test_batch_numbers_start_at_one(keyed):
    with pytest.raises(ValueError, match="positive"):
        get_batch(keyed, "key", number=0)


def test_filter_above_max_key_returns_all_rows_without_high_water_mark(keyed):
    assert collect_sorted_keys(
        filter_above_max_key(keyed, "key", table("key bigint", [(33,), (None,)]))
    ) == [100, 2**40]
    assert collect_sorted_keys(
        filter_above_max_key(keyed, "key", table("key bigint", [(None,)]))
    ) == sorted(KEYS)


def test_export_round_trip_changes_only_empty_strings(spark, tmp_path):
    notes = [*EDGE_CASE_NOTES, "two\nlines", "cr\rlf\r\n", None, ""]
    rows = [
        (i, note, Decimal("-0.05"), date(999 + i, 1, 2)) for i, note in enumerate(notes)
    ]
    source_df = table(EXPORT_SCHEMA, rows)
    export_dir = tmp_path / "out"
    export_batches(source_df, "key", 5, str(export_dir))
    assert len(list(export_dir.glob("batch_no=*"))) == 3
    expected = [(key // 5 + 1, key, note or None, *rest) for key, note, *rest in rows]
    assert_rows_equal(read_export(spark, str(export_dir), source_df.schema), expected)


def test_export_can_be_ingested_into_landing_table(store, tmp_path):
    rows = [
        (i, note, None, date(2024, 2, 29)) for i, note in enumerate(EDGE_CASE_NOTES)
    ]
    source_df = table(EXPORT_SCHEMA, rows)
    export_dir = str(tmp_path / "out")
    export_batches(source_df, "key", 3, export_dir)
    with store.run() as run:
        land_folder(
            run, export_dir, LandingTable("landed", "SHOP", csv_lines(source_df.schema))
        )
    assert_rows_equal(store.read("landed").select(*source_df.columns), rows)
