"""Tests that previously loaded records are excluded from shuffles without changing the output."""

import random
from dataclasses import replace

import pytest

from strongroom import Offer, Store, load_vault
from strongroom.operators.raw_vault import get_rows_to_insert
from strongroom.sales.build import load_in_runs
from strongroom.sales.tables import RAW_ORDER_TABLES, SAT_ORDER
from tests.support import (
    COLOUR_SATELLITE,
    ITEM_HUB,
    OWNERSHIP_LINK,
    RECORD_SCHEMA,
    assert_rows_equal,
    day,
    collect_rows,
    table,
)
from tests.test_increments import (
    make_landing_order,
    make_order_feed,
    track_shuffled_rows,
)

TABLES = (ITEM_HUB, OWNERSHIP_LINK, COLOUR_SATELLITE)
UNCHANGED_RECORDS = [(item, 7, "a", day(1), "SHOP", day(1)) for item in range(100, 200)]

pytestmark = pytest.mark.usefixtures("as_if_large")


def load_and_compare(store, records):
    offer = Offer.of(table(f"{RECORD_SCHEMA}, seen timestamp_ntz", records), TABLES)
    with store.run() as run:
        inserts_by_table = load_vault(run, replace(offer, arrival="seen"))
    for spec in TABLES:
        expected_df = get_rows_to_insert(offer.staged, spec, run.before.find(spec.name))
        assert_rows_equal(inserts_by_table[spec.name], collect_rows(expected_df))


def test_restarted_load_shuffles_only_new_records(spark, store, monkeypatch):
    orders = [make_landing_order(key, key, 1) for key in range(2000)]
    feed = make_order_feed(spark, [*orders, make_landing_order(1, 2, 2, "F")])
    load_in_runs(store, [feed.visible(until=day(2))], RAW_ORDER_TABLES)
    load_vault(store.begin(), *feed.offers([SAT_ORDER]))
    shuffled_row_counts = track_shuffled_rows(monkeypatch)
    load_in_runs(Store(spark, store.root), [feed], RAW_ORDER_TABLES)
    existing_hub_key_count = len(orders)
    assert sum(shuffled_row_counts) < existing_hub_key_count + 20
    assert [store.read(spec.name).count() for spec in RAW_ORDER_TABLES] == [
        2000,
        2001,
        2001,
    ]


def test_incremental_load_matches_full_load_for_late_tied_and_null_timestamps(store):
    rng = random.Random(5)
    records = list(UNCHANGED_RECORDS)
    for arrival_day in (1, 2, 3):
        load_days = [None, *range(1, 3 * arrival_day)]
        for _ in range(60):
            keys = rng.choice([None, *range(25)]), rng.choice([None, 7, 8])
            audit_values = day(rng.choice(load_days)), rng.choice(["SHOP", "WEB"])
            arrival_time = day(rng.choice([None, *[arrival_day] * 9]))
            records.append((*keys, rng.choice("aab"), *audit_values, arrival_time))
        load_and_compare(store, records)


def test_modified_source_history_or_target_table_triggers_full_load(store):
    load_and_compare(store, UNCHANGED_RECORDS)
    modified_records = [(1, *UNCHANGED_RECORDS[0][1:]), *UNCHANGED_RECORDS[1:]]
    load_and_compare(store, modified_records)
    with store.run() as run:
        run.replace(
            ITEM_HUB.name, store.read(ITEM_HUB.name).where("item != 150"), "raw_vault"
        )
    load_and_compare(store, modified_records)
    assert store.read(ITEM_HUB.name).count() == 101
