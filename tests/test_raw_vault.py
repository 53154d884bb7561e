import random
from dataclasses import replace
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom import HashConfig, Offer, load_vault
from strongroom.operators.raw_vault import (
    get_current_versions,
    hub,
    find_late_records,
    link,
    get_rows_to_insert,
    satellite,
)
from strongroom.plans.loading import build_load_report
from tests.support import (
    COLOUR_SATELLITE,
    ITEM_HUB,
    OWNERSHIP_LINK,
    assert_rows_equal,
    day,
    collect_rows,
    sha1,
    staged,
)

TABLES = (ITEM_HUB, OWNERSHIP_LINK, COLOUR_SATELLITE)


def parse_history(text):
    """Parse text into staged records for one item: ``"A1 B2"`` is colour A on day 1, B on day 2."""
    return staged(*((1, 1, token[0], int(token[1:])) for token in text.split()))


def format_history(versions_df):
    rows = sorted(collect_rows(versions_df, "load_datetime", "colour"))
    return " ".join(f"{colour}{load_time.day}" for load_time, colour in rows)


def test_hub_keeps_earliest_record_and_breaks_ties_by_source():
    records = [
        (1, 0, "", 2, "A"),
        (1, 0, "", 1, "C"),
        (1, 0, "", 1, "B"),
        (1, 0, "", None, "A"),
    ]
    hub_df = hub(staged(*records, (None, 0, "", 1)), ITEM_HUB)
    assert_rows_equal(hub_df, [(sha1(1), 1, day(1), "B")])


def test_hub_never_updates_existing_key():
    existing_df = hub(staged((1, 0, "", 2)), ITEM_HUB)
    assert_rows_equal(
        hub(staged((1, 0, "", 1), (2, 0, "", 1)), ITEM_HUB, existing_df).select("item"),
        [(2,)],
    )


def test_link_requires_all_keys_and_inserts_new_relationships():
    existing_df = link(staged((1, 7, "", 1)), OWNERSHIP_LINK)
    staged_df = staged((1, 7, "", 2), (1, 8, "", 3), (1, None, "", 1), (-1, -1, "", 1))
    assert_rows_equal(
        link(staged_df, OWNERSHIP_LINK, existing_df),
        [(sha1("1^8"), sha1(1), sha1(8), day(3), "SHOP")],
    )


@pytest.mark.parametrize(
    ("stored", "offered", "source_filter", "appended"),
    [
        (None, "A1 A2 B3 A4", True, "A1 B3 A4"),
        (None, "a1 A2", True, "a1"),
        (None, "A1 B1 B1", True, "A1 B1"),
        ("", "A1", True, "A1"),
        ("A1", "A2 B3 B3", True, "B3"),
        ("A2", "B1 C2", True, ""),
        ("A1 B2", "A1 B2", True, ""),
        ("A1 B2", "A1 B2", False, "A1 B2"),
        ("A2", "A1", False, ""),
    ],
)
def test_satellite_stores_only_changes(stored, offered, source_filter, appended):
    table = replace(COLOUR_SATELLITE, source_filter=source_filter)
    stored = None if stored is None else satellite(parse_history(stored), table)
    assert format_history(satellite(parse_history(offered), table, stored)) == appended


def test_current_version_breaks_ties_by_hashdiff():
    versions_df = satellite(parse_history("C1 A2 B2"), COLOUR_SATELLITE)
    assert (
        format_history(get_current_versions(versions_df, "item_hk", "colour_hashdiff"))
        == f"{max('AB', key=sha1)}2"
    )


def test_late_records_are_detected_per_key():
    existing_df = satellite(parse_history("A5"), COLOUR_SATELLITE)
    staged_df = staged((1, 1, "B", 5), (1, 1, "B", 5), (1, 1, "C", 6), (2, 1, "D", 1))
    assert (
        format_history(find_late_records(staged_df, COLOUR_SATELLITE, existing_df))
        == "B5"
    )


def brute_force_versions(batches):
    """Compute the expected satellite versions row by row in plain Python."""
    versions_by_item = {}
    for records in batches:
        rows = [
            (
                item,
                day(load_day),
                sha1((colour or "").strip(" ").upper() or -1),
                source,
                colour,
            )
            for item, _, colour, load_day, source in records
            if item is not None
        ]
        rows.sort(key=lambda row: (*row[:4], row[4] is None, row[4] or ""))
        for item, incoming_rows in groupby(rows, key=lambda row: row[0]):
            versions = versions_by_item.setdefault(item, [])
            for row in [
                row for row in incoming_rows if not versions or row[1] > versions[-1][1]
            ]:
                if not versions or row[2] != versions[-1][2]:
                    versions.append(row)
    return [
        (sha1(i), hashdiff, c, t, s)
        for rows in versions_by_item.values()
        for i, t, hashdiff, s, c in rows
    ]


def load(store, records, tables=TABLES):
    with store.run() as run:
        load_vault(run, Offer(staged(*records), tables))
    return store.snapshot()


COLOUR_VALUES = [None, "", "red", " RED", "blue", "-1"]
RECORD_STRATEGY = st.tuples(
    st.sampled_from([None, -1, 1]),
    st.just(1),
    st.sampled_from(COLOUR_VALUES),
    st.integers(1, 4),
    st.sampled_from("AB"),
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(RECORD_STRATEGY, max_size=15), st.lists(RECORD_STRATEGY, max_size=15))
def test_two_loads_match_brute_force(first, second):
    existing_df = satellite(staged(*first), COLOUR_SATELLITE)
    combined_df = existing_df.unionByName(
        satellite(staged(*second), COLOUR_SATELLITE, existing_df)
    )
    assert_rows_equal(combined_df, brute_force_versions([first, second]))


def make_skewed_records(seed, days):
    """Generate records where half share one item key and a third of those are exact duplicates."""
    rng = random.Random(seed)
    items = [7] * 400 + [rng.choice([None, *range(200)]) for _ in range(600)]
    return [(7, 1, "red", days[0], "A")] * 200 + [
        (item, rng.randrange(3), rng.choice(COLOUR_VALUES), rng.choice(days), source)
        for item in items
        for source in rng.choice("AB")
    ]


def test_loads_with_hot_key_match_brute_force(store, any_size):
    batches = [
        make_skewed_records(1, range(1, 60)),
        make_skewed_records(2, range(40, 120)),
    ]
    for records in batches:
        load(store, records, [COLOUR_SATELLITE])
    assert_rows_equal(store.read(COLOUR_SATELLITE.name), brute_force_versions(batches))


def test_ordered_incremental_loads_match_full_load_and_replay_is_idempotent(store):
    records = make_skewed_records(3, range(1, 30))
    load(store, [record for record in records if record[3] < 15])
    load(store, [record for record in records if record[3] >= 15])
    replay_snapshot = load(store, records)
    for table, build_table in zip(TABLES, (hub, link, satellite), strict=True):
        assert_rows_equal(
            replay_snapshot.read(table.name),
            collect_rows(build_table(staged(*records), table)),
        )
    assert (
        collect_rows(build_load_report([replay_snapshot], TABLES), "inserted")
        == [(0,)] * 3
    )


def test_load_rejects_mismatched_hash_config(store):
    load(store, [(1, 1, "red", 1)])
    with pytest.raises(ValueError, match="re-key"), store.run() as run:
        load_vault(
            run, Offer.of(staged((1, 1, "red", 1)), TABLES, HashConfig(algorithm="MD5"))
        )
    assert store.snapshot().run_no == 1


def test_load_rejects_multiple_offers_for_same_table(store):
    offer = Offer(staged((1, 1, "red", 1)), [ITEM_HUB])
    with pytest.raises(ValueError, match="one offer"):
        load_vault(store.begin(), offer, offer)


def test_small_load_into_large_vault_inserts_only_new_rows(store, as_if_large):
    snapshot = load(store, [(item, 1, "red", 1) for item in range(2_000)])
    staged_df = staged((5, 1, "RED", 2), (6, 2, "blue", 2), (9_999, 1, "red", 2))
    for table, expected in {
        ITEM_HUB: [9_999],
        OWNERSHIP_LINK: [6, 9_999],
        COLOUR_SATELLITE: [6, 9_999],
    }.items():
        inserts_df = get_rows_to_insert(staged_df, table, snapshot.read(table.name))
        assert_rows_equal(
            inserts_df.select("item_hk"), [(sha1(item),) for item in expected]
        )
