import random

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from strongroom.operators import history
from strongroom.operators.lineage import (
    OUTCOME_COLUMNS,
    compute_load_outcomes,
    build_version_lineage,
)
from strongroom.operators.raw_vault import satellite
from tests.support import (
    COLOUR_SATELLITE,
    assert_rows_equal,
    day,
    collect_rows,
    sha1,
    staged,
    table,
)


def build_timeline(*colours_and_days):
    satellite_df = satellite(
        staged(*((1, 1, *version) for version in colours_and_days)), COLOUR_SATELLITE
    )
    with_size_df = satellite_df.withColumn("size", length("colour"))
    return history.timeline(with_size_df, COLOUR_SATELLITE, ["colour", "size"])


def test_validity_intervals_are_contiguous_and_zero_length_for_ties():
    low, high = sorted("BC", key=sha1)
    intervals = history.add_validity_intervals(
        build_timeline(("A", 1), ("B", 2), ("C", 2))
    )
    assert_rows_equal(
        intervals.select(
            "colour", "version_no", "valid_from", "valid_to", "is_current"
        ),
        [
            ("A", 1, day(1), day(2), False),
            (low, 2, day(2), day(2), False),
            (high, 3, day(2), None, True),
        ],
    )


def test_attribute_changes_show_stored_values():
    timeline = build_timeline((" a", 1), (None, 2), ("", 3), ("b", 4))
    changes = history.get_attribute_changes(timeline, ["colour"])
    assert_rows_equal(
        changes.select("version_no", "attribute", "old_value", "new_value"),
        [(2, "colour", " a", None), (3, "colour", None, "b")],
    )


def test_transition_old_since_is_first_version_with_old_value():
    transitions = history.get_transitions(
        build_timeline(("a", 1), ("b", 2), ("cc", 5)), "size"
    )
    actual = transitions.select("old_value", "size", "old_since", "load_datetime")
    assert_rows_equal(actual, [(1, 2, day(1), day(5))])


def test_reverting_to_previous_owner_starts_new_effective_period(any_size):
    staged_df = staged(
        *[(1, 7, "", 1)] * 50, (1, 7, "", 2), (1, 8, "", 3), (1, 7, "", 4)
    )
    assert_rows_equal(
        history.get_effective_periods(staged_df, "item", "owner").drop("item"),
        [
            (1, 7, day(1), day(3), False),
            (2, 8, day(3), day(4), False),
            (3, 7, day(4), None, True),
        ],
    )


def test_as_of_join_matches_brute_force(any_size):
    rng = random.Random(2)

    def sample_item_key():
        return rng.choice([7, rng.randrange(30)])

    colours = [None, *"abcd"]
    records = [
        (sample_item_key(), 1, rng.choice(colours), rng.randrange(5, 40))
        for _ in range(400)
    ]
    satellite_df = satellite(staged(*records), COLOUR_SATELLITE)
    events = [
        (sha1(sample_item_key()), day(rng.choice([20, rng.randrange(45)])), n)
        for n in range(400)
    ]
    events += [
        (sha1(7), None, -1),
        (None, day(30), -2),
        (sha1(99), day(30), -3),
        events[0],
    ]
    versions = collect_rows(
        satellite_df, "item_hk", "load_datetime", "colour_hashdiff", "colour"
    )

    def get_version_as_of(key, timestamp):
        candidates = [
            row
            for row in versions
            if row[0] == key and timestamp and row[1] <= timestamp
        ]
        return max(candidates)[1::2] if candidates else (None, None)

    events_df = table("item_hk binary, at timestamp_ntz, n int", events)
    joined_df = history.as_of_join(
        events_df, "at", satellite_df, COLOUR_SATELLITE, ["colour"]
    )
    assert_rows_equal(
        joined_df, [(*event, *get_version_as_of(*event[:2])) for event in events]
    )


SOURCE_RECORDS = [
    (1, 10, "a", 1),
    (1, 11, "A", 2),
    (1, 13, "b", 3),
    (1, 12, "b", 3),
    (1, 14, "a", 4),
]


def test_every_record_has_exactly_one_load_outcome(any_size):
    staged_df = staged(*SOURCE_RECORDS * 20, *[(None, 1, "a", 1)] * 30)
    totals = compute_load_outcomes(staged_df, COLOUR_SATELLITE).agg(
        *map(F.sum, OUTCOME_COLUMNS)
    )
    assert collect_rows(totals) == [(130, 30, 1, 2, 97)]


def test_lineage_counts_deliveries_separately_when_payload_reverts(any_size):
    lineage = build_version_lineage(
        staged(*SOURCE_RECORDS * 20), COLOUR_SATELLITE, origin=["owner"]
    )
    assert_rows_equal(
        lineage.select("load_datetime", "owner", "deliveries", "last_seen"),
        [(day(1), 10, 40, day(2)), (day(3), 12, 40, day(3)), (day(4), 14, 20, day(4))],
    )
