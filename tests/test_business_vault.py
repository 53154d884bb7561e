from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import upper

from strongroom import BusinessSatellite, Offer, load_vault
from strongroom.operators.business_vault import get_business_satellite_inserts
from strongroom.operators.marts import build_fact
from strongroom.operators.point_in_time import (
    build_point_in_time,
    find_restatements,
    get_state_as_of,
)
from strongroom.operators.raw_vault import hub, link, satellite
from strongroom.operators.spine import END_OF_DAY, Spine
from strongroom.plans.loading import backfill_late_versions
from strongroom.sales.tables import TIER, with_tier
from tests.support import (
    COLOUR_SATELLITE,
    ITEM_HUB,
    OWNER_HUB,
    OWNERSHIP_LINK,
    assert_rows_equal,
    day,
    collect_rows,
    sha1,
    staged,
    table,
)

UPPERCASE_SATELLITE = BusinessSatellite(
    "loud", COLOUR_SATELLITE, lambda df: df.withColumn("loud", upper("colour"))
)
BOUNDARY_PRICES = [
    *map(Decimal, ["149999.99", "150000", "199999.99", "200000", "200000.01"]),
    None,
]
MARCH_SPINE = Spine(date(2024, 3, 1), 4)


def end_of_day(day_number):
    return datetime.combine(day(day_number), END_OF_DAY)


@pytest.mark.parametrize(
    ("priority", "tiers"),
    [
        ("1-URGENT", "322113"),
        ("2-HIGH", "322113"),
        ("3-MEDIUM", "322233"),
        ("5-LOW", "333333"),
        ("1-urgent", "333333"),
        (None, "333333"),
    ],
)
def test_tier_boundaries(priority, tiers):
    schema = "o_orderpriority string, o_totalprice decimal(12,2)"
    orders = with_tier(table(schema, [(priority, price) for price in BOUNDARY_PRICES]))
    assert collect_rows(orders, TIER) == [(f"Tier-{tier}",) for tier in tiers]


def test_high_water_mark_skips_late_versions_until_backfilled(store):
    for records in [[(1, 1, "a", 5)], [(2, 1, "b", 5), (3, 1, "c", 6)]]:
        with store.run() as run:
            load_vault(
                run, Offer(staged(*records), [UPPERCASE_SATELLITE, COLOUR_SATELLITE])
            )
    assert_rows_equal(store.read(UPPERCASE_SATELLITE.name).select("loud"), ["A", "C"])
    with store.run() as run:
        assert_rows_equal(
            backfill_late_versions(run, UPPERCASE_SATELLITE).select("loud"), ["B"]
        )
        assert_rows_equal(backfill_late_versions(run, UPPERCASE_SATELLITE), [])


def test_empty_business_satellite_loads_all_versions():
    versions = satellite(staged((1, 1, "a", 1)), COLOUR_SATELLITE)
    assert (
        get_business_satellite_inserts(
            versions, UPPERCASE_SATELLITE, versions.limit(0)
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    ("days_ago", "length"), [(None, 0), (-1, 0), (0, 1), (3, 4), (4000, 3660)]
)
def test_spine_spans_first_load_through_today(spark, days_ago, length):
    loads = [] if days_ago is None else [(day(12.5 - days_ago),)]
    spine = Spine.covering(
        table("load_datetime timestamp_ntz", loads), date(2024, 3, 12)
    )
    assert_rows_equal(
        spine.dates(spark), [(end_of_day(12 - days_ago + n),) for n in range(length)]
    )
    assert Spine.listed_in(spine.dates(spark)).days == length


def test_spine_day_ends_at_last_millisecond():
    timestamps = [
        day(0),
        end_of_day(2),
        end_of_day(2) + timedelta(microseconds=1),
        day(3),
        day(9),
        None,
    ]
    day_indexes = table("at timestamp_ntz", [(ts,) for ts in timestamps]).select(
        MARCH_SPINE.day_of("at")
    )
    assert collect_rows(day_indexes) == [(0,), (1,), (2,), (2,), (4,), (4,)]


def test_point_in_time_has_pointer_pair_per_satellite_key_and_day():
    schema = "hk int, load_datetime timestamp_ntz"
    satellites = {
        "slow": table(schema, [(1, day(0)), (3, day(1))]),
        "fast": table(
            schema, [(1, day(day_number)) for day_number in (2, 2.5, 2.5, 4, 5)]
        ),
    }
    pit = build_point_in_time(
        table("hk int", [(1,), (2,)]), satellites, "hk", MARCH_SPINE
    )
    fast_pointers = [(None, None), (1, day(2.5)), (1, day(2.5)), (1, day(4))]
    expected = [
        (1, end_of_day(n), 1, day(0), *pointer)
        for n, pointer in enumerate(fast_pointers, start=1)
    ]
    assert pit.columns == [
        "hk",
        "as_of_date",
        "slow_pk",
        "slow_ldts",
        "fast_pk",
        "fast_ldts",
    ]
    assert_rows_equal(
        pit,
        expected + [(2, end_of_day(n), None, None, None, None) for n in range(1, 5)],
    )


def build_colour_pit(staged_df):
    satellites = {COLOUR_SATELLITE.name: satellite(staged_df, COLOUR_SATELLITE)}
    return build_point_in_time(
        hub(staged_df, ITEM_HUB), satellites, ITEM_HUB.hash_key, MARCH_SPINE
    )


def test_state_as_of_returns_one_row_for_tied_versions():
    staged_df = staged((1, 1, "A", 2), (1, 1, "B", 2), (1, 1, "C", 4), (2, 1, "D", 4))
    state = get_state_as_of(
        build_colour_pit(staged_df),
        satellite(staged_df, COLOUR_SATELLITE),
        COLOUR_SATELLITE,
        end_of_day(3),
    )
    assert_rows_equal(state.select("colour"), [max("AB", key=sha1)])


def test_late_record_restates_days_until_next_version():
    existing = [(1, 1, "A", 1), (1, 1, "C", 4)]
    late = [(1, 1, "B", 2), (2, 1, "A", 4)]
    old_pit = build_colour_pit(staged(*existing))
    new_pit = build_colour_pit(staged(*existing, *late))
    expected = [(sha1(1), end_of_day(n), day(1), day(2)) for n in (2, 3)]
    assert_rows_equal(
        find_restatements(old_pit, new_pit, COLOUR_SATELLITE),
        [*expected, (sha1(2), end_of_day(4), None, day(4))],
    )


def test_fact_excludes_links_with_missing_dimension_rows():
    staged_df = staged((1, 7, "", 1), (2, 8, "", 1))
    dimensions = {
        "item_hk": hub(staged_df, ITEM_HUB),
        "owner_hk": hub(staged((0, 7, "", 9, "DESK")), OWNER_HUB),
    }
    facts = build_fact(link(staged_df, OWNERSHIP_LINK), dimensions)
    resolved = facts.select("item", "owner", "effective_dts", "record_source")
    assert_rows_equal(resolved, [(1, 7, day(1), "SHOP")])
