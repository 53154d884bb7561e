from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from strongroom import Satellite
from strongroom.operators import quality
from strongroom.operators.raw_vault import get_rows_to_insert
from strongroom.operators.staging import stage_for
from strongroom.plans.integrity import structure_tests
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

PAIR_SCHEMA = "a int, b string"


@pytest.fixture
def faulty():
    return table(
        PAIR_SCHEMA,
        [(1, "x"), (1, "X"), (2, ""), (3, None), (None, None), (None, None)],
    )


def test_unique_ignores_nulls_but_unique_combination_counts_them(faulty):
    assert_rows_equal(quality.unique(faulty, "a"), [(1, 2)])
    assert_rows_equal(quality.unique_combination(faulty, ["a", "b"]), [(None, None, 2)])


def test_not_null_reports_each_null_column(faulty):
    expected = [("b", 3, None), *[("a", None, None), ("b", None, None)] * 2]
    assert_rows_equal(quality.not_null(faulty, "a", "b"), expected)


def test_relationships_returns_orphan_rows_and_ignores_null_keys(faulty):
    parent_df = table("id int", [(2,), (2,), (3,), (None,)])
    assert_rows_equal(
        quality.relationships(faulty, "a", parent_df, "id"), [(1, "x"), (1, "X")]
    )


def test_accepted_values_match_exactly(faulty):
    violations_df = quality.accepted_values(faulty, {"a": [2, 3], "b": ["x"]})
    assert_rows_equal(violations_df, [("a", "1", 2), ("b", "X", 1), ("b", "", 1)])


def test_implies_passes_when_consequent_is_null(faulty):
    assert_rows_equal(quality.implies(faulty, col("a") > 1, col("b") == "x"), [(2, "")])


def test_detects_hash_collisions_from_delimiter_and_null_placeholder():
    notes_satellite = Satellite("sat_notes", ITEM_HUB, "diff", ("a", "b"))
    rows = [
        (1, "A^B", "C"),
        (1, "A", "B^C"),
        (2, None, "x"),
        (2, "-1", "x"),
        (2, " ", "X "),
    ]
    rows += [(3, None, "x"), (3, "", "X"), (None, None, "x"), (None, "-1", "x")]
    staged_df = stage_for(
        table("item int, a string, b string", rows), [notes_satellite]
    )
    expected = [(sha1(1), sha1("A^B^C"), 2, 2), (sha1(2), sha1("-1^X"), 2, 3)]
    assert_rows_equal(quality.hash_collisions(staged_df, notes_satellite), expected)


def test_reconcile_compares_sets_in_both_directions(faulty):
    other_df = table(
        "b string, a int", [("x", 1), ("X", 1), (None, 2), (None, 3), (None, None)]
    )
    datasets = {"ours": faulty, "theirs": other_df}
    assert_rows_equal(
        quality.reconcile(datasets), [("ours", 2, ""), ("theirs", 2, None)]
    )
    assert_rows_equal(quality.reconcile(datasets, exclude=["b"]), [])
    with pytest.raises(ValueError, match="cannot compare"):
        quality.reconcile({"ours": faulty, "theirs": other_df.drop("b")})


@pytest.mark.parametrize(
    ("age", "seconds", "status"),
    [
        (86400, 86400, "pass"),
        (86400.5, 86400, "warn"),
        (-1.5, -1, "pass"),
        (None, None, "warn"),
    ],
)
def test_freshness_status_uses_untruncated_age(age, seconds, status):
    now = day(10.5)
    load_times = [] if age is None else [(day(1),), (now - timedelta(seconds=age),)]
    result_df = quality.freshness(
        table("at timestamp_ntz", load_times), "at", now, timedelta(hours=24)
    )
    assert collect_rows(result_df, "age_seconds", "status") == [(seconds, status)]


def test_report_counts_all_injected_violations():
    staged_df = staged((1, 7, "a", 1), (1, 7, "b", 2), (2, 8, "a", 1))
    vault = {
        spec: get_rows_to_insert(staged_df, spec)
        for spec in (ITEM_HUB, OWNER_HUB, OWNERSHIP_LINK, COLOUR_SATELLITE)
    }
    clean_results_df = quality.run_data_tests(structure_tests(vault))
    assert clean_results_df.count() == 13
    quality.assert_tests_passed(clean_results_df)

    vault[ITEM_HUB] = vault[ITEM_HUB].unionByName(vault[ITEM_HUB])
    owner_hk_with_null = when(col("owner") == 7, col("owner_hk"))
    vault[OWNER_HUB] = vault[OWNER_HUB].withColumn("owner_hk", owner_hk_with_null)
    vault[COLOUR_SATELLITE] = get_rows_to_insert(
        staged((1, 7, "a", 1), (1, 7, "b", 2), (1, 7, "a", 3)), COLOUR_SATELLITE
    )
    results_df = quality.run_data_tests(structure_tests(vault))
    expected = [
        ("hub_item", "item_hk", "unique", 2),
        ("hub_owner", "owner_hk", "not_null", 1),
        ("link_ownership", "owner_hk", "relationships", 1),
        ("satellites", "*", "duplicate_hashdiff", 1),
    ]
    assert_rows_equal(results_df.where("NOT passed").drop("passed"), expected)
    with pytest.raises(quality.DataQualityError, match="unique on hub_item.item_hk: 2"):
        quality.assert_tests_passed(results_df)
