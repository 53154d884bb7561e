"""Tests for the star schema join over a large warehouse's published marts."""

import pytest

from strongroom.sales.build import load_feed
from strongroom.sales.deliveries import join_order_dimensions
from strongroom.sales.warehouse import StoredWarehouse
from tests.support import assert_rows_equal, get_executed_plan, collect_rows
from tests.test_increments import (
    make_landing_order,
    make_order_feed,
    count_shuffled_rows,
    track_shuffled_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("customers", [100, 1], ids=["even", "one hot customer"])
def test_star_join_does_not_materialize_fact_and_shuffles_order_hub_once(
    spark, store, monkeypatch, customers
):
    feed = make_order_feed(
        spark, [make_landing_order(key, key % customers, 1) for key in range(600)]
    )
    with store.run() as run:
        load_feed(run, feed)
    views = StoredWarehouse(store.snapshot()).publish("star_")
    shuffled_row_counts = track_shuffled_rows(monkeypatch)
    star_df = join_order_dimensions(views, feed.table("landing_orders"))
    assert not shuffled_row_counts and ("_salt" in get_executed_plan(star_df)) == (
        customers == 1
    )
    materialized_star_df = join_order_dimensions(views)
    assert (
        count_shuffled_rows(star_df)
        < sum(shuffled_row_counts) + count_shuffled_rows(materialized_star_df) - 500
    )
    assert_rows_equal(star_df, collect_rows(materialized_star_df))
