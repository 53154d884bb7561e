import random
from decimal import Decimal
from itertools import islice

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lag,
    lead,
    row_number,
    spark_partition_id,
)

from strongroom.operators import ordered
from strongroom.operators.ordered import SlicedWindow
from strongroom.operators.skew import HotKeys, salted_join
from strongroom.runtime import get_shuffle_parallelism
from tests.support import (
    assert_rows_equal,
    day,
    get_executed_plan,
    collect_rows,
    settings,
    table,
)

NO_COALESCE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def events():
    """Return skewed events: a third have key 7 and a sixth a null key. Timestamps repeat and may be null."""
    rng = random.Random(5)
    keys = [7] * 1000 + [None] * 500 + [rng.randrange(100, 600) for _ in range(1500)]
    rng.shuffle(keys)
    timestamps = [None, *map(day, range(1, 9))]
    values = [None, None, -3, 1, 8]
    rows = [
        (key, rng.choice(timestamps), i, rng.choice(values))
        for i, key in enumerate(keys)
    ]
    return table("key bigint, time timestamp_ntz, id bigint, value bigint", rows)


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_only_high_frequency_keys_are_detected_as_hot(spark, events, as_if_large):
    hot_keys = HotKeys.find(events, ["key"])
    assert_rows_equal(
        events.where(hot_keys.covers).select("key").distinct(), [(7,), (None,)]
    )
    assert sum(hot_keys.slices.values()) <= 4 * get_shuffle_parallelism(spark)
    assert HotKeys.find(events, ["id"]) is None


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_matches_native_window(events, keys, as_if_large):
    sliced_window = SlicedWindow.of(events, keys, ["time", "id"])
    actual = sliced_window.add(
        a=ordered.lag("value"),
        b=ordered.lead("value"),
        c=ordered.row_number(),
        d=ordered.running_sum("value"),
        e=ordered.running_max("id"),
        f=ordered.running_min("value"),
    )
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last("time"), "id")
    native_exprs = [
        lag("value"),
        lead("value"),
        row_number(),
        F.sum("value"),
        F.max("id"),
    ]
    expected_df = events.select(
        "*", *(expr.over(window) for expr in (*native_exprs, F.min("value")))
    )
    assert sliced_window.hot is not None
    assert_rows_equal(actual.rows, collect_rows(expected_df))


def test_lag_and_lead_skip_slices_emptied_by_filter(events, as_if_large):
    sparse_filter = col("id") % 97 == 0

    def get_changes_with_lag_lead(sliced_window):
        changes = sliced_window.where(sparse_filter).changes("value")
        return changes.add(before=ordered.lag("id"), after=ordered.lead("id")).rows

    expected = collect_rows(
        get_changes_with_lag_lead(SlicedWindow(events, ["key"], ["time", "id"]))
    )
    assert_rows_equal(
        get_changes_with_lag_lead(SlicedWindow.of(events, ["key"], ["time", "id"])),
        expected,
    )


def test_rank_preserves_ties_across_slices(any_size):
    values = [Decimal("0.00")] * 300 + [Decimal(i) / 4 for i in range(-50, 50)]
    customers = [(i, None, value) for i, value in enumerate(values)]
    customers_df = table("id int, nation string, total decimal(38,2)", customers)
    ranked_df = ordered.with_rank(customers_df, ["nation"], -col("total"), "id").select(
        "id", "rank"
    )
    assert_rows_equal(
        ranked_df,
        [(i, 1 + sum(other > v for other in values)) for i, v in enumerate(values)],
    )


def test_sliced_window_spreads_hot_key_across_partitions(events, as_if_large):
    def add_row_number(sliced_window):
        return sliced_window.add(n=ordered.row_number()).rows.where("n > 0")

    with settings(NO_COALESCE_CONF):
        assert (
            largest_task_share(
                add_row_number(SlicedWindow(events, ["key"], ["time", "id"]))
            )
            >= 1 / 3
        )
        assert (
            largest_task_share(
                add_row_number(SlicedWindow.of(events, ["key"], ["time", "id"]))
            )
            < 0.12
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(events, how, as_if_large):
    lookup_df = table(
        "key bigint, name string", [(7, "hot"), (7, "twice"), (100, "cold"), (None, "")]
    )
    joined_df = salted_join(events, lookup_df, ["key"], how)
    assert "_salt" in get_executed_plan(joined_df)
    assert_rows_equal(joined_df, collect_rows(events.join(lookup_df, "key", how)))


def test_salted_join_spreads_hot_key_across_partitions(spark, events, as_if_large):
    lookup_df = spark.range(600).select(col("id").alias("key"), col("id").alias("name"))
    with settings(NO_COALESCE_CONF):
        repartitioned_df = events.repartition(32, "id")
        assert largest_task_share(repartitioned_df.join(lookup_df, "key")) >= 1 / 3
        assert (
            largest_task_share(salted_join(repartitioned_df, lookup_df, ["key"])) < 0.12
        )


def read_with_executor_loss(df):
    """Read half the rows, then simulate executor loss by dropping shuffle output so the rest is recomputed."""
    row_iterator = df.toLocalIterator()
    first_half = list(islice(row_iterator, 1500))
    spark_env = df.sparkSession.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return [*first_half, *row_iterator]


def test_salting_and_slicing_are_deterministic_after_executor_loss(
    spark, events, as_if_large
):
    lookup_df = spark.range(600).select(col("id").alias("key"), col("id").alias("name"))
    with settings(NO_COALESCE_CONF):
        repartitioned_df = events.repartition(32)
        salted_df = salted_join(repartitioned_df, lookup_df, ["key"], "left")
        sliced_df = (
            SlicedWindow.of(repartitioned_df, ["key"], ["time", "id"])
            .add(n=ordered.row_number())
            .rows
        )
        for df in (salted_df, sliced_df):
            assert_rows_equal(df, read_with_executor_loss(df))


def test_salted_join_rejects_join_types_that_would_duplicate_rows(events):
    with pytest.raises(ValueError, match="full"):
        salted_join(events, events, ["key"], "full")


def test_salted_join_matches_keys_of_different_types(spark, events, as_if_large):
    int_key_df = table("key int", [(7,)])
    assert salted_join(events, int_key_df, ["key"]).count() == 1000
