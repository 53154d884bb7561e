from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from strongroom.operators import sketches
from strongroom.queries import estimates
from strongroom.queries.definitions import sql_definition
from tests.support import assert_rows_equal, connect_duckdb, collect_rows, table


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.1"


def query_exact_values(folder, relation, columns):
    with connect_duckdb(folder) as connection:
        return connection.sql(
            f"SELECT {columns} FROM ({sql_definition(relation)})"
        ).fetchall()


def test_approx_growth_is_within_five_percent(spark, folder):
    daily_keys = defaultdict(set)
    for key, day in query_exact_values(
        folder, "base_customer", "c_custkey, load_datetime::DATE"
    ):
        if key is not None:
            daily_keys["hub_customer", day].add(key)
    for *pair, day in query_exact_values(
        folder, "base_orders", "o_orderkey, o_custkey, load_datetime::DATE"
    ):
        if pair[0] is not None:
            daily_keys["hub_order", day].add(pair[0])
        if None not in pair and pair != [-1, -1]:
            daily_keys["link_customer_order", day].add(tuple(pair))

    estimated = sorted(collect_rows(estimates.approx_vault_growth(spark, str(folder))))
    cumulative_keys = defaultdict(set)
    assert [row[:2] for row in estimated] == sorted(daily_keys)
    for relation, day, daily_count, cumulative_count in estimated:
        cumulative_keys[relation] |= daily_keys[relation, day]
        assert daily_count == pytest.approx(
            len(daily_keys[relation, day]), rel=0.05, abs=3
        )
        assert cumulative_count == pytest.approx(
            len(cumulative_keys[relation]), rel=0.05, abs=3
        )


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, folder):
    prices_by_priority = defaultdict(list)
    for priority, price in query_exact_values(
        folder, "dim_order", "o_orderpriority, o_totalprice"
    ):
        if price is not None:
            prices_by_priority[priority].append(price)
    estimated = collect_rows(estimates.approx_price_quantiles(spark, str(folder)))
    assert len(estimated) == 5 * len(prices_by_priority)
    for priority, percentile, count, price in estimated:
        prices = sorted(prices_by_priority[priority])
        min_rank = bisect_left(prices, price) + 1
        max_rank = bisect_right(prices, price)
        assert count == len(prices) and min_rank <= max_rank
        assert (
            min_rank - count / 100 - 1
            <= count * percentile / 100
            <= max_rank + count / 100 + 1
        )


def test_approx_hot_keys_are_complete_and_within_tolerance(spark, folder):
    estimated = collect_rows(estimates.approx_hot_keys(spark, str(folder)))
    for column in ("c_custkey", "o_custkey", "o_orderkey"):
        relation = "base_customer" if column == "c_custkey" else "base_orders"
        counts = Counter(
            key
            for (key,) in query_exact_values(folder, relation, column)
            if key is not None
        )
        reported = {
            key: (n, total) for name, key, n, total in estimated if name == column
        }
        hot_key_threshold = 0.002 * counts.total()
        assert {key for key, n in counts.items() if n >= hot_key_threshold} <= set(
            reported
        )
        for key, (n, total) in reported.items():
            assert total == counts.total()
            assert counts[key] >= 0.001 * total >= abs(n - counts[key])


def test_finds_value_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    value = when(col("id") % 500 == 0, -1).otherwise(col("id"))
    df = spark.range(1_000_000).select(lit("all").alias("group"), value.alias("value"))
    frequent_df = sketches.approx_frequent_values(df, "group", "value", 0.002)
    ((_, frequent_value, estimate, total),) = collect_rows(frequent_df)
    assert (frequent_value, total) == (-1, 1_000_000)
    assert estimate == pytest.approx(2_000, abs=500)


def test_sketches_keep_null_groups_and_ignore_null_values():
    df = table("group string, value bigint", [(None, 5), (None, None), ("empty", None)])
    assert_rows_equal(
        sketches.approx_quantiles(df, "group", "value", [50]), [(None, 1, 50, 5)]
    )
    assert_rows_equal(
        sketches.approx_frequent_values(df, "group", "value", 0.1), [(None, 5, 1, 1)]
    )


def test_growth_counts_duplicate_keys_once():
    df = table(
        "kind string, day int, key bigint", [("a", 1, 5), ("a", 1, 5), ("a", 3, 5)]
    )
    extra_df = table(df.schema, [("a", 3, -1), ("a", 3, None), ("b", 3, 5)])
    growth = sketches.approx_key_growth(df.union(extra_df), "kind", "day", "key")
    assert_rows_equal(growth, [("a", 1, 1, 1), ("a", 3, 2, 2), ("b", 3, 1, 1)])
