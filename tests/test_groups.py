import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from strongroom.operators.components import connected_components
from strongroom.queries.customers import customer_same_as, linked_customer_groups
from strongroom.queries.definitions import sql_definition
from strongroom.sales.customer_groups import (
    match_duplicate_customers,
    group_by_shared_orders,
)
from tests.support import assert_rows_equal, connect_duckdb, settings, table


def brute_force_groups(node_sets):
    """Merge overlapping sets and map each node to its component's ``(minimum node, size)``."""
    components = {}
    for nodes in node_sets:
        merged = set(nodes).union(*(components.get(node, ()) for node in nodes))
        components.update(dict.fromkeys(merged, merged))
    return {
        node: (min(component), len(component)) for node, component in components.items()
    }


def make_shuffled_chain(length):
    return list(pairwise(random.Random(1).sample(range(length), length)))


@pytest.mark.parametrize(
    "edges",
    [
        [],
        make_shuffled_chain(400),
        [*pairwise(range(300))],
        [(10**12, leaf) for leaf in range(-150, 150)] * 2,
        [tuple(random.Random(n).sample(range(600), 2)) for n in range(300)],
    ],
    ids=["none", "shuffled chain", "rising chain", "star", "random"],
)
def test_connected_components_match_brute_force_across_partitions(edges):
    edges_df = table("a bigint, b bigint", [*edges, (5000, 5000), (5001, None)])
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components = connected_components(edges_df.repartition(8), "a", "b")
    assert_rows_equal(
        components,
        [(node, *component) for node, component in brute_force_groups(edges).items()],
    )


def test_customer_matching_is_transitive_across_rules_and_ignores_blanks(any_size):
    customers = [
        (5, "555", "Ash", "1 Row"),
        (4, " 555", "Birch", "2 Row"),
        (3, None, "BIRCH ", "2 row"),
        (2, "", "Birch", None),
        (1, " ", "Birch", None),
        *((key, "switchboard", None, None) for key in range(100, 200)),
    ]
    schema = "customer_id bigint, c_phone string, c_name string, c_address string"
    expected = [(5, 3, 3), (4, 3, 3), (3, 3, 3), (2, 2, 1), (1, 1, 1)]
    expected += [(key, 100, 100) for key in range(100, 200)]
    assert_rows_equal(match_duplicate_customers(table(schema, customers)), expected)


def test_placeholder_and_null_keys_do_not_link_customers():
    pairs = [(1, 7), (1, 8), (1, 8), (2, 8), (2, 9)]
    pairs += [(3, -1), (3, 5), (None, 5), (None, 6), (4, None)]
    groups = group_by_shared_orders(table("o_orderkey bigint, o_custkey bigint", pairs))
    assert_rows_equal(groups, [(7, 7, 3, 1), (8, 7, 3, 2), (9, 7, 3, 1)])


def test_customer_same_as_matches_brute_force(spark, data_root):
    folder = data_root / "sf0.01"
    customers_by_match_key = defaultdict(list)
    with connect_duckdb(folder) as connection:
        customers = connection.sql(sql_definition("dim_customer")).fetchall()
    for key, *attributes in customers:
        name, address, phone = (
            (value or "").strip(" ").upper() for value in attributes[:3]
        )
        for match_key in [("self", str(key), "only"), (phone,), (name, address)]:
            if all(match_key):
                customers_by_match_key[match_key].append(key)
    expected = [
        (key, *group)
        for key, group in brute_force_groups(customers_by_match_key.values()).items()
    ]
    assert_rows_equal(customer_same_as(spark, str(folder)), expected)


def test_linked_customer_groups_match_brute_force(spark, data_root):
    folder = data_root / "sf0.01"
    with connect_duckdb(folder) as connection:
        customers_per_order = connection.sql(
            "SELECT list(DISTINCT o_custkey) AS owners FROM landing_orders "
            "WHERE o_orderkey IS NOT NULL AND o_custkey <> -1 GROUP BY o_orderkey"
        ).fetchall()
    linked_customers = [keys for (keys,) in customers_per_order if len(keys) > 1]
    shared_order_counts = Counter(key for keys in linked_customers for key in keys)
    expected = [
        (key, *group, shared_order_counts[key])
        for key, group in brute_force_groups(linked_customers).items()
    ]
    assert_rows_equal(linked_customer_groups(spark, str(folder)), expected)
