"""Entity resolution and grouping of related customer keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    forall,
    isnotnull,
    lit,
)

from strongroom.functions.hashing import normalized
from strongroom.operators.components import connected_components, ties
from strongroom.runtime import materialize

# Two customers are the same entity if they match on all columns of any one rule.
SAME_AS_RULES = (("c_phone",), ("c_name", "c_address"))
UNKNOWN_CUSTOMER = -1


def match_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Return each customer with the master (minimum) key and the size of its duplicate group.

    Matching ignores case and leading or trailing spaces; missing values never match.
    """
    match_keys = [
        array(lit(" ".join(rule)), *map(normalized, rule)) for rule in SAME_AS_RULES
    ]
    valid_keys = F.filter(array(*match_keys), lambda key: forall(key, isnotnull))
    customers = materialize(customers.select("customer_id", valid_keys.alias("tokens")))
    match_keys_df = customers.select("customer_id", explode("tokens").alias("token"))
    components = connected_components(
        ties(match_keys_df, "customer_id", "token"), "customer_id", "anchor"
    )
    return customers.join(components, col("customer_id") == col("node"), "left").select(
        "customer_id",
        coalesce("root", "customer_id").alias("master_customer_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def group_by_shared_orders(orders: DataFrame) -> DataFrame:
    """Return each customer that shares an order with another, along with its connected component."""
    valid_orders = orders.where(
        isnotnull("o_orderkey") & (col("o_custkey") != UNKNOWN_CUSTOMER)
    )
    pairs = valid_orders.select(
        "o_orderkey", col("o_custkey").alias("customer_id")
    ).distinct()
    edges = materialize(ties(pairs, "customer_id", "o_orderkey"))
    components = connected_components(edges, "customer_id", "anchor")
    order_counts = edges.groupBy("customer_id").agg(count("*").alias("shared_orders"))
    return components.toDF("customer_id", "group_id", "group_size").join(
        order_counts, "customer_id"
    )
