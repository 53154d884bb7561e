"""Reports built on the marts and the vault history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from strongroom.functions.hashing import normalized
from strongroom.functions.instants import MICROS_PER_HOUR, micros_between
from strongroom.model import LOAD_TIME
from strongroom.operators.backlog import orphan_backlog
from strongroom.operators.history import get_transitions
from strongroom.operators.ordered import with_rank
from strongroom.operators.spine import AS_OF, FROM_DAY, TO_DAY, join_overlapping_periods
from strongroom.runtime import materialize_if_large
from strongroom.sales.tables import (
    BV_SAT_ORDER,
    HUB_CUSTOMER,
    LINK_CUSTOMER_ORDER,
    SAT_CUSTOMER,
    SAT_ORDER,
    TIER,
    TIER_1,
    order_tier,
)
from strongroom.sales.warehouse import GEOGRAPHY, Warehouse

REPORT_GROUPS = ("region_name", "nation_name", TIER)


def orders_by_region_tier(warehouse: Warehouse) -> DataFrame:
    """Count fact rows by the customer's current region and nation and the order's tier.

    Facts are pre-aggregated by customer and tier before joining the customer dimension. This
    avoids skew, as each customer contributes at most three rows to the join.
    """
    facts = warehouse.facts(order_hk=warehouse.orders().select("order_hk", TIER))
    return (
        facts.groupBy("customer_hk", TIER)
        .count()
        .join(warehouse.customers(), "customer_hk")
        .groupBy(*REPORT_GROUPS)
        .agg(F.sum("count").alias("cnt_orders"))
        .orderBy(*(asc_nulls_last(name) for name in REPORT_GROUPS))
    )


def orders_by_region_tier_daily(warehouse: Warehouse) -> DataFrame:
    """Compute ``orders_by_region_tier`` as of the end of each day.

    Counts are recomputed only at change points, such as an order changing tier or a customer
    changing nation. Only the final totals are expanded to daily rows.
    """
    spine = warehouse.spine
    order_count = col("cnt_orders")
    period_cols = [FROM_DAY, TO_DAY]
    tier_periods = spine.periods(
        warehouse[BV_SAT_ORDER], SAT_ORDER.hash_key, SAT_ORDER.hashdiff
    )
    links_with_tier = join_overlapping_periods(
        spine.from_then_on(warehouse[LINK_CUSTOMER_ORDER], LOAD_TIME),
        tier_periods.select("order_hk", TIER, *period_cols),
        "order_hk",
        keyed_like=warehouse.keyed_like(LINK_CUSTOMER_ORDER),
    )
    customer_totals = spine.totals(
        links_with_tier, ["customer_hk", TIER], {"cnt_orders": lit(1)}
    )
    geo_periods = _customer_periods(warehouse).select(
        "customer_hk", *GEOGRAPHY, *period_cols
    )
    joined = join_overlapping_periods(
        customer_totals.where(order_count > 0), geo_periods, "customer_hk"
    )
    totals = spine.totals(joined, REPORT_GROUPS, {"cnt_orders": order_count})
    return spine.each_day(totals.where(order_count > 0))


def segment_balances_daily(warehouse: Warehouse) -> DataFrame:
    """Compute end-of-day customer counts and total balances by region and market segment."""
    spine = warehouse.spine
    group_cols = ["region_name", "segment"]
    periods = _customer_periods(warehouse).withColumn(
        "segment", normalized("c_mktsegment")
    )
    measures = {
        "customer_count": lit(1),
        "_balances": isnotnull("c_acctbal").cast("int"),
        "_total": col("c_acctbal"),
    }
    totals = spine.totals(periods, group_cols, measures).where(
        col("customer_count") > 0
    )
    total_balance = _widen_for_sum(when(col("_balances") > 0, col("_total")))
    return spine.each_day(totals).select(
        AS_OF, *group_cols, "customer_count", total_balance.alias("total_balance")
    )


def orphan_backlog_daily(warehouse: Warehouse) -> DataFrame:
    """Compute daily counts of all links to date and of those whose customer is still missing."""
    links = warehouse[LINK_CUSTOMER_ORDER]
    customers = warehouse[HUB_CUSTOMER]
    backlog = orphan_backlog(links, customers, HUB_CUSTOMER.hash_key, warehouse.spine)
    return backlog.withColumnRenamed("missing_keys", "missing_customers")


def customer_activity(warehouse: Warehouse) -> DataFrame:
    """Return each customer's attributes with order counts, total price and last order date."""
    orders = warehouse.orders().select("order_hk", "o_totalprice", "o_orderdate", TIER)
    measures = (
        warehouse.facts(order_hk=orders)
        .groupBy("customer_hk")
        .agg(
            count("*").alias("order_count"),
            count_if(col(TIER) == TIER_1).alias("tier1_count"),
            F.sum(_widen_for_sum(col("o_totalprice"))).alias("total_price"),
            F.max("o_orderdate").alias("last_order_date"),
        )
    )
    zero_fill_cols = ("order_count", "tier1_count", "total_price")
    customers = warehouse.current_customers().join(measures, "customer_hk", "left")
    return customers.withColumns(
        {name: coalesce(name, lit(0)) for name in zero_fill_cols}
    )


def customer_order_summary(warehouse: Warehouse) -> DataFrame:
    """Return each customer's order measures and rank by total price within their nation."""
    customers = warehouse.with_geography(customer_activity(warehouse)).select(
        "customer_id",
        "nation_name",
        "region_name",
        "order_count",
        "tier1_count",
        "total_price",
        "last_order_date",
    )
    ranked = with_rank(
        materialize_if_large(customers),
        ["nation_name"],
        -col("total_price"),
        "customer_id",
    )
    return ranked.withColumnRenamed("rank", "nation_rank")


def tier_transitions_daily(warehouse: Warehouse) -> DataFrame:
    """Count daily order transitions per tier pair, with the mean hours in the previous tier."""
    transitions = get_transitions(warehouse.timeline(BV_SAT_ORDER, [TIER]), TIER)
    duration_micros = micros_between(col("old_since"), col(LOAD_TIME))
    return transitions.groupBy(
        col(LOAD_TIME).cast("date").alias("load_day"),
        col("old_value").alias("from_tier"),
        col(TIER).alias("to_tier"),
    ).agg(
        count("*").alias("transitions"),
        count_distinct("order_hk").alias("order_count"),
        (avg(duration_micros) / MICROS_PER_HOUR).alias("mean_stay_hours"),
    )


def price_rounding_loss(warehouse: Warehouse, source_orders: DataFrame) -> DataFrame:
    """Measure how rounding at landing affected prices and tiers of otherwise unchanged orders."""
    landed_price = col("o_totalprice")
    exact_price = col("exact_price")
    source_prices = source_orders.select("o_orderkey", "o_totalprice").toDF(
        "order_id", "exact_price"
    )
    difference = _widen_for_sum(landed_price - exact_price)
    return (
        warehouse.dim_order()
        .join(source_prices, "order_id")
        .where(landed_price == F.round(exact_price))
        .groupBy(
            order_tier(col("o_orderpriority"), exact_price).alias("exact_tier"),
            col(TIER).alias("landed_tier"),
        )
        .agg(
            count("*").alias("order_count"),
            count_if(landed_price != exact_price).alias("rounded_count"),
            F.sum(difference).alias("net_difference"),
            F.sum(F.abs(difference)).alias("abs_difference"),
        )
    )


def _customer_periods(warehouse: Warehouse) -> DataFrame:
    versions = warehouse[SAT_CUSTOMER]
    periods = warehouse.spine.periods(
        versions, SAT_CUSTOMER.hash_key, SAT_CUSTOMER.hashdiff
    )
    return warehouse.with_geography(periods)


def _widen_for_sum(amount: Column) -> Column:
    """Cast a monetary amount to maximum decimal precision to avoid overflow in sums."""
    return amount.cast("decimal(38,2)")
