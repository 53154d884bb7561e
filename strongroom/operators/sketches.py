"""Single-pass approximations using mergeable sketches. Only sketches are shuffled, never rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
)

# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_DISTINCT_PRECISION = 15
_QUANTILE_ACCURACY = 1_000
# A frequent-items sketch with m counters has a maximum error of 3.5 / m of the row count.
_COUNTERS_PER_SHARE = 15
_MERGE_LANES = 256


def approx_key_growth(
    keys: DataFrame, group_col: str, day_col: str, key_col: str
) -> DataFrame:
    """Estimate daily (``keys_that_day``) and cumulative (``keys_so_far``) distinct keys per group."""
    daily = keys.groupBy(group_col, day_col).agg(
        hll_sketch_agg(key_col, _DISTINCT_PRECISION).alias("_keys")
    )
    cumulative = hll_union_agg("_keys").over(
        Window.partitionBy(group_col).orderBy(day_col)
    )
    return daily.select(
        group_col,
        day_col,
        hll_sketch_estimate("_keys").alias("keys_that_day"),
        hll_sketch_estimate(cumulative).alias("keys_so_far"),
    )


def approx_quantiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles, returning one row per group and ``percentile``.

    Each quantile is a value from the group whose rank is within 0.1% of the requested rank.
    ``row_count`` is the exact number of non-null values in the group.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        df.where(isnotnull(value_col))
        .groupBy(group_col)
        .agg(
            count("*").alias("row_count"),
            percentile_approx(value_col, probabilities, _QUANTILE_ACCURACY).alias(
                value_col
            ),
        )
        .withColumn("percentile", lit(list(percentiles)))
    )
    return quantiles.select(
        group_col, "row_count", inline(arrays_zip("percentile", value_col))
    )


def approx_frequent_values(
    df: DataFrame, group_col: str, value_col: str, support: float
) -> DataFrame:
    """Return each group's frequent non-null values, with ``estimated_rows`` and exact ``total_rows``.

    The estimation error is less than ``support / 4`` of the total. Every value with a relative
    frequency of at least ``support`` is reported, and none below ``support / 2``.
    """
    counters = lit(int(_COUNTERS_PER_SHARE / support))
    accumulate = call_function("approx_top_k_accumulate", value_col, counters)
    combine = call_function("approx_top_k_combine", "_sketch", counters)
    estimate = call_function(
        "approx_top_k_estimate", "_sketch", lit(int(2 / support) + 1)
    )
    # Merge in two stages so that no single task receives every other task's sketches.
    sketches = (
        df.where(isnotnull(value_col))
        .withColumn("_lane", spark_partition_id() % _MERGE_LANES)
        .groupBy(group_col, "_lane")
        .agg(accumulate.alias("_sketch"), count("*").alias("total_rows"))
        .groupBy(group_col)
        .agg(combine.alias("_sketch"), F.sum("total_rows").alias("total_rows"))
    )
    items = sketches.select(
        group_col, inline(estimate).alias(value_col, "estimated_rows"), "total_rows"
    )
    return items.where(col("estimated_rows") >= col("total_rows") * (0.75 * support))
