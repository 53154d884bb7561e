"""Detect anomalous landed files before loading by comparing them with a per-source baseline.

Each file has three signals: its row count, its null rate, and the fraction of its records that
change an existing key. A source's baseline is the median and spread of each signal, both robust to
outliers. A file's anomaly score is its largest absolute robust z-score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from strongroom.model import LOAD_TIME, RECORD_SOURCE, Satellite
from strongroom.operators.lineage import compute_load_outcomes
from strongroom.operators.skew import salted_join

# The standard threshold for robust z-scores (Iglewicz and Hoaglin, 1993).
ANOMALY_THRESHOLD = 3.5
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def profile_files(staged_df: DataFrame, table: Satellite) -> DataFrame:
    """Compute ``row_count``, ``null_rate`` and ``change_rate`` per source and file."""
    columns = [*table.parent.business_key, *table.payload]
    null_count = sum(isnull(name).cast("int") for name in columns)
    outcomes_df = compute_load_outcomes(
        staged_df.withColumn("_nulls", null_count), table, ["filename", "_nulls"]
    )
    row_count = F.sum("landed_rows")
    return outcomes_df.groupBy(col(RECORD_SOURCE).alias("rsrc"), "filename").agg(
        F.min(LOAD_TIME).alias("first_ldts"),
        row_count.alias("row_count"),
        (F.sum(col("_nulls") * col("landed_rows")) / row_count / len(columns)).alias(
            "null_rate"
        ),
        (F.sum("changed_rows") / row_count).alias("change_rate"),
    )


def compute_baselines(files_df: DataFrame, source_keys: Sequence[str]) -> DataFrame:
    """Compute the three quartiles of each signal per source."""
    quartiles = (
        percentile_approx(value, [0.25, 0.5, 0.75]).alias(f"usual_{name}")
        for name, value in _signal_columns().items()
    )
    return files_df.groupBy(*source_keys).agg(*quartiles)


def score_files(
    files_df: DataFrame, baselines_df: DataFrame, source_keys: Sequence[str]
) -> DataFrame:
    """Add a signed z-score per signal, ``anomaly_score``, ``main_signal`` and ``is_anomalous``.

    Files from a source with no baseline get null scores and are flagged as anomalous.
    """
    row_count, scores = col("row_count"), {}
    for name, value in _signal_columns().items():
        q1, median, q3 = (col(f"usual_{name}")[index] for index in range(3))
        # Small files have noisier signals, so widen the spread by the sampling variance.
        smoothed_rate = (median * row_count + 1) / (row_count + 2)
        sampling_variance = (
            1 / row_count
            if name == "size"
            else smoothed_rate * (1 - smoothed_rate) / row_count
        )
        scores[name] = (value - median) / sqrt(
            ((q3 - q1) / _NORMAL_IQR) ** 2 + sampling_variance
        )
    deviations = (
        struct(F.abs(f"{name}_score").alias("distance"), lit(name).alias("signal"))
        for name in scores
    )
    max_deviation = greatest(*deviations)
    return (
        salted_join(files_df, baselines_df, source_keys, "left")
        .select(
            *files_df.columns,
            *(score.alias(f"{name}_score") for name, score in scores.items()),
        )
        .withColumns(
            {
                "anomaly_score": max_deviation["distance"],
                "main_signal": when(
                    max_deviation["distance"].isNotNull(), max_deviation["signal"]
                ),
                "is_anomalous": coalesce(
                    max_deviation["distance"] > ANOMALY_THRESHOLD, lit(True)
                ),
            }
        )
    )


def _signal_columns() -> dict[str, Column]:
    """Return the signal expressions. Size is log-scaled, so halving and doubling deviate equally."""
    return {
        "size": log("row_count"),
        "null_rate": col("null_rate"),
        "change_rate": col("change_rate"),
    }
