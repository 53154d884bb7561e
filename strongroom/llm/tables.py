"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by, struct, xxhash64

from strongroom.operators.skew import salted_join
from strongroom.runtime import materialize

BROADCAST_ROWS_CONF = "spark.strongroom.llm.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, count: int | None = None) -> bool:
    """Return whether a materialized table of a few fixed-width columns is small enough to broadcast.

    The row threshold is ``spark.strongroom.llm.broadcastRows``. Pass ``count`` if the number of
    rows, or of array elements, is already known.
    """
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(_DEFAULT_BROADCAST_ROWS))
    )
    return (df.count() if count is None else count) <= max_rows


def broadcast_if_small(df: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint if the table ``fits_broadcast``, to avoid shuffling the joined texts.

    Intended for joins on a document key. If many documents can share a key, use ``skew_safe_join``.
    """
    return broadcast(df) if fits_broadcast(df, count) else df


def skew_safe_join(
    members: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``members`` to the materialized ``groups`` without sending a skewed key to one task.

    ``groups`` is broadcast if it ``fits_broadcast``; otherwise the skewed keys are salted.
    """
    if fits_broadcast(groups):
        return members.join(broadcast(groups), list(keys), how)
    return salted_join(members, groups, keys, how)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key and keep the greatest row per key, comparing columns as strings.

    Keys are usually unique, so the key column is checked first to avoid shuffling full rows.
    """
    keyed = df.where(col(key).isNotNull())
    if keyed.groupBy(col(key).alias("key")).count().where("count > 1").count() == 0:
        return keyed
    sort_key = struct(
        *(keyed[index].cast("string") for index in range(len(keyed.columns)))
    )
    packed_rows = keyed.select(key, struct("*"), sort_key).toDF("key", "row", "order")
    return (
        packed_rows.groupBy("key")
        .agg(max_by("row", "order").alias("row"))
        .select("row.*")
    )


def exclude_keys(docs: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``key``, preserving all columns of ``docs``."""
    keys = broadcast_if_small(materialize(excluded.select(key)))
    return docs.join(keys, docs[key] == keys[key], "left_anti")


def sample_labels(labels: DataFrame, key: str, label: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` ``(key, label)`` rows by key hash and add a broadcast hint.

    Only 0 and 1 are valid labels. Null keys and keys with conflicting labels are dropped.
    """
    valid = labels.select(col(key).alias("key"), col(label).cast("int").alias("label"))
    valid = valid.where(col("key").isNotNull() & col("label").isin(0, 1))
    consistent = valid.groupBy("key").agg(
        F.min("label").alias("label"), F.max("label").alias("most")
    )
    consistent = consistent.where(col("label") == col("most")).drop("most")
    return broadcast(
        materialize(consistent.orderBy(xxhash64("key"), "key").limit(max_rows))
    )
