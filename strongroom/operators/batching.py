"""Select rows by the rank of a unique key, for limited loads, backfills and exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    to_json,
    xxhash64,
)

from strongroom.operators.ordered import SlicedWindow, row_number

KEY_RANK = "key_rank"
BATCH_NO = "batch_no"


def take_first_n(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest keys (nulls last), or all rows if ``n <= 0``."""
    return df if n <= 0 else get_batch(df, key, number=1, size=n)


def assign_batches(
    df: DataFrame, key: str, size: int, only: int | None = None
) -> DataFrame:
    """Prepend 1-based ``batch_no`` and ``key_rank`` columns, filtering to batch ``only`` if set.

    Key ranges are ranked in parallel to avoid a global sort.
    """
    if size < 1:
        raise ValueError(f"batch size must be positive, not {size}")
    selected_df, offset = df, 0
    if only is not None:
        selected_df = get_batch(df, key, only, size)
        offset = (only - 1) * size
    numbered_df = (
        SlicedWindow.of(selected_df, [], [key]).add(**{KEY_RANK: row_number()}).rows
    )
    ranked_df = numbered_df.withColumn(KEY_RANK, col(KEY_RANK) + offset)
    batch_no = expr(f"({KEY_RANK} - 1) div {size:d} + 1").alias(BATCH_NO)
    return ranked_df.select(batch_no, KEY_RANK, *df.columns)


def get_batch(df: DataFrame, key: str, number: int = 1, size: int = 1000) -> DataFrame:
    """Return the rows of a single batch, as numbered by ``assign_batches``."""
    if number < 1 or size < 1:
        raise ValueError(
            f"batch number and size must be positive, not {number} and {size}"
        )
    # Rank only the keys to turn the batch into a range filter that can be pushed down to the scan.
    keys_df = assign_batches(df.select(key), key, size).where(col(BATCH_NO) == number)
    min_key, max_key, null_count = keys_df.agg(
        F.min(key), F.max(key), count_if(isnull(key))
    ).first()
    in_range_df = df.where(col(key).between(min_key, max_key))
    if not null_count:
        return in_range_df
    # A range filter cannot match null keys, so rank those rows by a content hash.
    null_key_df = df.where(isnull(key)).withColumn(
        "_content", xxhash64(to_json(struct("*")))
    )
    offset = max(0, (number - 1) * size - df.where(isnotnull(key)).count())
    ranked_df = (
        SlicedWindow.of(null_key_df, [], ["_content"])
        .add(_keyless_rank=row_number())
        .rows
    )
    selected_df = ranked_df.where(
        col("_keyless_rank").between(offset + 1, offset + null_count)
    )
    return in_range_df.unionByName(selected_df.select(*df.columns))


def filter_above_max_key(df: DataFrame, key: str, existing_df: DataFrame) -> DataFrame:
    """Return the rows above the maximum key in ``existing_df``, or all rows if it has no keys."""
    max_key = existing_df.agg(F.max(key)).first()[0]
    return df if max_key is None else df.where(col(key) > max_key)
