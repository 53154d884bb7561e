"""Detect hot keys and distribute their rows across tasks to mitigate data skew.

A key is hot when it has more than one *slice* of rows. A slice is a quarter of an average shuffle
partition, with a minimum of ``spark.strongroom.sliceRows`` rows. A table therefore has at most four
hot keys, and about as many slices, per shuffle partition. This bounds everything collected or
broadcast in this module, regardless of data size.

Hot keys are detected by sampling. The sample affects only partitioning, never the result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from strongroom.operators.relations import key_types_match, nulls_last_sort_key
from strongroom.runtime import is_small, get_shuffle_parallelism, get_slice_rows

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
_SEED = 1
_EXACT_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys, identified by 64-bit hash, and the number of slices each needs."""

    keys: Sequence[str]
    slices: Mapping[int, int]
    rows_per_slice: float

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> Self | None:
        """Detect hot keys by sampling the key columns. Return None if there are none."""
        if is_small(df):
            return None
        fraction = min(1.0, _SAMPLES_PER_SLICE / get_slice_rows(df.sparkSession))
        max_slices = _SLICES_PER_PARTITION * get_shuffle_parallelism(df.sparkSession)
        counts = df.sample(fraction, _SEED).rollup(xxhash64(*keys)).count()
        # The rollup's grand total has a null hash. Fewer than max_slices keys can each exceed
        # 1 / max_slices of that total, so the limit never drops a hot key.
        frequent_keys = counts.where(col("count") > _SAMPLES_PER_SLICE).orderBy(
            desc("count")
        )
        top_counts = dict(frequent_keys.take(max_slices + 1))
        per_slice = max(_SAMPLES_PER_SLICE, top_counts.pop(None, 0) / max_slices)
        slices = {
            key: int(n / per_slice) + 1
            for key, n in top_counts.items()
            if n > per_slice
        }
        return cls(keys, slices, per_slice / fraction) if slices else None

    @classmethod
    def whole_table(cls, df: DataFrame) -> Self:
        """Treat the entire table as a single hot key with no key columns."""
        num_slices = _SLICES_PER_PARTITION * get_shuffle_parallelism(df.sparkSession)
        return cls((), {0: num_slices}, max(1.0, df.count() / num_slices))

    @property
    def covers(self) -> Column:
        """Predicate matching rows that have a hot key."""
        return self._fingerprint.isin(*self.slices)

    def salted(self, df: DataFrame, *, copies: bool) -> DataFrame:
        """Add a ``_salt`` column. With ``copies``, replicate each row for every salt of its key."""
        salt_counts = pa.table(
            {"_key": list(self.slices), "_salts": list(self.slices.values())}
        )
        salt_counts = broadcast(df.sparkSession.createDataFrame(salt_counts))
        num_salts = coalesce("_salts", lit(1))
        if copies:
            salt = explode(sequence(lit(0), num_salts - 1))
        else:
            # Salting by input partition ID distributes even exact duplicates, and a task retried
            # after executor loss assigns the same salt to its rows.
            salt = pmod(spark_partition_id(), num_salts)
        joined_df = df.withColumn("_key", self._fingerprint).join(
            salt_counts, "_key", "left"
        )
        return joined_df.select(*df.columns, salt.alias("_salt"))

    def sliced(
        self, df: DataFrame, order_by: Sequence[str], slice_col: str
    ) -> DataFrame:
        """Add a slice number that increases with ``order_by`` per hot key and is 0 for other keys.

        Tied rows get the same number. It is computed by binary search over sampled range bounds,
        with one projection per step so that the search is compiled with the rest of the query.
        """
        sort_key = struct(
            self._fingerprint.alias("key"),
            nulls_last_sort_key(order_by).alias("position"),
        )
        sliced_df = df.withColumns(
            {"_place": when(self.covers, sort_key), slice_col: lit(0)}
        )
        bounds = self._cut_points(sliced_df)
        bounds_type = ArrayType(sliced_df.schema["_place"].dataType)
        for level in reversed(range(len(bounds).bit_length())):
            midpoints = bounds[2**level - 1 :: 2 ** (level + 1)]
            literal = from_json(
                lit(f"[{','.join(midpoints)}]"), bounds_type, _EXACT_JSON
            )
            exceeds_bound = get(literal, col(slice_col)) < col("_place")
            sliced_df = sliced_df.withColumn(
                slice_col, col(slice_col) * 2 + when(exceeds_bound, 1).otherwise(0)
            )
        return sliced_df.drop("_place")

    @property
    def _fingerprint(self) -> Column:
        return xxhash64(*self.keys) if self.keys else lit(0)

    def _cut_points(self, df: DataFrame) -> list[str]:
        """Return about one sampled range bound per slice, as JSON strings in ascending order."""
        fraction = min(1.0, _SAMPLES_PER_SLICE / self.rows_per_slice)
        sort_keys = sort_array(collect_list("_place"))
        bounds = F.filter(
            sort_keys, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
        )
        json_bounds = transform(bounds, lambda bound: to_json(bound, _EXACT_JSON))
        return df.sample(fraction, _SEED).agg(json_bounds).first()[0]


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``skewed_df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    Each hot key is salted across one task per slice, and only that key's rows in ``lookup_df`` are
    replicated to those tasks. Falls back to a plain join if there are no hot keys or the join key
    types differ. ``how`` must be inner, left, left_semi or left_anti. If ``skewed_df`` is expensive
    to compute, pass a cheaper DataFrame to sample as ``keyed_like``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied rows of a hot key")
    hot_keys = HotKeys.find(skewed_df if keyed_like is None else keyed_like, keys)
    if hot_keys is None or not key_types_match(skewed_df, lookup_df, keys):
        return skewed_df.join(lookup_df, list(keys), how)
    salted_df = hot_keys.salted(skewed_df, copies=False)
    replicated_df = hot_keys.salted(lookup_df, copies=True)
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
