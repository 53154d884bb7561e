"""Data quality tests. Each returns its failing rows or values, so an empty result is a pass."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    shiftright,
    struct,
    to_date,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from strongroom.functions.bits import bit_mask
from strongroom.functions.hashing import normalize_for_hash
from strongroom.functions.instants import timestamp_literal
from strongroom.model import Satellite
from strongroom.operators.narrowing import split_by_code
from strongroom.operators.relations import (
    summarize_parts,
    explode_findings,
    union_with_label,
    drop_null_keys,
)
from strongroom.operators.skew import salted_join
from strongroom.runtime import is_small, materialize


class DataQualityError(Exception):
    """One or more data tests failed."""


@dataclass(frozen=True)
class DataTest:
    """A named test and the rows that violate it."""

    relation: str
    column_name: str
    test_name: str
    violations: DataFrame


def unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their count ``n``."""
    return unique_combination(drop_null_keys(df, [column]), [column])


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of values with their count ``n``."""
    return df.groupBy(*columns).agg(count("*").alias("n")).where(col("n") > 1)


def find_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from a stored table, keeping a superset of the duplicate rows.

    Binary hashes are expensive to shuffle, so rows containing one are first counted by a short
    checksum. A uniqueness test finds exactly the same duplicates in the result as in the table.
    """
    selected = df.select(*columns)
    checksum = xxhash64(*columns)
    if "binary" not in dict(selected.dtypes).values() or not _should_use_checksums(
        selected
    ):
        return selected
    duplicate_checksums = unique(
        selected.select(checksum.alias("checksum")), "checksum"
    ).drop("n")
    return split_by_code(selected, checksum, materialize(duplicate_checksums))[0]


def find_daily_duplicate_candidates(
    df: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Find candidate duplicates on key and time in a table with about one row per key and day.

    Like ``find_duplicate_candidates``, but shuffles each key's days as 64-bit bitmaps. A group can
    contain duplicates only if it has more rows than set bits.
    """
    selected = df.select(key_col, time_col)
    if not _should_use_checksums(selected):
        return selected
    day = coalesce(unix_date(to_date(time_col)), lit(0))
    checksum = xxhash64(key_col, shiftright(day, 6))
    may_have_duplicates = count("*") > bit_count(bit_or(bit_mask(day)))
    buckets = selected.groupBy(checksum.alias("checksum")).agg(
        may_have_duplicates.alias("is_crowded")
    )
    candidate_checksums = buckets.where("is_crowded").select("checksum")
    return split_by_code(selected, checksum, materialize(candidate_checksums))[0]


def not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per tested column that is null, identified by ``column_name``."""
    # Apply the simple filter first because Parquet statistics can answer it without a scan.
    null_rows = df.where(" OR ".join(f"`{name}` IS NULL" for name in columns))
    checks = (
        (isnull(name), struct(lit(name).alias("column_name"))) for name in columns
    )
    return null_rows.select(explode_findings(checks), "*")


def relationships(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str | None = None
) -> DataFrame:
    """Return orphaned child rows, whose non-null foreign key is missing from the parent."""
    parent_keys = parent.select(col(parent_column or column).alias(column))
    return salted_join(
        drop_null_keys(child, [column]), parent_keys, [column], "left_anti"
    )


def accepted_values(df: DataFrame, accepted: Mapping[str, Collection]) -> DataFrame:
    """Return non-null values outside ``accepted`` as ``column_name``, ``bad_value`` and ``n``."""
    checks = (
        (
            ~col(name).isin(*values),
            struct(
                lit(name).alias("column_name"),
                col(name).cast("string").alias("bad_value"),
            ),
        )
        for name, values in accepted.items()
    )
    violations = df.select(explode_findings(checks))
    return violations.groupBy("column_name", "bad_value").agg(count("*").alias("n"))


def implies(df: DataFrame, condition: Column, expectation: Column) -> DataFrame:
    """Return rows that meet ``condition`` but fail ``expectation``. A null expectation passes."""
    return df.where(condition & ~expectation)


def duplicate_hashdiffs(satellites: Mapping[Satellite, DataFrame]) -> DataFrame:
    """Return the hashdiffs that occur more than once for a key in each satellite.

    These can indicate a replayed file, but also attributes that reverted to earlier values.
    """
    duplicates = {
        table.name: unique_combination(versions, [table.hash_key, table.hashdiff]).toDF(
            "hk", "hashdiff", "n"
        )
        for table, versions in satellites.items()
    }
    return union_with_label("satellite", duplicates)


def hash_collisions(staged: DataFrame, table: Satellite) -> DataFrame:
    """Return the hashdiffs shared by different payloads of the same key.

    A hashdiff cannot detect a delimiter moving between adjacent attributes, or distinguish a null
    from the null placeholder. Payloads with the same hashdiff have the same concatenated text, so
    they differ exactly when their attribute lengths do. Only the lengths need to be shuffled.
    """
    lengths = [
        length(normalize_for_hash(staged.schema[name])).alias(name)
        for name in table.payload
    ]
    version_cols = [
        col(table.hash_key).alias("hk"),
        col(table.hashdiff).alias("hashdiff"),
    ]
    return (
        drop_null_keys(staged, [table.hash_key])
        .groupBy(*version_cols, *lengths)
        .count()
        .groupBy("hk", "hashdiff")
        .agg(count("*").alias("variants"), F.sum("count").alias("row_count"))
        .where(col("variants") > 1)
    )


def reconcile(
    sides: Mapping[str, DataFrame],
    exclude: Collection[str] = (),
    *,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the symmetric difference of two named DataFrames, with each row's source in ``side``.

    The comparison is null-safe and ignores duplicates. One aggregation covers both directions.

    With ``keys``, large inputs are scanned twice instead of being fully shuffled. A key matches if
    its rows have the same 64-bit checksums on both sides. The remaining keys are compared value
    by value.
    """
    left_name, right_name = sides
    left, right = (df.drop(*exclude) for df in sides.values())
    if set(left.columns) != set(right.columns):
        raise ValueError(f"cannot compare columns {left.columns} with {right.columns}")
    side_mask = bit_or("_side")
    side = when(side_mask == 1, left_name).when(side_mask == 2, right_name)
    combined = union_with_label("_side", {1: left, 2: right})
    if keys and set(keys) <= set(left.columns) and _should_use_checksums(combined):
        combined = _filter_mismatched_keys(combined, keys)
    grouped = combined.groupBy(*left.columns)
    return drop_null_keys(grouped.agg(side.alias("side")), ["side"]).select(
        "side", *left.columns
    )


def freshness(
    df: DataFrame, loaded_at: str, now: datetime, warn_after: timedelta
) -> DataFrame:
    """Return one row with the latest load time, its age and a status. An empty table warns."""
    max_loaded_at = F.max(loaded_at)
    return df.agg(
        max_loaded_at.alias("max_loaded_at"),
        (timestamp_literal(now) - max_loaded_at).cast("bigint").alias("age_seconds"),
        when(max_loaded_at >= timestamp_literal(now - warn_after), "pass")
        .otherwise("warn")
        .alias("status"),
    )


def run_data_tests(tests: Iterable[DataTest]) -> DataFrame:
    """Return one row per test with its ``failures`` count. All tests run even if some fail."""
    labels = ["relation", "column_name", "test_name"]
    violations = {(t.relation, t.column_name, t.test_name): t.violations for t in tests}
    failure_counts = summarize_parts(labels, violations).withColumnRenamed(
        "row_count", "failures"
    )
    return failure_counts.withColumn("passed", col("failures") == 0)


def assert_tests_passed(results: DataFrame) -> None:
    """Raise ``DataQualityError`` if any test in the ``run_data_tests`` results failed."""
    failed = sorted(results.where(~col("passed")).collect())
    if failed:
        messages = (
            f"{t.test_name} on {t.relation}.{t.column_name}: {t.failures}"
            for t in failed
        )
        raise DataQualityError("; ".join(messages))


def _filter_mismatched_keys(combined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a superset of the rows whose key has a checksum found on only one ``_side``."""
    columns = combined.drop("_side").columns
    key_hash = F.hash(*keys)
    # Spark's hashes skip nulls, so include null flags to detect a value moving between columns.
    checksum = xxhash64(*columns, *map(isnull, columns))
    side_masks = combined.groupBy(key_hash.alias("code"), checksum).agg(
        bit_or("_side").alias("sides")
    )
    mismatched_hashes = side_masks.where(col("sides") != 3).select("code").distinct()
    return split_by_code(combined, key_hash, materialize(mismatched_hashes))[0]


def _should_use_checksums(df: DataFrame) -> bool:
    """Return whether all columns compare bytewise and ``df`` is large enough for a second pass."""
    exact_types = IntegralType | DecimalType | BinaryType | BooleanType
    exact_types |= DateType | TimestampType | TimestampNTZType
    types = (field.dataType for field in df.schema)
    return all(
        isinstance(t, exact_types) or t == StringType() for t in types
    ) and not is_small(df)
