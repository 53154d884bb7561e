"""Audit a landing table using its ``ldts``, ``rsrc``, ``filename`` and ``file_row_seq`` columns."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    col,
    conv,
    count,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    sha2,
    shiftright,
    struct,
    substring,
    to_json,
)
from pyspark.sql.types import NumericType, StructType

from strongroom.functions.bits import bit_mask
from strongroom.functions.instants import epoch_micros
from strongroom.functions.json_records import extract_json_members, infer_member_types
from strongroom.operators.ordered import SlicedWindow, running_min
from strongroom.operators.relations import explode_findings, with_column_evaluated_once
from strongroom.operators.staging import parse_json_value
from strongroom.runtime import materialize, materialize_if_large

ROW_KEY_COLUMNS = ("filename", "file_row_seq", "ldts")

# SHA-256 digests are XORed in words of 15 hex digits, the most that always fit in a bigint.
_DIGEST_WORDS = 4
_WORD_DIGITS = 15


def audit_files(landing_df: DataFrame) -> DataFrame:
    """Count duplicate and missing rows per file, and flag files that arrived out of order.

    A file ``is_late`` if another file was loaded strictly after it but became fully visible
    strictly before it, according to ``visible_at``.
    """
    # Pack row positions into 64-bit bitmaps so that only a few rows per file are shuffled.
    position = col("file_row_seq")
    distinct_count = bit_count("_taken")
    bucket_keys = [shiftright(position, 6), (position >= 1).alias("_is_expected")]
    bitmaps_df = landing_df.groupBy("filename", *bucket_keys).agg(
        bit_or(bit_mask(position)).alias("_taken"),
        F.max(greatest(position, lit(0))).alias("_last"),
        count("*").alias("_rows"),
        F.min("ldts").alias("ldts"),
        F.max("visible_at").alias("visible_at"),
    )
    files_df = bitmaps_df.groupBy("filename").agg(
        F.min("ldts").alias("first_ldts"),
        F.max("visible_at").alias("last_visible_at"),
        F.sum("_rows").alias("row_count"),
        F.sum(col("_rows") - distinct_count).alias("repeated_rows"),
        (
            F.max("_last") - F.sum(distinct_count * col("_is_expected").cast("int"))
        ).alias("missing_rows"),
    )
    # Sort by load time, then visibility time, both descending. The running minimum is then below
    # a file's own visibility time only if it comes from a strictly later load.
    desc_sort_keys = {
        "_load_age": -epoch_micros(col("first_ldts")),
        "_visible_age": -epoch_micros(col("last_visible_at")),
    }
    window = SlicedWindow.of(
        materialize(files_df).withColumns(desc_sort_keys), [], list(desc_sort_keys)
    )
    running_min_df = window.add(_earliest=running_min("last_visible_at")).rows
    is_late = col("_earliest") < col("last_visible_at")
    return running_min_df.select(*files_df.columns, is_late.alias("is_late"))


def find_redelivered_files(
    landing_df: DataFrame, record_cols: Sequence[str]
) -> DataFrame:
    """Return the files that duplicate an earlier file's content, each with its original.

    Content is the set of row positions and ``record_cols`` values. Files are compared by a 240-bit
    digest, the XOR of those rows' SHA-256 hashes, so no task has to collect a whole file.
    """
    row_hash = sha2(to_json(struct("file_row_seq", *record_cols)), 256)
    digest_words = {
        f"_word{i}": conv(
            substring("_member", 1 + i * _WORD_DIGITS, _WORD_DIGITS), 16, 10
        )
        for i in range(_DIGEST_WORDS)
    }
    grouped_hashes = landing_df.select(
        "filename", "ldts", row_hash.alias("_member")
    ).groupBy(
        "filename",
        *(word.cast("bigint").alias(name) for name, word in digest_words.items()),
    )
    files_df = (
        grouped_hashes.agg(F.min("ldts").alias("ldts"))
        .groupBy("filename")
        .agg(
            F.min("ldts").alias("first_ldts"),
            count("*").alias("record_count"),
            *(bit_xor(name).alias(name) for name in digest_words),
        )
    )
    order_cols = ["first_ldts", "filename"]
    digest_window = SlicedWindow.of(
        materialize_if_large(files_df), ["record_count", *digest_words], order_cols
    )
    with_original_df = digest_window.add(
        _original=running_min(struct(*order_cols))
    ).rows
    return with_original_df.where(col("filename") != col("_original.filename")).select(
        "filename",
        "first_ldts",
        col("_original.filename").alias("original_filename"),
        col("_original.first_ldts").alias("original_ldts"),
        "record_count",
    )


def find_json_violations(
    landing_df: DataFrame,
    json_col: str,
    schema: StructType,
    max_lengths: Mapping[str, int],
    to_member_name: Callable[[str], str] = str.upper,
) -> DataFrame:
    """Return ``field_name`` and ``fault`` for each JSON value that a strict load would reject."""
    members = col("_members")
    checks = [(members.isNull(), _build_violation(json_col, "not_an_object"))]
    for field in schema:
        name = to_member_name(field.name)
        raw_value = members[name]
        if field.name in max_lengths:
            checks.append(
                (
                    length(raw_value) > max_lengths[field.name],
                    _build_violation(name, "too_long"),
                )
            )
        if isinstance(field.dataType, NumericType):
            parse_failed = (
                raw_value.isNotNull()
                & parse_json_value(raw_value, field.dataType).isNull()
            )
            checks.append((parse_failed, _build_violation(name, "bad_number")))
    raw_values = extract_json_members(
        col(json_col), [to_member_name(name) for name in schema.names]
    )
    parsed_df = with_column_evaluated_once(landing_df, "_members", raw_values)
    return parsed_df.select(*ROW_KEY_COLUMNS, explode_findings(checks)).distinct()


def find_number_violations(landing_df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``field_name`` and ``fault`` for each value that fails to cast to its numeric type."""
    checks = (
        (
            isnotnull(field.name) & col(field.name).try_cast(field.dataType).isNull(),
            _build_violation(field.name, "bad_number"),
        )
        for field in schema
        if isinstance(field.dataType, NumericType)
    )
    return landing_df.select(*ROW_KEY_COLUMNS, explode_findings(checks)).distinct()


def profile_json_members(
    landing_df: DataFrame, json_col: str, mapped_members: Collection[str]
) -> DataFrame:
    """Profile top-level JSON members by source and type, with row counts and load time ranges."""
    typed_df = with_column_evaluated_once(
        landing_df, "_members", infer_member_types(col(json_col))
    )
    return (
        typed_df.select("rsrc", "ldts", inline("_members"))
        .groupBy("rsrc", "member_name", "json_type")
        .agg(
            count("*").alias("row_count"),
            F.min("ldts").alias("first_ldts"),
            F.max("ldts").alias("last_ldts"),
        )
        .withColumn("is_mapped", col("member_name").isin(*mapped_members))
    )


def _build_violation(field_name: str, violation_type: str) -> Column:
    return struct(
        lit(field_name).alias("field_name"), lit(violation_type).alias("fault")
    )
