"""DataFrame helpers shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode_outer,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import BinaryType

from strongroom.functions.hashing import to_hex


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def union_with_label(label_col: str, parts: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that holds each one's key in ``parts``."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in parts.items()
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``keys`` is null."""
    return df.where(reduce(lambda a, b: a & b, (col(key).isNotNull() for key in keys)))


def key_types_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the key types match, which Spark needs to hash equal keys identically."""
    return left.select(*keys).dtypes == right.select(*keys).dtypes


def nulls_last_sort_key(order_by: Sequence[str]) -> Column:
    """Build a struct that sorts by the ``order_by`` columns, ascending with nulls last."""
    fields = ((isnull(name).alias(f"{name}_is_null"), col(name)) for name in order_by)
    return struct(*chain.from_iterable(fields))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Spark plans this form as a group limit on both sides of the shuffle, so a task sends one row
    per key regardless of skew. Unlike ``min_by`` over a struct, it allows unused columns to be
    pruned.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_num).where(col("_place") == 1).drop("_place")


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that Catalyst will not inline into every filter and projection that uses it."""
    return df.select("*", explode_outer(array(expr)).alias(name))


def with_hex_hashes(df: DataFrame) -> DataFrame:
    """Convert every binary column to a lowercase hex string."""
    binary_cols = [
        field.name for field in df.schema if isinstance(field.dataType, BinaryType)
    ]
    return df.withColumns({name: to_hex(name) for name in binary_cols})


def summarize_parts(
    labels: Sequence[str], parts: Mapping[tuple, DataFrame], **measures: Column
) -> DataFrame:
    """Return one row per DataFrame, even if empty, with its labels, ``row_count`` and ``measures``.

    ``parts`` is keyed by tuples of label values. All are summarized in a single aggregation.
    """
    label_structs, labeled_dfs = [], []
    for values, df in parts.items():
        label_cols = [
            lit(value).alias(label) for label, value in zip(labels, values, strict=True)
        ]
        label_structs.append(struct(*label_cols))
        labeled_dfs.append(
            df.select(
                *label_cols, lit(True).alias("_row"), *(["*"] if measures else [])
            )
        )
    placeholders = (
        labeled_dfs[0]
        .sparkSession.range(0, 1, 1, 1)
        .select(inline(array(*label_structs)))
    )
    aggregates = {"row_count": count("_row"), **measures}
    grouped = union_all([*labeled_dfs, placeholders]).groupBy(*labels)
    return grouped.agg(*(value.alias(name) for name, value in aggregates.items()))


def explode_findings(checks: Iterable[tuple[Column, Column]]) -> Column:
    """Return a generator that emits a row per ``(condition, struct)`` pair whose condition is true."""
    return inline(
        array_compact(array(*(when(condition, row) for condition, row in checks)))
    )
