"""Export a table to CSV files in deterministic batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit
from pyspark.sql.types import LongType, StructField, StructType

from strongroom.functions.csv_records import CSV_DIALECT
from strongroom.operators.batching import BATCH_NO, KEY_RANK, assign_batches


def export_batches(df: DataFrame, key: str, batch_size: int, folder: str) -> None:
    """Write ``df`` to a new ``folder``, with one partition per ``batch_size`` consecutive keys.

    Batches are ordered by ``key``, which must be unique, so they are disjoint and deterministic.
    Each is written as one logical file, named after ``folder`` and the batch number, so that
    downstream loaders ingest it exactly once.
    """
    filename = format_string(
        "%s-%d.csv", lit(folder.rstrip("/").rpartition("/")[2]), BATCH_NO
    )
    batches = (
        assign_batches(df, key, batch_size)
        .drop(KEY_RANK)
        .select("*", filename.alias("filename"))
    )
    partition_cols = [BATCH_NO, "filename"]
    writer = batches.sortWithinPartitions(*partition_cols, key).write.partitionBy(
        *partition_cols
    )
    writer.options(**CSV_DIALECT).csv(folder)


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an export, returning ``batch_no`` followed by the columns in ``schema``."""
    export_schema = StructType([*schema, StructField(BATCH_NO, LongType())])
    reader = spark.read.schema(export_schema).options(**CSV_DIALECT, multiLine=True)
    return reader.csv(folder).select(BATCH_NO, *schema.names)
