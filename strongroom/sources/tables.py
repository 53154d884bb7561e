"""Helpers for reading source tables and registering temporary views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from strongroom.operators.staging import cast_to_schema


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table whose stored types match the declared schema."""
    return spark.read.schema(schema).parquet(path)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast an external table to the declared schema, filling missing columns with nulls."""
    missing_columns = {
        name: lit(None) for name in schema.names if name not in df.columns
    }
    return cast_to_schema(df.withColumns(missing_columns), schema).select(*schema.names)


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view without persisting it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
