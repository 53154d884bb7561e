"""Staging queries that cast and hash landed records."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strongroom.functions.hashing import HashConfig
from strongroom.model import AUDIT_COLUMNS, LOAD_TIME
from strongroom.operators.relations import with_hex_hashes
from strongroom.operators.staging import stage_for, with_audit_columns
from strongroom.queries.defaults import CLOCK
from strongroom.sales.feeds import ORDER_SOURCE, LandingFeed
from strongroom.sales.schemas import CUSTOMER, ORDER
from strongroom.sales.tables import (
    CUSTOMER_TABLES,
    HUB_ORDER,
    LINK_CUSTOMER_ORDER,
    ORDER_TABLES,
    SAT_ORDER,
)
from strongroom.sources.tables import align_to_schema

MD5_HASHING = HashConfig(algorithm="MD5", delimiter="||", placeholder="^^")


def base_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed customer JSON into typed columns, with load time and record source."""
    return (
        LandingFeed(spark, data_dir).customers().select(*CUSTOMER.names, *AUDIT_COLUMNS)
    )


def base_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast landed orders to the source schema, with load time and record source."""
    return LandingFeed(spark, data_dir).orders().select(*ORDER.names, *AUDIT_COLUMNS)


def stage_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every landed customer record with its hash key and hashdiff."""
    return with_hex_hashes(stage_for(base_customer(spark, data_dir), CUSTOMER_TABLES))


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every landed order record with its three hash keys and hashdiff."""
    return with_hex_hashes(stage_for(base_orders(spark, data_dir), ORDER_TABLES))


def stage_hash_config(
    spark: SparkSession, data_dir: str, *, config: HashConfig = MD5_HASHING
) -> DataFrame:
    """Return the keys and hashes of every landed order record using the given hash config."""
    orders = base_orders(spark, data_dir)
    columns_to_drop = set(orders.columns) - {
        *LINK_CUSTOMER_ORDER.business_key,
        LOAD_TIME,
    }
    return with_hex_hashes(
        stage_for(orders, ORDER_TABLES, config).drop(*columns_to_drop)
    )


def stage_conformed_orders(
    spark: SparkSession, data_dir: str, *, clock: datetime = CLOCK
) -> DataFrame:
    """Stage the plain ``orders`` table, which stores amounts as floats and dates as timestamps.

    Columns are cast to their declared types first, so that hashes are consistent across sources.
    The hashdiff covers only the attributes present in the table.
    """
    orders = spark.read.parquet(f"{data_dir}/orders.parquet")
    schema = StructType([field for field in ORDER if field.name in orders.columns])
    payload = tuple(name for name in SAT_ORDER.payload if name in orders.columns)
    tables = [HUB_ORDER, LINK_CUSTOMER_ORDER, replace(SAT_ORDER, payload=payload)]
    conformed_df = with_audit_columns(
        align_to_schema(orders, schema), ORDER_SOURCE, clock
    )
    return with_hex_hashes(stage_for(conformed_df, tables))
