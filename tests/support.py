"""Helpers for building small DataFrames and comparing results."""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from strongroom import Hub, Link, Satellite
from strongroom.operators.staging import stage_for

ITEM_HUB = Hub("hub_item", "item_hk", ("item",))
OWNER_HUB = Hub("hub_owner", "owner_hk", ("owner",))
OWNERSHIP_LINK = Link("link_ownership", "ownership_hk", (ITEM_HUB, OWNER_HUB))
COLOUR_SATELLITE = Satellite("sat_colour", ITEM_HUB, "colour_hashdiff", ("colour",))
RECORD_SCHEMA = "item long, owner long, colour string, load_datetime timestamp_ntz, record_source string"


def table(schema: str | StructType, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return SparkSession.active().createDataFrame(arrow_table, schema)


def day(number: float | None) -> datetime | None:
    """Return midnight on the given day of March 2024, plus any fractional part as time of day."""
    return None if number is None else datetime(2024, 3, 1) + timedelta(days=number - 1)


def staged(*records: tuple) -> DataFrame:
    """Stage ``(item, owner, colour, day number)`` records with an optional trailing record source."""
    rows = [(*record[:3], day(record[3]), (*record, "SHOP")[4]) for record in records]
    return stage_for(table(RECORD_SCHEMA, rows), [OWNERSHIP_LINK, COLOUR_SATELLITE])


def sha1(text: object) -> bytes:
    return hashlib.sha1(str(text).encode()).digest()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    assert Counter(collect_rows(actual)) == Counter(map(tuple, expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(overrides: Mapping[str, str]) -> Iterator[None]:
    conf = SparkSession.active().conf
    original_values = {name: conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that columns and rows match the DuckDB query result, rounding doubles to six decimals."""

    def normalize_rows(rows: Iterable[tuple]) -> Counter:
        return Counter(
            tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows
        )

    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        actual_rows = normalize_rows(collect_rows(actual))
        expected_rows = normalize_rows(expected.fetchall())
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])
