"""Stage source rows by casting to declared types and adding audit columns and hashes.

Everything here is a projection, so staging adds no shuffle and unused hashes are never computed.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructType

from strongroom.functions.hashing import (
    DEFAULT_HASH_CONFIG,
    HashConfig,
    hash_key,
    normalize_for_hash,
    hashdiff,
)
from strongroom.functions.instants import timestamp_literal
from strongroom.functions.json_records import extract_json_members
from strongroom.functions.text_values import parse_strict_value, parse_rounded_number
from strongroom.model import LOAD_TIME, RECORD_SOURCE, Hub, Link, Satellite, VaultTable
from strongroom.operators.relations import with_column_evaluated_once


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns in ``schema`` to their declared types so equal values hash identically.

    Numbers are rounded to the declared scale, with ties away from zero. Values that cannot be cast
    become null and their rows are kept. Other columns pass through unchanged.
    """
    return df.withColumns({f.name: col(f.name).try_cast(f.dataType) for f in schema})


def parse_json_value(text: Column, data_type: DataType) -> Column:
    """Parse a JSON member's text as ``data_type``. Numbers may be quoted or unquoted."""
    if isinstance(data_type, IntegralType | DecimalType):
        return parse_rounded_number(text, data_type)
    return parse_strict_value(text, data_type)


def unpack_json(
    df: DataFrame,
    json_col: str,
    schema: StructType,
    to_member_name: Callable[[str], str] = str.upper,
) -> DataFrame:
    """Replace a string or variant column of JSON objects with the typed columns in ``schema``.

    ``to_member_name`` maps each column name to a case-sensitive top-level member. Missing or
    unparsable members become null. All members are null if the value is not a JSON object.
    """
    members = [to_member_name(name) for name in schema.names]
    parsed_df = with_column_evaluated_once(
        df, "_members", extract_json_members(col(json_col).cast("string"), members)
    )
    typed_cols = [
        parse_json_value(col("_members")[member], field.dataType).alias(field.name)
        for member, field in zip(members, schema, strict=True)
    ]
    return parsed_df.select(
        *typed_cols, *(name for name in df.columns if name != json_col)
    )


def with_audit_columns(df: DataFrame, source: str, load_time: datetime) -> DataFrame:
    """Add the same load timestamp and record source to every row."""
    return df.withColumns(
        {LOAD_TIME: timestamp_literal(load_time), RECORD_SOURCE: lit(source)}
    )


def stage(
    df: DataFrame,
    keys: Mapping[str, Sequence[str]] | None = None,
    hashdiffs: Mapping[str, Sequence[str]] | None = None,
    config: HashConfig = DEFAULT_HASH_CONFIG,
) -> DataFrame:
    """Add hash keys and hashdiffs, each given as a mapping of output column to input columns.

    A hash key uses its columns in the order given. A hashdiff sorts them alphabetically, so
    reordering a payload is never detected as a change.
    """

    def normalize_columns(columns: Iterable[str]) -> list[Column]:
        return [normalize_for_hash(df.schema[name]) for name in columns]

    hashes = {
        name: hash_key(normalize_columns(columns), config)
        for name, columns in (keys or {}).items()
    }
    for name, payload in (hashdiffs or {}).items():
        hashes[name] = hashdiff(
            normalize_columns(sorted(payload, key=str.lower)), config
        )
    return df.withColumns(hashes)


def stage_for(
    df: DataFrame,
    tables: Iterable[VaultTable],
    config: HashConfig = DEFAULT_HASH_CONFIG,
) -> DataFrame:
    """Add all hash keys and hashdiffs required by ``tables``."""
    hubs_and_links: list[Hub | Link] = []
    hashdiffs = {}
    for table in tables:
        match table:
            case Hub():
                hubs_and_links.append(table)
            case Link():
                hubs_and_links.extend((*table.hubs, table))
            case Satellite():
                hubs_and_links.append(table.parent)
                hashdiffs[table.hashdiff] = table.payload
    return stage(
        df,
        {table.hash_key: table.business_key for table in hubs_and_links},
        hashdiffs,
        config,
    )
