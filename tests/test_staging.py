import json
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, parse_json
from pyspark.sql.types import StructType

from strongroom.functions.instants import (
    epoch_micros,
    timestamp_literal,
    start_of_hour,
    to_utc_ntz,
)
from strongroom.functions.json_records import extract_json_members
from strongroom.operators.staging import unpack_json, with_audit_columns
from strongroom.sales.schemas import CUSTOMER
from strongroom.sources.tables import align_to_schema
from tests.support import collect_rows, table

NULL_ROW = (None, None, None)

# Synthetic test data, including the malformed documents.
JSON_PARSE_CASES = {
    '{"K": 7, "T": " a ", "M": 1.5}': (7, " a ", Decimal("1.50")),
    ' {"M": "-0.005", "other": [1], "K": " 007 "} ': (7, None, Decimal("-0.01")),
    '{"K": 6.5, "T": 5551234, "M": 1e3}': (7, "5551234", Decimal("1000.00")),
    '{"K": -6.5, "T": 12345678.90, "M": 1.0049999999999999999}': (
        -7,
        "12345678.90",
        Decimal(1),
    ),
    '{"K": 9007199254740993.0, "T": true}': (9007199254740993, "true", None),
    '{"K": 9223372036854775807, "M": 9999999999.994}': (
        2**63 - 1,
        None,
        Decimal("9999999999.99"),
    ),
    '{"K": 9223372036854775808, "T": "", "M": 9999999999.995}': (None, "", None),
    '{"K": "\\t7", "T": "\\u00e9\\"\\\\", "M": "n/a"}': (None, 'é"\\', None),
    '{"K": true, "T": {"K": [1, "x"]}, "M": "NaN"}': (None, '{"K":[1,"x"]}', None),
    '{"K": 1, "T": "\\"M\\": 2.5"}': (1, '"M": 2.5', None),
    '{"T":{"M":1.5}}': (None, '{"M":1.5}', None),
    '{"T":{"lat":12345678.123456789012}}': (
        None,
        '{"lat":12345678.123456789012}',
        None,
    ),
    '{"\\u0054":12345678.90}': (None, "12345678.90", None),
    '{"T": [ "a \\" ]", {"b": [1E2]} ], "M": 2}': (
        None,
        '["a \\" ]",{"b":[1E2]}]',
        Decimal(2),
    ),
    '{"T": -0, "K": 1, "K": 2}': (2, "-0", None),
    '{"K": 3},{"strongroom:end":""}': NULL_ROW,
    '{"K": 3},{"strongroom:end":""}]': NULL_ROW,
    '{"K": 3, "T": [1 2]}': NULL_ROW,
    '{"K": 3, "T": [1,]}': NULL_ROW,
    '{"K": 3, "T": [1]}, "M": 1': NULL_ROW,
    '{"K": 3, 1.5: 2}': NULL_ROW,
    '{"k": 1, "T": null, "inner": {"K": 7}}': NULL_ROW,
    '{"K": 1, "T": "cut o': NULL_ROW,
    '{"K": 1} trailing': NULL_ROW,
    '{"K": 1}, {"K": 2}': NULL_ROW,
    '{"K": 1}]': NULL_ROW,
    '{"K": 1, "M": 01.5}': NULL_ROW,
    "{'K': 1}": NULL_ROW,
    '[{"K": 1}]': NULL_ROW,
    "{}": NULL_ROW,
    "null": NULL_ROW,
    "": NULL_ROW,
    None: NULL_ROW,
}


@pytest.fixture
def members():
    return StructType.fromDDL("k bigint, t string, m decimal(12,2)")


def test_json_members_are_parsed_strictly(members):
    parsed_df = unpack_json(
        table("doc string", [(doc,) for doc in JSON_PARSE_CASES]), "doc", members
    )
    assert (
        dict(zip(JSON_PARSE_CASES, collect_rows(parsed_df), strict=True))
        == JSON_PARSE_CASES
    )


def test_unpack_json_accepts_variant_column(members):
    json_df = table("doc string, n int", [('{"K": "7", "M": 2.5}', 1)])
    parsed_df = unpack_json(
        json_df.withColumn("doc", parse_json("doc")), "doc", members
    )
    assert collect_rows(parsed_df) == [(7, None, Decimal("2.50"), 1)]


def test_align_to_schema_rounds_decimals_and_nulls_uncastable_values():
    prices = [0.125, -0.125, 12345678.9, 1e10, float("nan"), float("inf")]
    late_evening = datetime(2001, 2, 3, 23)
    source_df = table(
        "price double, at timestamp_ntz", [(p, late_evening) for p in prices]
    )
    target_schema = StructType.fromDDL("at date, price decimal(12,2), note string")
    expected_prices = [
        Decimal("0.13"),
        Decimal("-0.13"),
        Decimal("12345678.90"),
        None,
        None,
        None,
    ]
    assert collect_rows(align_to_schema(source_df, target_schema)) == [
        (date(2001, 2, 3), p, None) for p in expected_prices
    ]


def test_audit_columns_store_load_time_in_utc():
    load_time = datetime(2024, 3, 31, 8, tzinfo=timezone(timedelta(hours=2)))
    result_df = with_audit_columns(table("id int", [(1,)]), "SHOP", load_time)
    assert collect_rows(result_df) == [(1, datetime(2024, 3, 31, 6), "SHOP")]


def test_timestamp_functions_ignore_session_timezone_dst(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    utc_ntz_col = to_utc_ntz(lit(dst_gap_time.replace(tzinfo=UTC)))
    timestamp_col = timestamp_literal(dst_gap_time)
    result_df = spark.range(1).select(
        start_of_hour(timestamp_col), epoch_micros(timestamp_col), utc_ntz_col
    )
    assert collect_rows(result_df) == [
        (datetime(2024, 3, 10, 2), 1_710_037_800_000_001, dst_gap_time)
    ]


def test_json_extraction_matches_strict_parser_on_hand_edited_lines(spark, data_root):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_strict_json(text):
        return json.loads(
            text, parse_float=str, parse_int=str, parse_constant=reject_constant
        )

    field_names = [name.upper() for name in CUSTOMER.names]
    lines_df = spark.read.parquet(
        str(data_root / "sf0.1" / "customer_edited_lines.parquet")
    )
    for line, extracted in collect_rows(
        lines_df.select(
            "line_text", extract_json_members(lines_df.line_text, field_names)
        )
    ):
        try:
            expected = parse_strict_json(line)
        except ValueError:
            expected = None
        assert (extracted is not None) == isinstance(expected, dict), line
        for name, text in (extracted.asDict() if extracted else {}).items():
            value = expected.get(name)
            assert value == (
                text if isinstance(value, str | None) else parse_strict_json(text)
            ), line
