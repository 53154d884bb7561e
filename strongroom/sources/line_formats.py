"""Line parsing and validation for the supported input file formats."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, struct, when
from pyspark.sql.types import StructType

from strongroom.functions.csv_records import (
    unquote_field,
    has_field_count,
    is_properly_quoted,
    split_fields,
)
from strongroom.functions.json_records import is_json_object
from strongroom.functions.text_values import parse_strict_value
from strongroom.operators.relations import with_column_evaluated_once

# Parses ``line_text``, adding a ``record`` struct and a rejection ``reason`` (null if valid).
type LineFormat = Callable[[DataFrame], DataFrame]


def json_lines(column: str = "raw_json") -> LineFormat:
    """Return a parser that validates each line as a JSON object and keeps it raw in ``column``."""

    def parse(lines: DataFrame) -> DataFrame:
        line = col("line_text")
        reason = when(line == "", "empty_line").when(
            ~is_json_object(line), "not_an_object"
        )
        return lines.withColumns(
            {"record": struct(line.alias(column)), "reason": reason}
        )

    return parse


def csv_lines(schema: StructType) -> LineFormat:
    """Return a parser that converts CSV lines exactly matching ``schema`` into typed columns."""

    def parse(lines: DataFrame) -> DataFrame:
        line = col("line_text")
        reason = when(line == "", "empty_line")
        malformed_reason = when(
            is_properly_quoted(line), "wrong_field_count"
        ).otherwise("bad_quoting")
        reason = reason.when(~has_field_count(line, len(schema)), malformed_reason)
        values = []
        for index, field in enumerate(schema):
            raw_value = unquote_field(get("_fields", index))
            values.append(
                parse_strict_value(raw_value, field.dataType).alias(field.name)
            )
            parse_failed = raw_value.isNotNull() & col("record")[field.name].isNull()
            reason = reason.when(parse_failed, f"bad_value:{field.name}")
        tokenized = with_column_evaluated_once(lines, "_fields", split_fields(line))
        parsed = with_column_evaluated_once(tokenized, "record", struct(*values))
        return parsed.withColumn("reason", reason).drop("_fields")

    return parse
