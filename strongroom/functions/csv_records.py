"""CSV dialect and parsing helpers for ingested and exported files.

Files have no header. Fields may be enclosed in double quotes, with embedded quotes escaped by
doubling. Backslashes are literal, whitespace is preserved, and empty fields (quoted or not) are
null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

CSV_DIALECT = {
    "header": "false",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def is_properly_quoted(line: Column) -> Column:
    """Check that every quote either encloses a whole field or is escaped inside a quoted field."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def has_field_count(line: Column, count: int) -> Column:
    """Check that the line consists of exactly ``count`` properly quoted fields."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}\z")


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes.

    Avoids ``from_csv``, which truncates a line at U+FFFF and then misparses the next row as well.
    """
    return regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
