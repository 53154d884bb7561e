"""Strict parsing of source strings into typed values.

Spark's casts are too lenient for ingestion: they accept tabs around numbers and ``2024-3`` as a
date. These parsers return null for input that is malformed or out of range for the target type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_EXPONENT_PATTERN = r"(?:[eE][+-]?[0-9]{1,3})?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

_TYPE_PATTERNS = (
    (IntegralType, _INTEGER_PATTERN),
    (DecimalType, _DECIMAL_PATTERN),
    (DateType, _DATE_PATTERN),
)


def parse_strict_value(text: Column, data_type: DataType) -> Column:
    """Parse an unpadded integer, decimal or YYYY-MM-DD date. Other types use Spark's cast."""
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
    return text.try_cast(data_type)


def parse_rounded_number(text: Column, data_type: IntegralType | DecimalType) -> Column:
    """Parse a decimal number with optional space padding, rounding half away from zero."""
    decimal_type = (
        data_type if isinstance(data_type, DecimalType) else DecimalType(19, 0)
    )
    is_number = text.rlike(rf"\A *{_DECIMAL_PATTERN}{_EXPONENT_PATTERN} *\z")
    return when(is_number, text.try_cast(decimal_type).try_cast(data_type))
