"""Data Vault hash keys and hashdiffs.

Values are normalized before hashing: cast to string, trimmed and uppercased. Null and blank values
normalize to null and are treated as missing.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    md5,
    nullif,
    sha1,
    trim,
    unhex,
    upper,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

_HASH_FUNCTIONS = {"SHA1": sha1, "MD5": md5}

# These types cast to strings with no letters or padding, so they need no further normalization.
_PLAIN_TYPES = (IntegralType, DecimalType, DateType, TimestampNTZType)
_TEXT_TYPES = (StringType, BooleanType)


@dataclass(frozen=True)
class HashConfig:
    """Vault-wide hash settings. Changing any of them changes the vault's keys.

    ``delimiter`` separates the inputs of a multi-column hash and is not escaped within them.
    ``placeholder`` replaces missing inputs.
    """

    algorithm: str = "SHA1"
    delimiter: str = "^"
    placeholder: str = "-1"

    def __post_init__(self) -> None:
        if self.algorithm.upper() not in _HASH_FUNCTIONS:
            raise ValueError(
                f"unknown hash algorithm {self.algorithm!r}; use {sorted(_HASH_FUNCTIONS)}"
            )


DEFAULT_HASH_CONFIG = HashConfig()


def normalized(text: Column | str) -> Column:
    """Trim and uppercase a string, returning null if it is blank."""
    return nullif(upper(trim(text)), lit(""))


def normalize_for_hash(field: StructField) -> Column:
    """Convert a column to a normalized string for hashing.

    Floating-point and timezone-aware timestamp types are rejected. Their string representation
    depends on magnitude or session settings, so equal values from two sources could hash
    differently.
    """
    text = col(field.name).cast("string")
    if isinstance(field.dataType, _PLAIN_TYPES):
        return text
    if isinstance(field.dataType, _TEXT_TYPES):
        return normalized(text)
    raise TypeError(
        f"{field.name} is {field.dataType.simpleString()}, which has no stable text form; "
        "conform it to a decimal, date, timestamp_ntz or string before hashing"
    )


def hash_key(
    hash_inputs: Sequence[Column], config: HashConfig = DEFAULT_HASH_CONFIG
) -> Column:
    """Compute a binary hash key from normalized inputs, or null if all of them are missing.

    In a composite key, a missing input is indistinguishable from one equal to the placeholder, so
    the key is null when every input is either missing or the placeholder.
    """
    if len(hash_inputs) == 1:
        return when(hash_inputs[0].isNotNull(), _digest(hash_inputs[0], config))
    concatenated = _concat_hash_inputs(hash_inputs, config)
    null_key_input = config.delimiter.join([config.placeholder] * len(hash_inputs))
    return when(concatenated != null_key_input, _digest(concatenated, config))


def has_unambiguous_hash_input(
    fields: Sequence[StructField], config: HashConfig
) -> bool:
    """Return whether distinct keys with no missing parts always have distinct hash inputs."""
    has_safe_delimiter = config.delimiter != "" and not any(
        map(str.isdigit, config.delimiter)
    )
    all_integral = all(isinstance(field.dataType, IntegralType) for field in fields)
    return all_integral and (len(fields) == 1 or has_safe_delimiter)


def hashdiff(
    hash_inputs: Sequence[Column], config: HashConfig = DEFAULT_HASH_CONFIG
) -> Column:
    """Compute the binary hashdiff of normalized payload columns. The result is never null."""
    return _digest(_concat_hash_inputs(hash_inputs, config), config)


def to_hex(binary: Column | str) -> Column:
    """Format a binary hash as a lowercase hex string."""
    return lower(F.hex(binary))


def _concat_hash_inputs(hash_inputs: Sequence[Column], config: HashConfig) -> Column:
    placeholder = lit(config.placeholder)
    return concat_ws(
        config.delimiter, *(coalesce(text, placeholder) for text in hash_inputs)
    )


def _digest(text: Column, config: HashConfig) -> Column:
    # The fallback is never used. It marks the digest as non-nullable, which lets Catalyst rewrite
    # "key is not null" as a predicate on the source columns instead of hashing every row twice.
    return coalesce(unhex(_HASH_FUNCTIONS[config.algorithm.upper()](text)), lit(b""))
