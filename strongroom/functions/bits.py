"""Bitsets of small integers, stored as a bigint."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def bit_mask(bit_index: Column) -> Column:
    """Return a bigint mask with only the bit at position ``bit_index & 63`` set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), bit_index.bitwiseAND(63).cast("int")
    )
