"""Load timestamp arithmetic that is independent of the session time zone.

Load timestamps are ``timestamp_ntz`` values in UTC. Several Spark date functions convert such
values through the session time zone, shifting them around DST transitions. These helpers do not.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, lit, make_dt_interval, unix_micros

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def to_naive_utc(ts: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def timestamp_literal(ts: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal."""
    return lit(to_naive_utc(ts).isoformat()).cast("timestamp_ntz")


def in_time_range(ts: Column, start: datetime | None, end: datetime | None) -> Column:
    """Check whether a timestamp is in ``[start, end)``. None leaves that side unbounded."""
    meets_lower_bound = lit(True) if start is None else ts >= timestamp_literal(start)
    return (
        meets_lower_bound
        if end is None
        else meets_lower_bound & (ts < timestamp_literal(end))
    )


def to_utc_ntz(ts: Column) -> Column:
    """Convert a timezone-aware timestamp, such as a file's mtime, to a UTC ``timestamp_ntz``."""
    return timestamp_literal(datetime(1970, 1, 1)) + unix_micros(ts) * expr(
        "INTERVAL 1 MICROSECOND"
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return ((end - start).cast("decimal(20,6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    return micros_between(timestamp_literal(datetime(1970, 1, 1)), ts)


def start_of_hour(ts: Column) -> Column:
    midnight = ts.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(ts))
