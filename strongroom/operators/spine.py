"""Daily date spine and operators that align history to it.

Nothing is ever joined to the list of dates. Each row carries its validity *period* as day indexes,
from ``from_day`` (inclusive) to ``to_day`` (exclusive), and is exploded to daily rows only in the
final step. The spine's length bounds the size of every window in this module.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    make_dt_interval,
    sequence,
    struct,
)

from strongroom.functions.instants import timestamp_literal
from strongroom.model import LOAD_TIME
from strongroom.operators.relations import first_per_key
from strongroom.operators.skew import salted_join

AS_OF = "as_of_date"
FROM_DAY = "from_day"
TO_DAY = "to_day"
END_OF_DAY = time(23, 59, 59, 999_000)
MAX_DAYS = 3660


@dataclass(frozen=True)
class Spine:
    """End-of-day timestamps for ``days`` consecutive days, indexed from 0."""

    first_day: date
    days: int

    @classmethod
    def covering(
        cls, versions: DataFrame, today: date, max_days: int = MAX_DAYS
    ) -> Self:
        """Build a spine from the first load through ``today``; empty if nothing had loaded yet."""
        first_day = versions.agg(F.min(LOAD_TIME).cast("date")).first()[0]
        if first_day is None:
            return cls(today, 0)
        return cls(first_day, max(0, min(max_days, (today - first_day).days + 1)))

    @classmethod
    def listed_in(cls, dates: DataFrame) -> Self:
        """Reconstruct a spine from its stored ``dates``."""
        first_day, num_days = dates.agg(F.min(AS_OF).cast("date"), count("*")).first()
        return cls(first_day or date(1970, 1, 1), num_days)

    def between(self, first_day: date, last_day: date) -> Self:
        """Return the part of the spine from ``first_day`` to ``last_day``, inclusive."""
        start = max(0, (first_day - self.first_day).days)
        stop = min(self.days, (last_day - self.first_day).days + 1)
        return type(self)(self.first_day + timedelta(start), max(0, stop - start))

    def dates(self, spark: SparkSession) -> DataFrame:
        """Return one row per day, with the day's last millisecond as ``as_of_date``."""
        return spark.range(0, self.days, 1, 1).select(
            self._end_of(col("id")).alias(AS_OF)
        )

    def day_of(self, timestamp: Column | str) -> Column:
        """Return the index of the first day that ends at or after ``timestamp``.

        The result is ``days`` if there is no such day or the timestamp is null.
        """
        timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
        effective_date = (timestamp + expr("INTERVAL 999 MICROSECONDS")).cast("date")
        day_index = datediff(
            effective_date, lit(self.first_day.isoformat()).cast("date")
        )
        return greatest(least(day_index, lit(self.days)), lit(0))

    def periods(self, versions: DataFrame, hash_key: str, hashdiff: str) -> DataFrame:
        """Return the versions that were current at the end of any day, with validity periods."""
        dated_df = versions.withColumn(FROM_DAY, self.day_of(LOAD_TIME))
        latest_per_day = first_per_key(
            dated_df, [hash_key, FROM_DAY], [desc(LOAD_TIME), desc(hashdiff)]
        )
        return self.until_next(latest_per_day, [hash_key])

    def from_then_on(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Add a validity period that runs from ``timestamp_col`` to the end of the spine."""
        return df.withColumns(
            {FROM_DAY: self.day_of(timestamp_col), TO_DAY: lit(self.days)}
        )

    def until_next(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """End-date each row where its key's next row starts. Requires one row per key and day."""
        window = Window.partitionBy(*keys).orderBy(FROM_DAY)
        return _drop_empty_periods(
            df.withColumn(TO_DAY, lead(FROM_DAY, 1, self.days).over(window))
        )

    def totals(
        self,
        periods: DataFrame,
        group_cols: Sequence[str],
        measures: Mapping[str, Column],
    ) -> DataFrame:
        """Sum the measures of overlapping periods into consecutive periods per group.

        Each row emits a positive delta at ``from_day`` and a negative delta at ``to_day``, so the
        cost is independent of period length. Totals may be zero where no rows are active.
        """

        def build_delta(day_col: str, sign: int) -> Column:
            amounts = ((value * sign).alias(name) for name, value in measures.items())
            return struct(col(day_col).alias(FROM_DAY), *amounts)

        deltas = inline(array(build_delta(FROM_DAY, 1), build_delta(TO_DAY, -1)))
        net_deltas = (
            _drop_empty_periods(periods)
            .select(*group_cols, deltas)
            .groupBy(*group_cols, FROM_DAY)
        )
        net_deltas = net_deltas.agg(*(F.sum(name).alias(name) for name in measures))
        window = Window.partitionBy(*group_cols).orderBy(FROM_DAY)
        running_totals = net_deltas.withColumns(
            {name: F.sum(name).over(window) for name in measures}
        )
        return self.until_next(running_totals, group_cols)

    def each_day(self, periods: DataFrame) -> DataFrame:
        """Explode each period into daily rows, replacing the period columns with ``as_of_date``."""
        day_index = explode(sequence(FROM_DAY, col(TO_DAY) - 1)).alias("_day")
        exploded_df = _drop_empty_periods(periods).select(day_index, "*")
        dated_df = exploded_df.select(self._end_of(col("_day")).alias(AS_OF), "*")
        return dated_df.drop("_day", FROM_DAY, TO_DAY)

    def _end_of(self, day_index: Column) -> Column:
        first_day_end = timestamp_literal(datetime.combine(self.first_day, END_OF_DAY))
        return first_day_end + make_dt_interval(day_index.cast("int"))


def join_overlapping_periods(
    periods: DataFrame,
    states: DataFrame,
    join_key: str,
    *,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Intersect each period with its key's consecutive ``states`` and add the state columns.

    Pass a DataFrame to sample for hot keys as ``keyed_like``, unless the spine's length also bounds
    the number of periods per key.
    """
    states = states.withColumnsRenamed({FROM_DAY: "_state_from", TO_DAY: "_state_to"})
    if keyed_like is None:
        joined_df = periods.join(states, join_key)
    else:
        joined_df = salted_join(periods, states, [join_key], keyed_like=keyed_like)
    overlap = {
        FROM_DAY: greatest(FROM_DAY, "_state_from"),
        TO_DAY: least(TO_DAY, "_state_to"),
    }
    return _drop_empty_periods(joined_df.withColumns(overlap)).drop(
        "_state_from", "_state_to"
    )


def _drop_empty_periods(periods: DataFrame) -> DataFrame:
    return periods.where(col(FROM_DAY) < col(TO_DAY))
