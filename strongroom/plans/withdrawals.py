"""Track deliveries withdrawn from a vault and exclude them from future loads."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_date

from strongroom.model import LOAD_TIME, RECORD_SOURCE, VaultTable
from strongroom.sources.store import Run, Snapshot


@dataclass(frozen=True)
class Withdrawal:
    """All rows from one record source loaded between ``first_day`` and ``last_day``, inclusive."""

    sender: str
    first_day: date
    last_day: date

    @property
    def covers(self) -> Column:
        """Predicate matching withdrawn rows by their audit columns. Never evaluates to null."""
        in_period = to_date(LOAD_TIME).between(self.first_day, self.last_day)
        return ((col(RECORD_SOURCE) == self.sender) & in_period).eqNullSafe(True)

    def record(self, run: Run, table: VaultTable) -> None:
        """Record this withdrawal so that future loads of the table exclude its rows."""
        entry = [self.sender, self.first_day.isoformat(), self.last_day.isoformat()]
        if entry not in (
            existing_entries := run.after.notes.get(_withdrawal_key(table), [])
        ):
            run.after.notes[_withdrawal_key(table)] = [*existing_entries, entry]


def exclude_withdrawn(
    staged_df: DataFrame, table: VaultTable, snapshot: Snapshot
) -> DataFrame:
    """Filter out staged rows that match any withdrawal recorded for the table."""
    for record_source, *date_range in snapshot.notes.get(_withdrawal_key(table), []):
        staged_df = staged_df.where(
            ~Withdrawal(record_source, *map(date.fromisoformat, date_range)).covers
        )
    return staged_df


def _withdrawal_key(table: VaultTable) -> str:
    return f"withdrawn from {table.name}"
