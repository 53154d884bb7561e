"""Parquet tables with atomic multi-table commits.

Spark appends to one directory at a time, and a failed job can leave a partial write there. A vault
cannot recover from that: its loaders would treat the partial data as history. So every write goes
to a new directory, and a run commits by creating a small manifest that lists each table's parts:

    <root>/<layer>/<table>/<run>-<attempt>/[<day or bucket>/]part-*.parquet
    <root>/runs/<run>.json

Readers use the latest manifest and see either all of a run or none of it. Committed data is never
overwritten or deleted, so earlier runs stay readable. A store supports one writer at a time.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, to_date, trunc
from pyspark.sql.types import StructType

from strongroom.filesystem import StorageDirectory, UniqueDirectory
from strongroom.runtime import (
    PARQUET_CODEC,
    get_shuffle_parallelism,
    create_scratch_folder,
)

RUN_NO = "run_no"
MAX_PARTS = 24

_DAY = "stored_day"
_BUCKET = "stored_bucket"


class ConcurrentRunError(RuntimeError):
    """Another writer committed a run after this one began."""


@dataclass(frozen=True)
class TableState:
    """Table metadata: the layer, the schema in Spark's JSON format, and the non-empty parts.

    A table is partitioned by the date of the ``day_of`` column, hashed by key into ``buckets``, or
    unpartitioned. With ``by_week``, date partitions are weekly and start on Monday.
    """

    layer: str
    schema: dict
    parts: list[str]
    day_of: str | None = None
    last_day: str = date.min.isoformat()
    buckets: int = 0
    by_week: bool = False

    def folder_day(self, timestamp: Column | str) -> Column:
        """Return the partition date for a timestamp."""
        day = to_date(timestamp)
        return trunc(day, "week") if self.by_week else day


@dataclass(frozen=True)
class Snapshot:
    """A store's tables as of one run, with the metadata that jobs save in ``notes``."""

    spark: SparkSession
    root: str
    run_no: int = 0
    tables: dict[str, TableState] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    def read(self, name: str, *, with_run_no: bool = False) -> DataFrame:
        """Read a table, optionally including the number of the run that wrote each row."""
        if name not in self.tables:
            raise LookupError(
                f"{self.root} has no table {name} after run {self.run_no}"
            )
        return self.read_parts(name, self.tables[name].parts, with_run_no=with_run_no)

    def find(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return self.read(name) if name in self.tables else None

    def appended(self, name: str, run_nos: Collection[int]) -> DataFrame:
        """Read the rows that the given runs added to an insert-only table, skipping older files."""
        recent_parts = [
            part for part in self.tables[name].parts if part > _pad_run_no(min(run_nos))
        ]
        df = self.read_parts(name, recent_parts, with_run_no=True)
        return df.where(col(RUN_NO).isin(*run_nos)).drop(RUN_NO)

    def read_days(
        self, name: str, start_date: date, end_date: date = date.max
    ) -> DataFrame:
        """Read an inclusive date range from a date-partitioned table, with partition pruning."""
        state = self.tables[name]
        if state.day_of is None:
            raise ValueError(f"{name} is not laid out by day")
        bounds = [lit(day.isoformat()).cast("date") for day in (start_date, end_date)]
        partition_filter = col(_DAY).between(*map(state.folder_day, bounds))
        df = self._scan(name, state.parts).where(partition_filter).drop(RUN_NO, _DAY)
        return df.where(to_date(state.day_of).between(*bounds)) if state.by_week else df

    def last_day(self, name: str) -> date | None:
        """Return the latest partition date; None if the table is missing or not date-partitioned."""
        state = self.tables.get(name)
        return date.fromisoformat(state.last_day) if state and state.day_of else None

    def read_parts(
        self, name: str, parts: list[str], *, with_run_no: bool = False
    ) -> DataFrame:
        """Read the given parts of a table."""
        return self._scan(name, parts).drop(_DAY, *([] if with_run_no else [RUN_NO]))

    def _scan(self, name: str, parts: list[str]) -> DataFrame:
        state = self.tables[name]
        schema = (
            StructType.fromJson(state.schema).add(RUN_NO, "integer").add(_DAY, "date")
        )
        # Without this option Spark rejects date partitions under more than one base directory.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(
            *(f"{self.root}/{state.layer}/{name}/{part}" for part in parts)
        )


class Store:
    """A collection of versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.records = StorageDirectory(spark, f"{self.root}/runs")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty store in shared scratch space for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark).path)

    def snapshot(self, run_no: int | None = None) -> Snapshot:
        """Return the snapshot as of the given run, by default the latest."""
        run_no = self._latest_run() if run_no is None else run_no
        if run_no == 0:
            return Snapshot(self.spark, self.root)
        manifest = json.loads(self.records.read_text(_manifest_filename(run_no)))
        tables = {
            table: TableState(**state) for table, state in manifest["tables"].items()
        }
        return Snapshot(
            self.spark, self.root, manifest[RUN_NO], tables, manifest["notes"]
        )

    def read(self, name: str, *, with_run_no: bool = False) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name, with_run_no=with_run_no)

    def begin(self) -> "Run":
        """Start a run. Its writes become visible only after ``publish`` commits them."""
        return Run(self.records, self.snapshot())

    @contextmanager
    def run(self) -> Iterator["Run"]:
        """Yield a run and commit it if the block exits without an error."""
        run = self.begin()
        yield run
        run.publish()

    def superseded_folders(self) -> list[str]:
        """List the directories of replaced tables and abandoned writes, for a retention job.

        Readers of earlier snapshots may still need them. A run in progress is excluded.
        """
        latest = self.snapshot()
        live_folders = {
            part.split("/")[0]
            for state in latest.tables.values()
            for part in state.parts
        }
        return [
            f"{self.root}/{state.layer}/{name}/{folder}"
            for name, state in latest.tables.items()
            for folder in StorageDirectory(
                self.spark, f"{self.root}/{state.layer}/{name}"
            ).names()
            if folder not in live_folders and folder < _pad_run_no(latest.run_no + 1)
        ]

    def _latest_run(self) -> int:
        """Find the latest run by exponential search, without listing; run numbers have no gaps."""

        def is_uncommitted(run_no: int) -> bool:
            return not self.records.has(_manifest_filename(run_no))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )


class Run:
    """Writes that commit atomically. Different tables may be written from separate threads.

    ``before`` is the snapshot at the start of the run; ``after`` includes its own writes so far.
    """

    def __init__(self, records: StorageDirectory, before: Snapshot) -> None:
        self.spark = before.spark
        self.number = before.run_no + 1
        self.before = before
        self.after = replace(
            before,
            run_no=self.number,
            tables=dict(before.tables),
            notes=dict(before.notes),
        )
        self._records = records

    def append(
        self, name: str, df: DataFrame, layer: str, *, day_of: str | None = None
    ) -> DataFrame:
        """Append to a table, creating it if needed. Return only the appended rows, as stored."""
        state = self.after.tables.get(name)
        if state is None:
            return self.replace(name, df, layer, day_of=day_of)
        return self._write(
            name, self._stamped(name, _enforce_schema(name, df, state)), state
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        layer: str,
        *,
        day_of: str | None = None,
        by_week: bool = False,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows as stored.

        ``day_of`` names a timestamp column whose date partitions the table, for ``read_days``.
        ``by_week`` suits rows that repeat across days, since compression works only within a file.
        """
        state = TableState(layer, df.schema.jsonValue(), [], day_of, by_week=by_week)
        return self._write(name, self._stamped(name, df), state)

    def correct(self, name: str, retained_df: DataFrame, new_df: DataFrame) -> None:
        """Rewrite a table as ``retained_df``, with its original run numbers, plus ``new_df``."""
        previous = self.after.tables[name]
        df = self._stamped(name, _enforce_schema(name, new_df, previous)).unionByName(
            retained_df
        )
        state = TableState(
            previous.layer,
            previous.schema,
            [],
            previous.day_of,
            by_week=previous.by_week,
        )
        self._write(name, df, state)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        layer: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        *,
        buckets: int | None = None,
    ) -> None:
        """Upsert ``df``, which is evaluated twice, into a table bucketed by ``keys``.

        ``merge`` receives the union of existing and new rows and returns those to keep. Only
        buckets with new rows are read and rewritten. The first run fixes the bucket count, which
        defaults to the number of shuffle partitions.
        """
        state = self.after.tables.setdefault(
            name, TableState(layer, df.schema.jsonValue(), [])
        )
        df = _enforce_schema(name, df, state)
        buckets = state.buckets or buckets or get_shuffle_parallelism(self.spark)
        bucket = pmod(F.hash(*keys), lit(buckets))
        suffixes = tuple(
            f"={bucket_id}" for (bucket_id,) in df.select(bucket).distinct().collect()
        )
        unchanged_parts = [
            part
            for part in state.parts
            if state.buckets and not part.endswith(suffixes)
        ]
        existing_df = self.after.read_parts(
            name, sorted(set(state.parts).difference(unchanged_parts))
        )
        # Spark repartitions by the same hash, so each task writes to only one bucket.
        num_partitions = buckets * math.ceil(
            get_shuffle_parallelism(self.spark) / buckets
        )
        merged_df = merge(
            df.unionByName(existing_df).repartition(num_partitions, *keys)
        ).select(*df.columns)
        state = replace(state, parts=unchanged_parts, buckets=buckets)
        self._write(name, self._stamped(name, merged_df), state, bucket)

    def compact(self, name: str, since_run: int = 1) -> None:
        """Compact the parts written from ``since_run`` onward, preserving each row's run number."""
        state = self.after.tables[name]
        if state.buckets:
            raise ValueError(
                f"{name} is merged bucket by bucket and needs no compaction"
            )
        older_parts = [part for part in state.parts if part < _pad_run_no(since_run)]
        recent_parts = [part for part in state.parts if part > _pad_run_no(since_run)]
        df = self.after.read_parts(name, recent_parts, with_run_no=True)
        if state.day_of is None:
            df = df.hint("rebalance")
        else:
            df = df.withColumn(_DAY, state.folder_day(state.day_of)).hint(
                "rebalance", _DAY
            )
        self._write(name, df, replace(state, parts=older_parts))

    def publish(self) -> None:
        """Compact unbucketed tables with too many parts, then commit all writes atomically."""
        for name, state in list(self.after.tables.items()):
            if len(state.parts) > MAX_PARTS and not state.buckets:
                self.compact(name, _find_compaction_start(state.parts))
        tables = {name: asdict(state) for name, state in self.after.tables.items()}
        manifest = {RUN_NO: self.number, "tables": tables, "notes": self.after.notes}
        try:
            self._records.create_text(
                _manifest_filename(self.number), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentRunError(
                f"run {self.number} of {self.after.root} exists"
            ) from error

    def _stamped(self, name: str, df: DataFrame) -> DataFrame:
        if conflicts := {RUN_NO, _DAY, _BUCKET}.intersection(df.columns):
            raise ValueError(
                f"{name}: the column name {min(conflicts)} is reserved for the store"
            )
        return df.withColumn(RUN_NO, lit(self.number))

    def _write(
        self, name: str, df: DataFrame, state: TableState, bucket: Column | None = None
    ) -> DataFrame:
        """Add rows that have run numbers to the parts in ``state``. Empty input creates no part."""
        table_path = f"{self.after.root}/{state.layer}/{name}"
        folder = UniqueDirectory(self.spark, table_path, _pad_run_no(self.number))
        if bucket is not None:
            bucketed_df = df.withColumn(_BUCKET, bucket)
            bucketed_df.write.partitionBy(_BUCKET).parquet(
                folder.path, compression=PARQUET_CODEC
            )
            parts = [
                f"{folder.name}/{_BUCKET}={bucket_id}"
                for bucket_id in _list_partition_values(folder, _BUCKET)
            ]
        elif state.day_of is not None:
            dated_df = df.withColumn(_DAY, state.folder_day(state.day_of))
            dated_df.write.partitionBy(_DAY).parquet(
                folder.path, compression=PARQUET_CODEC
            )
            days = _list_partition_values(folder, _DAY)
            parts = [folder.name] if days else []
            non_null_days = (day for day in days if day[0].isdigit())
            state = replace(state, last_day=max([state.last_day, *non_null_days]))
        else:
            df.write.parquet(folder.path, compression=PARQUET_CODEC)
            is_empty = self.spark.read.schema(df.schema).parquet(folder.path).isEmpty()
            parts = [] if is_empty else [folder.name]
        if not parts:
            folder.discard()
        self.after.tables[name] = replace(state, parts=[*state.parts, *parts])
        return self.after.read_parts(name, parts)


def _pad_run_no(run_no: int) -> str:
    """Zero-pad a run number so that lexicographic order matches numeric order."""
    return f"{run_no:010d}"


def _manifest_filename(run_no: int) -> str:
    return f"{_pad_run_no(run_no)}.json"


def _list_partition_values(folder: StorageDirectory, column: str) -> list[str]:
    """Return the values of a partition column, parsed from subdirectory names."""
    return [
        name.partition("=")[2]
        for name in folder.names()
        if name.startswith(f"{column}=")
    ]


def _find_compaction_start(parts: Sequence[str]) -> int:
    """Return the run number from which to compact.

    Picks the oldest part, after the first, that spans no more runs than all newer parts combined.
    A part is thus rewritten only when its span doubles, so old history is rarely rewritten.
    """
    run_nos = [int(part.partition("-")[0]) for part in parts]
    candidates = (
        curr for prev, curr in pairwise(run_nos) if curr - prev <= run_nos[-1] - curr
    )
    return next(candidates, run_nos[-2])


def _enforce_schema(name: str, df: DataFrame, state: TableState) -> DataFrame:
    """Return ``df`` in the table's column order. Raise on name or type mismatches; never cast."""
    expected_types = {
        f.name: f.dataType.simpleString() for f in StructType.fromJson(state.schema)
    }
    if dict(df.dtypes) != expected_types:
        raise ValueError(
            f"{name} is stored as {expected_types} and cannot take {dict(df.dtypes)}"
        )
    return df.select(*expected_types)
