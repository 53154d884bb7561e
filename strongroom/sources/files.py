"""Ingest JSON and CSV files exactly once, writing each line to a landing or quarantine table.

Input files are UTF-8 with one record per line. A source that writes in parallel may instead
deliver a ``filename=<name>`` folder whose part files, in name order, form one logical file.
Files are identified by name only: the same name in another subfolder is treated as a duplicate.
"""

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    unix_micros,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from strongroom.filesystem import StorageDirectory
from strongroom.functions.instants import timestamp_literal, to_utc_ntz
from strongroom.runtime import run_in_parallel, materialize, scratch_scope
from strongroom.sources.line_formats import LineFormat
from strongroom.sources.store import Run

LANDING_LAYER = "landing"
LINEAGE_COLUMNS = ("ldts", "rsrc", "filename", "file_row_seq")

_PART_FILE_PATTERN = r"/filename=([^/]+)/[^/]+$"
# Marker files and metadata directories created by Spark and Hadoop writers.
_WRITER_METADATA_PATTERN = re.compile(
    r"/_(?:SUCCESS$|temporary\b|spark_metadata\b|started_|committed_)"
)


@dataclass(frozen=True)
class LandingTable:
    """A landing table's name, record source and input file format."""

    name: str
    record_source: str
    line_format: LineFormat

    @property
    def quarantine(self) -> str:
        """Name of the table of rejected lines, with their file, line number and reason."""
        return f"{self.name}_quarantine"

    @property
    def ledger(self) -> str:
        """Name of the table with one row per ingested file."""
        return f"{self.name}_files"


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines under ``path`` with their file path, block offset and modification time."""
    lines = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    line = col("value")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return lines.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        col("_metadata.file_modification_time").alias("modified_at"),
        line_without_cr.alias("line_text"),
    )


def land_folder(
    run: Run, folder: str, table: LandingTable, arrivals: DataFrame | None = None
) -> None:
    """Ingest the files under ``folder`` whose names are not in the ledger, in one query plan.

    Files older than the oldest pending file are not opened. See ``land_lines`` for ``arrivals``.
    """
    reject_hidden_files(run.spark, folder)
    lines = read_lines(run.spark.read, folder)
    if (ledger := run.after.find(table.ledger)) is None:
        land_lines(run, lines, table, arrivals)
    elif (oldest_mtime := _get_oldest_pending_mtime(folder, ledger)) is not None:
        land_lines(
            run,
            lines.where(unix_micros("modified_at") >= oldest_mtime),
            table,
            arrivals,
        )


def reject_hidden_files(spark: SparkSession, folder: str) -> None:
    """Raise if an input file's name starts with an underscore, as Spark would silently skip it.

    Names that start with a dot are ignored because sources use them for in-progress uploads.
    """
    hidden_paths = (
        path
        for path in StorageDirectory(spark, folder).find("_*")
        if not _WRITER_METADATA_PATTERN.search(path)
    )
    if path := next(hidden_paths, None):
        raise ValueError(
            f"{path} cannot be landed while its name starts with an underscore"
        )


def land_lines(
    run: Run, lines: DataFrame, table: LandingTable, arrivals: DataFrame | None = None
) -> None:
    """Append the valid lines of new files to a landing table and quarantine the invalid ones.

    ``lines`` must come from ``read_lines`` and contain complete files. A file's ``ldts`` is its
    earliest ``delivered_at`` in ``arrivals``, a log keyed by ``filename``, falling back to its
    modification time. Processing time is never used, so a retry produces the same rows.
    """
    parsed = table.line_format(lines.withColumn("_line", monotonically_increasing_id()))
    parsed = parsed.withColumn("line_text", when(isnotnull("reason"), col("line_text")))
    with scratch_scope():
        # Materialize the parsed lines so all three writes below see the same generated IDs.
        parsed = materialize(parsed)
        blocks = materialize(
            _get_new_file_blocks(parsed, arrivals, run.after.find(table.ledger))
        )
        with_lineage = parsed.join(blocks, ["path", "block"]).withColumns(
            {
                "rsrc": lit(table.record_source),
                "file_row_seq": col("_line") + col("_shift"),
            }
        )
        valid_lines = with_lineage.where(isnull("reason"))
        invalid_lines = with_lineage.where(isnotnull("reason"))
        _append_all(
            run,
            {
                table.name: valid_lines.select("record.*", *LINEAGE_COLUMNS),
                table.quarantine: invalid_lines.select(
                    "line_text", "reason", *LINEAGE_COLUMNS
                ),
                table.ledger: _build_ledger_rows(blocks),
            },
        )


def import_landed_rows(run: Run, landed_rows: DataFrame, table: LandingTable) -> None:
    """Import rows landed by another loader and record their files to prevent re-ingestion."""
    _append_all(
        run, {table.name: landed_rows, table.ledger: _build_ledger_rows(landed_rows)}
    )


def get_rows_to_load(run: Run, table: LandingTable) -> DataFrame:
    """The landed rows that can add to a vault which has loaded all that landed before this run.

    Loading them gives exactly what loading the whole table would. An old record that a satellite
    absorbed as unchanged counts again only if a new record slips in before it, so the scan can skip
    everything that was loaded earlier than the run's earliest file.
    """
    landed_rows = run.after.read(table.name)
    min_ldts = (
        run.after.appended(table.ledger, [run.number]).agg(F.min("ldts")).first()[0]
    )
    return landed_rows.where(
        lit(False) if min_ldts is None else col("ldts") >= timestamp_literal(min_ldts)
    )


def list_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``filename`` and ``modified_at`` for each file or part without reading its contents."""
    listing = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    filename = _extract_filename(col("_metadata.file_path"))
    return listing.select(filename, "modificationTime").toDF("filename", "modified_at")


def _get_oldest_pending_mtime(folder: str, ledger: DataFrame) -> int | None:
    """Return the earliest modification time of files not in the ledger, in epoch microseconds."""
    pending_files = _exclude_landed_files(
        list_delivered_files(ledger.sparkSession, folder), ledger
    )
    return pending_files.agg(F.min(unix_micros("modified_at"))).first()[0]


def _get_new_file_blocks(
    lines: DataFrame, arrivals: DataFrame | None, ledger: DataFrame | None
) -> DataFrame:
    """Return one row per block of each new file, with a ``_shift`` from line IDs to line numbers.

    IDs are consecutive within a block, so line numbers can be derived from per-block line counts
    without sorting a file or moving it into a single task, regardless of its size.
    """
    blocks = lines.groupBy("path", "block", "modified_at").agg(
        F.min("_line").alias("_first_line"), count("*").alias("_lines")
    )
    path = col("path")
    blocks = blocks.withColumns(
        {
            "filename": _extract_filename(path),
            "_copy": regexp_replace(path, _PART_FILE_PATTERN, ""),
        }
    )
    blocks = _exclude_landed_files(blocks, ledger)
    file_window = Window.partitionBy("filename")
    arrival_time = to_utc_ntz(F.min("modified_at").over(file_window))
    if arrivals is not None:
        first_arrivals = arrivals.groupBy("filename").agg(
            F.min("delivered_at").alias("delivered_at")
        )
        blocks = blocks.join(first_arrivals, "filename", "left")
        arrival_time = coalesce("delivered_at", arrival_time)
    cumulative_lines = F.sum("_lines").over(
        file_window.orderBy("_copy", length(path), path, "block")
    )
    with_offsets = blocks.withColumns(
        {
            "ldts": arrival_time,
            "_shift": cumulative_lines - col("_lines") - col("_first_line") + 1,
            "_is_first_copy": col("_copy") == F.min("_copy").over(file_window),
        }
    )
    return with_offsets.where("_is_first_copy").select(
        "path", "block", "filename", "ldts", "_shift"
    )


def _exclude_landed_files(files: DataFrame, ledger: DataFrame | None) -> DataFrame:
    return files if ledger is None else files.join(ledger, "filename", "left_anti")


def _build_ledger_rows(df: DataFrame) -> DataFrame:
    return df.groupBy("filename").agg(F.min("ldts").alias("ldts"))


def _append_all(run: Run, tables: dict[str, DataFrame]) -> None:
    writes = (
        partial(run.append, name, df, LANDING_LAYER) for name, df in tables.items()
    )
    run_in_parallel(run.spark, writes)


def _extract_filename(path: Column) -> Column:
    """Extract the logical filename. Paths are URL-encoded; partition values are encoded twice."""
    partition_value = _url_decode(regexp_extract(path, _PART_FILE_PATTERN, 1))
    return _url_decode(
        when(partition_value != "", partition_value).otherwise(
            substring_index(path, "/", -1)
        )
    )


def _url_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
