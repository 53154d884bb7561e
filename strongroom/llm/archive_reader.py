"""Read ZIP-packaged web archives (WACZ) by byte range, without extracting them.

A package's ZIP central directory locates its archives and indexes, and the indexes give each
record's offset within its archive. Index entries are exposed as a DataFrame, so they can be
filtered before any record is read and a large package can be split across many tasks.
"""

import json
import posixpath
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from strongroom.filesystem import StorageDirectory
from strongroom.llm import warc, zip_directory
from strongroom.llm.archive_writer import MANIFEST_FILENAME
from strongroom.llm.batches import MEGABYTE
from strongroom.llm.zip_directory import CorruptArchiveError
from strongroom.operators.skew import salted_join
from strongroom.runtime import materialize, get_shuffle_parallelism

_INDEX_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "mime": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_ENTRIES_PER_BATCH = 10_000
_RANGE_BYTES = MEGABYTE
_TASK_BYTES = 128 * MEGABYTE
_BATCH_BYTES = 4 * MEGABYTE


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List ``package`` paths from a folder's manifest, falling back to all its ``.wacz`` files."""
    directory = StorageDirectory(spark, folder)
    if directory.has(MANIFEST_FILENAME):
        manifest_df = spark.read.parquet(f"{directory.path}/{MANIFEST_FILENAME}")
        return manifest_df.select(
            concat(lit(f"{directory.uri()}/"), "name").alias("package")
        )
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files_df.select(col("_metadata.file_path").alias("package"))


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return the ``package``, byte ``offset``, ``length``, ``url`` and ``mime`` per index entry.

    Indexes are plain or compressed CDXJ. As WACZ requires, archives must be stored in the ZIP
    file rather than deflated. A malformed package raises ``CorruptArchiveError``. Package paths
    are deduplicated, and null paths are ignored.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = chain.from_iterable(batch["package"].to_pylist() for batch in batches)
        for entries in batched(
            chain.from_iterable(map(_iter_index_entries, paths)), _ENTRIES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(entries), _INDEX_SCHEMA)

    paths_df = packages_df.select("package").dropna()
    partitioned_df = paths_df.repartition(
        get_shuffle_parallelism(packages_df.sparkSession), "package"
    ).distinct()
    return materialize(
        partitioned_df.mapInArrow(read_partition, from_arrow_schema(_INDEX_SCHEMA))
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Read each indexed record's ID, type, URL, header fields, payload, payload size and digest.

    Revisit records have no payload, so their three payload columns are null and ``refers_to`` is
    the ID of the original record (see ``resolve_revisits``). A truncated record or a digest
    mismatch raises ``CorruptArchiveError``. Empty input returns an empty DataFrame.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = chain.from_iterable(batch.to_pylist() for batch in batches)
        rows, buffered_bytes = [], 0
        for package, package_locations in groupby(locations, itemgetter("package")):
            with _open_package(package) as file:
                for location in package_locations:
                    rows.append(_read_record(file, location))
                    buffered_bytes += location["length"] + (
                        rows[-1].get("payload_bytes") or 0
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    locations_df = index_df.select("package", "offset", "length")
    total_bytes = locations_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        get_shuffle_parallelism(index_df.sparkSession), total_bytes // _TASK_BYTES
    )
    partitioned_df = locations_df.repartition(
        num_partitions, "package", floor(col("offset") / _RANGE_BYTES)
    )
    sorted_df = partitioned_df.sortWithinPartitions("package", "offset")
    return sorted_df.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Join each revisit to its original record, adding ``columns`` as the struct ``original``.

    The struct is null for other record types and for revisits with no match in ``records_df``.
    """
    records_df = materialize(records_df)
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals_df = records_df.where(~is_revisit).select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    originals_df = originals_df.dropDuplicates(["refers_to"])
    revisits_df = salted_join(
        records_df.where(is_revisit), originals_df, ["refers_to"], "left"
    )
    return records_df.where(~is_revisit).unionByName(
        revisits_df, allowMissingColumns=True
    )


def _open_package(package: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(package)
    return fs.open_input_file(path)


def _iter_index_entries(package: str) -> Iterator[dict]:
    with _open_package(package) as file:
        members = list(zip_directory.members(file))
        archives = {
            posixpath.basename(m.name): m
            for m in members
            if m.name.startswith("archive/")
        }
        indexes = [
            m for m in members if m.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
        ]
        if not indexes:
            raise CorruptArchiveError(f"{package} has no index")
        for line in chain.from_iterable(
            zip_directory.iter_lines(file, index) for index in indexes
        ):
            if line.startswith(b"!"):
                continue
            entry = json.loads(line.split(b" ", 2)[-1])
            name, offset, length = (
                entry["filename"],
                int(entry["offset"]),
                int(entry["length"]),
            )
            archive = archives.get(posixpath.basename(name))
            if not archive or archive.method != zip_directory.STORED:
                raise CorruptArchiveError(f"{package} has no stored archive {name}")
            if offset < 0 or offset + length > archive.size:
                raise CorruptArchiveError(
                    f"an index of {package} points outside {name}"
                )
            location = {
                "package": package,
                "offset": archive.offset + offset,
                "length": length,
            }
            yield location | {"url": entry.get("url"), "mime": entry.get("mime")}


def _read_record(file: pa.NativeFile, location: dict) -> dict:
    data = zip_directory.read_range(file, location["offset"], location["length"])
    fields, payload = warc.decode_record(data)
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "fields": fields,
    }
    if row["record_type"] == "revisit":
        return row
    digest = warc.payload_digest(payload)
    algorithm, _, expected = fields.get("warc-payload-digest", "").partition(":")
    if (
        algorithm == "sha1"
        and len(expected) == len(digest)
        and expected.upper() != digest
    ):
        raise CorruptArchiveError(
            f"the record at {location['offset']} of {location['package']} was altered"
        )
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }
