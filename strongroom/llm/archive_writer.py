"""Write pages as ZIP-packaged web archives (WACZ) with payload deduplication."""

import hashlib
import io
import json
import string
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    lit,
    lower,
    octet_length,
    regexp_extract,
    reverse,
    sha2,
    split,
    substring_index,
    unhex,
)

from strongroom.filesystem import StorageDirectory
from strongroom.llm import urls, warc
from strongroom.llm.batches import MEGABYTE, null_to_empty, sliced
from strongroom.llm.tables import broadcast_if_small, skew_safe_join, deduplicate_by_key
from strongroom.runtime import materialize

MANIFEST_FILENAME = "manifest.parquet"

_ARCHIVE_FILENAME = "data.warc.gz"
# The index is sorted in memory, so roll over to a new package when it reaches this size.
_INDEX_BYTES = 32 * MEGABYTE


def write_archives(
    pages_df: DataFrame,
    folder: str,
    *,
    least_revisit_bytes: int = 0,
    package_bytes: int = 1024 * MEGABYTE,
    captured_at: datetime | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one record per page, and return the ``package`` paths with their ``n_records``.

    Payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the lowest integer
    ``key`` becomes a response record and the rest become revisit records. Tasks write directly to
    ``folder``, which can be on any file system accessible to both Spark and PyArrow. Each task
    attempt uses unique filenames. Only packages from successful attempts are returned and appended
    to the manifest, so orphaned files from a lost executor are never read.

    Null HTML is written as an empty payload, and payloads are never truncated. A missing URL
    defaults to ``urn:page:<key>``. Rows with a null key are dropped, and for duplicate keys the
    row whose HTML sorts last is kept. Other columns are ignored. Empty input writes no packages.
    """
    output_dir = StorageDirectory(pages_df.sparkSession, folder)
    output_dir.create()
    output_uri = output_dir.uri()
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in sliced(batches))
        records = (_build_record(page, capture_time) for page in rows)
        for first_record in records:
            package = f"{output_uri}/pages-{uuid.uuid4().hex}.wacz"
            record_count = _write_package(
                package, chain([first_record], records), package_bytes
            )
            yield pa.record_batch({"package": [package], "n_records": [record_count]})

    df = pages_df.select(col(key).cast("long"), null_to_empty(html), url).toDF(
        "id", "text", "url"
    )
    df = deduplicate_by_key(df, "id")
    revisits_df = broadcast_if_small(
        materialize(_find_revisits(df, least_revisit_bytes))
    )
    records_df = df.join(revisits_df, "id", "left").withColumn(
        "sort_key", _surt_key(col("url"))
    )
    packages_df = materialize(
        records_df.mapInArrow(write_partition, "package string, n_records long")
    )
    manifest_df = packages_df.select(
        substring_index("package", "/", -1).alias("name"), "n_records"
    )
    manifest_df.write.mode("append").parquet(f"{output_dir.path}/{MANIFEST_FILENAME}")
    return packages_df


def _find_revisits(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(id, original)`` for pages that duplicate the payload of a page with a lower ID."""
    eligible_df = pages_df.where(octet_length("text") >= min_bytes)
    digests_df = materialize(
        eligible_df.select("id", unhex(sha2("text", 256)).alias("digest"))
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.min("id").alias("original"), count("*").alias("n")
    )
    duplicates_df = skew_safe_join(
        digests_df, materialize(originals_df.where("n > 1")), ["digest"]
    )
    return duplicates_df.where("id > original").select("id", "original")


def _surt_key(url: Column) -> Column:
    """Build the SURT key used to sort archive indexes, e.g. ``com,example)/path?query``."""
    reversed_host = array_join(reverse(split(urls.host(url), r"\.")), ",")
    path_and_query = regexp_extract(null_to_empty(url), r"://[^/?#]*/?([^#]*)", 1)
    return concat(reversed_host, lit(")/"), lower(path_and_query))


def _build_record(page: dict, capture_time: datetime) -> tuple[bytes, str, dict]:
    """Build a page's compressed WARC record, index sort key and index entry."""
    payload = page["text"].encode()
    is_revisit = page["original"] is not None
    target_uri = quote(page["url"] or f"urn:page:{page['id']}", safe=string.punctuation)
    digest = f"sha1:{warc.payload_digest(payload)}"
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["id"], capture_time),
        "WARC-Date": f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": digest,
        warc.PAGE_ID_FIELD: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        original_id = _record_id(page["original"], capture_time)
        fields |= {"WARC-Profile": warc.REVISIT_PROFILE, "WARC-Refers-To": original_id}
    mime = warc.REVISIT_MIME if is_revisit else "text/html"
    return (
        warc.encode_record(
            fields, http_headers if is_revisit else http_headers + payload
        ),
        f"{quote(page['sort_key'], safe=string.punctuation)} {capture_time:%Y%m%d%H%M%S}",
        {"url": target_uri, "mime": mime, "status": "200", "digest": digest},
    )


def _record_id(page_id: int, capture_time: datetime) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}@{capture_time.isoformat()}').urn}>"


def _write_package(
    package: str, records: Iterator[tuple[bytes, str, dict]], target_bytes: int
) -> int:
    """Write records until the archive or index reaches its size limit, and return the count."""
    fs, path = FileSystem.from_uri(package)
    index_lines = []
    archive_size = 0
    index_size = 0
    checksum = hashlib.sha256()
    with (
        fs.open_output_stream(path, compression=None) as stream,
        io.BufferedWriter(stream, MEGABYTE) as output,
        zipfile.ZipFile(output, "w") as zip_file,
    ):
        # Store the archive without deflating it so its records can be read by byte range.
        with zip_file.open(
            f"archive/{_ARCHIVE_FILENAME}", "w", force_zip64=True
        ) as archive:
            for data, sort_key, entry in records:
                location = {
                    "filename": _ARCHIVE_FILENAME,
                    "offset": archive_size,
                    "length": len(data),
                }
                index_lines.append(
                    f"{sort_key} {json.dumps(entry | location)}\n".encode()
                )
                archive.write(data)
                checksum.update(data)
                archive_size, index_size = archive_size + len(data), index_size + len(
                    index_lines[-1]
                )
                if archive_size >= target_bytes or index_size >= _INDEX_BYTES:
                    break
        index = b"".join(sorted(index_lines))
        zip_file.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED)
        resources = [
            _build_resource_entry(
                f"archive/{_ARCHIVE_FILENAME}", checksum.hexdigest(), archive_size
            ),
            _build_resource_entry(
                "indexes/index.cdxj", hashlib.sha256(index).hexdigest(), len(index)
            ),
        ]
        metadata = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        zip_file.writestr("datapackage.json", json.dumps(metadata))
    return len(index_lines)


def _build_resource_entry(path: str, sha256: str, size: int) -> dict:
    return {
        "name": path.split("/")[-1],
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }
