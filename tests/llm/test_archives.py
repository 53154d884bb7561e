import base64
import gzip
import hashlib
import json
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from strongroom.llm import queries, zip_directory
from strongroom.llm.archive_reader import list_packages, read_index, read_records
from strongroom.llm.archive_writer import write_archives
from strongroom.llm.zip_directory import CorruptArchiveError
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, table

# Synthetic data: payloads and URLs that resemble WARC and ZIP syntax.
EDGE_CASE_PAGES = [
    (-1, None, None),
    (-2, "", ""),
    (
        -3,
        "http://a.test/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nPK\x05\x06 森\x00",
    ),
    (-4, "http://a.test/long", generate_text(1, 200_000)),
    (-5, "http://a.test/copy", "<p>same</p>"),
    (-6, "http://a.test/copy", "<p>same</p>"),
    (-7, "http://a.test/", "<p>same</p>"),
]


def make_pages(rows):
    return with_conflicting_columns(
        table("page_id long, url string, html string", rows), "text", "original"
    )


def write_third_party_package(path, payload=b"hello", method=zipfile.ZIP_STORED):
    """Write a WACZ in a third-party layout: a plain WARC, a gzipped index and a ZIP comment."""
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Payload-Digest: sha1:%s\r\n"
        % digest
    )
    record += b"Content-Length: 5\r\n\r\n%s\r\n\r\n" % payload
    entry = json.dumps(
        {"filename": "é.warc", "offset": "3", "length": str(len(record))}
    )
    index = gzip.compress(b"!meta 0 {}\n") + gzip.compress(
        f"test,a)/ 2024 {entry}".encode()
    )
    with zipfile.ZipFile(path, "w") as zip_file:
        zip_file.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
        zip_file.writestr("archive/é.warc", b"..." + record, method)
        zip_file.comment = b"PK\x05\x06" + b"not the end of a directory"
    return table("package string", [(str(path),), (str(path),), (None,)])


def test_pages_round_trip_with_deduplicated_payloads(spark, corpus, tmp_path):
    corpus_rows = [
        tuple(row.values())
        for row in pq.read_table(corpus / "pages.parquet").to_pylist()
    ]
    rows = [
        *corpus_rows,
        *EDGE_CASE_PAGES,
        *((page_id + 10_000, *rest) for page_id, *rest in corpus_rows[::7]),
    ]
    invalid_rows = [
        (None, None, "no key"),
        EDGE_CASE_PAGES[4],
        (-7, None, "<a>lesser</a>"),
    ]
    make_pages(rows + invalid_rows).write.parquet(str(tmp_path / "pages.parquet"))
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                record_type,
                first_id_by_payload.get(payload),
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    assert_rows_equal(queries.archived_pages(spark, str(tmp_path)), expected)


def test_packages_are_valid_wacz_and_preserve_payloads(spark, tmp_path, no_broadcasts):
    folder = tmp_path / "web archives"
    options = {"package_bytes": 1, "least_revisit_bytes": 1}
    packages_df = write_archives(make_pages(EDGE_CASE_PAGES), str(folder), **options)
    assert collect_rows(packages_df, "n_records") == [(1,)] * len(EDGE_CASE_PAGES)
    for path in folder.glob("*.wacz"):
        with zipfile.ZipFile(path) as zip_file:
            assert gzip.decompress(zip_file.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(zip_file.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"][7:]
                    == hashlib.sha256(zip_file.read(resource["path"])).hexdigest()
                )

    (folder / "left by a lost executor.wacz").write_bytes(b"PK")
    index_df = read_index(list_packages(spark, str(folder)))
    stored_payloads = [
        (html or "").encode()
        for page_id, _, html in EDGE_CASE_PAGES
        if page_id not in (-5, -6)
    ]
    assert_rows_equal(
        read_records(index_df).select("payload"), zip([*stored_payloads, None, None])
    )
    filtered_df = read_records(index_df.where("url = 'http://a.test/'"))
    assert_rows_equal(
        filtered_df.select("record_type", "payload"), [("response", b"<p>same</p>")]
    )


def test_empty_input_writes_no_packages(tmp_path):
    assert_rows_equal(
        read_records(read_index(write_archives(make_pages([]), str(tmp_path)))), []
    )
    assert not list(tmp_path.glob("*.wacz"))


def test_reads_third_party_zip64_package(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    explicit_packages_df = write_third_party_package(tmp_path / "wide.wacz")
    assert b"PK\x06\x06" in (tmp_path / "wide.wacz").read_bytes()
    for packages_df in (explicit_packages_df, list_packages(spark, str(tmp_path))):
        records_df = read_records(read_index(packages_df))
        assert_rows_equal(
            records_df.select("record_type", "payload"), [("resource", b"hello")]
        )


def test_corrupt_archives_raise_errors(tmp_path):
    with pytest.raises(PythonException, match="was altered"):
        read_records(
            read_index(write_third_party_package(tmp_path / "a.wacz", payload=b"jello"))
        ).collect()
    with pytest.raises(PythonException, match="no stored archive"):
        read_index(
            write_third_party_package(tmp_path / "b.wacz", method=zipfile.ZIP_DEFLATED)
        )
    archive_bytes = (tmp_path / "a.wacz").read_bytes()
    for truncated_bytes in (b"", archive_bytes[:-1], archive_bytes[40:]):
        with pytest.raises(CorruptArchiveError):
            list(zip_directory.members(pa.BufferReader(truncated_bytes)))
