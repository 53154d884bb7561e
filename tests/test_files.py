import gzip
import os
from datetime import UTC, date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from strongroom.sources.files import LandingTable, land_folder
from strongroom.sources.line_formats import csv_lines, json_lines
from strongroom.streaming.landing import stream_files
from strongroom.streaming.sink import StoreSink
from tests.support import assert_rows_equal, day, settings, table

JSON_LANDING_TABLE = LandingTable("landed", "SHOP", json_lines())

# Synthetic test data: maps each line to its parsed record or quarantine reason.
CSV_LINES = {
    "1, a ,2.50,2024-02-29": (1, " a ", Decimal(3), date(2024, 2, 29)),
    '"-2","x,""y""\\",-2.50,': (-2, 'x,"y"\\', Decimal(-3), None),
    ',"","",': (None, None, None, None),
    '007,"""",.4,': (7, '"', Decimal(0), None),
    '3,"\uffff",,': (3, "\uffff", None, None),
    "": "empty_line",
    "KEY,NOTE,PRICE,DAY": "bad_value:key",
    "export interrupted": "wrong_field_count",
    "1,a,1,2024-01-01,": "wrong_field_count",
    '1,"open,1,2024-01-01': "bad_quoting",
    '1,5" pipe,1,2024-01-01': "bad_quoting",
    '1,"a"b,1,2024-01-01': "bad_quoting",
    " 1,a,1,": "bad_value:key",
    "1.0,a,1,": "bad_value:key",
    "9223372036854775808,a,1,": "bad_value:key",
    '1,a,"1,000",': "bad_value:price",
    "1,a,1e3,": "bad_value:price",
    "1,a,1,2023-02-29": "bad_value:day",
    "1,a,1,2024-3-1": "bad_value:day",
}


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box"
    folder.mkdir()
    return folder


def deliver(path, text, arrival=1):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    mtime = day(arrival).replace(tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))


def ingest_files(store, inbox, landing_table=JSON_LANDING_TABLE, arrivals=None):
    with store.run() as run:
        land_folder(run, str(inbox), landing_table, arrivals)
    return store.read(landing_table.name)


def test_every_csv_line_is_ingested_or_quarantined(store, inbox):
    schema = StructType.fromDDL(
        "key bigint, note string, price decimal(38,0), day date"
    )
    landing_table = LandingTable("landed", "SHOP", csv_lines(schema))
    deliver(inbox / "a.csv", "\n".join(CSV_LINES))
    valid_rows, quarantined_rows = [], []
    for line_number, (line, outcome) in enumerate(CSV_LINES.items(), start=1):
        lineage = (day(1), "SHOP", "a.csv", line_number)
        if isinstance(outcome, str):
            quarantined_rows.append((line, outcome, *lineage))
        else:
            valid_rows.append((*outcome, *lineage))
    assert_rows_equal(ingest_files(store, inbox, landing_table), valid_rows)
    assert_rows_equal(store.read(landing_table.quarantine), quarantined_rows)


def test_json_lines_are_ingested_verbatim_without_line_endings(store, inbox):
    # Synthetic test data: a byte order mark, CRLF line endings and four lines that are not JSON objects.
    deliver(
        inbox / "a.json", '\ufeff{}\r\n\r\n[{}]\r\n{"a":\r\n{} x\r\n {"é":\r1} \r\n'
    )
    landing_df = ingest_files(store, inbox).select("raw_json", "file_row_seq")
    assert_rows_equal(landing_df, [("{}", 1), (' {"é":\r1} ', 6)])
    assert_rows_equal(
        store.read(JSON_LANDING_TABLE.quarantine).select("file_row_seq"),
        [(2,), (3,), (4,), (5,)],
    )


def test_each_filename_is_ingested_once(store, inbox):
    assert_rows_equal(ingest_files(store, inbox), [])
    special_char_name = "b [1]+%20é*.json"
    deliver(inbox / "a.json", "{}")
    ingest_files(store, inbox)
    deliver(inbox / "a.json", '{"changed": 1}')
    deliver(inbox / special_char_name, "{}", arrival=2)
    ingest_files(store, inbox)
    landing_df = ingest_files(store, inbox)
    assert_rows_equal(
        landing_df,
        [
            ("{}", day(1), "SHOP", "a.json", 1),
            ("{}", day(2), "SHOP", special_char_name, 1),
        ],
    )


def test_ingests_backdated_files_without_rereading_processed_files(store, inbox):
    (inbox / "old.json.gz").write_bytes(gzip.compress(b"{}"))
    ingest_files(store, inbox)
    deliver(inbox / "backdated.json", "{}", arrival=1)
    ingest_files(store, inbox)
    # Deliberately corrupt the gzip file so that rereading it would fail.
    deliver(inbox / "old.json.gz", "damaged", arrival=2)
    deliver(inbox / "new.json", "{}", arrival=3)
    filenames = [("old.json.gz",), ("backdated.json",), ("new.json",)]
    assert_rows_equal(ingest_files(store, inbox).select("filename"), filenames)


@pytest.mark.parametrize("name", ["_b.json", "march/monday/_b.json", "_resent/b.json"])
def test_rejects_data_files_spark_treats_as_hidden(store, inbox, tmp_path, name):
    deliver(inbox / "a.json", "{}")
    deliver(inbox / "_SUCCESS", "")
    assert ingest_files(store, inbox).count() == 1
    deliver(inbox / name, "{}")
    with pytest.raises(ValueError, match="underscore"):
        ingest_files(store, inbox)
    with pytest.raises(ValueError, match="underscore"):
        stream_files(
            str(inbox), JSON_LANDING_TABLE, StoreSink(store, str(tmp_path / "progress"))
        )


def test_delivery_log_overrides_modification_time(store, inbox):
    deliver(inbox / "logged.json", "{}")
    deliver(inbox / "other.json", "{}")
    log = [("logged.json", day(9)), ("logged.json", day(8.5))]
    landing_df = ingest_files(
        store, inbox, arrivals=table("filename string, delivered_at timestamp_ntz", log)
    )
    assert_rows_equal(
        landing_df.select("filename", "ldts"), [log[1], ("other.json", day(1))]
    )


def test_line_numbers_are_preserved_across_splits_part_files_and_compression(
    store, inbox
):
    lines = [f'{{"n": {n}}}' for n in range(1, 1001)]
    ingest_files(store, inbox)
    deliver(inbox / "whole.json", "\n".join(lines))
    deliver(inbox / "filename=in%20parts.json" / "part-9", "\n".join(lines[:400]))
    deliver(inbox / "filename=in%20parts.json" / "part-10", "\n".join(lines[400:]))
    (inbox / "packed.json.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    small_split_conf = {"maxPartitionBytes": "999", "openCostInBytes": "1"}
    with settings(
        {f"spark.sql.files.{name}": size for name, size in small_split_conf.items()}
    ):
        landing_df = ingest_files(store, inbox).select(
            "filename", "file_row_seq", "raw_json"
        )
    filenames = ["whole.json", "in parts.json", "packed.json.gz"]
    assert_rows_equal(
        landing_df,
        [(name, *line) for name in filenames for line in enumerate(lines, start=1)],
    )


def test_file_stream_ingests_each_file_once_across_restarts(store, inbox, tmp_path):
    def run_stream(checkpoint):
        sink = StoreSink(store, str(tmp_path / checkpoint))
        stream_files(str(inbox), JSON_LANDING_TABLE, sink).awaitTermination()

    deliver(inbox / "new.json", "{}\nplain text", arrival=30)
    run_stream("progress")
    deliver(inbox / "old.json", "\n{}", arrival=1)
    run_stream("progress")
    run_stream("lost progress")
    expected = [
        ("{}", day(30), "SHOP", "new.json", 1),
        ("{}", day(1), "SHOP", "old.json", 2),
    ]
    assert_rows_equal(store.read(JSON_LANDING_TABLE.name), expected)
    assert store.read(JSON_LANDING_TABLE.quarantine).count() == 2
