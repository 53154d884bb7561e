import random
import threading
from collections import Counter
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, make_dt_interval

from strongroom import BusinessSatellite, Offer, Satellite, Store, load_vault
from strongroom.operators.raw_vault import get_rows_to_insert
from strongroom.operators.staging import stage_for
from strongroom.sources.store import Run
from strongroom.streaming.counts import Grouping, labels_table_name, stream_link_counts
from strongroom.streaming.landing import stream_monitor
from strongroom.streaming.marts import stream_fact, stream_latest_records
from strongroom.streaming.sink import StoreSink
from strongroom.streaming.vault import (
    get_record_outcomes,
    stream_business_satellite,
    stream_vault,
)
from tests.support import (
    COLOUR_SATELLITE,
    ITEM_HUB,
    OWNER_HUB,
    OWNERSHIP_LINK,
    RECORD_SCHEMA,
    assert_rows_equal,
    day,
    collect_rows,
    sha1,
    staged,
)

FLAG_SATELLITE = Satellite("sat_flag", OWNER_HUB, "flag_hashdiff", ("colour",))
GROUPINGS = [
    Grouping(COLOUR_SATELLITE, lambda df: df, ("colour",)),
    Grouping(
        FLAG_SATELLITE, lambda df: df.withColumnRenamed("colour", "flag"), ("flag",)
    ),
]


class Inbox:
    """A streaming source that reads Parquet files from an input directory."""

    def __init__(self, spark, folder, **options):
        folder.mkdir()
        self._paths = (str(folder / str(batch_no)) for batch_no in count())
        reader = spark.readStream.schema(RECORD_SCHEMA).options(
            recursiveFileLookup=True, **options
        )
        self.stream = reader.parquet(str(folder))

    def deliver(self, *records):
        staged(*records).select(*self.stream.columns).coalesce(1).write.parquet(
            next(self._paths)
        )


@pytest.fixture
def items(spark, tmp_path):
    return Inbox(spark, tmp_path / "items")


@pytest.fixture
def owners(spark, tmp_path):
    return Inbox(spark, tmp_path / "owners")


@pytest.fixture
def sink(store, tmp_path):
    return StoreSink(store, str(tmp_path / "progress"))


def test_streaming_load_matches_batch_load(items, store, tmp_path):
    tables = [ITEM_HUB, OWNERSHIP_LINK, COLOUR_SATELLITE]
    first_batch = [(1, 7, "a", 1), (None, 7, "a", 1)]
    second_batch = [(1, 8, "A", 2), (1, 7, "b", 3)]
    sink = StoreSink(store, str(tmp_path / "progress"), interval="100 milliseconds")
    query = stream_vault([Offer.of(items.stream, tables)], sink)
    try:
        for records in (first_batch, second_batch, second_batch):
            items.deliver(*records)
            query.processAllAvailable()
    finally:
        query.stop()
    for table in tables:
        assert_rows_equal(
            store.read(table.name),
            collect_rows(
                get_rows_to_insert(staged(*first_batch, *second_batch), table)
            ),
        )


@pytest.mark.parametrize("dies_after_publishing", [False, True])
def test_micro_batch_is_applied_exactly_once_after_failure(
    items, sink, dies_after_publishing
):
    def append_batch(run, batch_df):
        run.append("copies", batch_df.select("item"), "raw")

    def append_batch_and_fail(run, batch_df):
        original_publish = run.publish

        def fail_on_publish():
            if dies_after_publishing:
                original_publish()
            raise ConnectionError("made up for the test")

        append_batch(run, batch_df)
        run.publish = fail_on_publish

    items.deliver((1, 7, "a", 1))
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        sink.start(items.stream, append_batch_and_fail).awaitTermination()
    sink.start(items.stream, append_batch).awaitTermination()
    assert_rows_equal(sink.store.read("copies"), [(1,)])


def test_store_tracks_progress_per_stream(items, owners, store, tmp_path):
    for index, source in enumerate((items, owners)):
        source.deliver((index, 7, "a", 1))
        sink = StoreSink(store, str(tmp_path / f"progress-{index}"))
        stream_vault([Offer.of(source.stream, [ITEM_HUB])], sink).awaitTermination()
    assert_rows_equal(store.read(ITEM_HUB.name).select("item"), [(0,), (1,)])


def test_late_arriving_records_are_stored_separately(items, sink):
    for records in [[(1, 7, "a", 5)], [(1, 7, "b", 4), (1, 7, "B", 4), (2, 7, "c", 1)]]:
        items.deliver(*records)
        stream_vault(
            [Offer.of(items.stream, [COLOUR_SATELLITE])], sink, keep_late=True
        ).awaitTermination()
    outcomes_df = get_record_outcomes(sink.store.snapshot(), COLOUR_SATELLITE).select(
        "outcome", "colour_hashdiff"
    )
    assert_rows_equal(
        outcomes_df, [("stored", sha1("A")), ("late", sha1("B")), ("stored", sha1("C"))]
    )


def test_business_satellite_processes_each_published_version_once(
    spark, sink, tmp_path
):
    source_store = Store(spark, str(tmp_path / "raw"))
    uppercase_satellite = BusinessSatellite(
        "loud", COLOUR_SATELLITE, lambda df: df.selectExpr("upper(colour) AS c")
    )

    def load_record(run, *record):
        load_vault(run, Offer(staged(record), [COLOUR_SATELLITE]))

    with source_store.run() as run:
        load_record(run, 1, 7, "a", 5)
    load_record(source_store.begin(), 2, 7, "never published", 6)
    stream_business_satellite(
        source_store, uppercase_satellite, sink
    ).awaitTermination()
    with source_store.run() as run:
        load_record(run, 3, 7, "b", 1)
    with source_store.run() as run:
        run.compact(COLOUR_SATELLITE.name)
    stream_business_satellite(
        source_store, uppercase_satellite, sink
    ).awaitTermination()
    assert_rows_equal(sink.store.read(uppercase_satellite.name), ["A", "B"])


def test_older_record_does_not_overwrite_newer_record(items, sink):
    stream_df = stage_for(items.stream, [COLOUR_SATELLITE])
    first_batch = [(1, 7, "a", 5), (2, 7, "b", 5)]
    second_batch = [(1, 7, "c", 4), (2, 7, None, 6)]
    for records in (first_batch, second_batch):
        items.deliver(*records, (None, 7, "keyless", 9))
        stream_latest_records(
            stream_df, COLOUR_SATELLITE, "newest", sink
        ).awaitTermination()
    assert_rows_equal(
        sink.store.read("newest").select("item", "colour"), [(1, "a"), (2, None)]
    )


def test_fact_row_is_buffered_until_owner_arrives_and_emitted_once(items, owners, sink):
    offers = [
        Offer.of(items.stream, [ITEM_HUB, OWNERSHIP_LINK]),
        Offer.of(owners.stream, [OWNER_HUB]),
    ]
    batches = [
        (items, [(1, 7, "", 1), (2, 8, "", 1)]),
        (owners, [(0, 7, "", 2)]),
        (items, [(1, 7, "", 3), (3, 7, "", 3)]),
        (owners, [(0, 7, "", 4)]),
    ]
    for source, records in batches:
        source.deliver(*records)
        stream_fact(offers, OWNERSHIP_LINK, "fact", sink).awaitTermination()
    fact_df = sink.store.read("fact", with_run_no=True)
    assert_rows_equal(fact_df, [(1, 7, day(1), "SHOP", 2), (3, 7, day(3), "SHOP", 3)])
    assert_rows_equal(sink.store.read("fact_waiting").select("item_hk"), [(sha1(2),)])


def test_state_stays_bounded_over_twenty_micro_batches(spark, tmp_path):
    """Item n links to owner n + 1, which arrives one batch later. Owner 1's flag changes in every batch."""
    source = Inbox(spark, tmp_path / "records", maxFilesPerTrigger=1)
    for n in range(1, 21):
        flags = [(None, n, "x", n), (None, 1, str(n), n + 0.5)]
        source.deliver((n, n + 1, "r", n), (n, 1, "r", n), *flags)
    items_df, owners_df = (
        source.stream.where(f"item IS {null_check}")
        for null_check in ("NOT NULL", "NULL")
    )
    fact_sink, count_sink = (
        StoreSink(
            Store(spark, str(tmp_path / name)), str(tmp_path / f"{name}-progress")
        )
        for name in ("facts", "counts")
    )
    fact_offers = [
        Offer.of(items_df, [ITEM_HUB, OWNERSHIP_LINK]),
        Offer.of(owners_df, [OWNER_HUB]),
    ]
    count_offers = [
        Offer.of(items_df, [OWNERSHIP_LINK, COLOUR_SATELLITE]),
        Offer.of(owners_df, [FLAG_SATELLITE]),
    ]
    queries = [
        stream_fact(fact_offers, OWNERSHIP_LINK, "fact", fact_sink),
        stream_link_counts(
            count_offers, OWNERSHIP_LINK, GROUPINGS, "report", count_sink
        ),
    ]
    for query in queries:
        query.awaitTermination()

    assert fact_sink.store.snapshot().run_no == count_sink.store.snapshot().run_no == 20
    expected_pairs = [
        (n, owner) for n in range(1, 21) for owner in (1, n + 1) if owner <= 20
    ]
    assert_rows_equal(
        fact_sink.store.read("fact").select("item", "owner"), expected_pairs
    )
    assert_rows_equal(
        fact_sink.store.read("fact_waiting").select("owner_hk"), [(sha1(21),)]
    )
    flags = count_sink.store.read(labels_table_name("report", GROUPINGS[1]))
    assert_rows_equal(
        flags, [(sha1(1), "20", 1), *((sha1(owner), "x", 1) for owner in range(2, 21))]
    )
    assert_rows_equal(
        count_sink.store.read("report"), [("r", "20", 20), ("r", "x", 19)]
    )


def test_counts_match_full_recompute_after_each_batch(items, owners, sink):
    offers = [
        Offer.of(items.stream, [OWNERSHIP_LINK, COLOUR_SATELLITE]),
        Offer.of(owners.stream, [FLAG_SATELLITE]),
    ]
    rng, links, colours, flags = random.Random(3), set(), {}, {}
    for batch_no in range(1, 5):
        colour_updates = {
            item: rng.choice(["r", "g", None]) for item in rng.sample(range(8), 4)
        }
        flag_updates = {
            owner: rng.choice(["x", "y", None]) for owner in rng.sample(range(4), 2)
        }
        batch_links = {(item, rng.randrange(5)) for item in colour_updates}
        items.deliver(
            *(
                (item, owner, colour_updates[item], batch_no)
                for item, owner in batch_links
            )
        )
        owners.deliver(
            *((0, owner, flag, batch_no) for owner, flag in flag_updates.items())
        )
        stream_link_counts(
            offers, OWNERSHIP_LINK, GROUPINGS, "report", sink
        ).awaitTermination()

        links, colours, flags = (
            links | batch_links,
            colours | colour_updates,
            flags | flag_updates,
        )
        expected_counts = Counter(
            (colours[item], flags[owner]) for item, owner in links if owner in flags
        )
        assert_rows_equal(
            sink.store.read("report"),
            [(*labels, n) for labels, n in expected_counts.items()],
        )


@pytest.fixture
def loaded_sink(sink):
    """Return a sink whose store is batch-loaded with 300 red items for owner 7 and one for missing owner 8."""
    items_df = staged(*((item, 7, "red", 1) for item in range(300)), (300, 8, "red", 1))
    owners_df = staged((0, 7, "x", 1))
    with sink.store.run() as run:
        load_vault(
            run,
            Offer(items_df, [ITEM_HUB, OWNERSHIP_LINK, COLOUR_SATELLITE]),
            Offer.of(owners_df, [OWNER_HUB, FLAG_SATELLITE]),
        )
    return sink


def test_fact_stream_bootstraps_from_batch_loaded_vault(
    items, owners, loaded_sink, as_if_large
):
    offers = [
        Offer.of(items.stream, [ITEM_HUB, OWNERSHIP_LINK]),
        Offer.of(owners.stream, [OWNER_HUB]),
    ]
    for owner in (9, 8):
        owners.deliver((0, owner, "y", 2))
        stream_fact(offers, OWNERSHIP_LINK, "fact", loaded_sink).awaitTermination()
    assert_rows_equal(
        loaded_sink.store.read("fact").groupBy("owner").count(), [(7, 300), (8, 1)]
    )


def test_count_stream_bootstraps_from_batch_loaded_vault(
    items, owners, loaded_sink, as_if_large
):
    offers = [
        Offer.of(items.stream, [OWNERSHIP_LINK, COLOUR_SATELLITE]),
        Offer.of(owners.stream, [FLAG_SATELLITE]),
    ]
    for owner, flag in [(8, "y"), (7, "z")]:
        items.deliver((owner, 7, "blue", 2))
        owners.deliver((0, owner, flag, 2))
        stream_link_counts(
            offers, OWNERSHIP_LINK, GROUPINGS, "report", loaded_sink
        ).awaitTermination()
    expected = [("red", "z", 298), ("blue", "z", 2), ("red", "y", 1)]
    assert_rows_equal(loaded_sink.store.read("report"), expected)


def test_count_upsert_is_not_blocked_by_label_upserts(items, owners, sink, monkeypatch):
    original_upsert = Run.upsert
    report_written = threading.Event()

    def upsert_labels_last(run, name, *args):
        if name in (labels_table_name("report", grouping) for grouping in GROUPINGS):
            assert report_written.wait(60)
        original_upsert(run, name, *args)
        if name == "report":
            report_written.set()

    monkeypatch.setattr(Run, "upsert", upsert_labels_last)
    offers = [
        Offer.of(items.stream, [OWNERSHIP_LINK, COLOUR_SATELLITE]),
        Offer.of(owners.stream, [FLAG_SATELLITE]),
    ]
    items.deliver((1, 7, "red", 1))
    owners.deliver((0, 7, "x", 1))
    stream_link_counts(
        offers, OWNERSHIP_LINK, GROUPINGS, "report", sink
    ).awaitTermination()
    assert_rows_equal(sink.store.read("report"), [("red", "x", 1)])
    assert_rows_equal(
        sink.store.read(labels_table_name("report", GROUPINGS[0])),
        [(sha1(1), "red", 1)],
    )


def test_monitor_counts_late_rows_in_their_original_hourly_window(items, sink):
    delay = make_dt_interval(mins=col("owner").cast("int"))
    stream_df = items.stream.withColumn("visible_at", col("load_datetime") + delay)
    feeds = {"items": (stream_df, "item")}
    for records in [[(1, 60, "", 1.01), (2, 0, "", 20)], [(None, 61, "", 1)]]:
        items.deliver(*records)
        stream_monitor(feeds, "monitor", sink).awaitTermination()
    counts_df = sink.store.read("monitor").drop("feed", "rsrc")
    assert_rows_equal(
        counts_df, [(day(1), 2, 1, 1, day(1.01)), (day(20), 1, 0, 0, day(20))]
    )
