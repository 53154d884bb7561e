"""Test streaming, file ingestion and re-keying on the supplied tables against the batch definitions."""

import pytest
from pyspark.sql.functions import dayofmonth

from strongroom import Offer, Store, load_vault
from strongroom.operators.relations import with_hex_hashes
from strongroom.plans.loading import build_row_inventory
from strongroom.plans.rekeying import rekey_vault
from strongroom.queries.definitions import sql_definition
from strongroom.queries.staging import MD5_HASHING
from strongroom.sales import streams
from strongroom.sales.deliveries import CUSTOMER_LANDING, ORDER_LANDING
from strongroom.sales.feeds import LandingFeed
from strongroom.sales.schemas import INPUTS
from strongroom.sales.tables import ORDERING_CUSTOMER, RAW_ORDER_TABLES, RAW_TABLES
from strongroom.sources.files import land_folder
from strongroom.streaming.sink import StoreSink
from strongroom.streaming.vault import stream_vault
from tests.support import assert_matches_sql, assert_rows_equal, connect_duckdb


def test_streaming_results_match_batch_definitions(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    batch_feed = stream_feed = LandingFeed(spark, str(data_dir))
    landing_tables = (CUSTOMER_LANDING.name, ORDER_LANDING.name)
    for name in landing_tables:
        (tmp_path / name).mkdir()
        reader = spark.readStream.schema(INPUTS[name])
        stream_feed = stream_feed.using(**{name: reader.parquet(str(tmp_path / name))})
    vault_sink, fact_sink, count_sink = (
        StoreSink(
            Store(spark, str(tmp_path / name)), str(tmp_path / f"{name}-progress")
        )
        for name in ("vault", "facts", "counts")
    )
    streaming_tables = {
        "fct_customer_order": streams.CustomerOrders(stream_feed, fact_sink),
        "orders_by_region_tier": streams.RegionTierCounts(stream_feed, count_sink),
    }
    for date_filter in (dayofmonth("ldts") < 15, dayofmonth("ldts") >= 15):
        for name in landing_tables:
            batch_feed.table(name).where(date_filter).write.mode("append").parquet(
                str(tmp_path / name)
            )
        queries = [table.start() for table in streaming_tables.values()]
        for query in (
            stream_vault(stream_feed.offers(RAW_TABLES), vault_sink),
            *queries,
        ):
            query.awaitTermination()

    results = {name: table.read() for name, table in streaming_tables.items()}
    results["vault_rows"] = build_row_inventory(vault_sink.store.snapshot(), RAW_TABLES)
    for name, df in results.items():
        assert_matches_sql(df, sql_definition(name), data_dir)


@pytest.mark.parametrize("feed", ["customer", "order"])
def test_each_input_line_is_landed_or_quarantined_exactly_once(
    data_root, store, tmp_path, feed
):
    table = CUSTOMER_LANDING if feed == "customer" else ORDER_LANDING
    input_dir = tmp_path / "inbox"
    expected_positions = []
    input_dir.mkdir()
    for lines_table in (f"{feed}_file_lines", f"{feed}_edited_lines"):
        with connect_duckdb(data_root / "sf0.01") as connection:
            distinct_lines = connection.sql(f"FROM {lines_table}").distinct()
            files = distinct_lines.aggregate(
                "filename, list(line_text ORDER BY line_no)"
            ).fetchall()
        for filename, lines in files:
            (input_dir / filename).write_bytes(
                "".join(f"{line}\n" for line in lines).encode()
            )
            expected_positions += [(filename, index + 1) for index in range(len(lines))]
        with store.run() as run:
            land_folder(run, str(input_dir), table)
    table_names = (table.name, table.quarantine)
    landed_df, quarantined_df = (
        store.read(name).select("filename", "file_row_seq") for name in table_names
    )
    assert_rows_equal(landed_df.union(quarantined_df), expected_positions)
    assert 0 < quarantined_df.count() < landed_df.count()


def test_rekeyed_vault_matches_vault_loaded_with_target_hash_config(
    spark, data_root, store, tmp_path
):
    data_dir = data_root / "sf0.001"
    tables = (ORDERING_CUSTOMER, *RAW_ORDER_TABLES)
    with store.run() as run:
        load_vault(
            run,
            Offer.of(LandingFeed(spark, str(data_dir)).orders(), tables, MD5_HASHING),
        )
    rekeyed_store = Store(spark, str(tmp_path / "rekeyed"))
    rekey_vault(store.snapshot(), tables, rekeyed_store)
    for name in ("hub_order", "link_customer_order"):
        # The (-1, -1) row is retained, but its hash key is null with the default null placeholder.
        non_null_df = with_hex_hashes(rekeyed_store.read(name)).dropna()
        assert_matches_sql(non_null_df, sql_definition(name), data_dir)
    # Versions with the same timestamp are ordered by hash, so re-keying must preserve the original history.
    original_df, rekeyed_df = (
        vault.read("sat_order_details") for vault in (store, rekeyed_store)
    )
    staged_df = (
        LandingFeed(spark, str(data_dir)).staged_orders().select(*rekeyed_df.columns)
    )
    assert (
        rekeyed_df.count() == original_df.count()
        and rekeyed_df.subtract(staged_df).isEmpty()
    )
