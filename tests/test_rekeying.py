import hashlib

from strongroom import HashConfig, Hub, Link, Offer, Satellite, Store, load_vault
from strongroom.operators.quality import assert_tests_passed, run_data_tests
from strongroom.operators.raw_vault import get_rows_to_insert
from strongroom.plans.integrity import structure_tests
from strongroom.plans.rekeying import rekey_vault
from tests.support import (
    COLOUR_SATELLITE,
    ITEM_HUB,
    OWNER_HUB,
    OWNERSHIP_LINK,
    assert_rows_equal,
    collect_rows,
    sha1,
    staged,
)

OWNERSHIP_SATELLITE = Satellite(
    "sat_ownership", OWNERSHIP_LINK, "link_hashdiff", ("colour",)
)
TABLES = (ITEM_HUB, OWNER_HUB, OWNERSHIP_LINK, COLOUR_SATELLITE, OWNERSHIP_SATELLITE)
MISMATCHED_HASH_CONFIG = HashConfig("MD5", "||", "^^")


def run_rekey(store, source_df, tables):
    with store.run() as run:
        load_vault(run, Offer.of(source_df, tables, MISMATCHED_HASH_CONFIG))
    target_store = Store(store.spark, f"{store.root}-rekeyed")
    return target_store, rekey_vault(store.snapshot(), tables, target_store)


def test_rekeyed_vault_matches_fresh_load_and_accepts_subsequent_loads(store):
    staged_df = staged(
        (1, 7, "a", 1), (1, 8, None, 2), (2, 7, " b", 1), (3, None, "c", 1)
    )
    target_store, _ = run_rekey(store, staged_df, TABLES)
    offer = Offer.of(staged_df, TABLES)
    for table in TABLES:
        assert_rows_equal(
            target_store.read(table.name),
            collect_rows(get_rows_to_insert(offer.staged, table)),
        )
    with target_store.run() as run:
        assert all(df.isEmpty() for df in load_vault(run, offer).values())


def test_rekey_keeps_row_with_null_new_key(store):
    _, key_map_df = run_rekey(store, staged((-1, -1, "a", 1)), TABLES[:3])
    link_keys_df = key_map_df.where(key_map_df.relation == OWNERSHIP_LINK.name)
    assert_rows_equal(
        link_keys_df.select("old_hk", "new_hk"),
        [(hashlib.md5(b"-1||-1").digest(), None)],
    )


def test_link_can_reference_same_hub_twice_with_aliased_columns(store):
    container_hub = Hub(ITEM_HUB.name, "container_hk", ("owner",))
    packing_link = Link("link_packing", "packing_hk", (ITEM_HUB, container_hub))
    target_store, _ = run_rekey(
        store, staged((1, 2, "", 1), (2, None, "", 1)), [ITEM_HUB, packing_link]
    )
    link_df = target_store.read(packing_link.name).select(
        "packing_hk", "item_hk", "container_hk"
    )
    assert_rows_equal(link_df, [(sha1("1^2"), sha1(1), sha1(2))])
    assert_tests_passed(
        run_data_tests(
            structure_tests(
                {t: target_store.read(t.name) for t in (ITEM_HUB, packing_link)}
            )
        )
    )
