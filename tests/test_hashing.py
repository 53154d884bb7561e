import hashlib
from datetime import date
from decimal import Decimal

import pytest

from strongroom import HashConfig, Link
from strongroom.operators.relations import with_hex_hashes
from strongroom.operators.staging import stage, stage_for
from tests.support import ITEM_HUB, OWNER_HUB, collect_rows, sha1, table


def compute_hashes(schema, rows, **options):
    return [
        value for (value,) in collect_rows(stage(table(schema, rows), **options), "h")
    ]


def test_hash_key_ignores_only_case_and_surrounding_spaces():
    normalized_by_input = {
        " abc ": "ABC",
        "a b": "A B",
        "\tabc": "\tABC",
        "abc\xa0": "ABC\xa0",
        "maß": "MASS",
    }
    keys = compute_hashes(
        "v string", [(text,) for text in normalized_by_input], keys={"h": ["v"]}
    )
    assert keys == [sha1(text) for text in normalized_by_input.values()]


def test_missing_key_is_null_but_placeholder_is_hashed():
    keys = compute_hashes(
        "v string", [(None,), ("",), ("  ",), ("-1",)], keys={"h": ["v"]}
    )
    assert keys == [None, None, None, sha1("-1")]


def test_number_and_equivalent_string_have_same_hash_key():
    assert compute_hashes("v bigint", [(1,)], keys={"h": ["v"]}) == [sha1("1")]
    assert compute_hashes("v string", [(" 1 ",)], keys={"h": ["v"]}) == [sha1("1")]


def test_composite_key_keeps_declared_order_and_is_null_when_all_parts_are_missing():
    pairs = [(23, 1), (3, 12), (None, 1), (-1, 1), (None, None), (-1, -1), (None, -1)]
    keys = compute_hashes("a bigint, b bigint", pairs, keys={"h": ["b", "a"]})
    assert keys == [
        sha1("1^23"),
        sha1("12^3"),
        sha1("1^-1"),
        sha1("1^-1"),
        None,
        None,
        None,
    ]


def test_hashdiff_sorts_columns_and_is_never_null():
    rows = [(" x", Decimal("0.50"), date(2001, 2, 3)), (None, None, None)]
    payload = {"h": ["Text", "price", "day"]}
    hashdiffs = compute_hashes(
        "Text string, price decimal(12,2), day date", rows, hashdiffs=payload
    )
    assert hashdiffs == [sha1("2001-02-03^0.50^X"), sha1("-1^-1^-1")]
    assert compute_hashes("v string", [(None,)], hashdiffs={"h": ["v"]}) == [sha1("-1")]


def test_delimiter_is_not_escaped():
    rows = [("A^B", "C"), ("A", "B^C")]
    assert (
        compute_hashes("a string, b string", rows, hashdiffs={"h": ["a", "b"]})
        == [sha1("A^B^C")] * 2
    )


def test_hash_config_overrides_algorithm_delimiter_and_null_placeholder():
    config = HashConfig("md5", "||", "^^")
    pairs = [(-1, -1), (1, None), (None, None)]
    keys = compute_hashes("a int, b int", pairs, keys={"h": ["a", "b"]}, config=config)
    assert keys == [
        hashlib.md5(b"-1||-1").digest(),
        hashlib.md5(b"1||^^").digest(),
        None,
    ]


def test_rejects_unknown_algorithm():
    with pytest.raises(ValueError, match="crc32"):
        HashConfig(algorithm="crc32")


@pytest.mark.parametrize("data_type", ["double", "float", "timestamp", "array<int>"])
def test_rejects_types_without_stable_string_representation(data_type):
    with pytest.raises(TypeError, match="no stable text form"):
        stage(table(f"v {data_type}", []), keys={"h": ["v"]})


def test_link_hash_key_respects_key_order():
    link = Link("link", "h", (ITEM_HUB, OWNER_HUB), key_order=("owner", "item"))
    staged_df = with_hex_hashes(
        stage_for(table("item int, owner int", [(1, 2)]), [link])
    )
    assert collect_rows(staged_df, "h", "item_hk") == [
        (sha1("2^1").hex(), sha1(1).hex())
    ]
    with pytest.raises(ValueError, match="key_order"):
        Link("link", "h", (ITEM_HUB, OWNER_HUB), key_order=("owner",))
