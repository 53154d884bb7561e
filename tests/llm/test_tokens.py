import base64
import hashlib
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, normalizers

from strongroom.llm import queries
from strongroom.llm.byte_bpe import SPLIT_PATTERN, ByteVocabulary, decode, encode
from strongroom.llm.queries import get_tokenizer_path
from strongroom.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_documents,
    generate_text,
)
from tests.support import assert_rows_equal, get_executed_plan, table

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(" \n\u00a0'srel1!é.,A\u0301") | st.characters(codec="utf-8")
)


def get_reference_token_counts(name, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def get_reference_encoder(name="byte_bpe_50k.tiktoken"):
    lines = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_training_vocabulary()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_reference_tokenizer(name):
    counter = TokenCounter(get_tokenizer_path(name))
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    @given(
        st.lists(
            EDGE_CASE_TEXT_STRATEGY | st.sampled_from(EDGE_CASE_TEXTS[:-2]), min_size=1
        )
    )
    @settings(deadline=None, database=None)
    def assert_matches_reference(texts):
        expected = [
            len(reference_tokenizer.encode(text, add_special_tokens=False))
            for text in texts
        ]
        assert counter.count(pa.array(texts)).to_pylist() == expected

    assert_matches_reference()


def test_count_tokens_handles_edge_case_rows_and_empty_input():
    rows = make_edge_case_rows(generate_text(1, 30_000))
    counts = get_reference_token_counts("word_bpe_49k.json", [text for _, text in rows])
    expected = [
        (key, len((text or "").encode()), count, count > 2048)
        for (key, text), count in zip(rows, counts, strict=True)
    ]
    assert_rows_equal(
        count_tokens(make_documents(rows), get_tokenizer_path("word_bpe_49k.json")),
        expected,
    )
    assert_rows_equal(
        count_tokens(make_documents([]), get_tokenizer_path("word_bpe_49k.json")), []
    )


def test_corpus_tokens_are_counted_without_shuffle(spark, corpus, texts):
    counts_df = queries.token_counts(spark, str(corpus))
    expected = zip(
        texts,
        get_reference_token_counts("word_bpe_49k.json", texts.values()),
        strict=True,
    )
    assert_rows_equal(counts_df.select("doc_id", "n_tokens"), expected)
    assert (
        "Exchange" not in get_executed_plan(counts_df)
        and get_executed_plan(counts_df).count("ArrowEvalPython") == 1
    )


def test_token_counter_rejects_unsupported_tokenizers(tmp_path):
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(str(tmp_path / "words.json"))
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(str(tmp_path / "words.json"))
    prefix_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    prefix_tokenizer.normalizer = normalizers.Prepend("#")
    prefix_tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="single words"):
        TokenCounter(str(tmp_path / "prefixing.json"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_reference_encoder(name):
    vocab = ByteVocabulary.from_file(get_tokenizer_path(name))
    reference_encoder = get_reference_encoder(name)

    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1))
    @settings(deadline=None, database=None)
    def assert_matches_reference(texts):
        assert vocab.ids(map(vocab.pattern.split, texts)).to_pylist() == list(
            map(reference_encoder, texts)
        )

    assert_matches_reference()


@given(EDGE_CASE_TEXT_STRATEGY, st.integers(1, 9), st.integers(0, 9))
@settings(max_examples=500, deadline=None, database=None)
def test_stitched_chunks_match_full_text_split(vocabulary, text, chunk_size, overlap):
    pattern = vocabulary.pattern
    chunks = [
        {
            "start": start,
            "text": text[start : start + chunk_size],
            "lengths": pattern.lengths(
                text[start : start + chunk_size + overlap]
            ).tobytes(),
        }
        for start in range(0, len(text), chunk_size)
    ]
    assert pattern.stitch(chunks) == pattern.split(text)


def test_chunked_encoding_round_trips_edge_case_rows(vocabulary):
    rows = make_edge_case_rows(generate_text(2, 30_000))
    reference_encoder = get_reference_encoder()
    encoded_df = encode(
        make_documents(rows), vocabulary, chunk_chars=50, overlap_chars=12
    )
    decoded_df = encoded_df.select(
        "doc_id", encoded_df.ids.cast("string"), decode(encoded_df.ids, vocabulary)
    )
    expected = [
        (key, str(reference_encoder(text or "")), (text or "").encode())
        for key, text in rows
    ]
    assert_rows_equal(decoded_df, expected)
    assert_rows_equal(encode(make_documents([]), vocabulary), [])


def test_decode_returns_raw_bytes_or_null(vocabulary):
    partial_emoji_ids = get_reference_encoder()("🙂")[:1]
    id_lists = [partial_emoji_ids, [], None, [64, None], [-1], [50_256]]
    decoded_df = table("ids array<int>", zip(id_lists)).select(
        decode(col("ids"), vocabulary)
    )
    assert_rows_equal(decoded_df, zip([b"\xf0\x9f", b"", None, None, None, None]))


def test_corpus_round_trip(spark, corpus, texts):
    reference_encoder = get_reference_encoder()
    expected = []
    for key, text in texts.items():
        ids = reference_encoder(text)
        digests = map(
            hashlib.sha256, [struct.pack(f"<{len(ids)}I", *ids), text.encode()]
        )
        expected.append((key, len(ids), *(digest.hexdigest() for digest in digests)))
    assert_rows_equal(queries.byte_bpe_digests(spark, str(corpus)), expected)
