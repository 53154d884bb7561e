"""Count tokens per document using a byte-pair encoding (BPE) tokenizer file."""

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from strongroom.llm.batches import (
    MEGABYTE,
    null_to_empty,
    apply_text_udf,
    iter_text_slices,
)
from strongroom.llm.merging import Merge, MergeTable, encode_junction
from strongroom.llm.ragged import RaggedArray
from strongroom.llm.words import SPACE, code_points

# BPE merges run once per distinct word in a slice, so larger slices reduce repeated work.
_SLICE_BYTES = 16 * MEGABYTE
_MERGE_BATCH_BYTES = MEGABYTE // 8
_PROBE_TEXT = " It's one  Probe,\n of 1234 words: é! " * 3
_NEVER_MATCH_PATTERN = r"[^\s\S]"
_END_OF_CYRILLIC = 0x530
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
# The last UTF-8 byte of every whitespace character; U+3000 is the highest such code point.
_IS_WHITESPACE_FINAL_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    limit: int = 2048,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each row.

    Counts match those of the ``tokenizers`` library without added BOS and EOS tokens; a special
    token that appears literally in a text counts as one. The job is a single scan with no shuffle.

    Null text is treated as empty and has no tokens. Texts are never truncated. Rows with a null
    or duplicate key get their own result, other columns are ignored, and empty input produces an
    empty result.
    """
    counter = TokenCounter(tokenizer_file)
    counts = docs.select(
        key,
        octet_length(null_to_empty(text)).cast("long").alias("n_bytes"),
        apply_text_udf(counter.count, col(text), "long", _SLICE_BYTES).alias(
            "n_tokens"
        ),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


class TokenCounter:
    """Token counter for a byte-level BPE ``tokenizer.json`` whose pre-tokens never span words.

    Each distinct word in a slice is used directly as a pre-token if it has only plain letters.
    Other words go through the tokenizer's own normalizer and pre-tokenizer. BPE merges are then
    applied in bulk over ragged arrays, and the remaining symbols are counted.
    """

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        settings = json.loads(tokenizer.to_str())
        _validate_tokenizer_settings(settings)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )

        model = settings["model"]
        byte_chars = _bytes_to_unicode()
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        char_to_byte = {char: value for value, char in enumerate(byte_chars)}
        self._byte_of_letter = np.zeros(ord(max(byte_chars)) + 1, np.uint8)
        self._byte_of_letter[[ord(char) for char in byte_chars]] = np.arange(256)
        self._inner_symbol = np.array([vocab[char] for char in byte_chars])
        self._last_symbol = np.array([vocab[char + suffix] for char in byte_chars])
        self._merges = MergeTable(
            Merge(
                vocab[a],
                vocab[b],
                vocab[a + b],
                rank,
                encode_junction(char_to_byte[a[-1]], char_to_byte[b[0]]),
            )
            for rank, (a, b) in enumerate(model["merges"])
        )
        self._dropped_spaces = len(" a") - len("".join(self._pre_tokens([" a"])))
        self._plain_word = f"^ (?:{'|'.join(self._plain_letters(byte_chars)) or _NEVER_MATCH_PATTERN})+$"

        tokenizer.no_padding()
        tokenizer.no_truncation()
        expected = len(tokenizer.encode(_PROBE_TEXT, add_special_tokens=False))
        if self.count(pa.array([_PROBE_TEXT])).to_pylist() != [expected]:
            raise ValueError(
                "this tokenizer's counts are not the sums of those of single words"
            )

    def count(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = _split_at_word_ends(RaggedArray.of_bytes(texts))
        words = words.dictionary_encode()
        distinct_words = words.dictionary
        counts = np.zeros(len(distinct_words), np.int64)
        for rows in iter_text_slices(distinct_words, _MERGE_BATCH_BYTES):
            is_plain = np.asarray(
                pc.match_substring_regex(distinct_words[rows], self._plain_word)
            )
            plain_words = pc.utf8_slice_codeunits(
                distinct_words[rows].filter(is_plain), self._dropped_spaces
            )
            counts[rows][is_plain] = self._surviving(RaggedArray.of_bytes(plain_words))
            counts[rows][~is_plain] = self._count_words(
                distinct_words[rows].filter(~is_plain)
            )
        return pa.array(
            RaggedArray(counts[words.indices.to_numpy()], text_offsets).sums()
        )

    def _count_words(self, words: pa.Array) -> np.ndarray:
        word_parts = [self._added.split(word) for word in words.to_pylist()]
        pre_tokens = [self._pre_tokens(parts) for parts in word_parts]
        chars = code_points(list(chain.from_iterable(pre_tokens)))
        merged_lengths = self._surviving(
            RaggedArray(self._byte_of_letter[chars.values], chars.offsets)
        )
        bpe_counts = RaggedArray.of_lengths(
            merged_lengths, np.fromiter(map(len, pre_tokens), int)
        ).sums()
        return bpe_counts + np.fromiter(map(len, word_parts), int) - 1

    def _surviving(self, pre_tokens: RaggedArray) -> np.ndarray:
        """Return the number of symbols in each pre-token after applying BPE merges."""
        symbols = self._inner_symbol[pre_tokens.values]
        symbols[pre_tokens.ends - 1] = self._last_symbol[
            pre_tokens.values[pre_tokens.ends - 1]
        ]
        return self._merges.apply(pre_tokens, symbols).lengths()

    def _plain_letters(self, byte_chars: list[str]) -> Iterator[str]:
        """Yield the lowercase Latin, Greek and Cyrillic letters the tokenizer leaves unchanged."""
        for letter in filter(str.islower, map(chr, range(_END_OF_CYRILLIC))):
            word = f" {letter}a{letter}"
            encoded = "".join(byte_chars[value] for value in word.encode())
            if letter.isalpha() and self._pre_tokens([word]) == [
                encoded[self._dropped_spaces :]
            ]:
                yield letter

    def _pre_tokens(self, parts: list[str]) -> list[str]:
        if self._normalizer is not None:
            parts = map(self._normalizer.normalize_str, parts)
        return [
            pre_token
            for part in parts
            for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(part)
        ]


def _split_at_word_ends(text_bytes: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return the words with each text's offset into them.

    A word ends where a space follows a non-whitespace character, or a period or comma follows a
    letter.
    """
    prev_bytes = text_bytes.values[:-1]
    next_bytes = text_bytes.values[1:]
    spaces = np.flatnonzero(next_bytes == SPACE)
    punctuation = np.flatnonzero((next_bytes == ord(".")) | (next_bytes == ord(",")))
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    is_boundary[1:][spaces] = ~_IS_WHITESPACE_FINAL_BYTE[prev_bytes[spaces]]
    is_boundary[1:][punctuation] = _IS_LETTER[prev_bytes[punctuation]]
    is_boundary[text_bytes.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return RaggedArray(text_bytes.values, bounds).to_strings(), np.searchsorted(
        bounds, text_bytes.offsets
    )


def _bytes_to_unicode() -> list[str]:
    """Return each byte's vocabulary character: Latin-1 if visible, otherwise from U+0100 upward."""
    fallback_chars = map(chr, range(256, 512))
    latin1_chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in latin1_chars
    ]


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer_json = json.dumps(settings["pre_tokenizer"])
    if model["type"] != "BPE" or '"ByteLevel"' not in pre_tokenizer_json:
        raise ValueError("only byte-level BPE tokenizers can be counted")
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported = [option for option in options if model.get(option)]
    for token in settings["added_tokens"]:
        unsupported += [
            option for option in ("single_word", "lstrip", "rstrip") if token[option]
        ]
        spans_words = any(delimiter in token["content"] for delimiter in " .,")
        if spans_words or (token["normalized"] and settings["normalizer"]):
            unsupported.append(f"added token {token['content']!r}")
    if unsupported:
        raise ValueError(f"unsupported tokenizer settings: {', '.join(unsupported)}")
