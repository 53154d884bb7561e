"""A character n-gram language model, trained on a corpus's words, for scoring spellings."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strongroom.llm.batches import MEGABYTE, sliced, iter_text_slices
from strongroom.llm.ragged import RaggedArray
from strongroom.llm.words import SPACE, code_points, mix64

# A state packs the last four letters of the current word, space-padded, at 15 bits each.
_CONTEXT_LENGTH = 4
_LETTER_BITS = 15
WORD_START = sum(SPACE << _LETTER_BITS * i for i in range(_CONTEXT_LENGTH))
NO_CONTEXT = 0

_BUCKET_BITS = 21
_UNSEEN_LETTER_PROB = 1 / 256
_BACKOFF_WEIGHT = 8.0
_LETTER_PATTERN = regex.compile(r"[\p{L}\p{M}]")


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram counts up to order 5, hashed into a fixed-size table.

    Each order is smoothed towards the next lower order. A space marks the end of a word.
    """

    counts: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text") -> Self:
        """Fit the model by counting n-grams in every word of every text. Null texts are ignored."""

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = np.zeros(2**_BUCKET_BITS, np.int64)
            for batch in sliced(batches, 8 * MEGABYTE):
                all_tokens = pc.ascii_split_whitespace(batch["text"]).flatten()
                tokens, token_counts = all_tokens.value_counts().flatten()
                for rows in iter_text_slices(tokens, MEGABYTE // 4):
                    _update_ngram_counts(
                        table, tokens[rows], token_counts[rows].to_numpy()
                    )
            buckets = np.flatnonzero(table)
            yield pa.record_batch({"cell": buckets, "count": table[buckets]})

        partial_counts = docs.select(col(text).alias("text")).mapInArrow(
            count_ngrams, "cell long, count long"
        )
        totals = partial_counts.groupBy("cell").sum("count").toArrow()
        counts = np.zeros(2**_BUCKET_BITS, np.float32)
        counts[totals[0].to_numpy()] = totals[1].to_numpy()
        return cls(counts)

    def step(
        self, states: np.ndarray, letters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and each letter's cost in nats. Repeated spaces have zero cost."""
        prob = np.float32(_UNSEEN_LETTER_PROB)
        for context_buckets, ngram_buckets in _iter_ngram_buckets(states, letters):
            context_counts = self.counts[context_buckets]
            ngram_counts = np.minimum(self.counts[ngram_buckets], context_counts)
            prob = (ngram_counts + _BACKOFF_WEIGHT * prob) / (
                context_counts + _BACKOFF_WEIGHT
            )
        return _advance_states(states, letters), -np.log(prob) * ~_is_repeated_space(
            states, letters
        )


def normalize_tokens(tokens: pa.Array) -> RaggedArray:
    """Return the code points of each token in lowercase NFKC form, with a trailing space."""
    normalized = pc.utf8_lower(pc.utf8_normalize(tokens.cast(pa.string()), "NFKC"))
    codepoints = code_points(
        pc.binary_join_element_wise(normalized, "", " ").to_pylist()
    )
    return RaggedArray(codepoints.values.astype(np.int64), codepoints.offsets)


def mask_non_letters(codepoints: np.ndarray) -> np.ndarray:
    """Replace every code point that is not a Unicode letter or mark with a space."""
    counts = np.bincount(codepoints)
    lookup = np.full(len(counts), SPACE)
    letters = [
        code
        for code in np.flatnonzero(counts).tolist()
        if _LETTER_PATTERN.match(chr(code))
    ]
    lookup[letters] = letters
    return lookup[codepoints]


def _update_ngram_counts(
    table: np.ndarray, tokens: pa.Array, token_counts: np.ndarray
) -> None:
    normalized = normalize_tokens(tokens)
    letters = mask_non_letters(normalized.values)
    states = np.full(len(letters), WORD_START)
    for _ in range(_CONTEXT_LENGTH):
        states[1:] = _advance_states(states, letters)[:-1]
    weights = np.repeat(token_counts, normalized.lengths()) * ~_is_repeated_space(
        states, letters
    )
    for context_buckets, ngram_buckets in _iter_ngram_buckets(states, letters):
        np.add.at(table, context_buckets, weights)
        np.add.at(table, ngram_buckets, weights)


def _advance_states(states: np.ndarray, letters: np.ndarray) -> np.ndarray:
    next_states = _truncate_context(
        states, _CONTEXT_LENGTH - 1
    ) << _LETTER_BITS | _truncate_context(letters, 1)
    return np.where(letters == SPACE, WORD_START, next_states)


def _is_repeated_space(states: np.ndarray, letters: np.ndarray) -> np.ndarray:
    return (states == WORD_START) & (letters == SPACE)


def _truncate_context(states: np.ndarray, length: int) -> np.ndarray:
    return states & 2 ** (_LETTER_BITS * length) - 1


def _iter_ngram_buckets(
    states: np.ndarray, letters: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets for each context and for context plus letter, shortest context first."""
    letter_hashes = (mix64(-letters) >> 64 - _BUCKET_BITS).view(np.int64)
    for length in range(_CONTEXT_LENGTH + 1):
        context_buckets = (
            mix64(_truncate_context(states, length)) >> 64 - _BUCKET_BITS
        ).view(np.int64)
        yield context_buckets, context_buckets ^ letter_hashes
