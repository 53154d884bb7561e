"""Vectorized tokenization and word hashing for UTF-8 text, with no Python object per word."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from strongroom.llm.ragged import RaggedArray, concat_ranges

SPACE = ord(" ")
WHITE_SPACE = " \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_normalization_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        from_chars.encode(), string.ascii_lowercase.ljust(len(from_chars)).encode()
    )


def translate_bytes(text: RaggedArray, table: bytes) -> RaggedArray:
    return RaggedArray(
        np.frombuffer(text.values.tobytes().translate(table), np.uint8), text.offsets
    )


def word_bounds(text: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each space-delimited word. Words never span rows."""
    in_word = np.concatenate([[False], text.values != SPACE, [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[text.offsets] = True
    return np.flatnonzero(is_boundary & in_word[1:]), np.flatnonzero(
        is_boundary & in_word[:-1]
    )


def word_hashes(texts: pa.Array, table: bytes) -> RaggedArray:
    """Normalize each text with ``table`` and return the 64-bit hashes of its words, in order."""
    normalized = translate_bytes(RaggedArray.of_bytes(texts), table)
    starts, ends = word_bounds(normalized)
    hashes = span_hashes(normalized.values, starts, ends - starts)
    return RaggedArray(hashes, np.searchsorted(starts, normalized.offsets))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading them in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_blocks = (
        blocks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    tail_hashes = mix64(tail_blocks + offsets.astype(np.uint64) * _GOLDEN_RATIO_64)
    hashes[long_spans] += RaggedArray.of_lengths(tail_hashes, tail_counts).sums()
    return mix64(hashes)


def pattern_hashes(words: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the words at the given ``offsets`` from each position.

    Patterns can cross text boundaries; use ``window_fits_row`` to mask those out.
    """
    hashes = np.zeros(len(words), np.uint64)
    for offset in offsets:
        shifted = words[offset:]
        hashes *= _MIX_MULTIPLIER_1
        hashes[: len(shifted)] += shifted
    return hashes


def window_fits_row(rows: RaggedArray, width: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``width`` values fits in its row."""
    mask = np.ones(len(rows.values), bool)
    tail_lengths = np.minimum(rows.lengths(), width - 1)
    mask[concat_ranges(rows.ends - tail_lengths, tail_lengths)] = False
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every output bit depends on all input bits."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def code_points(texts: Sequence[str]) -> RaggedArray:
    values = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return RaggedArray.of_lengths(
        values, np.fromiter(map(len, texts), np.int64, len(texts))
    )
