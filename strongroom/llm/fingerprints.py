"""Similarity digests built from a text's statistically improbable features.

Follows Roussev, "Data Fingerprinting with Similarity Digests" (2010), with half the window size
because web documents are short. Each byte window is ranked by the rarity of its entropy. A window
that is the rarest in enough neighbourhoods is selected as a feature, so a passage yields the same
features regardless of its position. Features are inserted into a sequence of small Bloom filters,
and two digests are compared by how many more bits their filters share than expected by chance.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from strongroom.llm.batches import MEGABYTE, apply_text_udf
from strongroom.llm.ragged import (
    RaggedArray,
    is_run_start,
    concat_ranges,
    run_offsets,
    prefix_sums,
)
from strongroom.llm.words import window_fits_row, span_hashes

WINDOW = 32
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160

_MIN_VOTES = WINDOW // 4
_BITS_PER_FEATURE = 5
_SIGNIFICANCE_STDDEVS = 3
# Entropies are fixed-point integers, so a window's value is unaffected by accumulated rounding.
_ENTROPY_SCALE = 2**16
# Typical entropy of prose in bits per byte. Windows below the minimum are padding or divider lines.
_PROSE_ENTROPY = 3.75
_MIN_ENTROPY = 1.0
_BLOCK_BYTES = MEGABYTE // 8


def fingerprint(text: Column, baseline_entropy: float = _PROSE_ENTROPY) -> Column:
    """Compute a binary similarity digest of the full text, using 256 bytes per roughly 4 KB.

    A window's rarity is the distance of its entropy from ``baseline_entropy``. The baseline is
    configured rather than estimated per corpus, so equal texts have equal digests in any table.

    Null is treated as empty. A text too short or repetitive to have features is hashed whole as a
    single feature. The digest does not depend on other rows or columns.
    """

    def compute_digests(texts: pa.Array) -> pa.Array:
        return _build_bloom_filters(
            _extract_features(RaggedArray.of_bytes(texts), baseline_entropy)
        ).to_binary()

    return apply_text_udf(compute_digests, text, "binary")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of content shared by two digests, from 0 to 1.

    The score is symmetric, 1 for equal digests, and null if either digest is null or empty.
    """

    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        left_digests = RaggedArray.of_bytes(left_batch, np.uint64)
        right_digests = RaggedArray.of_bytes(right_batch, np.uint64)
        scores = [
            _compare_fingerprints(left_digests[row], right_digests[row])
            for row in range(len(left_digests))
        ]
        return pa.array(scores, pa.float64())

    return arrow_udf(compare, "double")(left, right)


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Return the entropy of every full sliding window, in units of 2**-16 bits per byte.

    Computed incrementally, since each step changes only the outgoing and incoming bytes' counts.
    """
    counts_before, counts_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        counts_before[distance:] += is_equal
        counts_after[:-distance] += is_equal
    probs = np.arange(1, WINDOW + 1) / WINDOW
    gain = np.diff(np.rint(-probs * np.log2(probs) * _ENTROPY_SCALE), prepend=0).astype(
        np.int64
    )
    deltas = gain.take(counts_before)
    deltas[WINDOW:] -= gain.take(counts_after[:-WINDOW])
    return np.cumsum(deltas)[WINDOW - 1 :]


def _find_rarest_windows(data: np.ndarray, baseline_entropy: float) -> np.ndarray:
    """Return the first rarest window's offset in each run of ``WINDOW`` windows, or -1 if none."""
    entropies = window_entropies(data)
    rarity = np.abs(entropies - int(baseline_entropy * _ENTROPY_SCALE)) + 1
    rarity *= entropies >= int(_MIN_ENTROPY * _ENTROPY_SCALE)
    best = np.arange(len(rarity)) - (rarity << 32)
    for level in range(WINDOW.bit_length() - 1):
        best = np.minimum(best[: -(2**level)], best[2**level :])
    return np.where(
        best < 0, (best - np.arange(len(best))).astype(np.int8), np.int8(-1)
    )


def _extract_features(text: RaggedArray, baseline_entropy: float) -> RaggedArray:
    """Return each text's deduplicated feature hashes, in order of first occurrence."""
    span_bytes = 2 * WINDOW - 1
    fits_row = window_fits_row(text, span_bytes)
    selected = [np.zeros(0, np.int64)]
    for start in range(0, len(text.values), _BLOCK_BYTES):
        scan_start = max(0, start - WINDOW)
        stop = start + _BLOCK_BYTES
        rarest_offsets = _find_rarest_windows(
            text.values[scan_start : stop + span_bytes], baseline_entropy
        )
        span_starts = np.flatnonzero(
            (rarest_offsets >= 0) & fits_row[scan_start:][: len(rarest_offsets)]
        )
        votes = scan_start + span_starts + rarest_offsets[span_starts]
        vote_runs = RaggedArray(votes, run_offsets(is_run_start(votes)))
        candidates = votes[vote_runs.starts[vote_runs.lengths() >= _MIN_VOTES]]
        selected.append(candidates[(candidates >= start) & (candidates < stop)])
    positions = np.concatenate(selected)
    rows = np.searchsorted(text.offsets, positions, "right") - 1

    featureless_rows = np.setdiff1d(np.arange(len(text)), rows)
    lengths = np.concatenate(
        [np.full(len(positions), WINDOW), text.lengths()[featureless_rows]]
    )
    hashes = span_hashes(
        text.values, np.concatenate([positions, text.starts[featureless_rows]]), lengths
    )
    rows = np.concatenate([rows, featureless_rows])
    _, unique_indices = np.unique(hashes + rows.astype(np.uint64), return_index=True)
    unique_indices = unique_indices[np.lexsort((unique_indices, rows[unique_indices]))]
    return RaggedArray.of_lengths(
        hashes[unique_indices], np.bincount(rows[unique_indices])
    )


def _build_bloom_filters(features: RaggedArray) -> RaggedArray:
    """Build each text's Bloom filters as bytes, starting a new filter whenever one is full."""
    counts = features.lengths()
    filter_offsets = prefix_sums(-(-counts // FEATURES_PER_FILTER))
    filter_ids = (
        concat_ranges(filter_offsets[:-1] * FEATURES_PER_FILTER, counts)
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for hash_index in range(_BITS_PER_FEATURE):
        bits[filter_ids, features.values // FILTER_BITS**hash_index % FILTER_BITS] = (
            True
        )
    return RaggedArray(np.packbits(bits), filter_offsets * (FILTER_BITS // 8))


def _compare_fingerprints(left: np.ndarray, right: np.ndarray) -> float | None:
    """Return the fraction of set bits, across all filters, that are shared with the other digest.

    Only statistically significant overlaps count, and only by their excess over the overlap
    expected by chance.
    """
    if not len(left) or not len(right):
        return None
    if np.array_equal(left, right):
        return 1.0
    shorter, longer = sorted(
        (digest.reshape(-1, FILTER_BITS // 64) for digest in (left, right)), key=len
    )
    shorter_bits, longer_bits = (
        np.bitwise_count(digest).sum(1, dtype=float) for digest in (shorter, longer)
    )
    total_shared = 0.0
    longer_shared = np.zeros(len(longer))
    for bloom_filter, bit_count in zip(shorter, shorter_bits, strict=True):
        expected = bit_count * longer_bits / FILTER_BITS
        variance = (
            expected * (1 - bit_count / FILTER_BITS) * (1 - longer_bits / FILTER_BITS)
        )
        excess = np.bitwise_count(longer & bloom_filter).sum(axis=1) - expected
        excess *= excess > _SIGNIFICANCE_STDDEVS * np.sqrt(variance) + 1
        max_overlap = np.minimum(bit_count, longer_bits)
        shared = excess * max_overlap / (max_overlap - expected)
        total_shared += min(bit_count, shared.sum())
        longer_shared += shared
    total_shared += np.minimum(longer_shared, longer_bits).sum()
    return min(1.0, total_shared / (shorter_bits.sum() + longer_bits.sum()))
