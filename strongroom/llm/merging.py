"""Vectorized byte-pair encoding (BPE) merges over batches of sequences."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd

from strongroom.llm.ragged import RaggedArray, is_run_start, run_offsets

_NO_MERGE = np.iinfo(np.int32).max


class Merge(NamedTuple):
    """A rule merging ``left`` and ``right``; ``junction`` encodes the two boundary bytes."""

    left: int
    right: int
    merged: int
    rank: int
    junction: int


def encode_junction(
    left_byte: int | np.ndarray, right_byte: int | np.ndarray
) -> int | np.ndarray:
    return left_byte * 256 + right_byte


class MergeTable:
    """A vocabulary's merge rules, applied in rank order to all rows of a ragged array at once.

    In each iteration, every sequence merges all occurrences of its lowest-ranked pair, resolving
    overlaps left to right. This is equivalent to merging one pair at a time, because training ranks
    the merge that creates a symbol before any merge that uses it.
    """

    def __init__(self, merges: Iterable[Merge]) -> None:
        columns = np.array(list(merges), np.int64).reshape(-1, len(Merge._fields))
        left, right, merged, ranks, junctions = columns.T
        self._pairs = pd.Index(left << 32 | right)
        # Unknown pairs get index -1, which selects the trailing _NO_MERGE sentinel.
        self._ranks = np.append(ranks, _NO_MERGE).astype(np.int32)
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._merged[ranks] = merged
        self._bridged = np.bincount(junctions, minlength=256 * 256) > 0

    def apply(self, pieces: RaggedArray, symbols: np.ndarray) -> RaggedArray:
        """Return the merged symbols of each row of ``pieces``, given each byte's initial symbol."""
        output = np.full(len(symbols), -1, np.int32)
        symbols, positions = symbols.astype(np.int32), np.arange(len(symbols))
        is_start = self._sequence_starts(pieces)
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        stale_idx = positions
        while len(symbols):
            stale_idx = stale_idx[~np.append(is_start, True)[stale_idx + 1]]
            ranks[stale_idx] = self._rank(symbols[stale_idx], symbols[stale_idx + 1])
            offsets = run_offsets(is_start)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )

            done = min_ranks == _NO_MERGE
            output[positions[done]] = symbols[done]
            merge_idx = _drop_overlapping_positions(
                np.flatnonzero((ranks == min_ranks) & ~done)
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx] = _NO_MERGE

            done[merge_idx + 1] = True
            active_idx = np.flatnonzero(~done)
            symbols = symbols[active_idx]
            positions = positions[active_idx]
            is_start = is_start[active_idx]
            ranks = ranks[active_idx]
            merge_idx = np.searchsorted(active_idx, merge_idx)
            stale_idx = np.concatenate([merge_idx, merge_idx[~is_start[merge_idx]] - 1])
        return RaggedArray(output, pieces.offsets).where(output >= 0)

    def _sequence_starts(self, pieces: RaggedArray) -> np.ndarray:
        """Mark sequence starts, also splitting at unmergeable bytes to keep long pieces cheap."""
        data = pieces.values.astype(np.int32)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = ~self._bridged[encode_junction(data[:-1], data[1:])]
        is_start[pieces.offsets] = True
        return is_start[:-1]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left.astype(np.int64) << 32 | right)]


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. of each run of consecutive positions (e.g. a repeated letter)."""
    is_start = is_run_start(positions - np.arange(len(positions)))
    run_starts = np.maximum.accumulate(np.where(is_start, positions, 0))
    return positions[(positions - run_starts) % 2 == 0]
