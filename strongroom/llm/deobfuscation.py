"""Restore words obfuscated with leetspeak, inserted spacing or repeated characters.

The input is modelled as the output of a noisy channel. Each character adds a few arcs to a lattice:
keep it, substitute a letter it resembles, or delete it as an insertion. The Viterbi algorithm finds
the path that minimises the sum of the channel cost and the character model cost.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strongroom.llm.batches import MEGABYTE, slices, iter_text_slices
from strongroom.llm.char_model import (
    NO_CONTEXT,
    WORD_START,
    CharacterModel,
    normalize_tokens,
    mask_non_letters,
)
from strongroom.llm.ragged import RaggedArray, is_run_start, concat_ranges, run_offsets
from strongroom.llm.words import (
    SPACE,
    WHITE_SPACE,
    build_normalization_table,
    mix64,
    translate_bytes,
    word_bounds,
)

# Maps digits and symbols to the letters they commonly replace.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Channel costs, in nats.
_SYMBOL_SUBSTITUTION_COST = 1.5
_SYMBOL_LITERAL_COST = 1.0
_DOUBLE_LETTER_COST = 5.0
_LONG_RUN_COST = 0.3
_GAP_COST = 0.3
_FRAGMENT_GAP_COST = 2.5

_EPSILON = 0
_LEET_SUBSTITUTIONS = np.array(
    [
        [*map(ord, LEETSPEAK.get(chr(code), "").ljust(2, chr(_EPSILON)))]
        for code in range(128)
    ]
)
_NORMALIZATION_TABLE = build_normalization_table(WHITE_SPACE)
_FRAGMENT_BYTES = 3
_SEGMENT_CHARS = 256
_DECODE_BATCH_BYTES = MEGABYTE // 8


class _Lattice(NamedTuple):
    """The output letters and costs of each character's four arcs."""

    letters: np.ndarray
    costs: np.ndarray


def deobfuscate(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Return each text's most likely original words, lowercased and each followed by one space.

    Each distinct unit (a word or a run of short fragments) is decoded only once.
    """
    text = translate_bytes(RaggedArray.of_bytes(texts), _NORMALIZATION_TABLE)
    bounds = _unit_bounds(text)
    units = RaggedArray(text.values, bounds).to_strings().dictionary_encode()

    distinct = pc.ascii_trim_whitespace(units.dictionary)
    decoded = [
        _decode_units(distinct[rows], model)
        for rows in iter_text_slices(distinct, _DECODE_BATCH_BYTES)
    ]
    decoded = pa.concat_arrays(decoded or [distinct]).take(units.indices)
    return (
        RaggedArray.of_bytes(decoded)
        .joined(np.searchsorted(bounds, text.offsets))
        .to_strings()
    )


def _unit_bounds(text: RaggedArray) -> np.ndarray:
    starts, ends = word_bounds(text)
    is_fragment = ends - starts <= _FRAGMENT_BYTES
    is_boundary = np.zeros(len(text.values) + 1, bool)
    is_boundary[starts[1:]] = ~(is_fragment[1:] & is_fragment[:-1])
    is_boundary[text.offsets] = True

    # Also split units that exceed the decode batch size, on UTF-8 character boundaries.
    units = RaggedArray(text.values, np.flatnonzero(is_boundary))
    n_splits = (units.lengths() - 1) // _DECODE_BATCH_BYTES
    split_offsets = np.repeat(
        units.starts, n_splits
    ) + _DECODE_BATCH_BYTES * concat_ranges(np.ones_like(n_splits), n_splits)
    while (is_continuation := _is_continuation_byte(text.values[split_offsets])).any():
        split_offsets -= is_continuation
    is_boundary[split_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_continuation_byte(utf8: np.ndarray) -> np.ndarray:
    return utf8 & 0xC0 == 0x80


def _decode_units(units: pa.Array, model: CharacterModel) -> pa.Array:
    """Decode units of any length in segments, to bound the number of Viterbi steps."""
    observed = normalize_tokens(units)
    lattice = _build_lattice(observed)
    position_in_unit = concat_ranges(np.zeros(len(observed), int), observed.lengths())
    arc_counts = np.isfinite(lattice.costs).sum(axis=1)
    segments = RaggedArray(
        arc_counts, run_offsets(position_in_unit % _SEGMENT_CHARS == 0)
    )
    is_ambiguous = segments.sums() > segments.lengths()
    starts = segments.starts[is_ambiguous]
    ends = segments.ends[is_ambiguous]
    states = np.where(position_in_unit[starts] == 0, WORD_START, NO_CONTEXT)

    best_letters = lattice.letters[:, 0].copy()
    for rows in slices(ends - starts, _DECODE_BATCH_BYTES):
        for positions, letters in _viterbi(
            lattice, model, starts[rows], ends[rows], states[rows]
        ):
            best_letters[positions] = letters
    decoded = RaggedArray(best_letters, observed.offsets).where(
        best_letters != _EPSILON
    )
    decoded = decoded.where(
        (decoded.values != SPACE) | (np.roll(decoded.values, 1) != SPACE)
    )
    return _code_points_to_strings(decoded)


def _code_points_to_strings(codepoints: RaggedArray) -> pa.Array:
    text = codepoints.values.astype("<u4").tobytes().decode("utf-32-le")
    data = np.frombuffer(text.encode(), np.uint8)
    character_starts = run_offsets(~_is_continuation_byte(data))
    return RaggedArray(data, character_starts[codepoints.offsets]).to_strings()


def _build_lattice(observed: RaggedArray) -> _Lattice:
    """Build four arcs per character: the literal, two leetspeak substitutions and a deletion."""
    codepoints = observed.values
    literal = mask_non_letters(codepoints)
    substitutions = _LEET_SUBSTITUTIONS[np.where(codepoints < 128, codepoints, 0)]
    is_leet_symbol = substitutions[:, 0] != _EPSILON
    in_word = is_leet_symbol | (literal != SPACE)
    costs = [
        is_leet_symbol * _SYMBOL_LITERAL_COST,
        np.where(substitutions != _EPSILON, _SYMBOL_SUBSTITUTION_COST, np.inf),
        np.where(
            in_word,
            _repetition_costs(observed),
            _gap_costs(RaggedArray(in_word, observed.offsets)),
        ),
    ]
    letters = [literal, substitutions, np.full(len(codepoints), _EPSILON)]
    return _Lattice(np.column_stack(letters), np.column_stack(costs))


def _split_runs(rows: RaggedArray) -> RaggedArray:
    """Split rows so that each run of equal values becomes its own row."""
    is_start = is_run_start(rows.values)
    is_start[rows.starts] = True
    return RaggedArray(rows.values, run_offsets(is_start))


def _repetition_costs(observed: RaggedArray) -> np.ndarray:
    """Return deletion costs for repeats. Double letters are usually intended; longer runs are not."""
    runs = _split_runs(observed)
    costs = np.repeat(
        np.where(runs.lengths() > 2, _LONG_RUN_COST, _DOUBLE_LETTER_COST),
        runs.lengths(),
    )
    costs[runs.starts] = np.inf
    return costs


def _gap_costs(in_word: RaggedArray) -> np.ndarray:
    """Return deletion costs for gaps inside a unit.

    A gap between two single characters is the most likely to have been inserted, so it costs least.
    """
    runs = _split_runs(in_word)
    is_long = (runs.lengths() > 1).astype(int)
    costs = _GAP_COST + _FRAGMENT_GAP_COST * (
        np.roll(is_long, 1) + np.roll(is_long, -1)
    )
    first_runs = np.searchsorted(runs.offsets, in_word.starts)
    costs[first_runs] = costs[first_runs - 1] = np.inf
    return np.repeat(costs, runs.lengths())


def _viterbi(
    lattice: _Lattice,
    model: CharacterModel,
    positions: np.ndarray,
    ends: np.ndarray,
    states: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run Viterbi vectorised across segments, yielding the best paths' positions and letters."""
    costs = np.zeros(len(positions))
    active = np.arange(len(positions))
    steps = []
    while len(active):
        parents, arcs = np.nonzero(np.isfinite(lattice.costs[positions[active]]))
        parents = active[parents]
        positions = positions[parents]
        ends = ends[parents]
        states = states[parents]
        letters = lattice.letters[positions, arcs]
        costs = costs[parents] + lattice.costs[positions, arcs]
        emitting = np.flatnonzero(letters != _EPSILON)
        states[emitting], model_costs = model.step(states[emitting], letters[emitting])
        costs[emitting] += model_costs

        # Merge a segment's paths when they share a state, and merge all of them at its end.
        is_last = positions + 1 == ends
        states[is_last] = NO_CONTEXT
        best = _argmin_by_group(mix64(states).view(np.int64) + ends, costs)
        steps.append(
            (
                positions[best],
                letters[best],
                parents[best],
                np.flatnonzero(is_last[best]),
            )
        )
        positions = positions[best] + 1
        ends = ends[best]
        states = states[best]
        costs = costs[best]
        active = np.flatnonzero(~is_last[best])

    for positions, letters, parents, finished in reversed(steps):
        active = np.concatenate([active, finished])
        yield positions[active], letters[active]
        active = parents[active]


def _argmin_by_group(groups: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the sorted indices of each group's minimum cost, breaking ties by lowest index."""
    order = np.argsort(groups)
    bounds = run_offsets(is_run_start(groups[order]))
    min_costs = np.repeat(
        np.minimum.reduceat(costs[order], bounds[:-1]), np.diff(bounds)
    )
    min_indices = np.where(costs[order] == min_costs, order, len(order))
    return np.sort(np.minimum.reduceat(min_indices, bounds[:-1]))
