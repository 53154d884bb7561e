"""Compute word shingles and count those that are exclusive to each document."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from strongroom.llm.batches import MEGABYTE, apply_text_udf, sliced, iter_text_slices
from strongroom.llm.ragged import RaggedArray, is_run_start, run_offsets
from strongroom.llm.words import (
    WHITE_SPACE,
    window_fits_row,
    build_normalization_table,
    mix64,
    pattern_hashes,
    word_hashes,
)

_NORMALIZATION_TABLE = build_normalization_table(WHITE_SPACE)
_COMBINE_BATCH_BYTES = 4 * MEGABYTE


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``width`` words.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with at least one but fewer
    than ``width`` words produces a single shingle.
    """
    words = word_hashes(texts, _NORMALIZATION_TABLE)
    word_counts = words.lengths()
    pad_lengths = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(words.values, np.repeat(words.ends, pad_lengths), 0)
    windows = RaggedArray.of_lengths(
        pattern_hashes(padded, range(width)), word_counts + pad_lengths
    )
    shingles = windows.where(window_fits_row(windows, width))
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = is_run_start(shingles.values)
    is_first[shingles.starts[word_counts > 0]] = True
    return shingles.where(is_first)


def shingle_array(text: Column, width: int) -> Column:
    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        return RaggedArray(sets.values.view(np.int64), sets.offsets).to_lists()

    return apply_text_udf(compute_shingles, text, "array<long>")


def summarize_shingle_set(text: Column, width: int) -> Column:
    """Return the shingle set's ``size`` and its 128-bit digest, split into ``high`` and ``low``."""

    def compute_summary(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        digest_halves = [
            RaggedArray(mix64(v), sets.offsets).sums()
            for v in (sets.values, ~sets.values)
        ]
        fields = [sets.lengths(), *(half.view(np.int64) for half in digest_halves)]
        return pa.StructArray.from_arrays(fields, ["size", "high", "low"])

    return apply_text_udf(
        compute_summary, text, "struct<size: long, high: long, low: long>"
    )


def count_exclusive_shingles(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    """Count the shingles exclusive to each ``id`` as ``private``, omitting ids that have none.

    This aggregates by shingle over the whole corpus. One row per shingle would shuffle several
    times the size of the text, so shingles are packed into buckets as four-byte hashes. Hash
    collisions can only cause undercounting. Shingles are deduplicated within each input slice
    before the shuffle, so frequent shingles do not skew any bucket.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, _COMBINE_BATCH_BYTES):
            yield from _postings(batch, width, buckets)

    def compute_partial_counts(postings: pa.Table) -> pa.Table:
        ids, counts = _count_singletons_by_doc(postings)
        partial_counts = _pack_buckets(
            mix64(ids) % buckets, ids=ids, counts=counts.astype(np.uint32)
        )
        return pa.Table.from_batches([partial_counts])

    def sum_partial_counts(partial_counts: pa.Table) -> pa.Table:
        ids, inverse = np.unique(
            _unpack_column(partial_counts["ids"], np.int64), return_inverse=True
        )
        counts = np.bincount(
            inverse, _unpack_column(partial_counts["counts"], np.uint32)
        )
        return pa.table({"id": ids, "private": counts.astype(np.int64)})

    postings = texts.mapInArrow(
        emit_postings, "bucket long, codes binary, holders binary, shared binary"
    )
    partial_schema = "bucket long, ids binary, counts binary"
    partial_counts = postings.groupBy("bucket").applyInArrow(
        compute_partial_counts, partial_schema
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_partial_counts, "id long, private long"
    )


def _postings(
    batch: pa.RecordBatch, width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a batch's shingle postings, packed by bucket.

    ``codes`` holds the hashes found in exactly one text of the batch, ``holders`` their document
    ids, and ``shared`` the hashes found in several texts.
    """

    def assign_buckets(shingles: np.ndarray) -> np.ndarray:
        return (shingles >> 32) % buckets

    texts = batch["text"]
    sets = RaggedArray.stacked(
        [shingle_sets(texts[rows], width) for rows in iter_text_slices(texts)]
    )
    is_singleton = _occurs_once(sets.values)
    shared = np.sort(sets.values[~is_singleton])
    sets = sets.where(is_singleton)
    shared = shared[is_run_start(shared)]
    doc_ids = np.repeat(batch["id"].to_numpy(), sets.lengths())
    hashes = sets.values.astype(np.uint32)
    yield _pack_buckets(
        assign_buckets(sets.values), codes=hashes, holders=doc_ids, shared=None
    )
    yield _pack_buckets(
        assign_buckets(shared),
        codes=None,
        holders=None,
        shared=shared.astype(np.uint32),
    )


def _count_singletons_by_doc(postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return document ids and their counts of hashes that occur exactly once in the bucket."""
    all_hashes = pa.chunked_array(postings["codes"].chunks + postings["shared"].chunks)
    is_singleton = _occurs_once(_unpack_column(all_hashes, np.uint32))
    doc_ids = _unpack_column(postings["holders"], np.int64)
    doc_ids = doc_ids[is_singleton[: len(doc_ids)]]
    doc_ids.sort()
    offsets = run_offsets(is_run_start(doc_ids))
    return doc_ids[offsets[:-1]], np.diff(offsets)


def _occurs_once(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_first = is_run_start(values[order])
    is_singleton = np.empty(len(values), bool)
    is_singleton[order] = is_first & np.roll(is_first, -1)
    return is_singleton


def _pack_buckets(
    bucket_ids: np.ndarray, **columns: np.ndarray | None
) -> pa.RecordBatch:
    """Pack each column into bytes, one row per bucket, preserving order; None gives empty bytes."""
    sort_keys = np.sort(
        bucket_ids << 32 | np.arange(len(bucket_ids), dtype=np.uint64)
    ).view(np.int64)
    offsets = run_offsets(is_run_start(sort_keys >> 32))
    order = sort_keys & 0xFFFFFFFF
    empty_column = pa.repeat(b"", len(offsets) - 1)
    packed_columns = {
        name: (
            empty_column
            if values is None
            else RaggedArray(values[order], offsets).to_binary()
        )
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": sort_keys[offsets[:-1]] >> 32, **packed_columns})


def _unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a column into a flat array, concatenating in NumPy as Arrow retains freed memory."""
    return np.concatenate(
        [RaggedArray.of_bytes(chunk, dtype).values for chunk in column.chunks]
    )
