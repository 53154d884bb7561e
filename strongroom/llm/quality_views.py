"""Feature extraction for two independent views of a document: content and metadata."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, pmod

from strongroom.llm.batches import iter_text_slices
from strongroom.llm.ragged import RaggedArray
from strongroom.llm.words import (
    WHITE_SPACE,
    build_normalization_table,
    mix64,
    pattern_hashes,
    span_hashes,
    translate_bytes,
    word_bounds,
)

_NORMALIZATION_TABLE = build_normalization_table(WHITE_SPACE)
_WORD_BUCKETS = 64
_ENDING_BUCKETS = 64
_TAG_BUCKETS = 64
_MAX_WORD_LENGTH = 15
_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _PUNCTUATION.encode(),
    string.punctuation.encode().translate(None, _PUNCTUATION.encode()),
    b" \t",
    b"\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES] for byte in range(256)], float
)

FEATURE_DIMS = {
    "content": _WORD_BUCKETS + _ENDING_BUCKETS + _MAX_WORD_LENGTH + 1 + 2,
    "metadata": _TAG_BUCKETS + 2 * len(_BYTE_CLASSES) + 5,
}


def hash_attributes(attributes: Sequence[str]) -> Column:
    """Hash categorical attributes into feature buckets, treating null as a separate category."""
    hashed = [pmod(F.hash(lit(name), name), lit(_TAG_BUCKETS)) for name in attributes]
    return array(*hashed).cast("array<int>")


def views(texts: pa.Array, hashed_attributes: pa.Array) -> dict[str, np.ndarray]:
    """Return a feature matrix for each view, with one row per document."""
    slices = list(iter_text_slices(texts))
    return {
        "content": np.concatenate(
            [_extract_content_features(texts[rows]) for rows in slices]
        ),
        "metadata": np.concatenate(
            [
                _extract_metadata_features(texts[rows], hashed_attributes[rows])
                for rows in slices
            ]
        ),
    }


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    """Compute word, final-byte and word-length frequencies, and word and bigram repeat rates."""
    text = translate_bytes(RaggedArray.of_bytes(texts), _NORMALIZATION_TABLE)
    starts, ends = word_bounds(text)
    hashes = span_hashes(text.values, starts, ends - starts)
    words = RaggedArray(hashes, starts.searchsorted(text.offsets))
    word_counts = np.maximum(words.lengths(), 1)[:, None]
    histogram_inputs = [
        (words.values, _WORD_BUCKETS),
        (mix64(np.arange(256))[text.values[ends - 1]], _ENDING_BUCKETS),
        (np.minimum(ends - starts, _MAX_WORD_LENGTH), _MAX_WORD_LENGTH + 1),
    ]
    frequencies = [
        _histograms(RaggedArray(values, words.offsets), n) / word_counts
        for values, n in histogram_inputs
    ]
    bigrams = RaggedArray(pattern_hashes(words.values, (0, 1)), words.offsets)
    duplicate_counts = [
        (_count_duplicates(words[row]), _count_duplicates(bigrams[row][:-1]))
        for row in range(len(words))
    ]
    return np.hstack(
        [*map(np.sqrt, frequencies), duplicate_counts / word_counts]
    ).astype(np.float16)


def _extract_metadata_features(
    texts: pa.Array, hashed_attributes: pa.Array
) -> np.ndarray:
    """Compute non-lexical features: attributes, size, byte-class ratios and compressibility."""
    text = RaggedArray.of_bytes(texts)
    sizes = np.maximum(text.lengths(), 1)
    docs = [text[row] for row in range(len(text))]
    class_ratios = (
        np.array([np.bincount(doc, minlength=256) for doc in docs]) @ _BYTE_CLASS_MATRIX
    )
    class_ratios /= sizes[:, None]
    compressed_sizes = np.array([pa.compress(doc, "snappy").size for doc in docs])
    compressibility = np.maximum(1 - compressed_sizes / sizes, 0)
    log_sizes = np.minimum(np.log(sizes) / 10, 1)
    attribute_features = (
        _histograms(RaggedArray.of_lists(hashed_attributes), _TAG_BUCKETS) / 10
    )
    columns = [
        attribute_features,
        class_ratios,
        np.sqrt(class_ratios),
        compressibility,
        compressibility**2,
        log_sizes,
        log_sizes**2,
        sizes**-0.5,
    ]
    return np.column_stack(columns).astype(np.float16)


def _histograms(rows: RaggedArray, num_buckets: int) -> np.ndarray:
    flat_idx = rows.owners() * num_buckets + (rows.values % num_buckets).astype(
        np.int64
    )
    return np.bincount(flat_idx, minlength=len(rows) * num_buckets).reshape(
        len(rows), num_buckets
    )


def _count_duplicates(values: np.ndarray) -> int:
    sorted_values = np.sort(values)
    return np.count_nonzero(sorted_values[1:] == sorted_values[:-1])
