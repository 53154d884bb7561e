"""Byte-level BPE: encode text to token ids and decode token ids to bytes."""

import base64
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from strongroom.llm.batches import (
    MEGABYTE,
    null_to_empty,
    sliced,
    slices,
    iter_text_slices,
)
from strongroom.llm.chunking import SplitPattern, pretokenize_chunks
from strongroom.llm.merging import Merge, MergeTable, encode_junction
from strongroom.llm.ragged import RaggedArray, prefix_sums

# The split pattern that the 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each distinct pre-token is encoded once per slice, so larger slices avoid repeated work.
_SLICE_BYTES = 4 * MEGABYTE
_MERGE_BATCH_BYTES = MEGABYTE // 8
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class ByteVocabulary:
    """A byte-level BPE vocabulary. A token's rank is both its id and its merge priority."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self.pattern = SplitPattern(pattern)
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        self._merges = MergeTable(
            Merge(
                left,
                right,
                rank,
                rank,
                encode_junction(token[split_pos - 1], token[split_pos]),
            )
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if (left := ranks.get(token[:split_pos])) is not None
            and (right := ranks.get(token[split_pos:])) is not None
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def ids(self, pre_tokens: Iterable[list[str]]) -> pa.ListArray:
        """Encode each text's pre-tokens and return one list of token ids per text."""
        arrays = [pa.array(text_pieces, pa.string()) for text_pieces in pre_tokens]
        pieces = pa.concat_arrays(arrays).dictionary_encode()
        merged = [pa.array([], _TOKEN_IDS_TYPE)]
        for rows in iter_text_slices(pieces.dictionary, _MERGE_BATCH_BYTES):
            data = RaggedArray.of_bytes(pieces.dictionary[rows])
            merged.append(
                self._merges.apply(data, self._byte_ids[data.values]).to_lists()
            )
        ids = RaggedArray.of_lists(pa.concat_arrays(merged).take(pieces.indices))
        return ids.joined(prefix_sums(np.array(list(map(len, arrays))))).to_lists()


def encode(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each row's full text and return ``key`` and token ``ids``, without special tokens.

    Texts are pre-tokenised in overlapping chunks, the chunks are stitched together, and each
    pre-token is encoded. Chunk and overlap sizes do not affect the ids. Texts that fit in a single
    chunk skip stitching and are not shuffled.

    Null and empty texts produce an empty id list. Rows with null or duplicate keys each get their
    own result. Other columns are ignored, and empty input produces an empty DataFrame.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError(
            "chunks need a positive size, and the overlap cannot be negative"
        )
    pattern = vocabulary.pattern

    def encode_unchunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, _SLICE_BYTES):
            ids = vocabulary.ids(map(pattern.split, batch["text"].to_pylist()))
            yield batch.drop_columns("text").append_column("ids", ids)

    def encode_chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_counts = batch["chunks"].value_lengths().to_numpy()
            for rows in slices(chunk_counts, max(1, _SLICE_BYTES // chunk_chars)):
                doc_chunks = batch["chunks"][rows].to_pylist()
                ids = vocabulary.ids(map(pattern.stitch, doc_chunks))
                encoded = batch[rows].select(["key"]).append_column("ids", ids)
                copy_counts = batch["copies"][rows].to_numpy()
                yield from (
                    encoded.filter(copy_counts > i) for i in range(copy_counts.max())
                )

    texts = docs.select(col(key).alias("key"), null_to_empty(text).alias("text"))
    schema = StructType(
        [texts.schema["key"], StructField("ids", ArrayType(IntegerType()))]
    )
    fits_chunk = octet_length("text") <= chunk_chars
    encoded_short = texts.where(fits_chunk).mapInArrow(encode_unchunked, schema)
    chunked = pretokenize_chunks(
        texts.where(~fits_chunk), pattern, chunk_chars, overlap_chars
    )
    return encoded_short.union(chunked.mapInArrow(encode_chunked, schema)).toDF(
        key, "ids"
    )


def decode(ids: Column, vocabulary: ByteVocabulary) -> Column:
    """Decode token ids to their concatenated raw bytes, which may not be valid UTF-8.

    Returns null if the list is null or contains a null or unknown id.
    """
    tokens = vocabulary.tokens

    def decode_slice(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))
        )
        parts = tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = pa.array(prefix_sums(_sizes(id_lists)), pa.int32())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, parts, mask=id_lists.is_null()), b""
        )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        row_slices = slices(_sizes(id_lists), MEGABYTE)
        return pa.concat_arrays([decode_slice(id_lists[rows]) for rows in row_slices])

    return arrow_udf(decode_batch, "binary")(ids)


def pack_token_ids(ids: Column) -> Column:
    """Pack token ids as little-endian uint32 values, the usual format for training shards."""

    def pack(id_lists: pa.Array) -> pa.Array:
        rows = RaggedArray.of_lists(id_lists)
        return RaggedArray(
            rows.values.astype("<i4", copy=False), rows.offsets
        ).to_binary()

    return arrow_udf(pack, "binary")(ids)


def _sizes(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()
