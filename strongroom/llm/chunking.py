"""Pre-tokenise long texts in parallel as overlapping chunks, then stitch the results together.

A chunk starts at an arbitrary character, so its first pre-token boundaries may be wrong. However, a
split pattern without look-behind depends only on the text that follows, so once two adjacent chunks
share a boundary, their subsequent boundaries also match.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    sha2,
    sort_array,
    struct,
    substring,
)

from strongroom.llm.batches import apply_text_udf, sliced
from strongroom.llm.ragged import prefix_sums

# A chunk's last pre-token may be truncated, which can also change the one before it.
_UNSTABLE_TAIL_TOKENS = 2
_LENGTH_DTYPE = "<i4"
_NONCHARACTER_CODE_POINT = 0xFFFF


class SplitPattern:
    """A regex that splits an entire text into pre-tokens. It must not use groups or look-behind.

    For consistency with ``tiktoken``, characters newer than its Unicode tables are treated as
    unassigned.
    """

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        self._masks = dict.fromkeys(
            map(ord, _find_tiktoken_unassigned_chars()), _NONCHARACTER_CODE_POINT
        )
        bmp_chars = "".join(chr(code) for code in self._masks if code < 0x10000)
        self._may_be_newer = re.compile(f"[{bmp_chars}\U00010000-\U0010ffff]")

    def split(self, text: str) -> list[str]:
        if self._may_be_newer.search(text):
            return _split_at_bounds(text, prefix_sums(self.lengths(text)).tolist())
        return self._pattern.findall(text)

    def lengths(self, text: str) -> np.ndarray:
        lengths = np.fromiter(
            map(len, self._pattern.findall(self._masked(text))), _LENGTH_DTYPE
        )
        if lengths.sum() != len(text) or not lengths.all():
            raise ValueError(
                "the split pattern must cut the whole text into non-empty matches"
            )
        return lengths

    def stitch(self, chunks: Sequence[dict]) -> list[str]:
        """Reassemble a text's pre-tokens from the chunks produced by ``pretokenize_chunks``.

        If a chunk does not align with the confirmed boundaries (e.g. inside a pre-token longer than
        the overlap), the text is rescanned from the last confirmed boundary until they align.
        """
        text = "".join(chunk["text"] for chunk in chunks)
        masked, bounds = self._masked(text), [0]
        for chunk in chunks:
            chunk_bounds = chunk["start"] + prefix_sums(
                np.frombuffer(chunk["lengths"], _LENGTH_DTYPE)
            )
            chunk_bounds = (
                chunk_bounds
                if chunk_bounds[-1] == len(text)
                else chunk_bounds[:-_UNSTABLE_TAIL_TOKENS]
            ).tolist()
            index_by_bound = {bound: i for i, bound in enumerate(chunk_bounds)}
            while chunk_bounds and bounds[-1] < chunk_bounds[-1]:
                if bounds[-1] in index_by_bound:
                    bounds += chunk_bounds[index_by_bound[bounds[-1]] + 1 :]
                else:
                    bounds.append(self._pattern.match(masked, bounds[-1]).end())
        return _split_at_bounds(text, bounds)

    def _masked(self, text: str) -> str:
        return text.translate(self._masks) if self._may_be_newer.search(text) else text


def pretokenize_chunks(
    texts: DataFrame, pattern: SplitPattern, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return ``key``, ``copies`` (row count) and ``chunks`` for each distinct ``(key, text)``.

    Chunks are distributed across the cluster individually, so a very large text does not cause a
    straggler task. Each chunk has its ``start`` offset, its ``text`` without the overlap, and the
    ``lengths`` of the pre-tokens found in that text plus the trailing overlap.
    """

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            chunks = [
                (row, start, text[start : start + chunk_chars + overlap_chars])
                for row, text in enumerate(batch["text"].to_pylist())
                for start in range(0, max(1, len(text)), chunk_chars)
            ]
            rows, starts, chunk_texts = map(pa.array, zip(*chunks, strict=True))
            metadata = batch.drop_columns("text").take(rows)
            yield metadata.append_column("start", starts).append_column(
                "text", chunk_texts
            )

    def compute_pretoken_lengths(chunks: pa.Array) -> pa.Array:
        packed_lengths = [
            pattern.lengths(chunk).tobytes() for chunk in chunks.to_pylist()
        ]
        return pa.array(packed_lengths, pa.binary())

    hashed_texts = texts.select("key", sha2("text", 256).alias("digest"), "text")
    schema = hashed_texts.drop("text").schema.add("start", "long").add("text", "string")
    chunks = (
        hashed_texts.mapInArrow(split_into_chunks, schema)
        .groupBy(*schema.names)
        .agg(count("*").alias("copies"))
    )
    chunk_struct = struct(
        "start",
        substring("text", 1, chunk_chars).alias("text"),
        apply_text_udf(compute_pretoken_lengths, col("text"), "binary").alias(
            "lengths"
        ),
    )
    by_text = chunks.withColumn("chunk", chunk_struct).groupBy(
        "key", "digest", "copies"
    )
    return by_text.agg(sort_array(collect_list("chunk")).alias("chunks")).drop("digest")


def _split_at_bounds(text: str, bounds: list[int]) -> list[str]:
    return [text[start:end] for start, end in pairwise(bounds)]


def _find_tiktoken_unassigned_chars() -> str:
    """Return the characters that are assigned in ``regex`` but unassigned in ``tiktoken``."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned = regex.sub(r"[\p{Cn}\p{Co}\p{Cs}]+", "", all_chars)
    ranks = {bytes([value]): value for value in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
    return probe.decode(probe.encode_ordinary(assigned))
