"""Detect benchmark passages in training documents, tolerating word substitutions.

A spaced seed hashes the words selected by a fixed mask and ignores the words in between (Ma, Tromp
and Li, "PatternHunter", 2002). Benchmark and document seeds are joined on that hash, and each hit
is then verified by comparing the surrounding words position by position.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    get,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from strongroom.llm.batches import null_to_empty, sliced
from strongroom.llm.ragged import RaggedArray
from strongroom.llm.tables import broadcast_if_small, fits_broadcast
from strongroom.llm.words import (
    window_fits_row,
    build_normalization_table,
    pattern_hashes,
    word_hashes,
)
from strongroom.operators.relations import with_column_evaluated_once
from strongroom.operators.skew import salted_join
from strongroom.runtime import materialize

_NORMALIZATION_TABLE = build_normalization_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_PREFILTER_HASH_BITS = 26
_SEEDS_PER_BATCH = 20_000
_SEED_SCHEMA = "seed long, position int, n_words int, context array<int>"


@dataclass(frozen=True)
class SeedConfig:
    """Spaced seed masks and match thresholds for overlap detection.

    Two passages overlap if ``window`` aligned words differ in at most ``substitutions`` positions.
    With the defaults, at least one mask avoids any placement of the substitutions, so no such
    overlap is missed. An item with fewer words than the required match count must match in full.
    An item shorter than every mask never counts as contamination.
    """

    masks: tuple[str, ...] = ("11111", "111101", "111011", "110111")
    window: int = 13
    substitutions: int = 3

    def __post_init__(self) -> None:
        if self.window < max(self.substitutions + 1, *map(len, self.masks)):
            raise ValueError(
                "the window must hold every mask, and more than the substitutions"
            )

    @property
    def reach(self) -> int:
        """The maximum number of words that can precede a seed in a window containing it."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SeedConfig = SeedConfig(),
    *,
    key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per overlap between a document and a benchmark item.

    The columns are ``key``, ``text_hash`` (distinguishes rows that share a key), ``item_key``,
    ``first_word`` and ``last_word`` (the zero-based span in the document), ``matched_words`` (the
    match count in that span) and ``item_words`` (the item's total word count). Words are runs of
    letters and digits, compared case-insensitively.
    """
    benchmark_seeds = materialize(
        _extract_seeds(benchmark.select(item_key, text).toDF("item", "text"), config)
    )
    texts = docs.select(key, _text_hash(col(text)), text).toDF(
        "key", "text_hash", "text"
    )
    hits = _join_seeds(
        _extract_seeds(texts, config, _build_seed_prefilter(benchmark_seeds)),
        benchmark_seeds,
        config,
    )
    diagonal = col("doc.position") - col("test.position")
    item_words = col("test.n_words").alias("item_words")
    aligned = _verify_hits(hits, config).groupBy(
        "key", "text_hash", "item", item_words, diagonal
    )
    return aligned.agg(
        array_distinct(flatten(collect_set("words"))).alias("words")
    ).select(
        col("key").alias(key),
        "text_hash",
        col("item").alias(item_key),
        array_min("words").alias("first_word"),
        array_max("words").alias("last_word"),
        size("words").alias("matched_words"),
        "item_words",
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SeedConfig = SeedConfig(),
    *,
    key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``contaminated``, ``n_items`` and the maximum ``matched_words`` for each row.

    Null and empty texts on either side never match, and long texts are not truncated. Rows with
    null or duplicate keys get the result for their own text. Benchmark items that share a key,
    including a null key, count as one item. Other columns are ignored. If the benchmark is empty,
    no document is flagged; if there are no documents, the result is empty.
    """
    overlaps = find_overlaps(
        docs, benchmark, config, key=key, item_key=item_key, text=text
    )
    by_text = overlaps.groupBy(
        col(key).alias("found_key"), col("text_hash").alias("found_hash")
    )
    by_text = by_text.agg(
        count_distinct(struct(item_key)).alias("n_items"),
        F.max("matched_words").alias("matched_words"),
    )
    doc_keys = docs.select(key, _text_hash(col(text))).toDF("key", "text_hash")
    join_condition = col("key").eqNullSafe(col("found_key")) & (
        col("text_hash") == col("found_hash")
    )
    return doc_keys.join(
        broadcast_if_small(materialize(by_text)), join_condition, "left"
    ).select(
        col("key").alias(key),
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("matched_words", lit(0)).cast("long").alias("matched_words"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SeedConfig = SeedConfig(),
    *,
    key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` would flag, preserving all columns."""
    overlaps = find_overlaps(
        docs, benchmark, config, key=key, item_key=item_key, text=text
    )
    overlaps = broadcast_if_small(
        materialize(overlaps.select(key, "text_hash").distinct())
    )
    join_condition = docs[key].eqNullSafe(overlaps[key]) & (
        _text_hash(docs[text]) == overlaps["text_hash"]
    )
    return docs.join(overlaps, join_condition, "left_anti")


def _text_hash(text: Column) -> Column:
    return xxhash64(null_to_empty(text))


def _extract_seeds(
    texts: DataFrame,
    config: SeedConfig,
    prefilter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Explode ``text`` into one row per seed, with the zero-padded hashes of its context words."""
    context_offsets = np.arange(-config.reach, config.window)
    offsets_by_mask = [
        [i for i, bit in enumerate(mask) if bit == "1"] for mask in config.masks
    ]

    def build_seed_batch(
        metadata: pa.RecordBatch,
        words: RaggedArray,
        positions: np.ndarray,
        seeds: np.ndarray,
    ):
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        starts = words.starts[rows]
        ends = words.ends[rows]
        context_indices = positions[:, None] + context_offsets
        in_bounds = (context_indices >= starts[:, None]) & (
            context_indices < ends[:, None]
        )
        context = np.where(
            in_bounds,
            words.values.take(context_indices, mode="clip").astype(np.int32) | 1,
            0,
        )
        fields = {
            "seed": seeds[positions].view(np.int64),
            "position": (positions - starts).astype(np.int32),
            "n_words": (ends - starts).astype(np.int32),
            "context": RaggedArray(
                context.ravel(), np.arange(len(positions) + 1) * len(context_offsets)
            ).to_lists(),
        }
        return pa.record_batch(
            {n: metadata[n].take(rows) for n in metadata.column_names} | fields
        )

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            normalized = pc.replace_substring_regex(
                pc.utf8_lower(batch["text"]), _NON_ASCII_SEPARATOR_PATTERN, " "
            )
            words = word_hashes(normalized, _NORMALIZATION_TABLE)
            metadata = batch.drop_columns("text")
            for mask_index, mask_offsets in enumerate(offsets_by_mask):
                seeds = pattern_hashes(words.values, mask_offsets) + np.uint64(
                    mask_index
                )
                fits_row = window_fits_row(words, mask_offsets[-1] + 1)
                positions = np.flatnonzero(
                    fits_row & prefilter(seeds) if prefilter else fits_row
                )
                for start in range(0, len(positions), _SEEDS_PER_BATCH):
                    yield build_seed_batch(
                        metadata, words, positions[start:][:_SEEDS_PER_BATCH], seeds
                    )

    fields = [*texts.drop("text").schema, *StructType.fromDDL(_SEED_SCHEMA)]
    return texts.mapInArrow(generate_seeds, StructType(fields))


def _build_seed_prefilter(
    benchmark_seeds: DataFrame,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a membership filter that drops non-benchmark seeds before they are emitted as rows.

    The filter is an 8 MB bitmap regardless of benchmark size and has no false negatives. A denser
    bitmap only lets more false positives through to the join.
    """
    slot = shiftrightunsigned("seed", 64 - _PREFILTER_HASH_BITS)
    bit = call_function("shiftleft", lit(1).cast("long"), (slot % 64).cast("int"))
    bitmap_words = (
        benchmark_seeds.groupBy(shiftright(slot, 6)).agg(bit_or(bit)).toArrow()
    )
    bitmap = np.zeros(2**_PREFILTER_HASH_BITS // 64, "<i8")
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    bitmap_bc = benchmark_seeds.sparkSession.sparkContext.broadcast(
        bitmap.view(np.uint8)
    )

    def might_contain(seeds: np.ndarray) -> np.ndarray:
        slots = (seeds >> 64 - _PREFILTER_HASH_BITS).view(np.int64)
        return (bitmap_bc.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).view(
            bool
        )

    return might_contain


def _join_seeds(
    doc_seeds: DataFrame, benchmark_seeds: DataFrame, config: SeedConfig
) -> DataFrame:
    """Join document and benchmark seeds, with their context in the ``doc`` and ``test`` structs.

    If the benchmark is too large to broadcast, a salted join handles skew from common phrases.
    """
    seed_context = struct("position", "n_words", "context")
    doc_seeds = doc_seeds.select("key", "text_hash", "seed", seed_context.alias("doc"))
    benchmark_seeds = benchmark_seeds.select("item", "seed", seed_context.alias("test"))
    if fits_broadcast(
        benchmark_seeds, benchmark_seeds.count() * (config.reach + config.window)
    ):
        return doc_seeds.join(broadcast(benchmark_seeds), "seed")
    return salted_join(materialize(doc_seeds), benchmark_seeds, ["seed"])


def _verify_hits(hits: DataFrame, config: SeedConfig) -> DataFrame:
    """Keep hits in a window with enough matching words, and add their positions as ``words``."""
    doc_context = col("doc.context")
    item_context = col("test.context")
    positions = sequence(lit(0), lit(config.reach + config.window - 1))
    matches = F.filter(
        positions,
        lambda pos: (doc_context[pos] == item_context[pos]) & (doc_context[pos] != 0),
    )
    min_matches = least(lit(config.window - config.substitutions), "test.n_words")

    def index_if_window_start(pos: Column, index: Column) -> Column:
        return when(
            get("agreeing", index + min_matches - 1) - pos < config.window, index
        )

    hits = with_column_evaluated_once(hits, "agreeing", matches)
    hits = with_column_evaluated_once(
        hits, "openings", transform("agreeing", index_if_window_start)
    )
    first = array_min("openings")
    last = array_max("openings")
    window_matches = F.slice("agreeing", first + 1, last - first + min_matches)
    word_positions = transform(
        window_matches, lambda pos: col("doc.position") - config.reach + pos
    )
    return hits.where(first.isNotNull()).withColumn("words", word_positions)
