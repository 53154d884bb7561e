"""Score texts for toxicity after reversing the obfuscation used to evade filters."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, xxhash64

from strongroom.llm.batches import MEGABYTE, apply_text_udf, sliced
from strongroom.llm.char_model import CharacterModel
from strongroom.llm.deobfuscation import deobfuscate
from strongroom.llm.logistic import LinearModel, fit_nonnegative_lasso, probability
from strongroom.llm.ragged import RaggedArray
from strongroom.llm.tables import sample_labels
from strongroom.runtime import materialize, scratch_scope

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# Each distinct word is deobfuscated once per slice, so larger slices reduce repeated work.
_DEOBFUSCATE_BATCH_BYTES = 8 * MEGABYTE
_MIN_TOXIC_TEXTS = 3
_MIN_ODDS_RATIO = 4
_L1_PENALTY = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, plus weights for the stems that indicate toxicity.

    A stem is either a word prefix or a whole word followed by a space.
    """

    spelling: CharacterModel
    stems: pa.Array
    evidence: LinearModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_labelled: int = 20_000,
        max_stems: int = 4_000,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
    ) -> Self:
        """Fit the character model on all texts and the classifier on up to ``max_labelled`` texts.

        The classifier is a logistic regression over the ``max_stems`` stems most associated with
        toxic texts. Duplicate texts count once. Null or conflicting labels are ignored; without
        any toxic examples, no text is classified as toxic.
        """
        char_model = CharacterModel.fit(docs, text)
        with scratch_scope():
            texts = docs.select(key, text).toDF("key", "text")
            sample = texts.join(sample_labels(labels, key, label, max_labelled), "key")
            sample = sample.groupBy("key", "label").agg(F.max("text").alias("text"))
            sample = sample.select("label", "text").distinct()
            sample = materialize(
                sample.withColumn("text", restored(col("text"), char_model))
            )
            stems = _select_toxic_stems(sample, max_stems)
            classifier = _fit_stem_weights(sample, stems)
        nonzero = np.flatnonzero(classifier.weights)
        return cls(
            char_model,
            stems.take(nonzero),
            LinearModel(classifier.weights[nonzero], classifier.intercept),
        )

    def score(self, text: Column) -> Column:
        """Return the probability that the text as a whole is toxic."""
        char_model = self.spelling
        stems = self.stems
        classifier = self.evidence

        def compute_scores(texts: pa.Array) -> pa.Array:
            features = _extract_stem_features(deobfuscate(texts, char_model), stems)
            terms = classifier.weights[features.stem] * features.strength
            logits = np.bincount(features.row, terms, len(texts)) + classifier.intercept
            return pa.array(probability(logits))

        return apply_text_udf(compute_scores, text, "double", _DEOBFUSCATE_BATCH_BYTES)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``key``, ``score`` and ``predicted`` (1 if the score is at least 0.5) for each row.

    The score depends only on the text. Null and empty texts get the lowest possible score, and
    texts are never truncated. Rows with a null or duplicate key get their own result, other
    columns are ignored, and empty input produces an empty result.
    """
    scores = docs.select(key, model.score(col(text)).alias("score"))
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def restored(text: Column, char_model: CharacterModel) -> Column:
    """Deobfuscate text into the form used for scoring: lowercase words, each followed by a space."""
    return apply_text_udf(
        lambda texts: deobfuscate(texts, char_model),
        text,
        "string",
        _DEOBFUSCATE_BATCH_BYTES,
    )


class _StemFeatures(NamedTuple):
    """A sparse text-by-stem matrix, sorted by row, where ``strength`` is ``log(1 + count)``."""

    stems: pa.Array
    row: np.ndarray
    stem: np.ndarray
    strength: np.ndarray


def _extract_stem_features(
    texts: pa.Array, stems: pa.Array | None = None
) -> _StemFeatures:
    """Extract features for ``stems`` from deobfuscated texts, defaulting to all stems present."""
    words_by_text = pc.split_pattern(texts.cast(pa.string()), " ")
    words = words_by_text.flatten().dictionary_encode()
    distinct_words = words.dictionary
    word_lengths = pc.utf8_length(distinct_words)
    whole_words = pc.binary_join_element_wise(distinct_words, "", " ")
    candidates = [pc.if_else(pc.greater(word_lengths, 0), whole_words, None)]
    for length in _STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(distinct_words, 0, length)
        candidates.append(
            pc.if_else(pc.greater_equal(word_lengths, length), prefixes, None)
        )
    candidates = pa.concat_arrays(candidates)
    stems = candidates.drop_null().unique() if stems is None else stems
    stem_ids = pc.index_in(candidates, stems).fill_null(-1).to_numpy()
    stem_ids = stem_ids.reshape(len(_STEM_LENGTHS) + 1, len(distinct_words)).T
    stems_by_word = RaggedArray.of_lengths(
        stem_ids[stem_ids >= 0], (stem_ids >= 0).sum(axis=1)
    )

    word_ids = words.indices.to_numpy()
    match_positions = np.flatnonzero((stems_by_word.lengths() > 0)[word_ids])
    matched_stems = stems_by_word.take(word_ids[match_positions])
    rows = np.repeat(
        words_by_text.value_parent_indices().to_numpy()[match_positions],
        matched_stems.lengths(),
    )
    pairs, counts = np.unique(
        rows.astype(np.int64) << 32 | matched_stems.values, return_counts=True
    )
    return _StemFeatures(stems, pairs >> 32, pairs & 0xFFFFFFFF, np.log1p(counts))


def _select_toxic_stems(sample: DataFrame, max_stems: int) -> pa.Array:
    """Return the stems that are most overrepresented in toxic texts, strongest first."""

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 2 * MEGABYTE):
            features = _extract_stem_features(batch["text"])
            bins = 2 * features.stem + batch["label"].to_numpy()[features.row]
            clean_counts, toxic_counts = (
                np.bincount(bins, minlength=2 * len(features.stems)).reshape(-1, 2).T
            )
            yield pa.record_batch(
                {"stem": features.stems, "clean": clean_counts, "toxic": toxic_counts}
            )

    label_counts = dict(sample.groupBy("label").count().collect())
    stem_counts = sample.mapInArrow(
        count_stems, "stem string, clean long, toxic long"
    ).groupBy("stem")
    stem_counts = stem_counts.agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    toxic_count = col("toxic")
    ratio = (
        toxic_count
        / (col("clean") + 1)
        * ((label_counts.get(0, 0) + 1) / (label_counts.get(1, 0) + 1))
    )
    candidates = stem_counts.where(
        (toxic_count >= _MIN_TOXIC_TEXTS) & (ratio >= _MIN_ODDS_RATIO)
    )
    top_stems = candidates.orderBy(desc(toxic_count * log(ratio)), "stem").limit(
        max_stems
    )
    return pa.array([row["stem"] for row in top_stems.collect()], pa.string())


def _fit_stem_weights(sample: DataFrame, stems: pa.Array) -> LinearModel:
    def vectorize(texts: pa.Array) -> pa.Array:
        features = _extract_stem_features(texts, stems)
        offsets = np.searchsorted(features.row, np.arange(len(texts) + 1))
        columns = (features.stem.astype(np.int32), features.strength.astype(np.float32))
        lists = [RaggedArray(column, offsets).to_lists() for column in columns]
        return pa.StructArray.from_arrays(lists, ["stems", "strengths"])

    schema = "struct<stems: array<int>, strengths: array<float>>"
    vector = apply_text_udf(vectorize, col("text"), schema).alias("vector")
    vectors = sample.select("label", xxhash64("text", "label").alias("order"), vector)
    vectors = vectors.select("label", "order", "vector.*").toArrow().sort_by("order")
    stem_ids = RaggedArray.of_lists(vectors["stems"].combine_chunks())
    strengths = RaggedArray.of_lists(vectors["strengths"].combine_chunks())
    entries = stem_ids.owners(), stem_ids.values, strengths.values
    return fit_nonnegative_lasso(
        entries, len(stems), vectors["label"].to_numpy(), _L1_PENALTY
    )
