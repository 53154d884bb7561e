"""A quality classifier co-trained on document content and metadata.

Co-training (Blum and Mitchell, 1998) learns from a few labels and a large unlabelled corpus: each
view's high-confidence predictions become pseudo-labels for training the other view.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    least,
    struct,
    xxhash64,
)

from strongroom.llm.batches import MEGABYTE, null_to_empty, sliced
from strongroom.llm.logistic import LinearModel, fit_ridge, probability
from strongroom.llm.quality_views import FEATURE_DIMS, hash_attributes, views
from strongroom.llm.ragged import RaggedArray
from strongroom.llm.tables import sample_labels
from strongroom.runtime import materialize, scratch_scope

_TEACHER_VIEW = {"content": "metadata", "metadata": "content"}
_CALIBRATION_SHARE = 4
_VIEW_PENALTY = 0.001
_SLOPE_PENALTY, _SHIFT_PENALTY = 30.0, 3.0
_SCORES_SCHEMA = "struct<content_score: double, metadata_score: double, score: double>"


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier for each view, and a linear model that blends their logits."""

    classifiers: dict[str, LinearModel]
    blend: LinearModel
    attributes: Sequence[str]
    pseudo_labels: dict[str, int]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        attributes: Sequence[str] = ("source", "lang"),
        max_labelled: int = 20_000,
        exchanges: int = 3,
        per_exchange: int = 3_000,
        confidence: float = 0.95,
        key: str = "doc_id",
        text: str = "text",
        label: str = "quality",
    ) -> Self:
        """Co-train on up to ``max_labelled`` labelled documents, treating the rest as unlabelled.

        In each of up to ``exchanges`` rounds, both views score every unlabelled document. Up to
        ``per_exchange`` documents that one view predicts confidently, with no confident
        disagreement from the other, are added to the other view's training set. Training therefore
        holds at most ``max_labelled + exchanges * per_exchange`` rows. A quarter of the true labels
        is held out to calibrate the views and fit their blend weights.

        Null or conflicting labels are ignored. If there are no labels, every score is 0.5.
        """
        with scratch_scope():
            features = materialize(_extract_features(docs, key, text, attributes))
            sample = sample_labels(labels, key, label, max_labelled)
            labelled = _collect_sample(features.join(sample, "key"))
            is_holdout = np.arange(1, len(labelled) + 1) % _CALIBRATION_SHARE == 0
            holdout = labelled.filter(is_holdout)
            train = labelled.filter(~is_holdout)
            train_batches = {
                view: [_get_features_and_labels(train, view, "label")]
                for view in FEATURE_DIMS
            }
            classifiers = {
                view: _fit_calibrated_classifier(train_batches[view], holdout, view)
                for view in FEATURE_DIMS
            }

            unlabelled = features.join(sample, "key", "left_anti")
            for _ in range(exchanges):
                pseudo_labels = _select_pseudo_labels(
                    unlabelled, classifiers, confidence, per_exchange
                )
                pseudo_labelled = _collect_sample(unlabelled.join(pseudo_labels, "key"))
                if not len(pseudo_labelled):
                    break
                for view, teacher in _TEACHER_VIEW.items():
                    train_batches[view].append(
                        _get_features_and_labels(
                            pseudo_labelled, view, f"{teacher}_says"
                        )
                    )
                classifiers = {
                    view: _fit_calibrated_classifier(train_batches[view], holdout, view)
                    for view in FEATURE_DIMS
                }
                unlabelled = unlabelled.join(pseudo_labels, "key", "left_anti")

        logits = np.column_stack(
            [
                classifiers[view](_unpack_feature_matrix(holdout[view], view))
                for view in FEATURE_DIMS
            ]
        )
        blend = _fit_platt_scaling(logits, holdout)
        pseudo_label_counts = {
            view: sum(len(targets) for _, targets in train_batches[view][1:])
            for view in FEATURE_DIMS
        }
        return cls(classifiers, blend, attributes, pseudo_label_counts)

    def scores(self, text: Column) -> Column:
        """Return a struct of high-quality probabilities: one per view and the blended ``score``."""
        classifiers, blend = self.classifiers, self.blend

        def score_batch(texts: pa.Array, hashed_attributes: pa.Array) -> pa.Array:
            features = views(texts, hashed_attributes)
            logits = [
                classifier(features[view]) for view, classifier in classifiers.items()
            ]
            probs = map(probability, [*logits, blend(np.column_stack(logits))])
            names = [*(f"{view}_score" for view in classifiers), "score"]
            return pa.StructArray.from_arrays(list(probs), names)

        return arrow_udf(score_batch, _SCORES_SCHEMA)(
            null_to_empty(text), hash_attributes(self.attributes)
        )


def score_quality(
    docs: DataFrame, model: QualityModel, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's ``key``, the three model scores and a ``keep`` flag (``score >= 0.5``).

    Null text is scored as empty, texts are not truncated, and a null attribute is treated as a
    separate category. Rows with null or duplicate keys are scored individually, other columns are
    ignored, and empty input produces an empty result.
    """
    scores = docs.select(key, model.scores(col(text)).alias("scores"))
    return scores.select(key, "scores.*", (col("scores.score") >= 0.5).alias("keep"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Filter to the rows that ``score_quality`` would keep, preserving all columns."""
    return docs.where(model.scores(col(text))["score"] >= 0.5)


def _extract_features(
    docs: DataFrame, key: str, text: str, attributes: Sequence[str]
) -> DataFrame:
    """Pack both feature views into binary columns so co-training rounds need not reread texts."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 8 * MEGABYTE):
            row_offsets = np.arange(len(batch) + 1)
            packed = {
                view: RaggedArray(
                    matrix.ravel(), row_offsets * FEATURE_DIMS[view]
                ).to_binary()
                for view, matrix in views(batch["text"], batch["tags"]).items()
            }
            yield pa.record_batch({"key": batch["key"], **packed})

    inputs = docs.select(key, text, hash_attributes(attributes)).toDF(
        "key", "text", "tags"
    )
    schema = (
        inputs.select("key").schema.add("content", "binary").add("metadata", "binary")
    )
    return inputs.dropna(subset="key").mapInArrow(featurize_batches, schema)


def _select_pseudo_labels(
    features: DataFrame,
    classifiers: dict[str, LinearModel],
    confidence: float,
    max_rows: int,
) -> DataFrame:
    """Return up to ``max_rows`` keys with each view's prediction, null if below ``confidence``."""

    def build_prediction_column(view: str) -> Column:
        def predict_batch(packed: pa.Array) -> pa.Array:
            probs = probability(classifiers[view](_unpack_feature_matrix(packed, view)))
            is_low_confidence = np.maximum(probs, 1 - probs) < confidence
            return pa.array((probs >= 0.5).astype(np.int32), mask=is_low_confidence)

        return arrow_udf(predict_batch, "int")(view).alias(f"{view}_says")

    predictions = materialize(
        features.select("key", *map(build_prediction_column, FEATURE_DIMS))
    )
    prediction_cols = predictions.columns[1:]
    consistent = predictions.where(
        greatest(*prediction_cols) == least(*prediction_cols)
    )
    return broadcast(
        materialize(
            consistent.orderBy(F.hash("key"), *predictions.columns).limit(max_rows)
        )
    )


def _collect_sample(sample: DataFrame) -> pa.Table:
    """Deduplicate a bounded sample by key and collect it in deterministic hash order."""
    deduplicated = sample.groupBy(xxhash64("key").alias("order")).agg(
        F.max(struct("*")).alias("row")
    )
    return deduplicated.select("order", "row.*").toArrow().sort_by("order")


def _unpack_feature_matrix(packed: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    packed = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    return RaggedArray.of_bytes(packed, np.float16).values.reshape(
        -1, FEATURE_DIMS[view]
    )


def _get_features_and_labels(
    table: pa.Table, view: str, label: str
) -> tuple[np.ndarray, np.ndarray]:
    table = table.filter(table[label].is_valid())
    return _unpack_feature_matrix(table[view], view), table[label].to_numpy()


def _fit_calibrated_classifier(
    train_batches: list[tuple[np.ndarray, np.ndarray]], holdout: pa.Table, view: str
) -> LinearModel:
    """Fit one view's classifier and calibrate its logits on held-out true labels."""
    base_model = fit_ridge(
        *map(np.concatenate, zip(*train_batches, strict=True)), _VIEW_PENALTY
    )
    calibrator = _fit_platt_scaling(
        base_model(_unpack_feature_matrix(holdout[view], view))[:, None], holdout
    )
    (slope,) = calibrator.weights
    return LinearModel(
        base_model.weights * slope, base_model.intercept * slope + calibrator.intercept
    )


def _fit_platt_scaling(logits: np.ndarray, holdout: pa.Table) -> LinearModel:
    """Fit Platt scaling to columns of logits. With few labels, it stays close to their mean."""
    labels = holdout["label"].to_numpy()
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    uniform_weight = 1 / logits.shape[1]
    return fit_ridge(
        logits,
        targets,
        _SLOPE_PENALTY,
        prior=uniform_weight,
        intercept_penalty=_SHIFT_PENALTY,
    )
