"""Clustering and classification on numeric features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    collect_list,
    desc,
    greatest,
    isnotnull,
    lit,
    log,
    pmod,
    stddev_pop,
    struct,
    transform,
    var_pop,
    xxhash64,
    zeroifnull,
)

from strongroom.runtime import IterationCheckpointer, run_in_parallel, materialize

_KMEANS_MAX_ITERATIONS = 50
# In standard deviations. Smaller centroid shifts rarely change a cluster assignment.
_KMEANS_TOLERANCE = 0.01
_MIN_VARIANCE = 1e-9


def assign_clusters(
    df: DataFrame,
    features: Sequence[Column],
    k: int,
    output_col: str,
    *,
    n_init: int = 8,
) -> DataFrame:
    """Add a 0-based cluster ID by running k-means on the standardized, non-null ``features``.

    Keeps the best of ``n_init`` runs, since a single run can converge to a poor local optimum.
    """
    values = [feature.cast("double") for feature in features]
    agg_exprs = (struct(avg(value), stddev_pop(value)) for value in values)
    stats = df.agg(*agg_exprs).first()
    scaled = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(values, stats, strict=True)
        if stddev
    ]
    if not scaled:
        return df.withColumn(output_col, lit(0))
    features_df = df.withColumn("_point", array_to_vector(array(*scaled)))
    kmeans = partial(
        KMeans,
        k=k,
        featuresCol="_point",
        predictionCol=output_col,
        maxIter=_KMEANS_MAX_ITERATIONS,
        tol=_KMEANS_TOLERANCE,
    )
    fit_tasks = (partial(kmeans(seed=seed).fit, features_df) for seed in range(n_init))
    best_model = min(
        run_in_parallel(df.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("_point")


@dataclass(frozen=True)
class NaiveBayesRule:
    """A soft business rule that predicts the most likely label using Gaussian naive Bayes.

    Training is deterministic and takes one aggregation. ``labels`` has a row for every observed
    label, however rare. Null features do not contribute to the likelihood, so no rows are dropped
    and no values are imputed.
    """

    features: Sequence[Column]
    labels: DataFrame

    @classmethod
    def learn(
        cls, train_df: DataFrame, label_col: str, features: Sequence[Column]
    ) -> Self:
        """Fit the model on the rows with a non-null label."""
        features = [feature.cast("double") for feature in features]
        train_df = train_df.where(isnotnull(label_col))
        global_stats = train_df.agg(
            *(struct(avg(x), var_pop(x)) for x in features)
        ).first()
        gaussian_params = (
            _smoothed_gaussian_params(x, *stats)
            for x, stats in zip(features, global_stats, strict=True)
        )
        labels_df = train_df.groupBy(col(label_col).alias("_label")).agg(
            F.count("*").alias("_examples"), array(*gaussian_params).alias("_curves")
        )
        return cls(features, materialize(labels_df))

    @property
    def commonest(self) -> str | None:
        """The most frequent training label, used as the majority-class baseline."""
        top_row = self.labels.orderBy(desc("_examples"), "_label").first()
        return top_row and top_row["_label"]

    def propose(
        self, df: DataFrame, output_col: str, *, labels_per_pass: int = 2_000
    ) -> DataFrame:
        """Add the predicted label to each row, or null if there were no training examples.

        Input rows are never joined or shuffled. Each pass scores about ``labels_per_pass`` labels
        and keeps the best so far, which limits how many labels a task holds in memory.
        """
        num_buckets = self.labels.count() // labels_per_pass + 1
        checkpointer = IterationCheckpointer()
        best = greatest("_best", array_max(transform("_labels", self._scored)))
        df = df.withColumn("_best", lit(None))
        for bucket in range(num_buckets):
            labels_df = self.labels.where(
                pmod(xxhash64("_label"), lit(num_buckets)) == bucket
            )
            candidates_df = df.withColumn(
                "_labels", labels_df.agg(collect_list(struct("*"))).scalar()
            )
            df = checkpointer.next(
                candidates_df.withColumn("_best", best).drop("_labels")
            )
        return df.withColumn(output_col, col("_best.label")).drop("_best")

    def _scored(self, label_stats: Column) -> Column:
        """Score the current row against one label, returning a (log-likelihood, label) struct."""
        score = log(label_stats["_examples"])
        for index, value in enumerate(self.features):
            mean, variance = (
                label_stats["_curves"][index][field] for field in ("mean", "variance")
            )
            score -= zeroifnull((value - mean) ** 2 / variance + log(variance)) / 2
        return struct(score.alias("score"), label_stats["_label"].alias("label"))


def _smoothed_gaussian_params(
    value: Column, global_mean: float | None, global_variance: float | None
) -> Column:
    """Estimate a group's mean and variance. One global pseudo-observation smooths small groups."""
    count = F.count(value)
    prior_mean = lit(global_mean).cast("double")
    mean_diff = zeroifnull(avg(value) - prior_mean)
    sum_of_squares = count * (zeroifnull(var_pop(value)) + mean_diff**2 / (count + 1))
    variance = greatest(
        (sum_of_squares + lit(global_variance)) / (count + 1), lit(_MIN_VARIANCE)
    )
    return struct(
        (prior_mean + mean_diff * count / (count + 1)).alias("mean"),
        variance.alias("variance"),
    )
