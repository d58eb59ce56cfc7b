"""Fit linear heads as convex optimisation problems with Spark ML."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from sporeprint.learning.network import Network
from sporeprint.learning.samples import SampleStats
from sporeprint.workspace import run_concurrently


class SolverResult(NamedTuple):
    """``objectives`` holds each head's mean loss plus penalty, at the start and after every iteration."""

    network: Network
    objectives: dict[str, list[float]]


def fit_softmax_heads(
    train: DataFrame,
    stats: SampleStats,
    n_features: int,
    *,
    max_iterations: int,
    penalty: float,
    tolerance: float,
) -> SolverResult:
    """Fit each head in ``stats`` with L-BFGS, minimising the mean cross-entropy over all ``train`` rows.

    With frozen features the heads share no weights, so optimising each one separately also minimises their summed
    loss, and they are fitted concurrently. Every iteration is a full pass over the samples, and a fit converges once
    the relative improvement drops below ``tolerance``. ``penalty`` is the L2 regularisation strength relative to the
    summed loss. It keeps the weights finite on small, separable datasets, and its effect shrinks as the sample count
    grows.
    """

    def fit_head(head: str) -> tuple[np.ndarray, list[float]]:
        class_names = list(stats.classes[head])
        if len(class_names) == 1:
            return np.zeros((n_features + 1, 1)), [0.0]
        vectors_df = train.select(head, array_to_vector("features").alias("features"))
        labelled_df = StringIndexerModel.from_labels(
            class_names, inputCol=head, outputCol="label"
        ).transform(vectors_df)
        reg_param = penalty / stats.n_train
        estimator = LogisticRegression(
            family="multinomial",
            maxIter=max_iterations,
            regParam=reg_param,
            tol=tolerance,
        )
        model = estimator.fit(labelled_df)
        return (
            np.vstack([model.coefficientMatrix.toArray().T, model.interceptVector]),
            model.summary.objectiveHistory,
        )

    heads = list(stats.classes)
    layers, objectives = zip(
        *run_concurrently(
            train.sparkSession, *(partial(fit_head, head) for head in heads)
        )
    )
    return SolverResult(
        Network(dict(zip(heads, layers)), stats.classes), dict(zip(heads, objectives))
    )
