"""The best weights for a blend of models: none below zero, all together one, with the lowest log loss.

A row's loss depends only on the chance that each model gives to the row's true label.  The search so
needs three averages over all rows a step: the loss, its slope and its curvature, each as small as the
number of models.  The slope also tells how far the loss can still fall, which ends the search.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.operators.ensembles import MODELS, align_predictions
from featureworks.operators.metrics import clip
from featureworks.sources import stored


def true_label_chances(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """``chances``: what each model gives to the true label, for labelled out-of-fold rows that all models scored."""
    rows = align_predictions(scores, models).where("split = 'oof' and label is not null and n_missing = 0")
    return rows.select(F.array(*[F.when(F.col("label") == 1, clip(F.col(m))).otherwise(1 - clip(F.col(m)))
                                 for m in models]).alias("chances"))


def lowest_point(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """The weights v with the lowest v'Cv / 2 - 2 s'v.

    Tries every set of models that may have a weight, so it suits up to about twelve models."""
    best, lowest = None, np.inf
    for size in range(1, len(slope) + 1):
        for chosen in map(list, combinations(range(len(slope)), size)):
            system = np.ones((size + 1, size + 1))
            system[:size, :size] = curvature[np.ix_(chosen, chosen)]
            system[size, size] = 0
            found = np.linalg.lstsq(system, np.append(2 * slope[chosen], 1), rcond=None)[0][:size]
            if found.min() < 0 or abs(found.sum() - 1) > 1e-6:
                continue
            v = np.zeros(len(slope))
            v[chosen] = found / found.sum()
            value = v @ curvature @ v / 2 - 2 * slope @ v
            if value < lowest:
                best, lowest = v, value
    return best


def tune_blend_weights(scores: DataFrame, models: Sequence[str] = tuple(MODELS), tolerance: float = 1e-9,
                       max_steps: int = 100) -> DataFrame:
    """``model, weight, model_loss, blend_loss, n``: the weights whose blend has the lowest log loss.

    ``blend_loss`` is at most ``tolerance`` above the lowest possible.  Without any row to learn from,
    weights and losses are null and ``n`` is 0."""
    rows = stored(true_label_chances(scores, models), "blend_chances")
    k = len(models)

    def measure(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss, slope and curvature of the blend with these weights."""
        blend = sum(F.col("chances")[i] * float(w) for i, w in enumerate(weights))
        ratio = F.transform("chances", lambda c: c / F.col("blend"))
        products = F.flatten(F.transform("ratio", lambda a: F.transform("ratio", lambda b: a * b)))
        found = (rows.withColumn("blend", blend).withColumn("ratio", ratio)
                 .agg(-F.avg(F.log("blend")), Summarizer.mean(array_to_vector("ratio")),
                      Summarizer.mean(array_to_vector(products))).first())
        return found[0], found[1].toArray(), found[2].toArray().reshape(k, k)

    alone = rows.agg(F.count("*"), *[-F.avg(F.log(F.col("chances")[i])) for i in range(k)]).first()
    schema = "model string, weight double, model_loss double, blend_loss double, n long"
    if not alone[0]:
        return scores.sparkSession.createDataFrame([(m, None, None, None, 0) for m in models], schema)

    weights, step = np.full(k, 1 / k), 1.0
    loss, slope, curvature = measure(weights)
    for _ in range(max_steps):
        if slope.max() - 1 <= tolerance or step < 1e-6:  # the loss can fall by no more than this
            break
        trial = weights + step * (lowest_point(slope, curvature) - weights)
        measured = measure(trial)
        if measured[0] < loss:
            weights, (loss, slope, curvature), step = trial, measured, 1.0
        else:
            step /= 2
    return scores.sparkSession.createDataFrame(
        [(m, float(w), float(own), float(loss), alone[0]) for m, w, own in zip(models, weights, alone[1:])], schema)
