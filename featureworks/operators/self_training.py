"""Train models per group, correct labels by their consensus, add confident unlabelled rows and train again.

Every group has three models of its own: a logistic one and two Gaussian ones, with and without the
covariances between components.  All are fitted from sums over the group's rows, so a group of any size
is spread over many tasks, and all groups are fitted at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureworks.operators import vectors as V
from featureworks.operators.ensembles import consensus_labels
from featureworks.operators.folds import hash_fold
from featureworks.sources import stored

#: Share of the covariances between components that each Gaussian model keeps.
GAUSSIANS = {"independent": 0.0, "joined": 0.5}
RIDGE = 0.05


def gaussian_fits(train: DataFrame, group_col: str) -> DataFrame:
    """``group_col``, and for each Gaussian model and label (as in ``joined_1``) its mean, the inverse of its
    covariance and the constant of its log density; null for a label that the group lacks."""
    def fitted(keep: float):
        @F.pandas_udf("mean array<double>, inverse array<double>, constant double")
        def fit(mean: pd.Series, products: pd.Series, n: pd.Series) -> pd.DataFrame:
            out = []
            for m, p, count in zip(mean, products, n):
                covariance = p.reshape(len(m), -1) - np.outer(m, m)
                own = np.diag(np.diag(covariance) + RIDGE)
                covariance = own + keep * (covariance - np.diag(np.diag(covariance)))
                out.append((m, np.linalg.inv(covariance).ravel(),
                            np.log(count) - np.linalg.slogdet(covariance)[1] / 2))
            return pd.DataFrame(out, columns=["mean", "inverse", "constant"])
        return fit("mean", "m2", "n")

    moments = V.group_moments(train, [group_col, "y"], "z", second=True)
    fits = moments.select(group_col, "y", *[fitted(keep).alias(kind) for kind, keep in GAUSSIANS.items()])
    return fits.groupBy(group_col).agg(*[F.max_by(kind, F.when(F.col("y") == c, 1)).alias(f"{kind}_{c}")
                                         for kind in GAUSSIANS for c in (0, 1)])


@F.pandas_udf(T.DoubleType())
def log_density(z: pd.Series, fit: pd.DataFrame) -> pd.Series:
    """The Gaussian log density of each vector, up to a shared constant; minus infinity without a fit."""
    out = np.full(len(z), -np.inf)
    for i, (x, mean, inverse, constant) in enumerate(zip(z, fit["mean"], fit["inverse"], fit["constant"])):
        if mean is not None:
            off = x - mean
            out[i] = constant - off @ inverse.reshape(len(x), -1) @ off / 2
    return pd.Series(out)


def model_scores(train: DataFrame, rows: DataFrame, group_col: str) -> DataFrame:
    """``vec_id, model, score``: the chance of label 1 for each of ``rows`` from its group's three models.

    ``train`` has the vectors ``x`` with labels ``y``.  Rows of groups without training rows get no score."""
    known = stored(V.standardize(train, group_col), "self_training")
    logistic = V.logistic_by_group(known, group_col)
    scored = (V.standardize(rows, group_col, fit_on=train).join(logistic, group_col)
              .join(gaussian_fits(known, group_col), group_col))

    def gaussian(kind: str) -> Column:
        return 1 / (1 + F.exp(log_density("z", f"{kind}_0") - log_density("z", f"{kind}_1")))

    chances = {"logistic": V.logistic(F.col("weights"), F.concat(F.array(F.lit(1.0)), "z")),
               **{kind: gaussian(kind) for kind in GAUSSIANS}}
    return scored.select("vec_id", F.explode(F.create_map(
        *[part for kind, chance in chances.items() for part in (F.lit(kind), chance)])).alias("model", "score"))


def self_train(rows: DataFrame, tail: float = 0.3, folds: int = 5) -> DataFrame:
    """``vec_id, group_id, first_score, score`` for the rows of ``rows`` without a label ``y``.

    First, each labelled row is scored by models that have not seen it, and each unlabelled row by models of
    all labelled ones.  Where at least two models place a row in the same ``tail`` of their ranking and none
    in the other, that label replaces the row's own or joins the training.  Then all models are fitted again.
    The scores are the models' mean chance of label 1 before and after; null for groups without any label."""
    fold = F.when(F.col("y").isNotNull(), hash_fold(0, F.col("vec_id"), folds)).otherwise(folds)
    rows = rows.withColumn("fold", fold)
    labelled, unlabelled = rows.where("y is not null"), rows.where("y is null")
    # A model of a group and fold learns from the group's other folds; the one numbered ``folds`` from all.
    copies = labelled.withColumn("unseen", F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(folds)), F.col("fold"))))
    first = stored(model_scores(copies.withColumn("cell", F.concat_ws("_", "group_id", "unseen")),
                                rows.withColumn("cell", F.concat_ws("_", "group_id", "fold")), "cell")
                   .join(rows.select("vec_id", F.col("y").isNotNull().alias("known")), "vec_id"), "self_training")
    # Labelled and unlabelled rows are ranked apart, as if other models had scored them.
    agreed = consensus_labels(first.select(
        F.col("vec_id").alias("row_id"), F.concat_ws("_", "model", "known").alias("model"), "score",
        *[F.lit(None).cast(t).alias(c) for c, t in (("split", "string"), ("fold", "int"), ("label", "int"))]), tail)
    taught = stored(rows.join(agreed.select(F.col("row_id").alias("vec_id"), "consensus"), "vec_id", "left")
                    .select("vec_id", "group_id", "x", F.coalesce("consensus", "y").alias("y"))
                    .where("y is not null"), "self_training")
    second = model_scores(taught, unlabelled, "group_id")
    before, after = (s.groupBy("vec_id").agg(F.avg("score").alias(name))
                     for s, name in ((first.where("not known"), "first_score"), (second, "score")))
    return (unlabelled.select("vec_id", "group_id").join(before, "vec_id", "left").join(after, "vec_id", "left"))
