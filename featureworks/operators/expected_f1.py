"""Expected-F1 basket choice.

Given independent inclusion probabilities for a user's candidate products,
choose how many of the most likely products to predict, and whether to add
the token ``None`` (which is true exactly when no candidate is bought), so as
to maximise the expected F1 of the predicted set against the true set.

The exact expectation follows Ye et al., 2012 ("Optimizing F-measures: a
tale of two approaches"): for the top-k prefix, with A = true items among
the first k and S = all true items,

    E[F1 | k, no None]   = 2 E[A / (S + k)]
    E[F1 | k, with None] = 2 E[A / (S + k + 1)] + P(no item) 2 / (k + 2)

and E[F1 | 0, with None] = P(no item).  :func:`best_choice` evaluates every
k exactly in O(n^2) per order (see there), where n is that order's candidate
count (bounded by the user's purchase history).

Candidates of an order are gathered into one sorted array with
``collect_list`` (a per-order group, bounded by the user's history) and
evaluated by an Arrow-batched ``pandas_udf`` over many orders at once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_TYPE = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("with_none", T.BooleanType()),
    T.StructField("expected_f1", T.DoubleType()),
])


@lru_cache(maxsize=4096)
def _nodes(m: int) -> tuple[np.ndarray, np.ndarray]:
    """Gauss-Legendre nodes and weights on [0, 1] (cached per size)."""
    nodes, weights = np.polynomial.legendre.leggauss(m)
    return (nodes + 1.0) / 2.0, weights / 2.0


def best_choice(p: np.ndarray, p_none: float | None = None) -> tuple[int, bool, float]:
    """(k, with_none, expected F1) for probabilities sorted descending.

    By default the true set is {None} with probability prod(1 - p).  When
    ``p_none`` is given (for example from a separate no-reorder model), the
    true set is {None} with that probability and otherwise the items follow
    the independent model conditioned on at least one being present.  Ties go
    to the smaller k, then to leaving ``None`` out.

    With S the number of true items and A_k those among the first k,
    E[A_k / (S + c)] = integral over x in [0, 1] of
    x^(c-1) * E[A_k x^S] = x^c * G(x) * sum_{i<=k} p_i / (1 - p_i + p_i x),
    where G(x) = prod_j (1 - p_j + p_j x).  The integrand is a polynomial of
    degree at most 2n, so Gauss-Legendre quadrature with n + 1 nodes is exact
    and every k is evaluated in O(n^2) in total.
    """
    p = np.clip(np.asarray(p, dtype=np.float64), 0.0, 1.0)
    n = len(p)
    q = 1.0 - p
    p_empty = float(np.prod(q))
    if p_none is None:
        w_none, w_items = p_empty, 1.0
    else:
        w_none = float(p_none)
        w_items = (1.0 - w_none) / (1.0 - p_empty) if p_empty < 1.0 - 1e-12 else 0.0
    if n == 0:
        return (0, True, w_none)
    x, w = _nodes(n + 1)
    factors = q[:, None] + p[:, None] * x[None, :]
    # p_i * prod_{j != i} (q_j + p_j x), accumulated over the first k items.
    g = np.prod(factors, axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(factors > 0, p[:, None] / factors, 0.0)
    partial = np.cumsum(ratio * g[None, :], axis=0)
    if np.any(factors <= 0):  # p = 1 exactly: compute the leave-one-out products directly
        partial = np.cumsum(np.stack([p[i] * np.prod(np.delete(factors, i, axis=0), axis=0)
                                      for i in range(n)]), axis=0)
    k = np.arange(1, n + 1)
    xk = x[None, :] ** k[:, None]
    e0 = w_items * 2.0 * ((partial * xk) @ w)
    e1 = w_items * 2.0 * ((partial * xk * x[None, :]) @ w) + w_none * 2.0 / (k + 2)
    best = (0, True, w_none)
    for i in range(n):
        for with_none, e in ((False, float(e0[i])), (True, float(e1[i]))):
            if e > best[2] + 1e-12:
                best = (i + 1, with_none, e)
    return best


@F.pandas_udf(RESULT_TYPE)
def _choose(probs: pd.Series, p_none: pd.Series) -> pd.DataFrame:
    rows = []
    for v, pn in zip(probs, p_none):
        pn = None if pn is None or pn != pn else float(pn)
        if v is None or not len(v):
            rows.append((0, True, 1.0 if pn is None else pn))
        else:
            rows.append(best_choice(np.asarray(v, dtype=np.float64), pn))
    return pd.DataFrame(rows, columns=["k", "with_none", "expected_f1"])


def choose_baskets(scores: DataFrame, order_col: str = "order_id", item_col: str = "product_id",
                   prob_col: str = "p", none_probs: DataFrame | None = None,
                   none_col: str = "p_none") -> DataFrame:
    """One row per order: ``products`` (chosen ids in descending probability,
    ties by id, then 'None' when chosen), ``k``, ``with_none`` and
    ``expected_f1``.  ``none_probs`` (order_col, none_col) optionally gives
    each order's probability that nothing is bought."""
    ranked = (scores.groupBy(order_col)
              .agg(F.sort_array(F.collect_list(
                  F.struct((-F.col(prob_col)).alias("neg_p"), F.col(item_col).alias("item"))))
                  .alias("c")))
    if none_probs is not None:
        ranked = ranked.join(none_probs.select(order_col, F.col(none_col).alias("_pn")), order_col,
                             "left")
    else:
        ranked = ranked.withColumn("_pn", F.lit(None).cast("double"))
    probs = F.transform("c", lambda x: -x["neg_p"])
    chosen = ranked.select(order_col, "c", _choose(probs, F.col("_pn")).alias("r"))
    items: Column = F.transform(F.slice("c", 1, F.greatest(F.col("r.k"), F.lit(1))),
                                lambda x: x["item"].cast("string"))
    items = F.when(F.col("r.k") > 0, items).otherwise(F.array().cast("array<string>"))
    tokens = F.when(F.col("r.with_none"), F.concat(items, F.array(F.lit("None")))).otherwise(items)
    return chosen.select(order_col, F.array_join(tokens, " ").alias("products"),
                         F.col("r.k").alias("k"), F.col("r.with_none").alias("with_none"),
                         F.col("r.expected_f1").alias("expected_f1"))
