"""Means of nested groups that lean on the group above them where they hold few rows.

The model is ``y = m + a + b + e``: an overall mean, an effect of the outer group, one of the inner
group and a rest, all normal and independent.  How strongly means lean follows from the variances
with the greatest likelihood, which depends on the data only through the size, mean and spread of
the inner groups.  A search for the two variance ratios evaluates a whole grid of them in one pass over
the outer groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.sources.tables import stored

#: Points a side of the grid, and how often it closes in on its best point.
POINTS, ROUNDS = 15, 22
SUMS = ["weight", "total", "square", "logs"]


def ratio(place: np.ndarray) -> np.ndarray:
    """A variance ratio from 0 to very large for a place from 0 to 1."""
    return (place / np.maximum(1 - place, 1e-4)) ** 3


def _sums(groups: DataFrame, outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
    """For each pair of variance ratios, the sums over all outer groups that the likelihood needs."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((len(outer), len(SUMS)))
        for batch in batches:
            for cells in batch["cells"]:
                n, mean = (np.array([cell[c] for cell in cells])[:, None] for c in ("n", "mean"))
                v = inner + 1 / n
                s0, s1, s2 = (1 / v).sum(axis=0), (mean / v).sum(axis=0), (mean ** 2 / v).sum(axis=0)
                lean = 1 + outer * s0
                found += np.stack((s0 / lean, s1 / lean, s2 - outer * s1 ** 2 / lean,
                                   np.log(n * v).sum(axis=0) + np.log(lean)), axis=1)
        yield pd.DataFrame(found, columns=SUMS).assign(point=range(len(outer)))

    schema = ", ".join(f"{c} double" for c in SUMS)
    rows = (groups.select("cells").mapInPandas(add, f"{schema}, point long").groupBy("point").agg(*[F.sum(c).alias(c) for c in SUMS]).orderBy("point"))
    return rows.toPandas()[SUMS].to_numpy().T  # as many rows as the grid has points


def variance_ratios(groups: DataFrame, rows: int, spread: float) -> tuple[float, float, float]:
    """The overall mean, and the outer and inner variances as multiples of the rest's."""
    low, high = np.zeros(2), np.ones(2)
    for _ in range(ROUNDS):
        grid = [np.linspace(a, b, POINTS) for a, b in zip(low, high)]
        places = np.stack([g.ravel() for g in np.meshgrid(*grid)])
        weight, total, square, logs = _sums(groups, *ratio(places))
        rest = np.maximum(spread + square - total ** 2 / weight, np.finfo(float).tiny)
        best = int((rows * np.log(rest) + logs).argmin())
        width = (high - low) / 5
        low = np.clip(places[:, best] - width, 0, 1)
        high = np.clip(places[:, best] + width, 0, 1)
    return float(total[best] / weight[best]), *map(float, ratio(places[:, best]))


def nested_means(df: DataFrame, outer: str, inner: str, value: str) -> DataFrame:
    """``outer, inner, n, plain_mean, area_estimate, estimate`` of each pair of groups.

    ``area_estimate`` is the expected mean of the outer group and ``estimate`` that of the inner one, given
    all values.  Null levels are levels of their own; rows without a value don't count.
    """
    y = F.col(value)
    rows = df.where(y.isNotNull())
    centre = rows.agg(F.avg(y)).first()[0]
    if centre is None:
        return rows.select(outer, inner, F.lit(0).cast("long").alias("n"), *[
            F.lit(None).cast("double").alias(c) for c in ("plain_mean", "area_estimate", "estimate")])
    cells = rows.groupBy(outer, inner).agg(F.count("*").alias("n"), F.avg(y - centre).alias("mean"),
                                           (F.var_pop(y) * F.count("*")).alias("spread"))
    groups = stored(cells.groupBy(outer).agg(
        F.collect_list(F.struct(F.col(inner).alias("inner"), "n", "mean")).alias("cells"),
        F.sum("n").alias("n"), F.sum("spread").alias("spread")), "nested_groups")
    size, spread = groups.agg(F.sum("n"), F.sum("spread")).first()
    mean, up, down = variance_ratios(groups, size, spread)
    weight = F.aggregate("cells", F.lit(0.0), lambda s, c: s + 1 / (down + 1 / c["n"]))
    total = F.aggregate("cells", F.lit(0.0), lambda s, c: s + (c["mean"] - mean) / (down + 1 / c["n"]))
    area = F.lit(mean) + up * total / (1 + up * weight)
    found = groups.select(outer, area.alias("_area"), F.inline("cells"))
    own = F.col("_area") + down / (down + 1 / F.col("n")) * (F.col("mean") - F.col("_area"))
    return found.select(outer, F.col("inner").alias(inner), "n", (F.col("mean") + centre).alias("plain_mean"),
                        (F.col("_area") + centre).alias("area_estimate"), (own + centre).alias("estimate"))
