"""Evaluation metrics as distributed aggregates.

Every metric here is computed by Spark aggregates over the whole table; no
scores are collected to the driver.  Metrics that depend on a global order
(exact AUC with half credit for ties, normalised Gini, fractional ranks) use
:func:`featureworks.operators.ordering.ordered_prefix`, which range-partitions
the rows instead of funnelling a group through one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.operators.ordering import global_row_number, ordered_prefix

EPS = 1e-15


def clip(col: Column, lo: float = EPS, hi: float = 1 - EPS) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL."""
    return F.when(col.isNull(), F.lit(None).cast("double")) \
        .when(col < lo, F.lit(lo)).when(col > hi, F.lit(hi)).otherwise(col.cast("double"))


def log_loss_term(label: Column, score: Column) -> Column:
    p = clip(score)
    return -(label * F.log(p) + (1 - label) * F.log(1 - p))


def auc_by(df: DataFrame, group_cols: Sequence[str], score: str = "score",
           label: str = "label") -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs with
    the positive scored higher, ties counting one half.

    Rows are first reduced to one row per distinct (group, score) with
    positive and negative counts; the running count of negatives below each
    score comes from the range-partitioned prefix sum.
    """
    groups = list(group_cols)
    counts = (df.groupBy(*groups, score)
              .agg(F.sum(F.col(label).cast("double")).alias("pos"),
                   F.sum((1 - F.col(label)).cast("double")).alias("neg")))
    pref = ordered_prefix(counts, groups, [score], ["pos", "neg"])
    return (pref.groupBy(*groups)
            .agg(F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("_num"),
                 F.first("pos_total").alias("_p"), F.first("neg_total").alias("_n"))
            .select(*groups,
                    (F.col("_p") + F.col("_n")).cast("long").alias("n"),
                    F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                           F.col("_num") / (F.col("_p") * F.col("_n"))).alias("auc")))


def gini_by(df: DataFrame, group_cols: Sequence[str], score: str = "score",
            label: str = "label", tie: str = "row_id") -> DataFrame:
    """Normalised Gini per group.

    Rows sorted by score descending, ties by ``tie`` ascending; with position
    r (from 1) and n rows, G = (sum y (n - r + 1) / P - (n + 1) / 2) / n, and
    the result is G divided by G of the labels sorted descending.
    """
    groups = list(group_cols)
    ranked = global_row_number(df, groups, [score, tie], descending=[True, False],
                               name="_r", total_name="_n")
    y = F.col(label).cast("double")
    agg = (ranked.groupBy(*groups)
           .agg(F.sum(y * (F.col("_n") - F.col("_r") + 1)).alias("_s"),
                F.sum(y).alias("_p"), F.first("_n").alias("_n")))
    g = (F.col("_s") / F.col("_p") - (F.col("_n") + 1) / 2) / F.col("_n")
    perfect_sum = F.col("_p") * F.col("_n") - F.col("_p") * (F.col("_p") - 1) / 2
    g_best = (perfect_sum / F.col("_p") - (F.col("_n") + 1) / 2) / F.col("_n")
    return agg.select(*groups, F.when((F.col("_p") > 0) & (g_best != 0), g / g_best).alias("gini"))


def regression_aggs(label: str = "label", score: str = "score") -> list[Column]:
    """MAE, RMSE and R squared of ``score`` against ``label`` as aggregates."""
    err = F.col(score) - F.col(label)
    y = F.col(label).cast("double")
    sse = F.sum(err * err)
    sst = F.sum(y * y) - F.pow(F.sum(y), 2) / F.count(F.lit(1))
    return [F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
            F.when(sst != 0, 1 - sse / sst).alias("r2")]


def fractional_rank(df: DataFrame, group_cols: Sequence[str], score: str = "score"
                    ) -> DataFrame:
    """Add ``frac_rank``: average rank (ties share the mean of their ranks)
    of ``score`` within its group, divided by the group's row count."""
    groups = list(group_cols)
    counts = df.groupBy(*groups, score).agg(F.count(F.lit(1)).alias("_c"))
    pref = ordered_prefix(counts, groups, [score], ["_c"])
    ranks = pref.select(*groups, score,
                        ((F.col("_c_before") + (F.col("_c") + 1) / 2) / F.col("_c_total"))
                        .alias("frac_rank"))
    return df.join(ranks, [*groups, score])


def best_f1_threshold(df: DataFrame, group_cols: Sequence[str], score: str = "score",
                      label: str = "label", steps: int = 100) -> DataFrame:
    """Per group, the threshold among 0, 1/steps, ..., (steps-1)/steps that
    maximises F1 when predicting 1 for ``score > t``; ties to the lowest t.

    Each row is reduced to ``c`` = the number of grid thresholds strictly
    below its score, so one small aggregate by (group, c) yields TP and FP for
    every threshold.
    """
    groups = list(group_cols)
    grid = F.array(*[F.lit(j / steps) for j in range(steps)])
    c = F.size(F.filter(grid, lambda t: t < F.col(score)))
    counts = (df.groupBy(*groups, c.alias("c"))
              .agg(F.sum(F.col(label).cast("long")).alias("pos"),
                   F.sum((1 - F.col(label)).cast("long")).alias("neg")))
    per_t = (counts.select(*groups, "c", "pos", "neg",
                           F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("j"))
             .groupBy(*groups, "j")
             .agg(F.sum(F.when(F.col("c") > F.col("j"), F.col("pos")).otherwise(0)).alias("tp"),
                  F.sum(F.when(F.col("c") > F.col("j"), F.col("neg")).otherwise(0)).alias("fp"),
                  F.sum("pos").alias("p")))
    denom = 2 * F.col("tp") + F.col("fp") + (F.col("p") - F.col("tp"))
    f1 = F.when(denom > 0, 2 * F.col("tp") / denom).otherwise(0.0)
    best = (per_t.withColumn("f1", f1)
            .groupBy(*groups)
            .agg(F.max_by(F.struct("j", "f1"), F.struct(F.col("f1"), -F.col("j"))).alias("b")))
    return best.select(*groups, (F.col("b.j") / steps).alias("threshold"), F.col("b.f1").alias("f1"))
