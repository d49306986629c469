"""Blending and label decisions over a long table of model scores.

The input has one row per (row, model): ``row_id``, ``model``, ``split``
(``oof`` or ``test``), ``fold``, ``score``, ``label``.  Models that score the
other class are flipped to ``1 - score`` once, in :func:`aligned_scores`, and
every other operator starts from that long table.  Per-row blends are plain
``groupBy(row_id)`` aggregates; the wide layout is produced only where a
result needs one column per model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.operators.metrics import clip, fractional_rank

MODELS = ["gbt_a", "gbt_b", "forest_c", "net_d", "knn_e"]
FLIPPED = ["net_d"]


def aligned_scores(scores: DataFrame, flipped: Sequence[str] = tuple(FLIPPED)) -> DataFrame:
    """Long table with exact repeats removed and flipped models turned into
    ``1 - score``."""
    cols = ["row_id", "model", "split", "fold", "score", "label"]
    s = scores.select(*cols).dropDuplicates(cols)
    return s.withColumn("score", F.when(F.col("model").isin(list(flipped)), 1 - F.col("score"))
                        .otherwise(F.col("score")))


def row_header(aligned: DataFrame) -> DataFrame:
    """One row per row_id with its split, fold and label."""
    return aligned.groupBy("row_id").agg(F.max("split").alias("split"), F.max("fold").alias("fold"),
                                         F.max("label").alias("label"))


def align_predictions(scores: DataFrame, models: Sequence[str] = tuple(MODELS)) -> DataFrame:
    """One row per row_id with one score column per model and the count of
    missing model columns."""
    a = aligned_scores(scores)
    wide = a.groupBy("row_id").agg(
        F.max("split").alias("split"), F.max("fold").alias("fold"), F.max("label").alias("label"),
        *[F.max(F.when(F.col("model") == m, F.col("score"))).alias(m) for m in models])
    missing = sum(F.col(m).isNull().cast("int") for m in models)
    return wide.select("row_id", "split", "fold", "label", *models, missing.alias("n_missing"))


def blend_weighted(scores: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Per row, sum of weight x score; missing or NULL scores add 0 and the
    weights are not renormalised."""
    w = weights or {m: 1.0 / len(MODELS) for m in MODELS}
    weight = F.coalesce(F.element_at(F.create_map(*[x for m, v in w.items()
                                                   for x in (F.lit(m), F.lit(float(v)))]),
                                     F.col("model")), F.lit(0.0))
    return (aligned_scores(scores).groupBy("row_id")
            .agg(F.coalesce(F.sum(weight * F.col("score")), F.lit(0.0)).alias("blend")))


def blend_median(scores: DataFrame) -> DataFrame:
    """Per row, the exact median of the available scores."""
    return aligned_scores(scores).groupBy("row_id").agg(F.median("score").alias("blend"))


def blend_mean(scores: DataFrame) -> DataFrame:
    """Per row, the mean of the available scores."""
    return aligned_scores(scores).groupBy("row_id").agg(F.avg("score").alias("blend"))


def blend_minmax(scores: DataFrame, hi: float = 0.8, lo: float = 0.2) -> DataFrame:
    """Max when every available score exceeds ``hi``, min when every one is
    below ``lo``, otherwise the mean."""
    agg = aligned_scores(scores).groupBy("row_id").agg(
        F.min("score").alias("mn"), F.max("score").alias("mx"), F.avg("score").alias("mean"))
    return agg.select("row_id", F.when(F.col("mn") > hi, F.col("mx"))
                      .when(F.col("mx") < lo, F.col("mn")).otherwise(F.col("mean")).alias("blend"))


def model_correlation(scores: DataFrame, models: Sequence[str] = tuple(MODELS)) -> DataFrame:
    """Pearson correlation of every model pair over rows both scored, from a
    single aggregate over the wide table."""
    wide = align_predictions(scores, models)
    pairs = [(a, b) for a in sorted(models) for b in sorted(models) if a < b]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count_if(both).alias(f"n__{a}__{b}"), F.corr(a, b).alias(f"c__{a}__{b}")]
    row = wide.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"),
                 F.col(f"n__{a}__{b}").alias("n"), F.col(f"c__{a}__{b}").alias("correlation"))
        for a, b in pairs]))
    return row.select(stacked.alias("p")).select("p.*")


def consensus_labels(scores: DataFrame, tail: float = 0.05) -> DataFrame:
    """Rows where at least two models vote in their tails (fractional rank
    above 1 - tail votes 1, below tail votes 0) and all votes agree."""
    ranked = fractional_rank(aligned_scores(scores).where(F.col("score").isNotNull()), ["model"])
    vote = (F.when(F.col("frac_rank") > 1 - tail, 1).when(F.col("frac_rank") < tail, 0))
    votes = (ranked.select("row_id", vote.alias("v")).where(F.col("v").isNotNull())
             .groupBy("row_id").agg(F.count(F.lit(1)).cast("int").alias("n_votes"),
                                    F.min("v").alias("lo"), F.max("v").alias("hi")))
    return (votes.where((F.col("n_votes") >= 2) & (F.col("lo") == F.col("hi")))
            .select("row_id", F.col("lo").alias("consensus"), "n_votes"))


def repair_labels(scores: DataFrame, tail: float = 0.05) -> DataFrame:
    """Out-of-fold labels overwritten by the consensus where one exists."""
    oof = row_header(aligned_scores(scores)).where(F.col("split") == "oof")
    cons = consensus_labels(scores, tail)
    new = F.coalesce(F.col("consensus"), F.col("label"))
    return (oof.join(cons, "row_id", "left")
            .select("row_id", "label", new.alias("new_label"),
                    (~new.eqNullSafe(F.col("label"))).alias("changed")))


def pseudo_label(scores: DataFrame, tail: float = 0.05) -> DataFrame:
    """Training rows plus confidently labelled test rows flagged as pseudo."""
    head = row_header(aligned_scores(scores))
    train = head.where(F.col("split") == "oof").select(
        "row_id", "label", "fold", F.lit(False).alias("is_pseudo"))
    cons = consensus_labels(scores, tail)
    added = (head.where(F.col("split") == "test").join(cons, "row_id")
             .select("row_id", F.col("consensus").alias("label"), F.lit(None).cast("int").alias("fold"),
                     F.lit(True).alias("is_pseudo")))
    return train.unionByName(added)


def calibrate_rate(scores: DataFrame, below: float = 0.5) -> DataFrame:
    """Scale blended scores under ``below`` so that their out-of-fold sum
    matches the label count, then clip to (0, 1)."""
    blend = blend_weighted(scores)
    head = row_header(aligned_scores(scores))
    rows = blend.join(head, "row_id")
    factor = (rows.where((F.col("split") == "oof") & F.col("blend").isNotNull())
              .agg((F.sum("label") / F.sum("blend")).alias("factor")))
    scaled = F.when(F.col("blend") < below, F.col("blend") * F.col("factor")).otherwise(F.col("blend"))
    return (rows.crossJoin(F.broadcast(factor))
            .select("row_id", clip(scaled).alias("calibrated")))


def submission_scores(scores: DataFrame) -> DataFrame:
    """Test rows with the equal-weight blend, clipped and formatted with six
    decimals (half-even)."""
    head = row_header(aligned_scores(scores)).where(F.col("split") == "test").select("row_id")
    blend = blend_weighted(scores)
    return (head.join(blend, "row_id")
            .select("row_id", F.format_string("%.6f", F.bround(clip(F.col("blend")), 6))
                    .alias("score")))
