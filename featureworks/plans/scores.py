"""Ensemble, decision and evaluation jobs over the ``model_scores`` table.

Each job takes ``(spark, root)`` and returns a DataFrame.  The SQL constants
state the same results over a view named ``model_scores``; the tests run them
in DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators import blend_weights
from featureworks.operators import ensembles as E
from featureworks.operators import metrics as M
from featureworks.sources import read_table, scratch_dir


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_scores")


def _oof_scored(spark: SparkSession, root: str) -> DataFrame:
    return (E.aligned_scores(_scores(spark, root))
            .where((F.col("split") == "oof") & F.col("score").isNotNull()))


def align_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Model scores side by side per row with the missing-pair count."""
    return E.align_predictions(_scores(spark, root))


def blend_weighted(spark: SparkSession, root: str,
                   weights: Mapping[str, float] | None = None) -> DataFrame:
    """Weighted sum of model scores per row (weights not renormalised)."""
    return E.blend_weighted(_scores(spark, root), weights)


def blend_median(spark: SparkSession, root: str) -> DataFrame:
    """Median of available model scores per row."""
    return E.blend_median(_scores(spark, root))


def blend_minmax(spark: SparkSession, root: str, hi: float = 0.8, lo: float = 0.2) -> DataFrame:
    """Confident max / confident min / mean blend per row."""
    return E.blend_minmax(_scores(spark, root), hi, lo)


def model_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation for every model pair."""
    return E.model_correlation(_scores(spark, root))


def model_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per model on out-of-fold rows: log loss, AUC, Gini, MAE, RMSE, R squared."""
    oof = _oof_scored(spark, root)
    basic = oof.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(M.log_loss_term(F.col("label"), F.col("score"))).alias("log_loss"),
        *M.regression_aggs())
    auc = M.auc_by(oof, ["model"]).select("model", "auc")
    gini = M.gini_by(oof, ["model"])
    return (basic.join(auc, "model").join(gini, "model")
            .select("model", "n", "log_loss", "auc", "gini", "mae", "rmse", "r2"))


def cv_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model (and the equal-weight blend): AUC per fold, pooled AUC
    (fold NULL) and the mean of fold AUCs (fold -1)."""
    oof = _oof_scored(spark, root)
    blend = (oof.groupBy("row_id")
             .agg(F.avg("score").alias("score"), F.max("fold").alias("fold"),
                  F.max("label").alias("label"))
             .withColumn("model", F.lit("blend")))
    rows = oof.select("model", "fold", "score", "label").unionByName(
        blend.select("model", "fold", "score", "label"))
    # One ranking pass serves both grains: the rows are stacked once more
    # under a pooled marker instead of ranking them twice.
    stacked = (rows.withColumn("_pooled", F.lit(False))
               .unionByName(rows.withColumn("_pooled", F.lit(True))
                            .withColumn("fold", F.lit(None).cast("int"))))
    both = M.auc_by(stacked, ["model", "_pooled", "fold"])
    per_fold = both.where(~F.col("_pooled")).drop("_pooled")
    pooled = both.where(F.col("_pooled")).select("model", "fold", "n", "auc")
    mean = (per_fold.groupBy("model")
            .agg(F.sum("n").alias("n"), F.avg("auc").alias("auc"))
            .select("model", F.lit(-1).alias("fold"), "n", "auc"))
    return per_fold.select("model", "fold", "n", "auc").unionByName(pooled).unionByName(mean)


def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the F1-maximising threshold on the 0.00..0.99 grid."""
    return M.best_f1_threshold(_oof_scored(spark, root), ["model"])


def fractional_rank(spark: SparkSession, root: str) -> DataFrame:
    """Per model, each row's average rank divided by the number of scored rows."""
    scored = E.aligned_scores(_scores(spark, root)).where(F.col("score").isNotNull())
    return M.fractional_rank(scored, ["model"]).select("row_id", "model", "frac_rank")


def consensus_labels(spark: SparkSession, root: str, tail: float = 0.05) -> DataFrame:
    """Confident labels agreed by at least two models' tails."""
    return E.consensus_labels(_scores(spark, root), tail)


def repair_labels(spark: SparkSession, root: str, tail: float = 0.05) -> DataFrame:
    """Out-of-fold labels overwritten by the consensus."""
    return E.repair_labels(_scores(spark, root), tail)


def pseudo_label(spark: SparkSession, root: str, tail: float = 0.05) -> DataFrame:
    """Training rows plus consensus-labelled test rows."""
    return E.pseudo_label(_scores(spark, root), tail)


def calibrate_rate(spark: SparkSession, root: str) -> DataFrame:
    """Blended scores rescaled to the label rate below 0.5, then clipped."""
    return E.calibrate_rate(_scores(spark, root))


def tune_blend_weights(spark: SparkSession, root: str) -> DataFrame:
    """The models' weights in the blend with the lowest log loss on out-of-fold rows."""
    return blend_weights.tune_blend_weights(read_table(spark, root, "model_scores"))


def write_submission(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write test-row blends as one headered CSV file (row_id, score) and
    return the written file's rows.

    The blend is computed in parallel; only the final file write runs in a
    single task, because the output is by definition one file.
    """
    sub = E.submission_scores(_scores(spark, root))
    path = output or scratch_dir(spark, "submission")
    (sub.repartition(1).write.mode("errorifexists").option("header", True).csv(path))
    return spark.read.schema("row_id long, score string").option("header", True).csv(path)


_ALIGNED_SQL = """
WITH a AS (
  SELECT DISTINCT row_id, model, split, fold,
    CASE WHEN model = 'net_d' THEN 1 - score ELSE score END AS score, label
  FROM model_scores)
"""

ALIGN_PREDICTIONS_SQL = _ALIGNED_SQL + """
SELECT row_id, max(split) AS split, max(fold) AS fold, max(label) AS label,
  max(score) FILTER (WHERE model = 'gbt_a') AS gbt_a,
  max(score) FILTER (WHERE model = 'gbt_b') AS gbt_b,
  max(score) FILTER (WHERE model = 'forest_c') AS forest_c,
  max(score) FILTER (WHERE model = 'net_d') AS net_d,
  max(score) FILTER (WHERE model = 'knn_e') AS knn_e,
  ((max(score) FILTER (WHERE model = 'gbt_a') IS NULL)::INT
   + (max(score) FILTER (WHERE model = 'gbt_b') IS NULL)::INT
   + (max(score) FILTER (WHERE model = 'forest_c') IS NULL)::INT
   + (max(score) FILTER (WHERE model = 'net_d') IS NULL)::INT
   + (max(score) FILTER (WHERE model = 'knn_e') IS NULL)::INT) AS n_missing
FROM a GROUP BY row_id
"""

BLEND_WEIGHTED_SQL = _ALIGNED_SQL + """
SELECT row_id, coalesce(sum(CASE WHEN model IN ('gbt_a', 'gbt_b', 'forest_c', 'net_d', 'knn_e')
                                 THEN 0.2 * score END), 0.0) AS blend
FROM a GROUP BY row_id
"""

BLEND_MEDIAN_SQL = _ALIGNED_SQL + "SELECT row_id, median(score) AS blend FROM a GROUP BY row_id"

BLEND_MINMAX_SQL = _ALIGNED_SQL + """
SELECT row_id, CASE WHEN min(score) > 0.8 THEN max(score) WHEN max(score) < 0.2 THEN min(score)
                    ELSE avg(score) END AS blend
FROM a GROUP BY row_id
"""

MODEL_CORRELATION_SQL = _ALIGNED_SQL + """
SELECT x.model AS model_a, y.model AS model_b, count(*) AS n, corr(x.score, y.score) AS correlation
FROM a x JOIN a y ON x.row_id = y.row_id AND x.model < y.model
WHERE x.score IS NOT NULL AND y.score IS NOT NULL
GROUP BY x.model, y.model
"""

_OOF_SQL = _ALIGNED_SQL + """,
o AS (SELECT * FROM a WHERE split = 'oof' AND score IS NOT NULL)
"""

MODEL_METRICS_SQL = _OOF_SQL + """,
c AS (SELECT model, score, sum(label) AS pos, sum(1 - label) AS neg FROM o GROUP BY model, score),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY score
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
        FROM c),
auc AS (SELECT model, sum(pos * (nb + 0.5 * neg)) / (sum(pos) * sum(neg)) AS auc FROM cum GROUP BY model),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY score DESC, row_id) AS r,
             count(*) OVER (PARTITION BY model) AS n FROM o),
g AS (SELECT model, (sum(label * (n - r + 1)) / sum(label) - (any_value(n) + 1) / 2) / any_value(n) AS g,
             ((sum(label) * any_value(n) - sum(label) * (sum(label) - 1) / 2) / sum(label)
               - (any_value(n) + 1) / 2) / any_value(n) AS gb
      FROM r GROUP BY model),
b AS (SELECT model, count(*) AS n,
        avg(-(label * ln(greatest(least(score, 1 - 1e-15), 1e-15))
              + (1 - label) * ln(1 - greatest(least(score, 1 - 1e-15), 1e-15)))) AS log_loss,
        avg(abs(score - label)) AS mae, sqrt(avg((score - label) * (score - label))) AS rmse,
        1 - sum((score - label) * (score - label))
            / (sum(label * label) - sum(label) * sum(label) / count(*)) AS r2
      FROM o GROUP BY model)
SELECT b.model, n, log_loss, auc, g / gb AS gini, mae, rmse, r2
FROM b JOIN auc USING (model) JOIN g USING (model)
"""

_AUC_BY_SQL = """
c AS (SELECT model, fold, score, sum(label) AS pos, sum(1 - label) AS neg FROM rows GROUP BY ALL),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model, fold ORDER BY score
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
        FROM c),
pf AS (SELECT model, fold, (sum(pos) + sum(neg))::BIGINT AS n,
              sum(pos * (nb + 0.5 * neg)) / (sum(pos) * sum(neg)) AS auc FROM cum GROUP BY model, fold),
cp AS (SELECT model, score, sum(label) AS pos, sum(1 - label) AS neg FROM rows GROUP BY ALL),
cump AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY score
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
         FROM cp),
pooled AS (SELECT model, NULL::INTEGER AS fold, (sum(pos) + sum(neg))::BIGINT AS n,
                  sum(pos * (nb + 0.5 * neg)) / (sum(pos) * sum(neg)) AS auc FROM cump GROUP BY model)
SELECT * FROM pf
UNION ALL SELECT * FROM pooled
UNION ALL SELECT model, -1, sum(n)::BIGINT, avg(auc) FROM pf GROUP BY model
"""

CV_REPORT_SQL = _OOF_SQL + """,
rows AS (SELECT model, fold, score, label FROM o
         UNION ALL
         SELECT 'blend', max(fold), avg(score), max(label) FROM o GROUP BY row_id),
""" + _AUC_BY_SQL

BEST_THRESHOLD_SQL = _OOF_SQL + """,
t AS (SELECT range / 100 AS t, range AS j FROM range(100)),
f AS (SELECT model, t.j, t.t,
        count(*) FILTER (WHERE score > t.t AND label = 1) AS tp,
        count(*) FILTER (WHERE score > t.t AND label = 0) AS fp,
        count(*) FILTER (WHERE score <= t.t AND label = 1) AS fn
      FROM o CROSS JOIN t GROUP BY model, t.j, t.t),
s AS (SELECT model, t, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1, j
      FROM f)
SELECT model, arg_max(t, (f1, -j)) AS threshold, max(f1) AS f1 FROM s GROUP BY model
"""

FRACTIONAL_RANK_SQL = _ALIGNED_SQL + """
SELECT row_id, model,
  (rank() OVER w + (count(*) OVER (PARTITION BY model, score) - 1) / 2.0)
    / count(*) OVER (PARTITION BY model) AS frac_rank
FROM a WHERE score IS NOT NULL
WINDOW w AS (PARTITION BY model ORDER BY score)
"""

CONSENSUS_LABELS_SQL = "WITH fr AS (" + FRACTIONAL_RANK_SQL + """),
v AS (SELECT row_id, CASE WHEN frac_rank > 1 - 0.05 THEN 1 WHEN frac_rank < 0.05 THEN 0 END AS v FROM fr)
SELECT row_id, min(v) AS consensus, count(*)::INTEGER AS n_votes
FROM v WHERE v IS NOT NULL GROUP BY row_id HAVING count(*) >= 2 AND min(v) = max(v)
"""

REPAIR_LABELS_SQL = "WITH cl AS (" + CONSENSUS_LABELS_SQL + "), " + _ALIGNED_SQL.replace(
    "WITH a AS", "a AS") + """,
h AS (SELECT row_id, max(split) AS split, max(label) AS label FROM a GROUP BY row_id)
SELECT h.row_id, h.label, coalesce(cl.consensus, h.label) AS new_label,
  coalesce(cl.consensus, h.label) IS DISTINCT FROM h.label AS changed
FROM h LEFT JOIN cl USING (row_id) WHERE h.split = 'oof'
"""

PSEUDO_LABEL_SQL = "WITH cl AS (" + CONSENSUS_LABELS_SQL + "), " + _ALIGNED_SQL.replace(
    "WITH a AS", "a AS") + """,
h AS (SELECT row_id, max(split) AS split, max(fold) AS fold, max(label) AS label FROM a GROUP BY row_id)
SELECT row_id, label, fold, false AS is_pseudo FROM h WHERE split = 'oof'
UNION ALL
SELECT h.row_id, cl.consensus, NULL, true FROM h JOIN cl USING (row_id) WHERE h.split = 'test'
"""

CALIBRATE_RATE_SQL = "WITH b AS (" + BLEND_WEIGHTED_SQL + "), " + _ALIGNED_SQL.replace(
    "WITH a AS", "a AS") + """,
h AS (SELECT row_id, max(split) AS split, max(label) AS label FROM a GROUP BY row_id),
r AS (SELECT * FROM b JOIN h USING (row_id)),
f AS (SELECT sum(label) / sum(blend) AS factor FROM r WHERE split = 'oof' AND blend IS NOT NULL)
SELECT row_id, greatest(least(CASE WHEN blend < 0.5 THEN blend * factor ELSE blend END, 1 - 1e-15), 1e-15)
  AS calibrated
FROM r, f
"""
