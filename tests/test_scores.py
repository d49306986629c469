import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureworks.operators import metrics as M
from featureworks.operators.blend_weights import tune_blend_weights
from featureworks.plans import scores
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    ("align_predictions", scores.ALIGN_PREDICTIONS_SQL),
    ("blend_weighted", scores.BLEND_WEIGHTED_SQL),
    ("blend_median", scores.BLEND_MEDIAN_SQL),
    ("blend_minmax", scores.BLEND_MINMAX_SQL),
    ("model_correlation", scores.MODEL_CORRELATION_SQL),
    ("model_metrics", scores.MODEL_METRICS_SQL),
    ("cv_report", scores.CV_REPORT_SQL),
    ("best_threshold", scores.BEST_THRESHOLD_SQL),
    ("fractional_rank", scores.FRACTIONAL_RANK_SQL),
    ("consensus_labels", scores.CONSENSUS_LABELS_SQL),
    ("repair_labels", scores.REPAIR_LABELS_SQL),
    ("pseudo_label", scores.PSEUDO_LABEL_SQL),
    ("calibrate_rate", scores.CALIBRATE_RATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, name, sql, which):
    root = os.path.join(data_dir, which)
    assert_same_rows(getattr(scores, name)(spark, root), sql, root, ["model_scores"])


def _small(spark):
    rows = [(1, 1, 0.9), (2, 0, 0.8), (3, 1, 0.3), (4, 0, 0.1)]
    return spark.createDataFrame([(r, "m", l, s) for r, l, s in rows],
                                 "row_id long, model string, label int, score double")


def test_metric_worked_example(spark):
    df = _small(spark)
    auc = M.auc_by(df, ["model"]).collect()[0]["auc"]
    gini = M.gini_by(df, ["model"]).collect()[0]["gini"]
    agg = df.agg(F.avg(M.log_loss_term(F.col("label"), F.col("score"))).alias("ll"),
                 *M.regression_aggs()).collect()[0]
    assert abs(auc - 0.75) < 1e-12 and abs(gini - 0.5) < 1e-12
    assert abs(agg["ll"] - 0.756033) < 1e-6 and abs(agg["mae"] - 0.425) < 1e-12
    assert abs(agg["r2"] + 0.15) < 1e-12
    best = M.best_f1_threshold(df, ["model"]).collect()[0]
    assert abs(best["threshold"] - 0.10) < 1e-12 and abs(best["f1"] - 0.8) < 1e-12


def test_fractional_rank_ties(spark):
    df = spark.createDataFrame([(i, "m", s) for i, s in enumerate([1.0, 2.0, 2.0, 3.0])],
                               "row_id long, model string, score double")
    got = sorted(r["frac_rank"] for r in M.fractional_rank(df, ["model"]).collect())
    assert got == [0.25, 0.625, 0.625, 1.0]


def test_write_submission_one_file(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    out = str(tmp_path / "sub")
    df = scores.write_submission(spark, root, output=out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, files[0])) as fh:
        assert fh.readline().strip() == "row_id,score"
    vals = [r["score"] for r in df.collect()]
    assert all(len(v.split(".")[1]) == 6 for v in vals)
    n_test = (spark.read.parquet(f"{root}/model_scores.parquet").where("split = 'test'")
              .select("row_id").distinct().count())
    assert len(vals) == n_test


def test_blend_weights_equal_plain_search(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = scores.tune_blend_weights(spark, root).collect()
    _, rows = duckdb_rows(scores.ALIGN_PREDICTIONS_SQL, root, ["model_scores"])
    kept = [r for r in rows if r[1] == "oof" and r[3] is not None and r[-1] == 0]
    p = np.clip(np.array([r[4:9] for r in kept]), 1e-15, 1 - 1e-15)
    y = np.array([r[3] for r in kept])[:, None]
    chances = np.where(y == 1, p, 1 - p)
    w = np.full(5, 0.2)
    for _ in range(20000):  # each step raises the likelihood and keeps the weights' sum
        w = w * (chances / (chances @ w)[:, None]).mean(0)
    assert [r["model"] for r in got] == ["gbt_a", "gbt_b", "forest_c", "net_d", "knn_e"]
    assert np.allclose([r["weight"] for r in got], w, atol=0.005) and abs(sum(r["weight"] for r in got) - 1) < 1e-9
    assert np.allclose([r["model_loss"] for r in got], -np.log(chances).mean(0))
    assert all(r["n"] == len(kept) and abs(r["blend_loss"] + np.log(chances @ w).mean()) < 1e-6 for r in got)


def test_blend_weights_of_sure_and_equal_models(spark):
    def found(rows):
        table = spark.createDataFrame([(i, m, "oof", 0, s, y) for i, m, s, y in rows],
                                      "row_id long, model string, split string, fold int, score double, label int")
        return {r["model"]: r for r in tune_blend_weights(table, ["a", "b"]).collect()}

    # Model a is always right and sure, b always wrong; row 9 lacks a score.
    rows = [(i, m, float(i % 2 if m == "a" else 1 - i % 2), i % 2) for i in range(8) for m in "ab"] + [(9, "a", 0.5, 1)]
    best = found(rows)
    assert best["a"]["weight"] > 0.999 and best["a"]["n"] == 8 and best["a"]["blend_loss"] < 1e-6
    same = found([(i, m, 0.5, i % 2) for i in range(8) for m in "ab"])
    assert abs(same["a"]["weight"] + same["b"]["weight"] - 1) < 1e-9
    assert found([(1, "a", 0.5, None)])["b"]["weight"] is None
