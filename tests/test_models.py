"""Quality checks of the trained models on held-out data."""

import os

from pyspark.sql import functions as F

from featureworks.operators.metrics import auc_by
from featureworks.plans import basket_model, churn_model, flat_model, scores, stacking, text_model


def _auc(df, score, label):
    return auc_by(df.withColumn("_g", F.lit(1)), ["_g"], score, label).collect()[0]["auc"]


def test_churn_classifier_beats_base_rate(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    pred = churn_model.churn_classifier(spark, root)
    table = churn_model.training_table(spark, root)
    hold = pred.agg(F.max("month")).collect()[0][0]
    assert pred.agg(F.min("month")).collect()[0][0] == hold
    rate = table.where(F.col("month") < hold).agg(F.avg("is_churn")).collect()[0][0]
    q = churn_model.churn_quality(spark, pred, rate)
    assert q["log_loss"] < q["baseline_log_loss"]
    assert pred.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    assert pred.count() == table.where(F.col("month") == hold).count()


def test_feature_importance_ranked(spark, data_dir):
    fi = churn_model.feature_importance(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert [r["rank"] for r in fi] == list(range(1, len(fi) + 1))
    assert abs(sum(r["importance"] for r in fi) - 1.0) < 1e-6


def test_reorder_classifier_auc(spark, data_dir):
    scored = basket_model.fit_and_score(spark, os.path.join(data_dir, "sf0.01"))
    held = scored.where(F.col("held_out") & (F.col("eval_set") == "train"))
    assert _auc(held, "score", "label") >= 0.70
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_next_basket_submission_shape(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    sub = basket_model.next_basket_submission(spark, root)
    n_test = spark.read.parquet(f"{root}/basket_orders.parquet").where("eval_set = 'test'").count()
    rows = sub.collect()
    assert len(rows) == n_test and all(r["products"] for r in rows)


def test_flat_models_beat_mean(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    q = flat_model.holdout_rmse(spark, root)
    assert q["rmse"] < q["baseline_rmse"]
    cv = flat_model.cross_val_predict(spark, root)
    prices = spark.read.parquet(f"{root}/flats.parquet").select("id", "price_doc")
    tr = cv.where("dataset = 'train'").join(prices, "id").withColumn("y", F.log1p("price_doc"))
    mean = tr.agg(F.avg("y")).collect()[0][0]
    r = tr.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("y"), 2))).alias("m"),
               F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("y"), 2))).alias("b")).collect()[0]
    assert r["m"] < r["b"]
    assert cv.count() == prices.count()


def test_flat_price_submission(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    sub = flat_model.flat_price_model(spark, root)
    n_test = spark.read.parquet(f"{root}/flats.parquet").where("dataset = 'test'").count()
    assert sub.count() == n_test and sub.where(F.col("price_doc") <= 0).count() == 0


def test_question_classifier_quality(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    out = text_model.question_classifier(spark, root)
    labels = spark.read.parquet(f"{root}/questions.parquet").select("qid", "target")
    r = out.join(labels, "qid")
    assert _auc(r, "score", "target") >= 0.8
    c = r.agg(F.sum(F.col("prediction") * F.col("target")).alias("tp"),
              F.sum("prediction").alias("pp"), F.sum("target").alias("p")).collect()[0]
    assert 2 * c["tp"] / (c["pp"] + c["p"]) >= 0.4


def test_stack_models_auc(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    s = stacking.stack_models(spark, root)
    labels = (spark.read.parquet(f"{root}/model_scores.parquet").groupBy("row_id")
              .agg(F.max("label").alias("label")))
    auc = _auc(s.where("split = 'oof'").join(labels, "row_id"), "score", "label")
    best = scores.model_metrics(spark, root).agg(F.max("auc")).collect()[0][0]
    assert auc >= best - 0.01
    assert s.select("row_id").distinct().count() == s.count()


def test_next_basket_beats_rule_on_held_out_orders(spark, data_dir):
    r = basket_model.held_out_f1(spark, os.path.join(data_dir, "sf0.1")).collect()[0]
    assert r["model_f1"] >= r["rule_f1"]
