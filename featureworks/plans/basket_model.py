"""Reorder classifier and the whole next-basket job.

Candidates (every product of a user's history, per target order) get
product, user and user-product features from the shared prior-line
aggregates; a boosted-tree classifier is trained on train-order candidates
of users outside a deterministic held-out share, and the expected-F1 chooser
turns scores into one basket per order.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators import baskets as B
from featureworks.operators import models as MD
from featureworks.operators.expected_f1 import choose_baskets
from featureworks.operators.folds import seeded_hash
from featureworks.sources import read_table, scratch_dir, write_csv_table

FEATURES = ["n", "order_rate", "orders_since_last", "first_order", "last_order", "mean_cart",
            "rate_since_first", "recent", "pair_reorder_rate", "product_purchases",
            "product_reorder_probability", "product_reorder_ratio", "product_reorder_times",
            "user_n_orders", "user_gap_mean", "user_avg_basket", "user_reorder_ratio", "user_n_distinct",
            "user_no_reorder_rate", "user_new_share", "aisle_reorder_rate", "department_reorder_rate",
            "user_aisle_reorder_rate", "user_department_reorder_rate", "order_dow", "order_hour_of_day",
            "days_since_prior_order"]
HOLDOUT_PERCENT = 20


def candidate_features(spark: SparkSession, root: str) -> DataFrame:
    """Reorder candidates of every target order with their features."""
    orders, lines, products = (read_table(spark, root, t) for t in ("basket_orders", "basket_lines", "products"))
    # Purchases after the first, per order in which the product could have been bought again.
    again = F.when(F.col("user_n_orders") > 1, (F.col("n") - 1) / (F.col("user_n_orders") - 1)).otherwise(0.0)
    rows = B.reorder_model_features(orders, lines, products).withColumn("pair_reorder_rate", again)
    return MD.fill_features(rows, FEATURES).select("order_id", "user_id", "eval_set", "product_id", "label", *FEATURES)


def _held_out(user: str = "user_id"):
    return F.pmod(seeded_hash(5, F.col(user)), F.lit(100)) < HOLDOUT_PERCENT


def _logit_vector(col: str):
    p = F.least(F.greatest(F.col(col), F.lit(1e-6)), F.lit(1 - 1e-6))
    return array_to_vector(F.array(F.log(p / (1 - p))))


def fit_and_score(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Scores of every candidate from a classifier trained on train-order
    candidates of users outside the held-out share; the fitted model is
    saved, reloaded and used for scoring.  Adds ``held_out``.

    Boosted-tree probabilities are recalibrated with a one-feature logistic
    model on their logit (Platt scaling), fitted on the training users'
    validation slice, because the expected-F1 choice needs calibrated
    probabilities."""
    feats = candidate_features(spark, root)
    path = scratch_dir(spark, "reorder_candidates_features")
    feats.write.parquet(path)
    feats = (spark.read.parquet(path).withColumn("held_out", _held_out())
             .withColumn("y", F.col("label").cast("double"))
             .withColumn("_valid", F.pmod(seeded_hash(9, F.col("user_id")), F.lit(10)) == 0))
    learnt = (F.col("eval_set") == "train") & ~F.col("held_out")
    train = feats.where(learnt).select("y", "_valid", *FEATURES)
    model = MD.gbt_pipeline(FEATURES, "y", max_iter=60, max_depth=5, step=0.1,
                            validation_col="_valid").fit(train)
    model = MD.save_and_reload(model, model_path or scratch_dir(spark, "reorder_model"))
    raw = model.transform(feats).select(
        "order_id", "user_id", "eval_set", "product_id", "label", "held_out", "y", "_valid",
        MD.positive_probability().alias("_raw")).withColumn("_lv", _logit_vector("_raw"))
    calibrator = LogisticRegression(featuresCol="_lv", labelCol="y", regParam=0.0,
                                    predictionCol="_cp", probabilityCol="_prob",
                                    rawPredictionCol="_rp").fit(raw.where(learnt & F.col("_valid")))
    return calibrator.transform(raw).select(
        "order_id", "user_id", "eval_set", "product_id", "label", "held_out",
        MD.positive_probability("_prob").alias("score"))


def reorder_classifier(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Scored candidates of every target order (written and read back)."""
    scored = fit_and_score(spark, root).select("order_id", "product_id", "score", "label")
    path = output or scratch_dir(spark, "reorder_scores")
    scored.write.parquet(path)
    return spark.read.parquet(path)


def choose_from_scores(scored: DataFrame, orders: DataFrame) -> DataFrame:
    """Expected-F1 basket per target order from candidate scores; orders without candidates get 'None'."""
    chosen = choose_baskets(scored.select("order_id", "product_id", F.col("score").alias("p")))
    return (orders.select("order_id").join(chosen, "order_id", "left")
            .select("order_id", F.coalesce("products", F.lit("None")).alias("products")))


def next_basket_submission(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One basket string per test order (written as a headered CSV with
    order_id, products and read back)."""
    orders = read_table(spark, root, "basket_orders")
    scored = fit_and_score(spark, root)
    tests = orders.where(F.col("eval_set") == "test")
    sub = choose_from_scores(scored.where(F.col("eval_set") == "test"), tests)
    path = output or scratch_dir(spark, "next_basket_submission")
    write_csv_table(sub, path)
    return spark.read.schema("order_id long, products string").option("header", True).csv(path)


def held_out_f1(spark: SparkSession, root: str) -> DataFrame:
    """Mean F1 on held-out train orders of the model baskets and of the
    rule-based baskets (one row)."""
    orders = read_table(spark, root, "basket_orders")
    lines = read_table(spark, root, "basket_lines")
    scored = fit_and_score(spark, root)
    held = orders.where((F.col("eval_set") == "train") & _held_out())
    model = choose_from_scores(scored.where(F.col("held_out") & (F.col("eval_set") == "train")), held)
    rule = B.reorder_baseline(orders, lines).join(held.select("order_id"), "order_id")
    truth = B.order_truth(orders, lines).select("order_id", B.join_ids(F.col("ids")).alias("truth"))

    def mean_f1(pred: DataFrame, name: str) -> DataFrame:
        return (truth.join(pred, "order_id")
                .agg(F.avg(B.set_f1(B.basket_tokens(F.col("truth")),
                                    B.basket_tokens(F.col("products")))).alias(name)))

    return mean_f1(model, "model_f1").crossJoin(mean_f1(rule, "rule_f1"))
