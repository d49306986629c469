"""Monthly churn training table, boosted-tree churn classifier and its
feature importances.

The label panel is the shared starting point of every feature: it is written
once to the session's checkpoint folder and read back, which cuts its
lineage (a lost executor recomputes from that file, not from the raw
transactions) and lets the four feature blocks join on (month, msno)
without recomputing the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators import listening as L
from featureworks.operators import models as MD
from featureworks.operators import subscriptions as subs
from featureworks.operators.folds import seeded_hash
from featureworks.operators.metrics import auc_by, clip, log_loss_term
from featureworks.sources import read_table, scratch_dir

HISTORY = ["last_is_churn", "label_count", "churn_count", "churn_rate",
           "lag_1", "lag_2", "lag_3", "lag_4", "lag_5"]
PAYMENT = ["payment_method_id", "payment_plan_days", "plan_list_price", "actual_amount_paid",
           "is_auto_renew", "is_cancel", "discount", "is_discount", "amount_per_day",
           "auto_renew_not_cancel", "not_auto_renew_cancel", "expire_day", "days_txn_to_expire"]
ACTIVITY = ["n_rows"] + [f"{k}_{c}" for k in ("sum", "mean") for c in L.MEASURES]
PROFILE = ["city", "registered_via", "age", "gender_code", "registration_year",
           "registration_month", "days_reg_to_expire", "days_reg_to_transaction"]
FEATURES = HISTORY + PAYMENT + ACTIVITY + PROFILE


def label_panel(spark: SparkSession, root: str, first_month: str = "2015-03",
                last_month: str = "2017-04") -> DataFrame:
    """The churn label panel, written to the checkpoint folder and read back."""
    tx = subs.transactions(read_table(spark, root, "subscriptions"))
    path = scratch_dir(spark, "label_panel")
    subs.churn_label_panel(tx, first_month, last_month).write.parquet(path)
    return spark.read.parquet(path)


def training_table(spark: SparkSession, root: str, first_month: str = "2015-03",
                   last_month: str = "2017-04") -> DataFrame:
    """One row per (month, msno) label with label history, the deciding
    transaction's payment features, previous-month activity and the member
    profile; missing values filled with -1."""
    panel = label_panel(spark, root, first_month, last_month)
    logs = read_table(spark, root, "listening_logs")
    members = read_table(spark, root, "members")
    discount = F.col("plan_list_price") - F.col("actual_amount_paid")
    pay = panel.select(
        "month", "msno", F.col("is_churn").cast("int").alias("is_churn"),
        "payment_method_id", "payment_plan_days", "plan_list_price", "actual_amount_paid",
        "is_auto_renew", "is_cancel", discount.alias("discount"),
        (discount > 0).cast("int").alias("is_discount"),
        F.when(F.col("payment_plan_days") != 0,
               F.col("actual_amount_paid") / F.col("payment_plan_days")).alias("amount_per_day"),
        ((F.col("is_auto_renew") == 1) & (F.col("is_cancel") == 0)).cast("int")
        .alias("auto_renew_not_cancel"),
        ((F.col("is_auto_renew") == 0) & (F.col("is_cancel") == 1)).cast("int")
        .alias("not_auto_renew_cancel"),
        F.dayofmonth("last_expire").alias("expire_day"),
        F.datediff("last_expire", "transaction_date").alias("days_txn_to_expire"))
    hist = L.label_history(panel).drop("is_churn")
    act = L.lagged_activity(panel, logs)
    prof = L.member_profile(panel, members).drop("registration_day")
    table = (pay.join(hist, ["month", "msno"]).join(act, ["month", "msno"])
             .join(prof, ["month", "msno"]))
    return MD.fill_features(table, FEATURES).select("month", "msno", "is_churn", *FEATURES)


def churn_training_table(spark: SparkSession, root: str) -> DataFrame:
    """The monthly churn training rows, stacked over all label months."""
    return training_table(spark, root)


def _fit(spark: SparkSession, root: str):
    table = training_table(spark, root)
    path = scratch_dir(spark, "churn_training_table")
    table.write.parquet(path)
    table = spark.read.parquet(path)
    holdout = table.agg(F.max("month").alias("m")).collect()[0]["m"]  # one value
    train = (table.where(F.col("month") < F.lit(holdout))
             .withColumn("_valid", F.pmod(seeded_hash(11, F.col("msno")), F.lit(10)) == 0)
             .withColumn("label", F.col("is_churn").cast("double")))
    # Shallow, slowly learning trees with early stopping on a member-hash
    # validation slice: churn carries a weak signal, and deeper trees fit noise.
    model = MD.gbt_pipeline(FEATURES, "label", max_iter=40, max_depth=3, step=0.05,
                            validation_col="_valid").fit(train)
    return table, holdout, train, model


def churn_classifier(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Train on every month before the last labelled month, save the model,
    reload it and score the held-out month; the predictions are written and
    read back."""
    table, holdout, _, model = _fit(spark, root)
    model = MD.save_and_reload(model, scratch_dir(spark, "churn_model"))
    held = table.where(F.col("month") == F.lit(holdout))
    scored = model.transform(held).select(
        "month", "msno", MD.positive_probability().alias("churn_probability"), "is_churn")
    path = output or scratch_dir(spark, "churn_predictions")
    scored.write.parquet(path)
    return spark.read.parquet(path)


def churn_quality(spark: SparkSession, predictions: DataFrame, train_rate: float) -> dict:
    """AUC and clipped log loss of held-out predictions, with the log loss of
    predicting the training churn rate for everyone."""
    auc = auc_by(predictions.withColumn("g", F.lit(1)), ["g"], "churn_probability", "is_churn")
    ll = predictions.agg(
        F.avg(log_loss_term(F.col("is_churn"), F.col("churn_probability"))).alias("ll"),
        F.avg(log_loss_term(F.col("is_churn"), clip(F.lit(train_rate)))).alias("base"))
    a, b = auc.collect()[0], ll.collect()[0]
    return {"auc": a["auc"], "log_loss": b["ll"], "baseline_log_loss": b["base"]}


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Ranked importances of the churn classifier's input features."""
    _, _, _, model = _fit(spark, root)
    pairs = MD.importances(model, FEATURES)
    return spark.createDataFrame(
        [(i + 1, f, v) for i, (f, v) in enumerate(pairs)],
        "rank int, feature string, importance double")
