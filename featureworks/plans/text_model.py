"""Insincere-question classifier: hashed token counts with IDF weights, an
L2 logistic model per stratified fold, and an out-of-fold F1 threshold."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions import text as T
from featureworks.operators import models as MD
from featureworks.operators.folds import balanced_folds
from featureworks.operators.metrics import best_f1_threshold
from featureworks.sources import read_table, scratch_dir, write_csv_table

NUM_FEATURES = 1 << 18


def _pipeline(reg: float) -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="y", regParam=reg, elasticNetParam=0.0,
                           maxIter=100, standardization=False)])


def out_of_fold_scores(spark: SparkSession, root: str, k: int = 4, seed: int = 0,
                       reg: float = 0.01) -> DataFrame:
    """Per question: its stratified fold and the score of the model fitted
    on the other folds (cleaned, lower-cased word and word-pair tokens)."""
    q = read_table(spark, root, "questions")
    folds = balanced_folds(q.select("qid", "target"), "qid", k, seed, by=["target"])
    toks = T.tokens(T.clean_short(F.col("question_text")))
    pairs = F.transform(F.arrays_zip(toks, F.slice(toks, F.lit(2), F.size(toks))),
                        lambda z: F.concat_ws(" ", z["0"], z["1"]))
    rows = (q.select("qid", F.col("target").cast("double").alias("y"),
                     F.concat(toks, F.filter(pairs, lambda p: F.instr(p, " ") > 0)).alias("tokens"))
            .join(folds.select("qid", "fold"), "qid"))
    path = scratch_dir(spark, "question_rows")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    scored = None
    for f in range(k):  # k distributed fits; each scores only its held-out fold
        model = _pipeline(reg).fit(rows.where(F.col("fold") != f))
        part = model.transform(rows.where(F.col("fold") == f)).select(
            "qid", "fold", F.col("y").cast("int").alias("target"),
            MD.positive_probability().alias("score"))
        scored = part if scored is None else scored.unionByName(part)
    return scored


def question_classifier(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Out-of-fold scores, the F1-best threshold on them and the resulting
    labels; writes a headered CSV (qid, prediction) and returns qid, fold,
    score and prediction."""
    oof = out_of_fold_scores(spark, root)
    path = scratch_dir(spark, "question_scores")
    oof.write.parquet(path)
    oof = spark.read.parquet(path)
    thr = best_f1_threshold(oof.withColumn("g", F.lit(1)), ["g"], "score", "target").select(
        "threshold")
    out = (oof.crossJoin(F.broadcast(thr))  # one row: the chosen threshold
           .select("qid", "fold", "score",
                   (F.col("score") > F.col("threshold")).cast("int").alias("prediction")))
    dest = output or scratch_dir(spark, "question_predictions")
    write_csv_table(out.select("qid", "prediction"), dest)
    return out
