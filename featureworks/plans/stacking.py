"""Second-level model over the five out-of-fold model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators import ensembles as E
from featureworks.operators import models as MD
from featureworks.sources import read_table, scratch_dir


def stack_models(spark: SparkSession, root: str, reg: float = 0.01) -> DataFrame:
    """Logistic model on the aligned scores (a missing score replaced by the
    row's median score).  Each out-of-fold row is scored by the model fitted
    on the other folds; each test row by the mean of the fold models."""
    scores = read_table(spark, root, "model_scores")
    wide = E.align_predictions(scores)
    med = E.blend_median(scores).withColumnRenamed("blend", "_med")
    filled = wide.join(med, "row_id").select(
        "row_id", "split", "fold", "label",
        *[F.coalesce(F.col(m), F.col("_med"), F.lit(0.5)).alias(m) for m in E.MODELS])
    path = scratch_dir(spark, "stack_rows")
    filled.write.parquet(path)
    rows = spark.read.parquet(path)
    oof = rows.where(F.col("split") == "oof").withColumn("y", F.col("label").cast("double"))
    test = rows.where(F.col("split") == "test")
    folds = [r["fold"] for r in oof.select("fold").distinct().orderBy("fold").collect()]  # k values
    parts, test_parts = [], []
    for f in folds:
        model = MD.logistic_pipeline(E.MODELS, "y", reg).fit(oof.where(~F.col("fold").eqNullSafe(f)))
        parts.append(model.transform(oof.where(F.col("fold").eqNullSafe(f)))
                     .select("row_id", "split", MD.positive_probability().alias("score")))
        test_parts.append(model.transform(test).select("row_id", MD.positive_probability().alias("s")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    tp = test_parts[0]
    for p in test_parts[1:]:
        tp = tp.unionByName(p)
    test_scores = tp.groupBy("row_id").agg(F.avg("s").alias("score")).withColumn("split",
                                                                                  F.lit("test"))
    return out.unionByName(test_scores.select("row_id", "split", "score"))
