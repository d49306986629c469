"""Flat price regression: boosted trees with cross-validated rounds, and
out-of-fold ridge predictions from a distributed Gram matrix.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.operators import cleaning as C
from featureworks.operators import encoding as E
from featureworks.operators import models as MD
from featureworks.operators.folds import hash_fold
from featureworks.plans import flats as FL
from featureworks.sources import read_table, scratch_dir, stored, write_csv_table

NUMERIC = ["full_sq", "life_sq", "kitch_sq", "floor", "max_floor", "build_year", "num_room",
           "state", "metro_km_avto", "raion_popul", "cafe_count_500", "hospital_beds_raion"]
DERIVED = ["rel_floor", "rel_kitch_sq", "room_size", "month_cnt", "week_cnt", "year", "month",
           "sub_area_code", "product_type_code", "ecology_code"]
FEATURES = NUMERIC + DERIVED


def flat_features(spark: SparkSession, root: str) -> DataFrame:
    """Repaired flats of both datasets with ratio, calendar, count and code
    features (counts taken within each dataset)."""
    flats = read_table(spark, root, "flats")
    rep = C.repair_flats(flats)
    day = F.to_date("timestamp")
    cal = rep.select("id", F.year(day).alias("year"), F.month(day).alias("month"))
    counts = E.count_encode(rep, "id", {"month_cnt": [F.year(day), F.month(day)],
                                        "week_cnt": [F.year(day), F.weekofyear(day)]},
                            within=["dataset"])
    codes = E.label_encode(flats, "id", FL.LABEL_COLUMNS)

    def ratio(a: str, b: str):
        return F.when(F.col(b) != 0, F.col(a) / F.col(b))

    base = rep.select("id", "dataset", "timestamp", "price_doc", *NUMERIC,
                      ratio("floor", "max_floor").alias("rel_floor"),
                      ratio("kitch_sq", "full_sq").alias("rel_kitch_sq"),
                      ratio("life_sq", "num_room").alias("room_size"))
    j = base.join(cal, "id").join(counts, "id").join(codes, "id")
    return MD.fill_features(j, FEATURES)


def cpi_by_day(spark: SparkSession, root: str, days: DataFrame) -> DataFrame:
    """CPI for every day in ``days`` (column ``day``), carried forward from the
    last day with a known value.  Both the index and the days are calendar
    spans (bounded), so one ordered window over a day spine is cheap."""
    idx = FL.price_index_by_day(spark, root)
    span = idx.select("day").unionByName(days.select("day")).agg(
        F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    w = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = (spine.join(idx, "day", "left")
              .select("day", F.last("cpi", ignorenulls=True).over(w).alias("cpi")))
    return days.select("day").distinct().join(filled, "day", "left")


def _train_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned training rows (plausible price per square metre, deflated
    price) with features and the log target."""
    kept = FL.training_rows(spark, root).select("id", "price_fixed").where(
        F.col("price_fixed").isNotNull())
    feats = flat_features(spark, root).where(F.col("dataset") == "train")
    return feats.join(kept, "id").withColumn("y", F.log1p("price_fixed"))


def _gbt(rounds: int) -> Pipeline:
    # Spark's boosting gives the first tree full weight, so the target is
    # centred (column ``yc``) and trees are kept shallow with a minimum leaf
    # size; later trees add small corrections.
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
        GBTRegressor(featuresCol="features", labelCol="yc", maxIter=rounds, maxDepth=3,
                     minInstancesPerNode=20, subsamplingRate=0.8, stepSize=0.1, seed=3)])


def choose_rounds(train: DataFrame, max_rounds: int = 60, folds: int = 3) -> int:
    """Boosting rounds with the lowest mean validation error over ``folds``
    hash folds (one fit per fold; errors for every round come from
    ``evaluateEachIteration``)."""
    errors = np.zeros(max_rounds)
    keyed = train.withColumn("_cv", hash_fold(17, F.col("id"), folds))
    for f in range(folds):
        model = _gbt(max_rounds).fit(keyed.where(F.col("_cv") != f))
        valid = model.stages[0].transform(keyed.where(F.col("_cv") == f))
        errors += np.asarray(model.stages[-1].evaluateEachIteration(valid, "squared"))
    return int(np.argmin(errors)) + 1


def fit_price_model(train: DataFrame, max_rounds: int = 60):
    """(model, rounds, mean): the centring mean is added back to predictions."""
    mean = train.agg(F.avg("y")).collect()[0][0]  # one value
    centred = train.withColumn("yc", F.col("y") - F.lit(mean))
    rounds = choose_rounds(centred, max_rounds)
    return _gbt(rounds).fit(centred), rounds, mean


def flat_price_model(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Predicted prices of test flats: boosted trees on log1p of the deflated
    price, inverted with expm1 and re-inflated by the carried-forward CPI of
    the sale date; written as a headered CSV (id, price_doc) and read back."""
    train = stored(_train_rows(spark, root), "flat_train_rows")
    model, _, mean = fit_price_model(train)
    test = flat_features(spark, root).where(F.col("dataset") == "test") \
        .withColumn("day", F.to_date("timestamp"))
    cpi = cpi_by_day(spark, root, test)
    scored = model.transform(test).join(cpi, "day", "left")
    price = F.expm1(F.col("prediction") + F.lit(mean)) * F.pow(F.col("cpi") / FL.CPI_BASE,
                                                                FL.CPI_POWER)
    out = scored.select("id", price.alias("price_doc")).where(F.col("price_doc") > 0)
    dest = output or scratch_dir(spark, "flat_price_submission")
    write_csv_table(out, dest)
    return spark.read.schema("id long, price_doc double").option("header", True).csv(dest)


def holdout_rmse(spark: SparkSession, root: str, share: int = 20) -> dict:
    """RMSE of log1p price on a held-out ``share`` percent of training rows,
    for the model and for predicting the training mean."""
    rows = stored(_train_rows(spark, root), "flat_holdout_rows") \
        .withColumn("_h", hash_fold(23, F.col("id"), 100) < share)
    fit = rows.where(~F.col("_h"))
    held = rows.where(F.col("_h"))
    model, rounds, mean = fit_price_model(fit)
    r = (model.transform(held)
         .agg(F.sqrt(F.avg(F.pow(F.col("prediction") + F.lit(mean) - F.col("y"), 2))).alias("model"),
              F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("y"), 2))).alias("mean")).collect()[0])
    return {"rmse": r["model"], "baseline_rmse": r["mean"], "rounds": rounds}


RIDGE_FEATURES = ["full_sq", "num_room", "floor"]


def cross_val_predict(spark: SparkSession, root: str, k: int = 5, alpha: float = 50.0,
                      seed: int = 0) -> DataFrame:
    """Out-of-fold ridge predictions of log1p(price) for train flats and the
    mean of the k fold models for test flats, on the imputed features.

    One pass computes, per fold, the Gram matrix X'X and X'y (X with an
    intercept column); the model for fold f is solved from the totals minus
    fold f's part, so all k models cost one aggregate and k tiny solves.
    Predictions stay within the range of the prices a model was fitted on, so
    that a flat with an absurd area gets no absurd price.
    """
    flats = read_table(spark, root, "flats")
    train = flats.where(F.col("dataset") == "train")
    filled = C.impute_median(flats.select("id", "dataset", "price_doc", *RIDGE_FEATURES), train,
                             RIDGE_FEATURES)
    rows = filled.withColumn("fold", F.when(F.col("dataset") == "train",
                                            hash_fold(seed, F.col("id"), k)))
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in RIDGE_FEATURES]
    d = len(xs)
    y = F.log1p("price_doc")
    fit_rows = rows.where((F.col("dataset") == "train") & F.col("price_doc").isNotNull())
    aggs = [F.sum(xs[i] * xs[j]).alias(f"g_{i}_{j}") for i in range(d) for j in range(d)]
    aggs += [F.sum(xs[i] * y).alias(f"b_{i}") for i in range(d)] + [F.min(y).alias("low"), F.max(y).alias("high")]
    parts = {r["fold"]: r for r in fit_rows.groupBy("fold").agg(*aggs).collect()}  # k rows
    gram = {f: np.array([[parts[f][f"g_{i}_{j}"] for j in range(d)] for i in range(d)])
            for f in parts}
    xty = {f: np.array([parts[f][f"b_{i}"] for i in range(d)]) for f in parts}
    g_all, b_all = sum(gram.values()), sum(xty.values())
    weights = {f: MD.ridge_solve(g_all - gram[f], b_all - xty[f], alpha) for f in range(k)
               if f in gram}

    def predicted(fold: int) -> Column:
        """The model without ``fold``, kept within the log prices it was fitted on."""
        others = [parts[f] for f in weights if f != fold] or [parts[fold]]
        value = sum(F.lit(float(w)) * x for w, x in zip(weights[fold], xs))
        return F.least(F.greatest(value, F.lit(min(p["low"] for p in others))), F.lit(max(p["high"] for p in others)))

    own = F.coalesce(*[F.when(F.col("fold") == f, predicted(f)) for f in weights])
    pred = F.when(F.col("dataset") == "train", own).otherwise(sum(predicted(f) for f in weights) / len(weights))
    return rows.select("id", "dataset", "fold", pred.alias("prediction"))
