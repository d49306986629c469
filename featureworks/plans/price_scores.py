"""Scoring flats: one saved price pipeline, seed averages, prices at chosen dates and formula scores.

The price pipeline takes flats as they are stored.  It learns medians, category codes and the trees
from its training rows alone and predicts the logarithm of the price, so that dear flats do not
dominate the fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.calendar import calendar_columns
from featureworks.operators import models as MD
from featureworks.operators.cleaning import impute_median
from featureworks.operators.folds import time_split
from featureworks.sources import job_dir, read_table, stored

NUMBERS = ["full_sq", "life_sq", "kitch_sq", "floor", "max_floor", "num_room", "state", "metro_km_avto"]
CATEGORIES = ["product_type", "sub_area"]
DATE_PARTS = ["month_index", "quarter_index"]


def price_pipeline(extra: Sequence[str] = (), seed: int = 7) -> Pipeline:
    """Medians for gaps, mean log prices for categories (unseen ones get the overall mean), a forest."""
    filled = [f"{c}_filled" for c in NUMBERS]
    codes, means = [f"{c}_code" for c in CATEGORIES], [f"{c}_mean" for c in CATEGORIES]
    # The encoder's output is still marked as a category; as plain numbers the trees may order it.
    levels = [f"{c}_level" for c in CATEGORIES]
    plain = ", ".join(f"{mean} + 0D AS {level}" for mean, level in zip(means, levels))
    return Pipeline(stages=[
        Imputer(strategy="median", inputCols=NUMBERS, outputCols=filled),
        StringIndexer(inputCols=CATEGORIES, outputCols=codes, handleInvalid="keep"),
        TargetEncoder(inputCols=codes, outputCols=means, labelCol="log_price", targetType="continuous",
                      smoothing=20.0, handleInvalid="keep"),
        SQLTransformer(statement=f"SELECT *, {plain} FROM __THIS__"),
        VectorAssembler(inputCols=[*filled, *levels, *extra], outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="log_price", numTrees=30, maxDepth=6,
                              minInstancesPerNode=5, seed=seed)])


def _priced(flats: DataFrame) -> DataFrame:
    """Train flats with a price, and its logarithm as the label."""
    return (flats.where((F.col("dataset") == "train") & F.nanvl("price_doc", F.lit(None)).isNotNull())
            .withColumn("log_price", F.log1p("price_doc")))


def _at(flats: DataFrame, date) -> DataFrame:
    """``flats`` with the month and quarter index of ``date``."""
    parts = F.struct(*calendar_columns(date))
    return flats.withColumns({c: parts[c] for c in DATE_PARTS})


def model_roundtrip(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Log prices of test flats from a fitted pipeline and from the copy loaded from its files.

    A rerun replaces the saved pipeline.  Raises ``ValueError`` if the copies ever disagree."""
    flats = read_table(spark, root, "flats")
    fitted = price_pipeline().fit(_priced(flats))
    loaded = MD.save_and_reload(fitted, output or job_dir(spark, "price_pipeline", root))
    test = flats.where("dataset = 'test'")
    first = fitted.transform(test).select(*test.columns, F.col("prediction").alias("score"))
    both = stored(loaded.transform(first).select("id", "score", F.col("prediction").alias("reloaded_score")),
                  "reloaded_scores")
    differing = both.where(~F.col("score").eqNullSafe(F.col("reloaded_score"))).count()
    if differing:
        raise ValueError(f"the reloaded pipeline scores {differing} flats differently")
    return both


def seed_bagging(spark: SparkSession, root: str, seeds: Sequence[int] = range(5), cutoff: str = "2014-07-14"
                 ) -> DataFrame:
    """Prices of later train flats (part ``valid``) and of test flats by models of earlier sales that
    differ only in their seed, and the mean price."""
    flats = read_table(spark, root, "flats")
    split = time_split(flats, F.to_date("timestamp"), cutoff)
    parts = flats.withColumn("part", F.when(F.col("dataset") == "train", split).otherwise(F.col("dataset")))
    scored = parts.where("part != 'train'").withColumn("key", F.struct("id", "part"))
    found = MD.seed_bagging(lambda seed: price_pipeline(seed=seed), stored(_priced(parts.where("part = 'train'")), "early_sales"),
                            scored, "key", seeds, invert=F.expm1)
    return found.select("key.*", "predictions", "prediction")


def score_at_dates(spark: SparkSession, root: str, dates: Sequence[str] = ("2015-07-01", "2015-10-01", "2016-01-01",
                                                                         "2016-04-01")) -> DataFrame:
    """The price of every test flat as if it were sold on each of ``dates``."""
    flats = read_table(spark, root, "flats")
    model = price_pipeline(DATE_PARTS).fit(_at(_priced(flats), F.to_date("timestamp")))
    found = MD.score_at_dates(model, flats.where("dataset = 'test'"), dates, lambda rows: _at(rows, F.col("date")))
    return found.select("id", F.col("date").alias("sale_date"), F.expm1("prediction").alias("price"))


#: Formulas as (weight, expression) terms over x (area), y (rooms) and z (distance to the metro).
FORMULAS = (((0.8, "x"), (-0.5, "z"), (0.3, "x * y")), ((0.6, "x + y"), (-0.4, "z * z"), (0.2, "y - z")))
SPREAD = 0.836


def formula_score(spark: SparkSession, root: str,
                  formulas: Sequence[Sequence[tuple[float, str]]] = FORMULAS) -> DataFrame:
    """The mean of squashed formulas for each flat, between -SPREAD / 2 and SPREAD / 2.

    Each term is a weight times the tanh of an SQL expression in x, y and z, which are standardised
    over all flats; gaps become the training median."""
    flats = read_table(spark, root, "flats")
    names = {"x": "full_sq", "y": "num_room", "z": "metro_km_avto"}
    filled = impute_median(flats.select("id", *names.values()), flats.where("dataset = 'train'"), list(names.values()))
    spread = filled.agg(*[f(c).alias(f"{part}_{n}") for n, c in names.items()
                          for part, f in (("mean", F.avg), ("sd", F.stddev_pop))])
    scaled = filled.crossJoin(F.broadcast(spread)).select("id", *[  # one row: means and deviations
        F.when(F.col(f"sd_{n}") > 0, (F.col(c) - F.col(f"mean_{n}")) / F.col(f"sd_{n}")).otherwise(0.0).alias(n)
        for n, c in names.items()])
    sums = [sum(weight * F.tanh(F.expr(term)) for weight, term in formula) for formula in formulas]
    return scaled.select("id", (sum(SPREAD / (1 + F.exp(-p)) - SPREAD / 2 for p in sums) / len(sums)).alias("score"))


FORMULA_SCORE_SQL = """
WITH m AS (SELECT median(full_sq) FILTER (NOT isnan(full_sq)) AS x, median(num_room) FILTER (NOT isnan(num_room)) AS y,
             median(metro_km_avto) FILTER (NOT isnan(metro_km_avto)) AS z FROM flats WHERE dataset = 'train'),
f AS (SELECT id, CASE WHEN isnan(full_sq) OR full_sq IS NULL THEN m.x ELSE full_sq END AS x,
        CASE WHEN isnan(num_room) OR num_room IS NULL THEN m.y ELSE num_room END AS y,
        CASE WHEN isnan(metro_km_avto) OR metro_km_avto IS NULL THEN m.z ELSE metro_km_avto END AS z FROM flats, m),
s AS (SELECT id, coalesce((x - avg(x) OVER ()) / nullif(stddev_pop(x) OVER (), 0), 0) AS x,
        coalesce((y - avg(y) OVER ()) / nullif(stddev_pop(y) OVER (), 0), 0) AS y,
        coalesce((z - avg(z) OVER ()) / nullif(stddev_pop(z) OVER (), 0), 0) AS z FROM f),
p AS (SELECT id, 0.8 * tanh(x) - 0.5 * tanh(z) + 0.3 * tanh(x * y) AS a,
        0.6 * tanh(x + y) - 0.4 * tanh(z * z) + 0.2 * tanh(y - z) AS b FROM s)
SELECT id, (0.836::DOUBLE / (1 + exp(-a)) + 0.836::DOUBLE / (1 + exp(-b))) / 2 - 0.418::DOUBLE AS score FROM p
"""
