import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureworks.operators.folds import hash_fold
from featureworks.plans import price_scores as P
from tests.oracle import assert_same_rows


def flats_of(spark, root):
    return spark.read.parquet(f"{root}/flats.parquet")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_formulas_match_sql(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    assert_same_rows(P.formula_score(spark, root), P.FORMULA_SCORE_SQL, root, ["flats"])


def test_reloaded_pipeline_scores_every_test_flat(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    for _ in range(2):  # a rerun replaces the saved pipeline
        rows = P.model_roundtrip(spark, root, str(tmp_path / "model")).collect()
    assert len(rows) == flats_of(spark, root).where("dataset = 'test'").count()
    assert all(r["score"] is not None and r["score"] == r["reloaded_score"] for r in rows)


def test_pipeline_beats_the_mean_with_and_without_dates(spark, data_dir):
    sold = P._at(P._priced(flats_of(spark, os.path.join(data_dir, "sf0.1"))), F.to_date("timestamp"))
    held = hash_fold(3, F.col("id"), 5) == 0
    mean = sold.where(~held).agg(F.avg("log_price")).first()[0]
    for extra in ([], P.DATE_PARTS):
        scored = P.price_pipeline(extra).fit(sold.where(~held)).transform(sold.where(held)).toPandas()
        assert np.mean((scored.prediction - scored.log_price) ** 2) < np.mean((mean - scored.log_price) ** 2)


def test_seed_average_beats_the_median(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    flats = flats_of(spark, root)
    rows = P.seed_bagging(spark, root).join(flats.select("id", "price_doc", "dataset"), "id").toPandas()
    assert (rows.part == "test").sum() == (rows.dataset == "test").sum() == flats.where("dataset = 'test'").count()
    each = np.stack(rows.predictions)
    assert each.shape[1] == 5 and np.allclose(each.mean(1), rows.prediction) and np.ptp(each, axis=1).max() > 0
    early = flats.where("dataset = 'train' and timestamp < '2014-07-14' and price_doc is not null").toPandas()
    valid = rows[(rows.part == "valid") & rows.price_doc.notna()]
    assert (valid.prediction - valid.price_doc).abs().mean() < (early.price_doc.median() - valid.price_doc).abs().mean()


def test_other_dates_change_no_price(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    many = {(r["id"], str(r["sale_date"])): r["price"] for r in P.score_at_dates(spark, root).collect()}
    one = {(r["id"], str(r["sale_date"])): r["price"] for r in P.score_at_dates(spark, root, ["2016-01-01"]).collect()}
    assert len(many) == 4 * len(one) and all(many[k] == v and v > 0 for k, v in one.items())
