"""Point-in-time activity, token vectors and nested means."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureworks.operators.known_activity import activity_known_at
from featureworks.operators.shrinkage import nested_means
from featureworks.plans import flats, text


def test_later_arrivals_change_only_missed_days(spark):
    day = dt.date(2016, 3, 1)
    payments = spark.createDataFrame([("a", dt.date(2016, 3, 10)), ("b", dt.date(2016, 3, 10))], "msno string, payment_date date")
    rows = [("a", day.replace(day=8), dt.datetime(2016, 3, 9, 23, 59), 5), ("a", day.replace(day=9), dt.datetime(2016, 3, 10), 7),
            ("a", dt.date(2016, 2, 9), dt.datetime(2016, 2, 10), 3), ("a", dt.date(2016, 2, 8), dt.datetime(2016, 2, 9), 100)]
    found = activity_known_at(payments, spark.createDataFrame(rows, "msno string, day date, logged_at timestamp, plays int"))
    assert sorted(tuple(r)[2:] for r in found.where("msno = 'a'").collect()) == [(dt.date(2016, 3, 8), 2, 8, 1)]
    assert tuple(found.where("msno = 'b'").first())[2:] == (None, 0, 0, 0)


def test_noise_is_repeatable_and_normal(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = {r.token: r for r in text.embedding_table(spark, root).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    again = {r.token: r.vector for r in text.embedding_table(spark, root).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(rows) == text.build_vocabulary(spark, root).count() and again == {t: r.vector for t, r in rows.items()}
    known = {r.vec_id: r.embedding for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()}
    for row in rows.values():
        have = [known[i] for i in (row.id, 2 * row.id) if i in known]
        assert row.n_known == len(have)
        if len(have) == 2:
            assert np.allclose(row.vector, np.mean(have, axis=0), atol=1e-12)
    noise = np.array([r.vector for r in rows.values() if r.n_known == 0])
    every = np.array(list(known.values())).ravel()
    assert len(noise) > 1000 and abs(noise.mean() - every.mean()) < 0.05 * every.std()
    assert abs(noise.std() - every.std() / np.sqrt(2)) < 0.05 * every.std()
    assert np.abs(np.corrcoef(noise.T) - np.eye(noise.shape[1])).max() < 0.15


def sales(seed, scale=(0.6, 0.4, 0.5), groups=12):
    draw = np.random.default_rng(seed)
    rows = []
    for area in range(groups):
        a = draw.normal(0, scale[0])
        for kind in ("x", "y", None):
            b = draw.normal(0, scale[1])
            rows += [(f"area{area}", kind, float(15 + a + b + draw.normal(0, scale[2]))) for _ in range(draw.integers(1, 9))]
    return rows


@pytest.mark.parametrize("scale", [(0.6, 0.4, 0.5), (0.0, 0.0, 0.5)])
def test_nested_means_have_the_greatest_likelihood(spark, scale):
    rows = sales(3, scale)
    found = nested_means(spark.createDataFrame(rows, "area string, kind string, y double"), "area", "kind", "y").collect()
    y = np.array([r[2] for r in rows])
    same_area = np.array([[a[0] == b[0] for b in rows] for a in rows], float)
    same_cell = np.array([[a[:2] == b[:2] for b in rows] for a in rows], float)

    def fit(up, down):
        """Dense likelihood and expected effects for two variance ratios."""
        cov = up * same_area + down * same_cell + np.eye(len(y))
        inverse = np.linalg.inv(cov)
        mean = inverse.sum(axis=0) @ y / inverse.sum()
        rest = inverse @ (y - mean)
        loss = len(y) * np.log((y - mean) @ rest / len(y)) + np.linalg.slogdet(cov)[1]
        return loss, mean + up * same_area @ rest, mean + (up * same_area + down * same_cell) @ rest

    ratios = np.concatenate(([0.0], np.geomspace(1e-3, 30, 60)))
    best = min(((fit(u, d)[0], u, d) for u in ratios for d in ratios))
    for step in (0.05, 0.01, 0.002):
        for _ in range(60):
            _, u, d = best
            best = min([best, *[(fit(i, j)[0], i, j) for i in (u * (1 - step), u, u * (1 + step))
                                for j in (d * (1 - step), d, d * (1 + step))]])
    _, area, cell = fit(*best[1:])
    wanted = {(r[0], r[1]): (a, c) for r, a, c in zip(rows, area, cell)}
    assert len(found) == len(wanted)
    for row in found:
        assert np.allclose((row.area_estimate, row.estimate), wanted[row.area, row.kind], atol=3e-3)
        own = [r[2] for r in rows if r[:2] == (row.area, row.kind)]
        assert row.n == len(own) and np.isclose(row.plain_mean, np.mean(own))


def test_leaning_means_predict_better_than_plain_ones(spark):
    rows = sales(8, groups=60)
    held = {i for i in range(len(rows)) if i % 3 == 0}
    taught = [r for i, r in enumerate(rows) if i not in held]
    found = {(r.area, r.kind): r for r in nested_means(spark.createDataFrame(taught, "area string, kind string, y double"),
                                                       "area", "kind", "y").collect()}
    errors = np.array([[rows[i][2] - found[rows[i][:2]][c] for c in ("plain_mean", "estimate")] for i in held if rows[i][:2] in found])
    plain, leaning = (errors ** 2).mean(axis=0)
    assert leaning < plain


def test_doubled_prices_shift_all_means(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    spark.read.parquet(f"{root}/flats.parquet").withColumn("price_doc", F.col("price_doc") * 2).write.parquet(
        str(tmp_path / "flats.parquet"))
    once, twice = ({(r.sub_area, r.product_type): r for r in flats.cross_categories(spark, place).collect()}
                   for place in (root, str(tmp_path)))
    assert once.keys() == twice.keys()
    for key, row in once.items():
        for name in ("plain_mean", "area_estimate", "estimate"):
            assert abs(twice[key][name] - row[name] - np.log(2)) < 1e-5
    empty = spark.createDataFrame([], "a string, b string, y double")
    assert nested_means(empty, "a", "b", "y").count() == 0
