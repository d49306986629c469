import os
import tracemalloc

import duckdb
import numpy as np
import pytest

from featureworks.operators.metrics import auc_by
from featureworks.operators.self_training import self_train


@pytest.fixture(scope="module")
def emb(data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = duckdb.sql(f"SELECT vec_id, embedding, label FROM read_parquet('{root}/embeddings.parquet')"
                      ).fetchall()
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows], dtype=np.float32).astype(np.float64)
    y = np.array([r[2] % 2 for r in rows], dtype=float)
    return root, ids, x, y


def test_self_training_mends_labels(spark):
    # Made-up vectors for the test: the label is the sign of component 0, and every tenth one is wrong.
    # Group 1 has one label only and group 2 none.
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1000, 4))
    rows = [(i, 0, v.tolist(), None if i % 5 == 0 else int(v[0] > 0) ^ int(i % 10 == 3)) for i, v in enumerate(x)]
    rows += [(2000 + i, 1, [float(i)] * 4, 1 if i else None) for i in range(12)] + [(3000, 2, [0.0] * 4, None)]
    table = spark.createDataFrame(rows, "vec_id long, group_id long, x array<double>, y int")
    got = {r["vec_id"]: r for r in self_train(table).collect()}
    assert len(got) == 202 and got[3000]["first_score"] is got[3000]["score"] is None
    assert got[2000]["first_score"] > 0.9
    right = [(got[i]["score"] > 0.5) == (x[i, 0] > 0) for i in range(0, 1000, 5)]
    surer = [abs(got[i]["score"] - 0.5) > abs(got[i]["first_score"] - 0.5) for i in range(0, 1000, 5)]
    assert np.mean(right) > 0.93 and np.mean(surer) > 0.8


def gaussian_chances(points, fits):
    """The chance of class 1 under two Gaussians (mean, covariance, weight), computed directly."""
    logs = []
    for mean, covariance, weight in fits:
        covariance = 0.5 * covariance + 0.5 * np.eye(len(mean))
        off = points - mean
        logs.append(np.log(weight) - np.linalg.slogdet(covariance)[1] / 2
                    - (off * np.linalg.solve(covariance, off.T).T).sum(1) / 2)
    return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def weighted_fits(points, chances):
    return [(np.average(points, 0, w), np.cov(points.T, aweights=w, ddof=0), w.sum()) for w in (1 - chances, chances)]
