import itertools
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureworks.operators import baskets as B
from featureworks.operators.expected_f1 import best_choice, choose_baskets
from featureworks.plans import baskets
from tests.oracle import assert_same_rows

TABLES = ["basket_orders", "basket_lines", "products"]

CASES = [
    ("product_reorder_stats", baskets.PRODUCT_REORDER_STATS_SQL),
    ("user_order_stats", baskets.USER_ORDER_STATS_SQL),
    ("user_product_stats", baskets.USER_PRODUCT_STATS_SQL),
    ("category_reorder_stats", baskets.CATEGORY_REORDER_STATS_SQL),
    ("order_novelty", baskets.ORDER_NOVELTY_SQL),
    ("user_novelty", baskets.USER_NOVELTY_SQL),
    ("purchase_time_profile", baskets.PURCHASE_TIME_PROFILE_SQL),
    ("purchase_streaks", baskets.PURCHASE_STREAKS_SQL),
    ("recent_purchase_count", baskets.RECENT_PURCHASE_COUNT_SQL),
    ("reorder_candidates", baskets.REORDER_CANDIDATES_SQL),
    ("reorder_baseline", baskets.REORDER_BASELINE_SQL),
    ("basket_f1_evaluation", baskets.BASKET_F1_EVALUATION_SQL),
    ("top_products_per_user", baskets.TOP_PRODUCTS_PER_USER_SQL),
    ("hot_product_share", baskets.HOT_PRODUCT_SHARE_SQL),
    ("purchase_matrix", baskets.PURCHASE_MATRIX_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, name, sql, which):
    root = os.path.join(data_dir, which)
    assert_same_rows(getattr(baskets, name)(spark, root), sql, root, TABLES)


def _brute_expected_f1(p):
    best = None
    n = len(p)
    for k in range(n + 1):
        for with_none in (False, True):
            if k == 0 and not with_none:
                continue
            e = 0.0
            for bits in itertools.product([0, 1], repeat=n):
                pr = float(np.prod([q if b else 1 - q for q, b in zip(p, bits)]))
                truth = {i for i, b in enumerate(bits) if b} or {"None"}
                pred = set(range(k)) | ({"None"} if with_none else set())
                e += pr * 2 * len(truth & pred) / (len(truth) + len(pred))
            if best is None or e > best[2] + 1e-12:
                best = (k, with_none, e)
    return best


def test_expected_f1_matches_enumeration():
    rng = np.random.default_rng(7)
    for _ in range(200):
        p = np.sort(rng.random(rng.integers(1, 7)))[::-1]
        if rng.random() < 0.3:
            p = np.round(p, 1)  # ties
        got, want = best_choice(p), _brute_expected_f1(p)
        assert got[:2] == want[:2] and abs(got[2] - want[2]) < 1e-9, (p, got, want)


def test_expected_f1_worked_example(spark):
    df = spark.createDataFrame([(1, 10, 0.3), (1, 11, 0.2), (2, 12, 0.95)],
                               "order_id long, product_id int, p double")
    rows = {r["order_id"]: r for r in choose_baskets(df).collect()}
    assert rows[1]["products"] == "10 None" and rows[1]["k"] == 1 and rows[1]["with_none"]
    assert abs(rows[1]["expected_f1"] - 0.563333) < 1e-6
    assert rows[2]["products"] == "12" and not rows[2]["with_none"]


def test_validation_folds_balanced(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    df = baskets.validation_orders(spark, root, k=10, seed=3)
    sizes = [r["c"] for r in df.groupBy("fold").agg(F.count("*").alias("c")).collect()]
    n_train = (spark.read.parquet(f"{root}/basket_orders.parquet")
               .where("eval_set = 'train'").count())
    assert sum(sizes) == n_train and df.select("order_id").distinct().count() == n_train
    assert max(sizes) - min(sizes) <= 1
    again = {r["order_id"]: r["fold"] for r in baskets.validation_orders(spark, root, 10, 3).collect()}
    assert again == {r["order_id"]: r["fold"] for r in df.collect()}


def test_promote_last_prior_rule(spark):
    rows = [(i, 1, "prior", i) for i in range(1, 6)] + [(6, 1, "train", 6)]
    rows += [(10 + i, 2, "prior", i) for i in range(1, 5)] + [(15, 2, "train", 5)]
    orders = spark.createDataFrame(rows, "order_id long, user_id long, eval_set string, order_number int")
    from featureworks.operators.baskets import promote_last_prior
    got = {r["order_id"]: r for r in promote_last_prior(orders).collect()}
    assert got[5]["promoted"] and got[5]["eval_set"] == "train"
    assert not got[14]["promoted"] and got[14]["eval_set"] == "prior"
    assert sum(r["promoted"] for r in got.values()) == 1


def test_reorder_features_of_a_small_history(spark):
    from featureworks.operators.baskets import reorder_features
    orders = spark.createDataFrame(
        [(1, 7, "prior", 1, 0, 9, None), (2, 7, "prior", 2, 1, 9, 5.0), (3, 7, "train", 3, 2, 11, 6.0)],
        "order_id long, user_id long, eval_set string, order_number int, order_dow int, "
        "order_hour_of_day int, days_since_prior_order float")
    lines = spark.createDataFrame([(1, 10, 1, 0), (1, 11, 2, 0), (2, 10, 1, 1), (2, 10, 1, 1), (3, 10, 1, 1)],
                                  "order_id long, product_id int, add_to_cart_order int, reordered int")
    products = spark.createDataFrame([(10, 4, 5)], "product_id int, aisle_id int, department_id int")
    got = {r["product_id"]: r for r in reorder_features(orders, lines, products).collect()}
    assert set(got) == {10, 11}
    bought, once = got[10], got[11]
    assert (bought["n"], bought["first_order"], bought["last_order"], bought["label"]) == (2, 1, 2, 1)
    assert (bought["product_purchases"], bought["product_reorder_probability"]) == (2, 1.0)
    assert bought["aisle_reorder_rate"] == bought["user_department_reorder_rate"] == 0.5
    assert (bought["order_dow"], bought["order_hour_of_day"], bought["user_n_items"]) == (2, 11, 3)
    assert (once["n"], once["label"], once["aisle_reorder_rate"]) == (1, 0, None)


def test_reorder_features_read_history_once(spark, data_dir):
    from featureworks.operators.baskets import reorder_features
    root = os.path.join(data_dir, "sf0.001")
    tables = [spark.read.parquet(f"{root}/{t}.parquet") for t in ("basket_orders", "basket_lines", "products")]
    plan = reorder_features(*tables)._jdf.queryExecution().optimizedPlan().toString()
    # The history has been written by now; only the labels are still read from the lines.
    assert len(re.findall(r"Relation \[[^]]*add_to_cart_order[^]]*\] parquet", plan)) == 1


def test_no_reorder_features_of_a_small_history(spark):
    from featureworks.operators.baskets import no_reorder_features
    orders = spark.createDataFrame(
        [(1, 7, "prior", 1, 0, 8, None), (2, 7, "prior", 2, 2, 10, 4.0), (3, 7, "prior", 3, 4, 12, 8.0),
         (4, 7, "train", 4, 5, 13, 6.0), (5, 8, "prior", 1, 1, 9, None), (6, 8, "test", 2, 1, 9, 3.0)],
        "order_id long, user_id long, eval_set string, order_number int, order_dow int, "
        "order_hour_of_day int, days_since_prior_order float")
    lines = spark.createDataFrame(
        [(1, 10, 1, 0), (1, 11, 2, 0), (2, 10, 1, 1), (2, 12, 2, 0), (2, 12, 2, 0), (3, 13, 1, 0), (4, 14, 1, 0),
         (5, 10, 1, 0)], "order_id long, product_id int, add_to_cart_order int, reordered int")
    got = {r["order_id"]: r.asDict() for r in no_reorder_features(orders, lines).collect()}
    assert set(got) == {4, 6} and got[6]["label"] is None and got[6]["mean_reorder_share"] is None
    wanted = {"n_orders": 3, "n_items": 5, "n_reorders": 1, "n_distinct": 4, "n_no_reorder_orders": 1,
              "order_dow": 5, "order_hour_of_day": 13, "days_since_prior_order": 6.0, "mean_basket": 5 / 3,
              "mean_reorder_share": 0.25, "no_reorder_rate": 0.5, "mean_gap": 6.0, "mean_hour": 10.0,
              "mean_dow": 2.0, "label": 1}
    assert {c: got[4][c] for c in wanted} == pytest.approx(wanted)


@pytest.mark.parametrize("n", [5, 40, 400])
def test_partitions_follow_the_number_of_lines(spark, monkeypatch, n):
    monkeypatch.setattr(B, "LINES_PER_TASK", 20)
    orders = spark.createDataFrame([(1, 7, "prior", 1, 0, 9, None)], "order_id long, user_id long, eval_set string, "
                                   "order_number int, order_dow int, order_hour_of_day int, days_since_prior_order float")
    lines = spark.range(n).selectExpr("1L as order_id", "int(id) as product_id", "1 as add_to_cart_order", "0 as reordered")
    found = B.prior_lines(orders, lines)
    assert found.rdd.getNumPartitions() == 1 + n // 20 and found.count() == n


@pytest.fixture
def growing(spark, monkeypatch):
    """Tables count as too large to be sent whole, and a task takes few lines."""
    monkeypatch.setattr(B, "LINES_PER_TASK", 2000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffle_keys(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [[c.split("#")[0] for c in keys.split(", ")] for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)]


@pytest.mark.parametrize("name", ["reorder_features", "reorder_model_features"])
def test_reorder_features_move_candidates_only_to_products_and_users(spark, data_dir, growing, name):
    root = os.path.join(data_dir, "sf0.001")
    tables = [spark.read.parquet(f"{root}/{t}.parquet") for t in ("basket_orders", "basket_lines", "products")]
    keys = shuffle_keys(getattr(B, name)(*tables))
    assert keys and all(len(k) == 1 for k in keys)


def test_purchase_matrix_is_not_shuffled(spark, data_dir, growing):
    keys = shuffle_keys(baskets.purchase_matrix(spark, os.path.join(data_dir, "sf0.001")))
    assert {tuple(k) for k in keys} == {("order_id",), ("user_id",)}


def test_joins_take_as_many_tasks_as_the_lines_need(spark, data_dir, growing):
    root = os.path.join(data_dir, "sf0.01")
    lines = spark.read.parquet(f"{root}/basket_lines.parquet")
    orders = spark.read.parquet(f"{root}/basket_orders.parquet")
    plan = B.prior_lines(orders, lines)._jdf.queryExecution().executedPlan().toString()
    wanted = str(1 + lines.count() // 2000)
    assert set(re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan)) == {wanted}


def test_model_features_match_their_own_jobs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    orders, lines, products = (spark.read.parquet(f"{root}/{t}.parquet") for t in TABLES)
    got = B.reorder_model_features(orders, lines, products).select(
        "user_id", "product_id", "recent", "user_no_reorder_rate", "user_new_share")
    novelty = B.user_novelty(orders, lines, products).select("user_id", "no_reorder_by_order", "new_share_by_item")
    both = (got.join(B.recent_purchase_count(orders, lines).withColumnRenamed("recent", "r"), ["user_id", "product_id"])
            .join(novelty, "user_id"))
    same = ("recent = r and abs(coalesce(user_no_reorder_rate, -1) - coalesce(no_reorder_by_order, -1)) < 1e-9 "
            "and abs(coalesce(user_new_share, -1) - coalesce(new_share_by_item, -1)) < 1e-9")
    assert both.count() == got.count() > 0 and both.where(f"not ({same})").count() == 0
