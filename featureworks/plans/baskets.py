"""Repeat-purchase jobs over ``basket_orders``, ``basket_lines`` and ``products``.

Each job takes ``(spark, root)`` - the folder holding the tables - and returns
a DataFrame.  The SQL constants state the same results in plain SQL over views
named after the tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators import baskets as B
from featureworks.operators.expected_f1 import choose_baskets
from featureworks.sources import read_table, scratch_dir, write_csv_table


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "basket_orders")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "basket_lines")


def _products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products")


def product_reorder_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per product reorder statistics over prior orders."""
    return B.product_reorder_stats(_orders(spark, root), _lines(spark, root))


def user_order_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per user order and basket statistics over prior orders."""
    return B.user_order_stats(_orders(spark, root), _lines(spark, root))


def user_product_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per (user, product) purchase statistics over prior orders."""
    return B.user_product_stats(_orders(spark, root), _lines(spark, root))


def category_reorder_stats(spark: SparkSession, root: str) -> DataFrame:
    """Aisle and department reorder statistics, overall and per user."""
    return B.category_reorder_stats(_orders(spark, root), _lines(spark, root),
                                    _products(spark, root))


def order_novelty(spark: SparkSession, root: str) -> DataFrame:
    """Per order new-item share and no-reorder flag."""
    return B.order_novelty(_lines(spark, root))


def user_novelty(spark: SparkSession, root: str) -> DataFrame:
    """Per user novelty rates and category spread."""
    return B.user_novelty(_orders(spark, root), _lines(spark, root), _products(spark, root))


def purchase_time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean purchase hour and weekday at user, user-product and product grain."""
    return B.purchase_time_profile(_orders(spark, root), _lines(spark, root))


def purchase_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest and current purchase runs per (user, product)."""
    return B.purchase_streaks(_orders(spark, root), _lines(spark, root))


def recent_purchase_count(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Purchases within each user's last ``n`` prior orders."""
    return B.recent_purchase_count(_orders(spark, root), _lines(spark, root), n)


def no_reorder_features(spark: SparkSession, root: str) -> DataFrame:
    """History features and the no-reorder label per target order."""
    return B.no_reorder_features(_orders(spark, root), _lines(spark, root))


def reorder_candidates(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Candidate table (written as Parquet, then read back)."""
    cand = B.reorder_candidates(_orders(spark, root), _lines(spark, root))
    path = output or scratch_dir(spark, "reorder_candidates")
    cand.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Market-basket analysis over all orders: how often, and how surprisingly often, products meet."""
    return B.products_bought_together(_orders(spark, root), _lines(spark, root))


def reorder_feature_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The training and scoring table for reorder models, written as Parquet and read back."""
    path = output or scratch_dir(spark, "reorder_feature_table")
    B.reorder_features(*(read_table(spark, root, t) for t in ("basket_orders", "basket_lines", "products"))
                       ).write.parquet(path)
    return spark.read.parquet(path)


def reorder_baseline(spark: SparkSession, root: str, threshold: float = 0.2,
                     output: str | None = None) -> DataFrame:
    """Rule-based next baskets, written as a headered CSV and read back."""
    pred = B.reorder_baseline(_orders(spark, root), _lines(spark, root), threshold)
    path = output or scratch_dir(spark, "reorder_baseline")
    write_csv_table(pred, path)
    return spark.read.schema("order_id long, products string").option("header", True).csv(path)


def expected_f1_basket(spark: SparkSession, root: str) -> DataFrame:
    """Expected-F1 choice per target order with order rates as probabilities."""
    orders, lines = _orders(spark, root), _lines(spark, root)
    ups = B.user_product_stats(orders, lines).select("user_id", "product_id",
                                                     F.col("order_rate").alias("p"))
    cand = B.target_orders(orders).select("order_id", "user_id").join(ups, "user_id")
    chosen = choose_baskets(cand)
    # Target orders of users without history still get a row ('None').
    return (B.target_orders(orders).select("order_id").join(chosen, "order_id", "left")
            .select("order_id", F.coalesce("products", F.lit("None")).alias("products"),
                    F.coalesce("k", F.lit(0)).alias("k"),
                    F.coalesce("with_none", F.lit(True)).alias("with_none"),
                    F.coalesce("expected_f1", F.lit(1.0)).alias("expected_f1")))


def purchase_matrix(spark: SparkSession, root: str, user_ids: list[int] | None = None
                    ) -> DataFrame:
    """Order x product purchase grid for the chosen users (all by default)."""
    return B.purchase_matrix(_orders(spark, root), _lines(spark, root), user_ids)


def validation_orders(spark: SparkSession, root: str, k: int = 10, seed: int = 0) -> DataFrame:
    """Balanced validation folds of train orders with their true reordered sets."""
    return B.validation_orders(_orders(spark, root), _lines(spark, root), k, seed)


def promote_last_prior(spark: SparkSession, root: str, min_history: int = 5) -> DataFrame:
    """Validation copy of the orders with the last prior order promoted."""
    return B.promote_last_prior(_orders(spark, root), min_history)


def basket_f1_evaluation(spark: SparkSession, root: str, threshold: float = 0.2) -> DataFrame:
    """Mean F1 of rule-based baskets on train orders."""
    return B.basket_f1_evaluation(_orders(spark, root), _lines(spark, root), threshold)


def top_products_per_user(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` most bought products."""
    return B.top_products_per_user(_orders(spark, root), _lines(spark, root), k)


def hot_product_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of lines, orders and users per product."""
    return B.hot_product_share(_orders(spark, root), _lines(spark, root))


_PRIOR_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM basket_lines),
po AS (SELECT * FROM basket_orders WHERE eval_set = 'prior'),
pl AS (SELECT l.*, po.user_id, po.order_number, po.order_dow, po.order_hour_of_day,
              po.days_since_prior_order
       FROM l JOIN po USING (order_id)),
np AS (SELECT user_id, count(*) AS n_prior FROM po GROUP BY user_id)
"""

PRODUCT_REORDER_STATS_SQL = _PRIOR_SQL + """,
num AS (SELECT *, row_number() OVER (PARTITION BY user_id, product_id ORDER BY order_number) AS k
        FROM pl)
SELECT product_id, count(*) AS purchases, sum(reordered) AS reorders,
  count(*) FILTER (WHERE k = 1) AS first_buys, count(*) FILTER (WHERE k = 2) AS second_buys,
  (count(*) FILTER (WHERE k = 2)) / (count(*) FILTER (WHERE k = 1)) AS reorder_probability,
  sum(reordered) / count(*) AS reorder_ratio,
  1 + sum(reordered) / (count(*) FILTER (WHERE k = 1)) AS reorder_times
FROM num GROUP BY product_id
"""

USER_ORDER_STATS_SQL = _PRIOR_SQL + """,
o AS (SELECT user_id, count(*) AS n_orders, sum(days_since_prior_order::DOUBLE) AS gap_sum,
             avg(days_since_prior_order::DOUBLE) AS gap_mean FROM po GROUP BY user_id),
i AS (SELECT user_id, count(*) AS n_items, count(DISTINCT product_id) AS n_distinct,
             sum(reordered) FILTER (WHERE order_number > 1) AS re,
             count(*) FILTER (WHERE order_number > 1) AS nl
      FROM pl GROUP BY user_id)
SELECT o.user_id, n_orders, gap_sum, gap_mean, coalesce(n_items, 0) AS n_items,
  coalesce(n_distinct, 0) AS n_distinct, coalesce(n_items, 0) / n_orders AS avg_basket,
  CASE WHEN nl > 0 THEN re / nl END AS reorder_ratio
FROM o LEFT JOIN i USING (user_id)
"""

USER_PRODUCT_STATS_SQL = _PRIOR_SQL + """
SELECT user_id, product_id, count(*) AS n, min(order_number) AS first_order,
  max(order_number) AS last_order, avg(add_to_cart_order) AS mean_cart,
  count(*) / any_value(n_prior) AS order_rate,
  any_value(n_prior) - max(order_number) AS orders_since_last,
  count(*) / (any_value(n_prior) - min(order_number) + 1) AS rate_since_first
FROM pl JOIN np USING (user_id) GROUP BY user_id, product_id
"""

CATEGORY_REORDER_STATS_SQL = _PRIOR_SQL + """,
num AS (SELECT pl.*, p.aisle_id, p.department_id,
          row_number() OVER (PARTITION BY user_id, pl.product_id ORDER BY order_number) AS k
        FROM pl JOIN products p USING (product_id)),
lv AS (SELECT 'aisle' AS level, aisle_id AS level_id, user_id, k FROM num
       UNION ALL SELECT 'department', department_id, user_id, k FROM num)
SELECT level, level_id, NULL::BIGINT AS user_id, count(*) AS total,
  count(*) FILTER (WHERE k = 1) AS first_buys, count(*) FILTER (WHERE k = 2) AS second_buys,
  (count(*) - count(*) FILTER (WHERE k = 1)) / count(*) AS reorder_rate
FROM lv GROUP BY level, level_id
UNION ALL
SELECT level, level_id, user_id, count(*), count(*) FILTER (WHERE k = 1),
  count(*) FILTER (WHERE k = 2), (count(*) - count(*) FILTER (WHERE k = 1)) / count(*)
FROM lv GROUP BY level, level_id, user_id
"""

ORDER_NOVELTY_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM basket_lines)
SELECT order_id, count(*) AS n_lines, avg(CASE WHEN reordered = 0 THEN 1.0 ELSE 0.0 END) AS new_share,
  CASE WHEN max(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) = 1 THEN 0 ELSE 1 END AS no_reorder
FROM l GROUP BY order_id
"""

USER_NOVELTY_SQL = _PRIOR_SQL + """,
per_order AS (SELECT user_id, order_id, any_value(order_number) AS order_number, count(*) AS n_lines,
                     count(*) FILTER (WHERE reordered = 0) AS n_new,
                     max(reordered) AS any_re
              FROM pl GROUP BY user_id, order_id),
r AS (SELECT user_id, avg(n_new / n_lines) AS new_share_by_order,
             sum(n_new) / sum(n_lines) AS new_share_by_item,
             avg(CASE WHEN any_re = 0 THEN 1.0 ELSE 0.0 END) AS no_reorder_by_order,
             sum(CASE WHEN any_re = 0 THEN n_lines ELSE 0 END) / sum(n_lines) AS no_reorder_by_item
      FROM per_order WHERE order_number > 1 GROUP BY user_id),
c AS (SELECT user_id, count(DISTINCT p.aisle_id) AS n_aisles, count(DISTINCT p.department_id) AS n_departments
      FROM pl LEFT JOIN products p USING (product_id) GROUP BY user_id)
SELECT c.user_id, new_share_by_order, new_share_by_item, no_reorder_by_order, no_reorder_by_item,
       n_aisles, n_departments
FROM c LEFT JOIN r USING (user_id)
"""

PURCHASE_TIME_PROFILE_SQL = _PRIOR_SQL + """,
u AS (SELECT user_id, avg(order_hour_of_day) AS mean_hour, avg(order_dow) AS mean_dow
      FROM (SELECT DISTINCT user_id, order_id, order_hour_of_day, order_dow FROM pl) GROUP BY user_id),
up AS (SELECT user_id, product_id, avg(order_hour_of_day) AS mean_hour, avg(order_dow) AS mean_dow
       FROM pl GROUP BY user_id, product_id)
SELECT 'user' AS grain, user_id, NULL::INTEGER AS product_id, mean_hour, mean_dow FROM u
UNION ALL SELECT 'user_product', user_id, product_id, mean_hour, mean_dow FROM up
UNION ALL SELECT 'product', NULL, product_id, avg(mean_hour), avg(mean_dow) FROM up GROUP BY product_id
"""

PURCHASE_STREAKS_SQL = _PRIOR_SQL + """,
last AS (SELECT user_id, max(order_number) AS last_n FROM po GROUP BY user_id),
isl AS (SELECT user_id, product_id, order_number,
               order_number - row_number() OVER (PARTITION BY user_id, product_id ORDER BY order_number) AS g
        FROM pl),
runs AS (SELECT user_id, product_id, g, count(*) AS run, max(order_number) AS run_end
         FROM isl GROUP BY ALL),
pairs AS (SELECT r.user_id, product_id, max(run)::INTEGER AS longest_streak,
                 coalesce(max(CASE WHEN run_end = last_n THEN run END), 0)::INTEGER AS current_streak
          FROM runs r JOIN last USING (user_id) GROUP BY r.user_id, product_id)
SELECT user_id, product_id, longest_streak, current_streak,
       avg(longest_streak) OVER (PARTITION BY product_id) AS product_mean_longest
FROM pairs
"""

RECENT_PURCHASE_COUNT_SQL = _PRIOR_SQL + """
SELECT user_id, product_id, count(*) FILTER (WHERE order_number > n_prior - 4) AS recent
FROM pl JOIN np USING (user_id) GROUP BY user_id, product_id
"""

REORDER_CANDIDATES_SQL = _PRIOR_SQL + """,
ups AS (SELECT user_id, product_id, count(*) AS n, count(*) / any_value(n_prior) AS order_rate,
               (any_value(n_prior) - max(order_number))::INTEGER AS orders_since_last
        FROM pl JOIN np USING (user_id) GROUP BY user_id, product_id),
t AS (SELECT order_id, user_id, eval_set FROM basket_orders WHERE eval_set IN ('train', 'test'))
SELECT t.order_id, t.user_id, t.eval_set, ups.product_id, ups.n, ups.order_rate, ups.orders_since_last,
  CASE WHEN t.eval_set = 'test' THEN NULL
       WHEN EXISTS (SELECT 1 FROM l WHERE l.order_id = t.order_id AND l.product_id = ups.product_id)
       THEN 1 ELSE 0 END AS label
FROM t JOIN ups USING (user_id)
"""

REORDER_BASELINE_SQL = _PRIOR_SQL + """,
r AS (SELECT user_id, product_id, sum(reordered) AS re FROM pl GROUP BY user_id, product_id),
pick AS (SELECT r.user_id, string_agg(product_id::VARCHAR, ' ' ORDER BY product_id) AS ids
         FROM r JOIN np USING (user_id)
         WHERE (CASE WHEN n_prior > 1 THEN re / (n_prior - 1) ELSE 0 END) >= 0.2
         GROUP BY r.user_id)
SELECT o.order_id, coalesce(pick.ids, 'None') AS products
FROM basket_orders o LEFT JOIN pick USING (user_id) WHERE o.eval_set IN ('train', 'test')
"""

BASKET_F1_EVALUATION_SQL = """
WITH pred AS (""" + REORDER_BASELINE_SQL + """),
l AS (SELECT DISTINCT order_id, product_id, reordered FROM basket_lines),
tr AS (SELECT o.order_id, list(DISTINCT l.product_id::VARCHAR) FILTER (WHERE l.reordered = 1) AS t
       FROM basket_orders o LEFT JOIN l USING (order_id) WHERE o.eval_set = 'train' GROUP BY o.order_id),
sets AS (SELECT tr.order_id,
           CASE WHEN len(coalesce(t, [])) = 0 THEN ['None'] ELSE t END AS t,
           list_distinct(string_split(pred.products, ' ')) AS p
         FROM tr JOIN pred USING (order_id))
SELECT count(*) AS n_orders, avg(2.0 * len(list_intersect(t, p)) / (len(t) + len(p))) AS mean_f1
FROM sets
"""

TOP_PRODUCTS_PER_USER_SQL = _PRIOR_SQL + """,
up AS (SELECT user_id, product_id, count(*) AS n FROM pl GROUP BY user_id, product_id)
SELECT user_id, rank, product_id, n FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, product_id) AS rank FROM up)
WHERE rank <= 10
"""

HOT_PRODUCT_SHARE_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM basket_lines),
j AS (SELECT l.*, o.user_id FROM l JOIN basket_orders o USING (order_id))
SELECT product_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
  count(DISTINCT user_id) AS n_users, count(*) / (SELECT count(*) FROM j) AS line_share
FROM j GROUP BY product_id
"""

PURCHASE_MATRIX_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM basket_lines),
ul AS (SELECT l.*, o.user_id, o.order_number FROM l JOIN basket_orders o USING (order_id)
       WHERE o.eval_set IN ('prior', 'train')),
f AS (SELECT user_id, product_id, arg_min(order_number, (order_number, add_to_cart_order)) AS first_order,
             min((order_number, add_to_cart_order)) AS fk FROM ul GROUP BY user_id, product_id),
items AS (SELECT user_id, product_id, first_order,
            (row_number() OVER (PARTITION BY user_id ORDER BY fk, product_id) - 1)::INTEGER AS item_index
          FROM f),
uo AS (SELECT DISTINCT user_id, order_number FROM ul)
SELECT uo.user_id, uo.order_number, i.item_index, i.product_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM ul WHERE ul.user_id = uo.user_id AND ul.order_number = uo.order_number
                          AND ul.product_id = i.product_id) THEN 0
       WHEN uo.order_number = i.first_order THEN 1 ELSE 2 END AS state
FROM uo JOIN items i USING (user_id)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM basket_lines SEMI JOIN basket_orders USING (order_id)),
n AS (SELECT product_id, count(*) AS n FROM l GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL),
t AS (SELECT count(DISTINCT order_id) AS n_all FROM l)
SELECT product_a, product_b, n_orders, n_orders / n_all AS support, n_orders / a.n AS confidence_ab,
  n_orders / b.n AS confidence_ba, n_orders * n_all / (a.n * b.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b, t
"""
