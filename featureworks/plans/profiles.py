"""Profiling and merging jobs built from the general table operators.

Each job takes ``(spark, root)`` and returns a DataFrame; the SQL constants
state the same results for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators import ensembles as E
from featureworks.operators import relational as R
from featureworks.operators import subscriptions as subs
from featureworks.sources import read_table


def plan_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and their share per (plan days, cancellation flag)."""
    return R.value_counts(read_table(spark, root, "subscriptions"),
                          ["payment_plan_days", "is_cancel"])


def district_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per district: train and test sales and whether it occurs in both."""
    flats = read_table(spark, root, "flats")
    return R.category_overlap(flats, "sub_area", F.col("dataset"), "train", "test")


def district_price_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Per train sale: the district mean price and the relative deviation."""
    train = read_table(spark, root, "flats").where(F.col("dataset") == "train")
    return R.group_deviation(train, "id", "sub_area", "price_doc")


def score_row_stats(spark: SparkSession, root: str) -> DataFrame:
    """Min, max, mean and median of each row's aligned model scores."""
    wide = E.align_predictions(read_table(spark, root, "model_scores"))
    return wide.select("row_id", *R.row_stats(E.MODELS))


def latest_label_per_member(spark: SparkSession, root: str) -> DataFrame:
    """Each member's newest monthly churn label, merging the monthly label
    snapshots so the latest month wins."""
    tx = subs.transactions(read_table(spark, root, "subscriptions"))
    panel = subs.churn_label_panel(tx).select("msno", "month", "is_churn", "last_expire")
    return R.union_prefer_latest(panel, "msno", "month")


def monthly_churn_rates(spark: SparkSession, root: str) -> DataFrame:
    """Candidates, churners and churn rate per target month."""
    from featureworks.plans.churn import monthly_churn_rates as rates
    return rates(spark, root)


PLAN_VALUE_COUNTS_SQL = """
SELECT payment_plan_days, is_cancel, count(*) AS n, count(*) / (SELECT count(*) FROM subscriptions) AS share
FROM subscriptions GROUP BY ALL
"""

DISTRICT_OVERLAP_SQL = """
SELECT sub_area AS level, count(*) FILTER (WHERE dataset = 'train') AS n_train,
  count(*) FILTER (WHERE dataset = 'test') AS n_test,
  CASE WHEN count(*) FILTER (WHERE dataset = 'train') > 0 AND count(*) FILTER (WHERE dataset = 'test') > 0
       THEN 'both' WHEN count(*) FILTER (WHERE dataset = 'train') > 0 THEN 'train_only'
       ELSE 'test_only' END AS seen_in
FROM flats WHERE sub_area IS NOT NULL GROUP BY sub_area
"""

DISTRICT_PRICE_DEVIATION_SQL = """
WITH t AS (SELECT * FROM flats WHERE dataset = 'train'),
m AS (SELECT sub_area, avg(price_doc) AS group_mean FROM t GROUP BY sub_area)
SELECT id, t.sub_area, price_doc, group_mean,
  CASE WHEN group_mean <> 0 THEN abs(price_doc - group_mean) / group_mean END AS relative_deviation
FROM t LEFT JOIN m ON t.sub_area = m.sub_area
"""

SCORE_ROW_STATS_SQL = """
WITH a AS (
  SELECT DISTINCT row_id, model, CASE WHEN model = 'net_d' THEN 1 - score ELSE score END AS score
  FROM model_scores)
SELECT row_id, min(score) AS row_min, max(score) AS row_max, avg(score) AS row_mean,
  median(score) AS row_median, count(score)::INTEGER AS n_values
FROM a GROUP BY row_id
"""


def _monthly_rates_sql() -> str:
    from featureworks.plans.churn import CHURN_LABEL_PANEL_SQL
    return ("WITH p AS (" + CHURN_LABEL_PANEL_SQL + """)
SELECT month, count(*) AS candidates, sum(is_churn::BIGINT) AS churned,
  sum(is_churn::BIGINT) / count(*) AS churn_rate
FROM p GROUP BY month""")


def _latest_label_sql() -> str:
    from featureworks.plans.churn import CHURN_LABEL_PANEL_SQL
    return ("WITH p AS (" + CHURN_LABEL_PANEL_SQL + """)
SELECT msno, max(month) AS month, arg_max(is_churn, month) AS is_churn,
  arg_max(last_expire, month) AS last_expire
FROM p GROUP BY msno""")


MONTHLY_CHURN_RATES_SQL = _monthly_rates_sql()
LATEST_LABEL_PER_MEMBER_SQL = _latest_label_sql()


def month_ends(first: str, last: str) -> list[str]:
    """Last days of the months from ``first`` to ``last`` (yyyy-MM), as text."""
    import calendar
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}-{calendar.monthrange(y, m)[1]:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def membership_state_as_of(spark: SparkSession, root: str, first_month: str = "2015-01",
                           last_month: str = "2017-04") -> DataFrame:
    """Each member's state at every month end: the expiry, plan days,
    auto-renew and cancel flags of the last transaction (canonical order)
    dated at or before that day."""
    tx = subs.transactions(read_table(spark, root, "subscriptions"))
    state = R.state_as_of(tx, "msno", "txn_date", subs.canonical_order(),
                          month_ends(first_month, last_month))
    return state.select(F.col("cutoff").alias("as_of"), "msno",
                        F.col("expire_date").alias("expire_date"), "payment_plan_days",
                        "is_auto_renew", "is_cancel")


def _state_sql() -> str:
    from featureworks.plans.churn import _ORDERED_TX_SQL
    base = _ORDERED_TX_SQL.replace("AND txn_date >= DATE '2015-01-01'", "")
    return base + """,
cut AS (SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS as_of
        FROM range(DATE '2015-01-01', DATE '2017-05-01', INTERVAL 1 MONTH) t(m)),
lastpos AS (SELECT c.as_of, o.msno, max(o.pos) AS pos FROM cut c JOIN ord o ON o.txn_date <= c.as_of
            GROUP BY c.as_of, o.msno)
SELECT l.as_of, o.msno, o.expire_date, o.payment_plan_days, o.is_auto_renew, o.is_cancel
FROM lastpos l JOIN ord o ON o.msno = l.msno AND o.pos = l.pos
"""


MEMBERSHIP_STATE_AS_OF_SQL = _state_sql()
