"""Streaming twins of the batch activity and label-history jobs.

Each job takes ``(spark, root)``, runs its stream to completion with
``trigger(availableNow=True)`` against folders under the session's shared
checkpoint directory, and returns the resulting table.  Rerunning the
library functions in :mod:`featureworks.streaming` with the same checkpoint
and output folders resumes where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators import subscriptions as subs
from featureworks.sources import read_table, scratch_dir
from featureworks.streaming import churn as SC
from featureworks.streaming import labels as SL
from featureworks.streaming import logs as SG
from featureworks.streaming.tables import stream_path


def _table_path(root: str, name: str) -> str:
    return stream_path(f"{root.rstrip('/')}/{name}.parquet")


def stream_latest_log_per_member(spark: SparkSession, root: str, output: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    """Newest log row per member, maintained by a stream over the log files."""
    out = output or scratch_dir(spark, "stream_latest_log")
    ckpt = checkpoint or scratch_dir(spark, "stream_latest_log_checkpoint")
    SG.run_latest_per_member(spark, _table_path(root, "listening_logs"), out, ckpt)
    return SG.latest_per_member(spark, out)


def stream_monthly_activity(spark: SparkSession, root: str, lateness_days: int = 45,
                            output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Per member and month activity totals maintained by streams with a lateness allowance on the log date.

    Finished months come from a table that gets each of them once, when it can no longer change; the
    months that are still open come from running totals by day."""
    out = output or scratch_dir(spark, "stream_monthly_activity")
    ckpt = checkpoint or scratch_dir(spark, "stream_monthly_activity_checkpoint")
    logs = _table_path(root, "listening_logs")
    SG.run_finished_months(spark, logs, f"{out}/finished", f"{ckpt}/finished", lateness_days)
    SG.run_monthly_activity(spark, logs, f"{out}/days", f"{ckpt}/days", lateness_days)
    finished = SG.finished_months(spark, f"{out}/finished")
    running = SG.monthly_activity(spark, f"{out}/days", lateness_days=lateness_days)
    return finished.unionByName(running.join(finished.select("month").distinct(), "month", "left_anti"))


def stream_label_history(spark: SparkSession, root: str, first_month: str = "2015-03",
                         last_month: str = "2017-04", folder: str | None = None,
                         output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Label history carried across monthly label files read as a stream."""
    tx = subs.transactions(read_table(spark, root, "subscriptions"))
    panel = (subs.churn_label_panel(tx, first_month, last_month)
             .select("month", "msno", F.col("is_churn").cast("int").alias("is_churn")))
    src = folder or scratch_dir(spark, "monthly_labels")
    SL.write_monthly_files(panel, src)
    out = output or scratch_dir(spark, "stream_label_history")
    ckpt = checkpoint or scratch_dir(spark, "stream_label_history_checkpoint")
    SL.run_label_history(spark, src, out, ckpt, max_files_per_trigger=None)
    return SL.label_history(spark, out)


def stream_churn_alerts(spark: SparkSession, root: str, output: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Members who left, each reported once when 30 days after their expiry have passed without a payment."""
    out = output or scratch_dir(spark, "stream_churn_alerts")
    ckpt = checkpoint or scratch_dir(spark, "stream_churn_alerts_checkpoint")
    SC.run_churn_alerts(spark, _table_path(root, "subscriptions"), out, ckpt)
    return SC.churn_alerts(spark, out)


STREAM_CHURN_ALERTS_SQL = """
WITH tx AS (
  SELECT *, CAST(try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) AS day,
    CAST(try_strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') AS DATE) AS expiry
  FROM subscriptions),
lasts AS (
  SELECT msno, day, expiry, lead(day) OVER (PARTITION BY msno ORDER BY day) AS following,
    greatest(day, expiry) + 30 AS deadline
  FROM (SELECT * FROM tx WHERE day IS NOT NULL AND expiry IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY msno, day ORDER BY
          concat(plan_list_price, payment_plan_days, payment_method_id), is_cancel DESC,
          CASE WHEN is_cancel = 1 THEN epoch(expiry) ELSE -epoch(expiry) END) = 1))
SELECT msno, day AS last_transaction, expiry, deadline AS churned_on FROM lasts
WHERE (following IS NULL OR following >= deadline) AND deadline <= (SELECT max(day) FROM lasts)
"""

STREAM_MONTHLY_ACTIVITY_SQL = """
SELECT msno, CAST(date_trunc('month', CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE)) AS DATE)
    AS month, count(*) AS n_rows, sum(num_25) AS num_25, sum(num_50) AS num_50, sum(num_75) AS num_75,
  sum(num_985) AS num_985, sum(num_100) AS num_100, sum(num_unq) AS num_unq, sum(total_secs) AS total_secs
FROM listening_logs WHERE try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL
GROUP BY ALL
"""
