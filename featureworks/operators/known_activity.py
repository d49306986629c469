"""Point-in-time activity: what had arrived about a member by each payment.

A log row has two clocks, the day it tells of and the moment it arrived.  It is known at a payment if
both lie before the payment's day, so a row that arrives later never changes what a payment saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureworks.functions.dates import epoch_days


def activity_known_at(payments: DataFrame, logs: DataFrame, window_days: int = 30) -> DataFrame:
    """``msno, payment_date, last_date, active_days, plays, missed_days``, one row per row of ``payments``.

    ``payments`` (msno, payment_date) are distinct; ``logs`` have msno, day, logged_at and plays, each row
    counting once.  ``last_date`` is the newest known day; the others look at the ``window_days`` before
    the payment: known days, their plays, and days whose rows had all yet to arrive.

    Logs are first added up by day and by the day they became known, so a member has at most a few rows
    per day however many logs they have.  The newest known day is a running maximum over payments and
    arrivals in one order; the windows are an equality join on slots of the window's length.
    """
    known = F.date_add(F.greatest("day", F.to_date("logged_at")), 1)
    arrivals = logs.groupBy("msno", "day", known.alias("known")).agg(F.sum("plays").alias("plays"))

    events = (arrivals.groupBy("msno", F.col("known").alias("at")).agg(F.max("day").alias("day"))
              .withColumn("is_payment", F.lit(0))
              .unionByName(payments.select("msno", F.col("payment_date").alias("at"), F.lit(None).cast("date").alias("day"),
                                           F.lit(1).alias("is_payment"))))
    past = Window.partitionBy("msno").orderBy("at", "is_payment").rowsBetween(Window.unboundedPreceding, 0)
    newest = (events.withColumn("last_date", F.max("day").over(past)).where("is_payment = 1")
              .select("msno", F.col("at").alias("payment_date"), "last_date"))

    def slot(day: F.Column) -> F.Column:
        return F.floor(day / window_days)

    days = (arrivals.groupBy("msno", "day")
            .agg(F.min("known").alias("first"), F.collect_list(F.struct("known", "plays")).alias("arrivals"))
            .withColumn("slot", F.explode(F.array_distinct(F.array(slot(epoch_days("day") + 1),
                                                                   slot(epoch_days("day") + window_days))))))
    seen = payments.withColumn("slot", slot(epoch_days("payment_date"))).join(days, ["msno", "slot"])
    seen = seen.where(F.datediff("payment_date", "day").between(1, window_days))
    in_time = F.filter("arrivals", lambda a: a["known"] <= F.col("payment_date"))
    is_known = F.col("first") <= F.col("payment_date")
    counts = seen.groupBy("msno", "payment_date").agg(
        F.count_if(is_known).alias("active_days"),
        F.sum(F.aggregate(in_time, F.lit(0).cast("long"), lambda total, a: total + a["plays"])).alias("plays"),
        F.count_if(~is_known).alias("missed_days"))
    return (newest.join(counts, ["msno", "payment_date"], "left")
            .fillna(0, ["active_days", "plays", "missed_days"]))
