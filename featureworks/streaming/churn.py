"""Churn alerts while payments arrive: a member has left when the days of grace after their expiry pass unused.

Payments arrive by date, those of one date in any order and in any number of files.  Each member's last
payment is kept in the stream's state with a timer on its deadline.  The checkpoint holds both, so a
restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from featureworks.functions.dates import epoch_days
from featureworks.operators.subscriptions import RAW_SCHEMA, transactions
from featureworks.streaming import tables

ALERT_SCHEMA = T.StructType([T.StructField("msno", T.StringType()), T.StructField("last_transaction", T.DateType()),
                             T.StructField("expiry", T.DateType()), T.StructField("churned_on", T.DateType())])
GRACE_DAYS = 30
DAY_MS = 86_400_000


def run_churn_alerts(spark: SparkSession, source: str, output: str, checkpoint: str, grace_days: int = GRACE_DAYS,
                     max_files_per_trigger: int | None = None) -> None:
    """Process the payments present under ``source`` and add each churn to ``output`` once, as soon as a
    payment dated on its deadline or later has been seen.

    The deadline lies ``grace_days`` after the expiry or the date of the last payment, whichever is later.
    Payments with invalid dates are ignored, and repeated ones change nothing.  Memory per member is one
    row for each date in a micro-batch, however often the member pays."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    expiry = epoch_days("expire_date")
    cancelled = F.coalesce(F.col("is_cancel"), F.lit(0))
    # The last row of a date in canonical order is the first by signature, -cancelled and expiry_order.
    payments = transactions(reader.parquet(source)).select(
        "msno", epoch_days("txn_date").alias("day"), F.coalesce("signature", F.lit("")).alias("signature"),
        (-cancelled).alias("kept"), F.when(cancelled == 1, expiry).otherwise(-expiry).alias("expiry_order"),
        expiry.alias("expiry"), F.timestamp_seconds(epoch_days("txn_date") * 86400).alias("event_time"))
    payment = ["day", "signature", "kept", "expiry_order", "expiry"]

    def deadline(payment: tuple) -> int:
        return max(payment[0], payment[4]) + grace_days

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, churned = (tuple(state.get) if state.exists else None), []
        if state.hasTimedOut:
            churned.append(last)
            state.remove()
        else:
            by_day = {last[0]: last} if last else {}
            for batch in batches:
                # a member has few payments, for which plain tuples are many times faster than sorting a frame
                for new in zip(*(batch[c].tolist() for c in payment)):
                    by_day[new[0]] = min(new, by_day.get(new[0], new))
            days = sorted(by_day)
            churned += [by_day[d] for d, following in zip(days, days[1:]) if deadline(by_day[d]) <= following]
            last = by_day[days[-1]]
            state.update(last)
            # Two seconds before the deadline's midnight: the watermark, one second behind the newest
            # payment's midnight, passes it when a payment of that date has been seen.
            state.setTimeoutTimestamp(deadline(last) * DAY_MS - 2000)
        if churned:
            yield pd.DataFrame([(key[0], c[0], c[4], deadline(c)) for c in churned],
                               columns=["msno", "last_transaction", "expiry", "churned_on"])

    alerts = (payments.withWatermark("event_time", "1 second").groupBy("msno")
              .applyInPandasWithState(follow, "msno string, last_transaction int, expiry int, churned_on int",
                                      "day int, signature string, kept int, expiry_order int, expiry int",
                                      "append", GroupStateTimeout.EventTimeTimeout)
              .select("msno", *[F.date_from_unix_date(c).alias(c) for c in ALERT_SCHEMA.names[1:]]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        tables.append_batch(batch, batch_id, output)

    tables.create(spark, output, ALERT_SCHEMA)
    q = (alerts.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()


def churn_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The alerts that :func:`run_churn_alerts` has written."""
    return spark.read.schema(ALERT_SCHEMA).parquet(output).select(ALERT_SCHEMA.names)
