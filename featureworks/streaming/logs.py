"""Streaming jobs over listening-log files as they arrive.

Both jobs read a folder (or file) of Parquet log files with
``readStream``, keep their state in the checkpoint folder and write through
``foreachBatch`` into tables that tolerate replayed batches.  Run with
``trigger(availableNow=True)`` they process everything present and stop; run
again with the same checkpoint they pick up only new files, so no file is
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureworks.functions.dates import month_start, ymd_to_date
from featureworks.operators.listening import COUNT_COLUMNS
from featureworks.streaming import tables

LOG_SCHEMA = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("date", T.IntegerType()),
    *[T.StructField(c, T.IntegerType()) for c in COUNT_COLUMNS],
    T.StructField("total_secs", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])
LATEST_COLUMNS = ["msno", "date", *COUNT_COLUMNS, "total_secs", "logged_at"]
LATEST_SCHEMA = T.StructType([LOG_SCHEMA[c] for c in LATEST_COLUMNS])
_ORDER = ["date", "logged_at", "total_secs", "num_100", "num_25", "num_50", "num_75", "num_985",
          "num_unq"]


def _source(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_latest_per_member(spark: SparkSession, source: str, output: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Process all files present under ``source`` and write each changed member's
    newest row (by date, then logged_at, total_secs, num_100) to
    ``output``.  The running maximum per member lives in the state store;
    nothing is dropped for lateness."""
    logs = _source(spark, source, max_files_per_trigger)
    best = logs.groupBy("msno").agg(F.max(F.struct(*_ORDER)).alias("r"))
    rows = best.select("msno", *[F.col("r." + c).alias(c) for c in LATEST_COLUMNS if c != "msno"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        tables.append_batch(batch, batch_id, output)

    tables.create(spark, output, LATEST_SCHEMA)
    q = (rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_per_member(spark: SparkSession, output: str) -> DataFrame:
    """The current output table of :func:`run_latest_per_member`."""
    return tables.read_newest(spark, output, LATEST_SCHEMA, ["msno"])


DAILY_SCHEMA = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("n_rows", T.LongType()),
    *[T.StructField(c, T.LongType()) for c in COUNT_COLUMNS],
    T.StructField("total_secs", T.DoubleType()),
])


#: Days after which an arriving log row no longer counts.
LATENESS_DAYS = 45


def run_monthly_activity(spark: SparkSession, source: str, output: str, checkpoint: str,
                         lateness_days: int = LATENESS_DAYS, max_files_per_trigger: int | None = None) -> None:
    """Aggregate arriving logs per member and event day with a watermark of
    ``lateness_days`` on the log date (rows later than that are dropped and
    finished days leave the state store).  Each micro-batch adds the new totals
    of the days it changed to ``output``; months are summed from days on reading,
    because a window has no calendar-month unit."""
    logs = _source(spark, source, max_files_per_trigger)
    # Event time is midnight UTC of the log date, so one-day windows align
    # with calendar days whatever the session time zone.
    timed = (logs.withColumn("event_time", F.timestamp_seconds(F.unix_date(ymd_to_date("date"))
                                                               * 86400))
             .where(F.col("event_time").isNotNull())
             .withWatermark("event_time", f"{lateness_days} days"))
    daily = (timed.groupBy("msno", F.window("event_time", "1 day").alias("w"))
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  *[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS],
                  F.sum("total_secs").alias("total_secs"))
             .select("msno", F.date_from_unix_date(
                         F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("day"),
                     "n_rows", *COUNT_COLUMNS,
                     "total_secs"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        tables.append_batch(batch, batch_id, output)

    tables.create(spark, output, DAILY_SCHEMA)
    q = (daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()


MONTHLY_SCHEMA = T.StructType([T.StructField("msno", T.StringType()), T.StructField("month", T.DateType()),
                               *DAILY_SCHEMA.fields[2:]])


def run_finished_months(spark: SparkSession, source: str, output: str, checkpoint: str,
                        lateness_days: int = LATENESS_DAYS, max_files_per_trigger: int | None = None) -> None:
    """Write each member's monthly totals to ``output`` once, when no further row can change them.

    Event time is the end of the log's month, which the watermark follows at the lateness allowance and
    one more month, as a month's end lies up to 31 days ahead of its logs.  Spark keeps the totals of open
    months in its state and hands each over when the watermark passes its end; a restart with the same
    checkpoint goes on from there."""
    day = ymd_to_date("date")
    end = F.timestamp_seconds(F.unix_date(F.date_add(F.last_day(day), 1)) * 86400)
    timed = (_source(spark, source, max_files_per_trigger).withColumn("month_end", end).where("month_end is not null")
             .withWatermark("month_end", f"{lateness_days + 31} days"))
    totals = (timed.groupBy("msno", "month_end")
              .agg(F.count(F.lit(1)).alias("n_rows"), *[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS],
                   F.sum("total_secs").alias("total_secs")))
    last = F.date_from_unix_date((F.unix_seconds("month_end") / 86400 - 1).cast("int"))
    months = totals.select("msno", month_start(last).alias("month"), *MONTHLY_SCHEMA.names[2:])

    def sink(batch: DataFrame, batch_id: int) -> None:
        tables.append_batch(batch, batch_id, output)

    tables.create(spark, output, MONTHLY_SCHEMA)
    q = (months.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()


def finished_months(spark: SparkSession, output: str) -> DataFrame:
    """The table that :func:`run_finished_months` writes."""
    return spark.read.schema(MONTHLY_SCHEMA).parquet(output).select(MONTHLY_SCHEMA.names)


def monthly_activity(spark: SparkSession, output: str, finished_only: bool = False,
                     lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Per (member, month) totals of the days written by :func:`run_monthly_activity`.

    With ``finished_only``, only months that no further row can change: their last day plus the
    lateness allowance lies before the newest day seen."""
    days = tables.read_newest(spark, output, DAILY_SCHEMA, ["msno", "day"])
    months = (days.groupBy("msno", month_start("day").alias("month"))
              .agg(F.sum("n_rows").alias("n_rows"), *[F.sum(c).alias(c) for c in COUNT_COLUMNS],
                   F.sum("total_secs").alias("total_secs")))
    if not finished_only:
        return months
    newest = days.agg(F.max("day").alias("newest"))
    return (months.crossJoin(F.broadcast(newest))  # one row: the newest day
            .where(F.date_add(F.last_day("month"), lateness_days) < F.col("newest")).drop("newest"))
