"""Streaming label history: carry each member's earlier churn labels from
one monthly label file to the next.

Monthly label files are read as a stream; ``applyInPandasWithState`` keeps each
member's labels by month, of which there are as many as label months.  Months may
arrive together, one by one or late: a late month also renews the rows of the
months after it, and readers take the newest row per member and month.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from featureworks.streaming import tables

LABEL_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("msno", T.StringType()),
    T.StructField("is_churn", T.IntegerType()),
])
HISTORY_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("msno", T.StringType()),
    T.StructField("is_churn", T.IntegerType()),
    T.StructField("last_is_churn", T.IntegerType()),
    T.StructField("label_count", T.IntegerType()),
    T.StructField("churn_count", T.IntegerType()),
    T.StructField("churn_rate", T.DoubleType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("months", T.ArrayType(T.DateType())),
    T.StructField("labels", T.ArrayType(T.IntegerType())),
])


def write_monthly_files(labels: DataFrame, folder: str) -> None:
    """Write one Parquet file per label month, all months in one job; months written before are replaced."""
    (labels.select("month", "msno", "is_churn").repartition("month").write.partitionBy("month")
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder))


def _history(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known = dict(zip(*state.get)) if state.exists else {}
    arrived = {m: int(y) for pdf in batches for m, y in zip(pdf["month"], pdf["is_churn"])}
    known |= arrived
    months = sorted(known)
    labels = [known[m] for m in months]
    state.update((months, labels))
    out = []
    for i in range(months.index(min(arrived)), len(months)):
        churns = sum(labels[:i])
        earlier = (labels[i - 1], i, churns, churns / i) if i else (-1, -1, -1, -1.0)
        out.append((months[i], key[0], labels[i], *earlier))
    yield pd.DataFrame(out, columns=HISTORY_SCHEMA.names)


def run_label_history(spark: SparkSession, source: str, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Stream the monthly label files under ``source`` and write each
    label's history features to ``output``."""
    reader = spark.readStream.schema(LABEL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    labels = reader.parquet(source)
    hist = labels.groupBy("msno").applyInPandasWithState(
        _history, HISTORY_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        tables.append_batch(batch, batch_id, output)

    tables.create(spark, output, HISTORY_SCHEMA)
    q = (hist.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()


def label_history(spark: SparkSession, output: str) -> DataFrame:
    """The history of every label that :func:`run_label_history` has read."""
    return tables.read_newest(spark, output, HISTORY_SCHEMA, ["month", "msno"])
