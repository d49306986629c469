"""Output tables of streams: every micro-batch adds its rows, readers take the newest row per key.

A batch lies under ``<path>/batch=<id>``.  A batch repeated after a failure has the same id and
replaces its own rows, so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


def append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Add the batch's rows, in place of those of an earlier attempt."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def create(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """An empty first batch, so that the table can be read before any data has arrived."""
    append_batch(spark.createDataFrame([], schema), -1, path)


def read_newest(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """For each key, the row of the last batch that wrote it."""
    others = [f.name for f in schema.fields if f.name not in keys]
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])).parquet(path)
    newest = rows.groupBy(*keys).agg(F.max(F.struct(BATCH, *others)).alias("row"))
    return newest.select(*[F.col(c if c in keys else f"row.{c}") for c in schema.names])


def stream_path(path: str) -> str:
    """``path`` as a pattern that only it matches: a file stream then reads single files and folders alike."""
    return f"{path[:-1]}[{path[-1]}]"
