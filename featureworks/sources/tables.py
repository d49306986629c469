"""Table access.

Raw tables are stored as one Parquet dataset per table under a root folder
(``<root>/<name>.parquet``).  Reading through ``spark.read.parquet`` keeps
column pruning and filter pushdown available to every job.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The folder for job outputs and lineage cuts: below ``spark.checkpoint.dir``, which all
    executors share, or below the warehouse folder when no checkpoint folder is set."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        # The warehouse folder is the session's other shared location.
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/featureworks-scratch"
    return f"{base.rstrip('/')}/featureworks"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's files; no two calls return the same."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh scratch folder and read back, so that later steps start from files."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def job_dir(spark: SparkSession, job: str, root: str) -> str:
    """The folder that holds the output of ``job`` over the tables in ``root``, the same on every run."""
    return f"{shared_dir(spark)}/{job}/{hashlib.md5(root.rstrip('/').encode()).hexdigest()}"


def write_csv_table(df: DataFrame, path: str, *, float_format: str | None = None) -> None:
    """Write ``df`` as a headered CSV table (one file per partition)."""
    (df.write.mode("errorifexists").option("header", True)
       .option("emptyValue", "").csv(path))
