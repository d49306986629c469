"""Cutting lineage with reliable checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read from there.

    A lost executor then costs a re-read, not a recomputation.  The folder is the session's
    ``spark.checkpoint.dir``; only where none is set does it lie below the warehouse folder.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        conf = df.sparkSession.conf
        context.setCheckpointDir(conf.get("spark.checkpoint.dir", None)
                                 or conf.get("spark.sql.warehouse.dir") + "/checkpoints")
    return df.checkpoint()
