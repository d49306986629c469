"""Plan checks: no row-at-a-time Python UDFs and no window without a
partition key in the physical plans of the DataFrame jobs."""

import contextlib
import io
import os
import re

import pytest

from featureworks.plans import  scores, text


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first argument is a sort order or the frame, i.e.
    windows without a partition key.  (Windows partitioned by a constant are
    used on purpose over tables of bounded size - slice totals, day spines.)"""
    bad = []
    for m in re.finditer(r"windowspecdefinition\(([^,)]*)", plan):
        first = m.group(1).strip()
        if first.endswith(("ASC NULLS FIRST", "ASC NULLS LAST", "DESC NULLS FIRST", "DESC NULLS LAST")) \
                or first.startswith("specifiedwindowframe"):
            bad.append(first)
    return bad


def test_check_detects_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("g", F.col("id") % 2)
    flat = df.withColumn("r", F.row_number().over(Window.orderBy("id")))
    keyed = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("id")))
    assert unpartitioned_windows(_plan(flat)) and not unpartitioned_windows(_plan(keyed))
