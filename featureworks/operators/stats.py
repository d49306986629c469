"""Exact order statistics and histograms that hold up under skew.

Spark's built-in ``median`` keeps every distinct value of a group in one
aggregation buffer.  That is fine for bounded groups (one page's daily series)
but not for a key that may hold a third of a huge table.  Here equal values are
counted first, so a value on half of all rows is one row, and the middle values
are found by running counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.operators.ordering import ordered_prefix


def median_share(before: Column, count: Column, total: Column) -> Column:
    """How many of the two middle positions among ``total`` ordered values fall on a value that
    stands ``count`` times after ``before`` smaller ones (both are the same for odd totals)."""
    middles = [F.floor((total + 1) / 2), F.ceil((total + 1) / 2)]
    return sum(((before < m) & (m <= before + count)).cast("int") for m in middles)


def exact_median_by(df: DataFrame, group_cols: Sequence[str], value: str,
                    name: str = "median") -> DataFrame:
    """Per group, the exact median of the non-null ``value`` (the mean of the
    two middle values for even counts).  Groups without values are absent."""
    groups = list(group_cols)
    counts = (df.select(*groups, nan_to_null(F.col(value).cast("double")).alias("_v"))
              .where("_v is not null").groupBy(*groups, "_v").agg(F.count("*").alias("_n")))
    share = median_share(F.col("_n_before"), F.col("_n"), F.col("_n_total"))
    return (ordered_prefix(counts, groups, "_v", "_n").withColumn("_share", share).where("_share > 0")
            .groupBy(*groups).agg((F.sum(F.col("_v") * F.col("_share")) / 2).alias(name)))


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; other values unchanged."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def equal_width_histogram(df: DataFrame, value: Column, lo: float, hi: float, bins: int
                          ) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal bins over [lo, hi]; bin i covers
    [lo_i, hi_i) and the last bin is closed.  Values outside are not
    counted; empty bins are returned with count 0."""
    width = (hi - lo) / bins
    b = F.least(F.floor((value - lo) / width), F.lit(bins - 1)).cast("int")
    counts = (df.where((value >= lo) & (value <= hi))
              .select(b.alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    spine = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (spine.join(F.broadcast(counts), "bin", "left")
            .select("bin", (lo + F.col("bin") * width).alias("lo"),
                    (lo + (F.col("bin") + 1) * width).alias("hi"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))
