"""Global order without a single-partition window.

Ranks, cumulative sums over a total order and balanced fold assignment need to know how many rows
come before a row.  A window over the whole table, or over a handful of groups, would move all rows
into a few tasks.  :func:`ordered_prefix` cuts the order into slices at fixed boundaries instead,
runs the window inside each slice, and adds what lies in the slices before.

Groups with few rows each (members, users) should use an ordinary window partitioned by the group;
this helper is for few, large groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows drawn for every slice boundary.
DRAWN = 64


def _as_list(cols) -> list[str]:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def slice_number(df: DataFrame, keys: Sequence[Column], slices: int) -> Column:
    """The number of boundaries at or below a row's ``keys``.

    The boundaries are quantiles of a bounded random draw and become constants of the plan, so a row
    evaluated again always lands in the same slice; any draw gives right results."""
    key = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)])
    rows = df.select(key.alias("key"))
    drawn = rows.orderBy(F.rand(7)).limit(DRAWN * slices).orderBy("key").collect()
    fields = rows.schema["key"].dataType.fields
    bounds = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row["key"], fields)])
              for row in drawn[DRAWN::DRAWN]]

    def between(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < bounds[middle], between(low, middle)).otherwise(between(middle + 1, high))

    return between(0, len(bounds))


def ordered_prefix(df: DataFrame, group_cols: Sequence[str] | str | None,
                   order_cols: Sequence[str] | str, sum_cols: Sequence[str] | str,
                   descending: Sequence[bool] | None = None,
                   num_slices: int | None = None) -> DataFrame:
    """Add, for each ``c`` in ``sum_cols``, ``c + '_before'``: the sum of ``c``
    over rows of the same group strictly earlier in the order, and
    ``c + '_total'``: the sum over the whole group.

    The order given by ``order_cols`` (ascending unless ``descending`` says
    otherwise per column, which must then be numeric) must be total within a
    group; ties in the order are broken arbitrarily.  Sums of integers are exact.
    """
    groups, orders, sums = _as_list(group_cols), _as_list(order_cols), _as_list(sum_cols)
    falling = descending or [False] * len(orders)
    keys = [-F.col(c) if d else F.col(c) for c, d in zip(orders, falling)]
    slices = num_slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.withColumn("_slice", slice_number(df, keys, slices))

    def before(window, name: str) -> Column:
        return F.coalesce(F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # one row per group and slice
    parts = sliced.groupBy(*groups, "_slice").agg(*[F.sum(s).alias(s) for s in sums])
    # Slices are few, so the totals of an ungrouped table share one key: no slice number is negative.
    group = Window.partitionBy(*(groups or [F.col("_slice") < 0]))
    offsets = parts.select(
        F.col("_slice").alias("_at"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        *[before(group.orderBy("_slice"), s).alias(s + "_earlier") for s in sums],
        *[F.coalesce(F.sum(s).over(group), F.lit(0)).alias(s + "_total") for s in sums])

    inside = Window.partitionBy(*groups, "_slice").orderBy(*keys)
    same = F.col("_slice") == F.col("_at")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    joined = sliced.select("*", *[before(inside, s).alias(s + "_inside") for s in sums]).join(offsets, same)
    return joined.select(*df.columns, *[x for s in sums for x in (
        F.col(s + "_total"), (F.col(s + "_earlier") + F.col(s + "_inside")).alias(s + "_before"))])


def global_row_number(df: DataFrame, group_cols, order_cols, descending=None,
                      name: str = "pos", total_name: str = "n_in_group") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in the
    given total order, and ``total_name``: the group's row count."""
    out = ordered_prefix(df.withColumn("_one", F.lit(1)), group_cols, order_cols, "_one",
                         descending=descending)
    return out.select(*df.columns, (F.col("_one_before") + 1).alias(name), F.col("_one_total").alias(total_name))
