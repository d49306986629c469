"""Rule-based repair, imputation and column screening for flat tables.

All operators are narrow projections or single aggregates: a repair rule is
one ``when`` expression that sees the results of the rules before it, the
profile of every column is computed in one pass over an unpivoted table, and
medians come from :func:`featureworks.operators.stats.exact_median_by`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureworks.operators.stats import exact_median_by, nan_to_null

MIN_AREA = 3.31
MIN_BUILD_YEAR = 1900
MAX_BUILD_YEAR = 2015
MAX_ROOM_AREA = 20.0

REPAIRED_COLUMNS = ["full_sq", "life_sq", "kitch_sq", "build_year", "num_room", "floor",
                    "max_floor"]


def repair_flats(flats: DataFrame) -> DataFrame:
    """Apply the ordered repair rules; each rule sees the earlier results and
    comparisons with NULL are false.

    1. living area above total area is capped at the total area;
    2-3. living and total areas below 3.31 are raised to 3.31;
    4. a kitchen at least as large as the living area is unknown;
    5. build year is clamped to [1900, 2015];
    6. zero rooms with a known living area become floor(living / 20);
    7. more rooms than living / 3.31 become floor(living / 3.31);
    8. a floor above the building's top floor is set to the top floor;
    9. a zero floor or zero top floor makes both unknown.
    """
    c = F.col
    df = flats
    df = df.withColumn("life_sq", F.when(c("life_sq") > c("full_sq"), c("full_sq"))
                       .otherwise(c("life_sq")))
    df = df.withColumn("life_sq", F.when(c("life_sq") < MIN_AREA, F.lit(MIN_AREA))
                       .otherwise(c("life_sq")))
    df = df.withColumn("full_sq", F.when(c("full_sq") < MIN_AREA, F.lit(MIN_AREA))
                       .otherwise(c("full_sq")))
    df = df.withColumn("kitch_sq", F.when(c("kitch_sq") >= c("life_sq"), F.lit(None).cast("double"))
                       .otherwise(c("kitch_sq")))
    df = df.withColumn("build_year", F.when(c("build_year") < MIN_BUILD_YEAR, F.lit(float(MIN_BUILD_YEAR)))
                       .when(c("build_year") > MAX_BUILD_YEAR, F.lit(float(MAX_BUILD_YEAR)))
                       .otherwise(c("build_year")))
    df = df.withColumn("num_room", F.when((c("num_room") == 0) & c("life_sq").isNotNull(),
                                          F.floor(c("life_sq") / MAX_ROOM_AREA).cast("double"))
                       .otherwise(c("num_room")))
    df = df.withColumn("num_room", F.when(c("life_sq").isNotNull()
                                          & (c("num_room") > c("life_sq") / MIN_AREA),
                                          F.floor(c("life_sq") / MIN_AREA).cast("double"))
                       .otherwise(c("num_room")))
    df = df.withColumn("floor", F.when(c("floor") > c("max_floor"), c("max_floor"))
                       .otherwise(c("floor")))
    unknown = (c("floor") == 0) | (c("max_floor") == 0)
    df = df.withColumns({
        "floor": F.when(unknown, F.lit(None).cast("double")).otherwise(c("floor")),
        "max_floor": F.when(unknown, F.lit(None).cast("double")).otherwise(c("max_floor")),
    })
    return df


def training_medians(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: the exact median of its non-null, non-NaN values."""
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), nan_to_null(F.col(c).cast("double")).alias("v"))
        for c in cols])).alias("x")).select("x.column", "x.v")
    return exact_median_by(long, ["column"], "v")


def impute_median(df: DataFrame, train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULL and NaN in ``cols`` of ``df`` with the training medians."""
    med = training_medians(train, cols)
    wide = med.groupBy().pivot("column", list(cols)).agg(F.first("median"))
    wide = wide.select(*[F.col(c).alias("_m_" + c) for c in cols])
    filled = df.crossJoin(F.broadcast(wide))  # one row: the medians
    return filled.select(*[F.coalesce(nan_to_null(F.col(c).cast("double")), F.col("_m_" + c)).alias(c)
                           if c in cols else F.col(c) for c in df.columns])


def row_null_count(df: DataFrame, key: str = "id") -> DataFrame:
    """Per row, the number of NULL fields among all columns except ``key``."""
    others = [c for c in df.columns if c != key]
    return df.select(key, sum(F.col(c).isNull().cast("int") for c in others).alias("n_null"))


_MEASURE_HINTS = ("sq", "km", "price", "year")


def column_profile(df: DataFrame, key: str = "id", max_levels: int = 1000,
                   sparse_share: float = 0.98) -> DataFrame:
    """Screen every column except ``key``: missing share, distinct non-null
    values, constant, sparse, first earlier column equal on every row
    (NULL equal to NULL) and a categorical guess.

    Missing shares, distinct counts and pairwise equality of same-typed
    columns come from two aggregates; nothing is collected but the one-row
    results.
    """
    cols = [f for f in df.schema.fields if f.name != key]
    names = [f.name for f in cols]
    # Distinct counts: one distinct aggregate over an unpivoted text form.
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col(f.name).cast("string").alias("v"))
        for f in cols])).alias("x")).select("x.column", "x.v")
    distinct = long.groupBy("column").agg(F.count_distinct("v").alias("n_distinct"),
                                          F.max(F.col("v").isNull().cast("int")).alias("any_null"))

    def family(t: T.DataType) -> str:
        return "num" if isinstance(t, T.NumericType) else t.simpleString()

    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[:i] if family(a.dataType) ==
             family(b.dataType)]
    eq_aggs = [F.bool_and(F.col(a.name).eqNullSafe(F.col(b.name))).alias(f"eq__{a.name}__{b.name}")
               for a, b in pairs]
    miss = [F.avg(F.col(n).isNull().cast("double")).alias(f"miss__{n}") for n in names]
    one = df.agg(*miss, *eq_aggs)
    dup_exprs = []
    for i, f in enumerate(cols):
        earlier = [b for a, b in pairs if a.name == f.name]
        expr = F.lit(None).cast("string")
        for b in reversed(earlier):  # the first earlier column in table order wins
            expr = F.when(F.col(f"eq__{f.name}__{b.name}"), F.lit(b.name)).otherwise(expr)
        dup_exprs.append(expr)
    per_col = one.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("ord"), F.lit(f.name).alias("column"),
                 F.col(f"miss__{f.name}").alias("missing_share"), dup_exprs[i].alias("duplicate_of"),
                 F.lit(isinstance(f.dataType, T.StringType)).alias("is_string"))
        for i, f in enumerate(cols)])).alias("x")).select("x.*")
    name_hint = None
    for h in _MEASURE_HINTS:
        term = F.col("column").contains(h)
        name_hint = term if name_hint is None else (name_hint | term)
    return (per_col.join(distinct, "column")
            .select("column", "missing_share", "n_distinct",
                    (F.col("n_distinct") <= 1).alias("constant"),
                    (F.col("missing_share") > sparse_share).alias("sparse"),
                    "duplicate_of",
                    (F.col("is_string") | (((F.col("n_distinct") + F.col("any_null")) < max_levels)
                                           & ~name_hint)).alias("categorical"),
                    "ord")
            .orderBy("ord").drop("ord"))
