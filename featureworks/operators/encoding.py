"""Categorical and target encoders.

A fitted encoder is a small DataFrame (one row per level) joined back to the
rows.  Level tables are bounded by the number of distinct levels; Spark
broadcasts them while they are small.  Target statistics per level use medians
of counted values, so a level holding a large share of the rows is still spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.operators.ordering import global_row_number, ordered_prefix
from featureworks.operators.stats import exact_median_by, median_share, nan_to_null


def code_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column, level, code``: the distinct non-null values of each string column in binary order
    with codes 0, 1, 2, ..."""
    levels = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level"))
                                            for c in cols])).alias("l"))
              .select("l.*").where("level is not null").distinct())
    ranked = global_row_number(levels, "column", "level", name="_pos")
    return ranked.select("column", "level", (F.col("_pos") - 1).cast("int").alias("code"))


def label_encode(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Per row, integer codes of each column (fitted on all rows of ``df``);
    NULL gets -1."""
    out = df.select(key, *cols)
    codes = code_table(df, cols)
    for c in cols:
        out = out.join(codes.where(F.col("column") == c)
                       .select(F.col("level").alias(c), F.col("code").alias(c + "_code")), c, "left")
    return out.select(key, *[F.coalesce(F.col(c + "_code"), F.lit(-1)).alias(c + "_code")
                             for c in cols])


def count_encode(df: DataFrame, key: str, groups: dict[str, Sequence[Column]],
                 within: Sequence[str] = ()) -> DataFrame:
    """Per row, the number of rows sharing each named grouping (and the
    ``within`` columns).  Each count is an aggregate joined back, not a
    window, so a large group is combined map-side."""
    base = df.select(key, *within, *[e.alias(f"_{name}_{i}") for name, exprs in groups.items()
                                     for i, e in enumerate(exprs)])
    out = base
    for name, exprs in groups.items():
        cols = [*within, *[f"_{name}_{i}" for i in range(len(exprs))]]
        counts = base.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
        counts = counts.select(*[F.col(c).alias("_r" + c) for c in cols], name)
        cond = None
        for c in cols:
            term = F.col(c).eqNullSafe(F.col("_r" + c))
            cond = term if cond is None else cond & term
        out = out.join(counts, cond, "left").drop(*["_r" + c for c in cols])
    return out.select(key, *groups.keys())


def target_rank_codes(train: DataFrame, col: str, y: str) -> DataFrame:
    """Levels ranked by mean target ascending (ties by level) with codes from
    0; levels without any known target are not fitted."""
    means = (train.groupBy(col).agg(F.avg(y).alias("_mean"))
             .where(F.col(col).isNotNull() & F.col("_mean").isNotNull()))
    ranked = global_row_number(means, None, ["_mean", col], name="_pos", total_name="_n")
    return ranked.select(col, (F.col("_pos") - 1).cast("int").alias("code"), "_n")


def target_rank_encode(df: DataFrame, train: DataFrame, key: str, col: str, y: str,
                       name: str) -> DataFrame:
    """Per row of ``df``, its level's rank code; unseen levels get
    floor(L / 2) where L is the number of fitted levels."""
    codes = target_rank_codes(train, col, y)
    n_levels = codes.agg(F.count(F.lit(1)).alias("_levels"))
    out = df.select(key, col).join(codes.select(col, "code"), col, "left")
    return (out.crossJoin(F.broadcast(n_levels))  # one row: the level count
            .select(key, F.coalesce(F.col("code"), F.floor(F.col("_levels") / 2).cast("int"))
                    .alias(name)))


def target_stats(train: DataFrame, col: str, y: str) -> DataFrame:
    """Per level: exact median, mean, min and max of the target."""
    med = exact_median_by(train, [col], y, "t_median")
    rest = train.groupBy(col).agg(F.avg(y).alias("t_mean"), F.min(y).alias("t_min"),
                                  F.max(y).alias("t_max"))
    return rest.join(med, col, "left")


def oof_medians(train: DataFrame, col: str, y: str, fold: str, k: int) -> DataFrame:
    """Per level and held-out fold ``_held``: the median target of the level's training rows
    outside that fold.

    Equal targets of a level are one row with a count per fold; one running count each for the
    whole level and for every fold then gives the order outside any fold."""
    counts = (train.select(col, fold, nan_to_null(F.col(y).cast("double")).alias("_v"))
              .where("_v is not null").groupBy(col, "_v")
              .agg(F.count("*").alias("_n"), *[F.count_if(F.col(fold) == h).alias(f"_n{h}") for h in range(k)]))
    running = ordered_prefix(counts, col, "_v", ["_n", *[f"_n{h}" for h in range(k)]])

    def outside(h: int, what: str = "") -> Column:
        return F.col(f"_n{what}") - F.col(f"_n{h}{what}")

    shares = F.array(*[F.struct(F.lit(h).alias("_held"), median_share(
        outside(h, "_before"), outside(h), outside(h, "_total")).alias("share")) for h in range(k)])
    return (running.select(col, "_v", F.explode(F.filter(shares, lambda s: s["share"] > 0)).alias("s"))
            .groupBy(col, "s._held").agg((F.sum(F.col("_v") * F.col("s.share")) / 2).alias("oof_median")))
