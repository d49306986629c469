"""General table operators: value counts, level overlap between two row
sets, deviation from a group mean, statistics across columns of a row, and
merging snapshots so that the newest row per key wins.

All are single aggregates or narrow projections; group statistics are
aggregated (with map-side combining) and joined back rather than computed
with a window over a possibly huge group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.operators.stats import nan_to_null


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per distinct value (NULL included) and their share of all rows."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_all"))
    return (counts.crossJoin(F.broadcast(total))  # one row: the total
            .select(*cols, "n", (F.col("n") / F.col("_all")).alias("share")))


def category_overlap(df: DataFrame, col: str, side: Column, left: str, right: str) -> DataFrame:
    """Per distinct non-null level of ``col``: rows on each side (``side``
    equal to ``left`` or ``right``) and where the level occurs."""
    per = (df.where(F.col(col).isNotNull())
           .groupBy(col).agg(F.count_if(side == left).alias(f"n_{left}"),
                             F.count_if(side == right).alias(f"n_{right}")))
    where = (F.when((F.col(f"n_{left}") > 0) & (F.col(f"n_{right}") > 0), "both")
             .when(F.col(f"n_{left}") > 0, f"{left}_only").otherwise(f"{right}_only"))
    return per.select(F.col(col).alias("level"), f"n_{left}", f"n_{right}", where.alias("seen_in"))


def group_deviation(df: DataFrame, key: str, group: str, value: str) -> DataFrame:
    """Per row: its group's mean of ``value`` and abs(value - mean) / mean
    (NULL when the mean is 0 or unknown)."""
    means = df.groupBy(group).agg(F.avg(value).alias("group_mean"))
    j = df.select(key, group, value).join(means, group, "left")
    return j.select(key, group, value, "group_mean",
                    F.when(F.col("group_mean") != 0,
                           F.abs(F.col(value) - F.col("group_mean")) / F.col("group_mean"))
                    .alias("relative_deviation"))


def row_stats(cols: Sequence[str]) -> list[Column]:
    """Min, max, mean and median across ``cols`` of each row, skipping NULLs."""
    arr = F.array_sort(F.array_compact(F.array(*[F.col(c).cast("double") for c in cols])))
    n = F.size(arr)
    lo = F.element_at(arr, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(arr, F.ceil((n + 1) / 2).cast("int"))
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return [F.when(n > 0, F.element_at(arr, 1)).alias("row_min"),
            F.when(n > 0, F.element_at(arr, -1)).alias("row_max"),
            F.when(n > 0, total / n).alias("row_mean"),
            F.when(n > 0, (lo + hi) / 2).alias("row_median"),
            n.alias("n_values")]


def union_prefer_latest(snapshots: DataFrame, key: str, order: str) -> DataFrame:
    """Merge stacked snapshots keeping, per key, the row with the greatest
    ``order`` value (a partial ``max`` over a struct, no window)."""
    others = [c for c in snapshots.columns if c not in (key, order)]
    best = snapshots.groupBy(key).agg(F.max(F.struct(order, *others)).alias("_r"))
    return best.select(key, *[F.col("_r." + c).alias(c) for c in [order, *others]])


def restrict_to_cohort(df: DataFrame, cohort: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``cohort`` (a semi-join)."""
    return df.join(cohort.select(key), key, "left_semi")


def without_activity(cohort: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Cohort rows with no event row for their key (an anti-join)."""
    return cohort.join(events.select(key), key, "left_anti")


def stack_tables(tables: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union by column name (missing columns as NULL), tagging each row with
    the name of the table it came from."""
    out = None
    for name, df in tables.items():
        part = df.withColumn(tag, F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def melt_series(df: DataFrame, id_col: str, value_cols: Sequence[str], name: str = "day",
                value: str = "value") -> DataFrame:
    """One row per (id, column) from one column per period."""
    return df.unpivot([id_col], list(value_cols), name, value)


def fill_sentinel(col: Column, value, null_tokens: Sequence[str] = ("", "NA")) -> Column:
    """NULL, NaN and the given text tokens become ``value``."""
    c = F.when(col.cast("string").isin(list(null_tokens)), F.lit(None)).otherwise(col)
    if isinstance(value, float):
        c = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
    return F.coalesce(c, F.lit(value))


def recode(col: Column, mapping: dict, default=None, keep_unmatched: bool = False) -> Column:
    """Literal lookup; unmatched values become ``default`` (NULL by default)
    or stay as they are with ``keep_unmatched``."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    found = F.try_element_at(m, col)
    fallback = col if keep_unmatched else F.lit(default)
    return F.coalesce(found, fallback)


def multi_hot(tags: Column, vocabulary: Sequence[str], sep: str = " ") -> Column:
    """A space-separated tag string to a 0/1 array over ``vocabulary``."""
    parts = F.split(F.coalesce(tags, F.lit("")), sep)
    return F.array(*[F.array_contains(parts, t).cast("int") for t in vocabulary])


def soft_vote(preds: DataFrame, id_col: str, class_col: str, prob_col: str,
              weights: Mapping[str, float] | None = None, model_col: str = "model") -> DataFrame:
    """Per id, the class with the greatest weighted sum of probabilities.

    ``weights`` maps models to weights, others weigh 0; without it every model weighs 1.  Missing
    probabilities add nothing, repeated rows count once, and among totals within 1e-9 of the greatest
    the lowest class wins.  An id has few models and classes, so their arrays stay short."""
    weight = F.lit(1.0) if weights is None else recode(F.col(model_col), dict(weights), 0.0)
    part = weight * F.coalesce(nan_to_null(F.col(prob_col)), F.lit(0.0))
    parts = F.array_sort(F.collect_set(F.struct(F.col(model_col).alias("model"), part.alias("part"))))
    totals = preds.groupBy(id_col, class_col).agg(
        F.aggregate(parts, F.lit(0.0), lambda total, x: total + x["part"]).alias("_total"))
    classes = totals.groupBy(id_col).agg(F.max("_total").alias("score"),
                                         F.collect_list(F.struct(class_col, "_total")).alias("_all"))
    level = F.filter("_all", lambda x: x["_total"] >= F.col("score") - 1e-9)
    return classes.select(id_col, F.array_min(F.transform(level, lambda x: x[class_col])).alias(class_col), "score")


def decode_multilabel(preds: DataFrame, id_col: str, tag_col: str, score_col: str,
                      thresholds: DataFrame, default: float | None = None) -> DataFrame:
    """Per id, the sorted tags whose score reaches their own threshold.

    ``thresholds`` has one row per tag with ``threshold``; other tags need ``default``, or never
    count without it.  Missing scores reach no threshold; repeated rows count once."""
    known = thresholds.select(F.col(tag_col), F.col("threshold").alias("_threshold"))
    limit = F.coalesce("_threshold", F.lit(default).cast("double"))
    reached = F.when(nan_to_null(F.col(score_col)) >= limit, F.col(tag_col))
    return (preds.join(known, tag_col, "left").groupBy(id_col)
            .agg(F.sort_array(F.collect_set(reached)).alias("tags")))


def set_fbeta(truth: Column, predicted: Column, beta: float = 1.0) -> Column:
    """F-beta of two sets held as arrays (1 when both are empty)."""
    tp = F.size(F.array_intersect(F.array_distinct(truth), F.array_distinct(predicted)))
    p, t = F.size(F.array_distinct(predicted)), F.size(F.array_distinct(truth))
    b2 = beta * beta
    denom = b2 * t + p
    return F.when(denom == 0, 1.0).otherwise((1 + b2) * tp / denom)


def classification_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Accuracy, precision, recall and binary F1 in one aggregate."""
    y, p = F.col(label), F.col(prediction)
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(y == p).alias("correct"),
                 F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                 F.count_if((y == 1) & (p == 0)).alias("fn"))
    return agg.select("n", (F.col("correct") / F.col("n")).alias("accuracy"),
                      F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
                      .alias("precision"),
                      F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
                      .alias("recall"),
                      F.when(2 * F.col("tp") + F.col("fp") + F.col("fn") > 0,
                             2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn")))
                      .otherwise(0.0).alias("f1"))


def occurrence_number(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      name: str = "occurrence") -> DataFrame:
    """The n-th time (from 1) each key combination occurs in ``order``; a
    window per key, for keys whose rows are bounded (a user's purchases of one
    product)."""
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def collect_items(df: DataFrame, key: str, item: str, empty: str = "None") -> DataFrame:
    """One space-joined, sorted item list per key, ``empty`` when a key has
    no non-null item."""
    agg = df.groupBy(key).agg(F.sort_array(F.collect_set(item)).alias("_i"))
    return agg.select(key, F.when(F.size("_i") > 0, F.array_join(F.col("_i").cast("array<string>"), " "))
                      .otherwise(F.lit(empty)).alias("items"))


def split_hierarchy(col: Column, sep: str = "/", depth: int = 3) -> list[Column]:
    """Category path to ``depth`` levels; a missing level is ''."""
    parts = F.split(F.coalesce(col, F.lit("")), sep, depth)
    return [F.coalesce(F.get(parts, i), F.lit("")).alias(f"level_{i + 1}") for i in range(depth)]


def days_since(date: Column, origin: Column, below_one_as: int | None = None) -> Column:
    """Signed day difference date - origin; optionally results below 1
    become ``below_one_as``."""
    d = F.datediff(date, origin)
    return d if below_one_as is None else F.when(d < 1, F.lit(below_one_as)).otherwise(d)


def mask_unavailable(df: DataFrame, date: Column, cols: Sequence[str], start: str, end: str
                     ) -> DataFrame:
    """NULL out ``cols`` on rows dated in [start, end] (values not yet known
    at that time), keeping them elsewhere."""
    inside = date.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return df.withColumns({c: F.when(inside, F.lit(None).cast(dict(df.dtypes)[c])).otherwise(F.col(c))
                           for c in cols})


def round_half_up(col: Column) -> Column:
    """trunc(x + 0.5) as a whole number (halves away from zero for x >= 0)."""
    return F.floor(col + 0.5).cast("long")


def blend_counts(preds: DataFrame, id_col: str, target_col: str, value_col: str,
                 gain: float = 1.1, factors: dict | None = None) -> DataFrame:
    """Per (id, target): truncate each model's count, average, scale by
    ``gain``, round half up, then scale by the target's factor and
    truncate again."""
    avg = preds.groupBy(id_col, target_col).agg(F.avg(F.floor(F.col(value_col))).alias("_m"))
    base = round_half_up(F.col("_m") * gain)
    factor = recode(F.col(target_col), factors or {}, 1.0) if factors else F.lit(1.0)
    return avg.select(id_col, target_col, F.floor(base * factor).cast("long").alias("count"))


def cross_categories(cols: Sequence[str], sep: str = "_") -> Column:
    """One composite level from several columns (NULL parts as '')."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def target_transform(col: Column, kind: str = "log1p", inverse: bool = False,
                     lo: float = 0.0, hi: float = 1.0) -> Column:
    """Invertible target transforms: ``log1p`` (inverse ``expm1``), or
    ``bounded`` - a value in (lo, hi) to the real line through the logit of
    its position, and back through the sigmoid."""
    if kind == "log1p":
        return F.expm1(col) if inverse else F.log1p(col)
    if kind == "bounded":
        if inverse:
            return lo + (hi - lo) / (1 + F.exp(-col))
        u = (col - lo) / (hi - lo)
        return F.log(u / (1 - u))
    raise ValueError(f"unknown transform {kind}")


def state_as_of(events: DataFrame, key: str, date: str, order: Sequence[str | Column],
                cutoffs: Sequence[str]) -> DataFrame:
    """For each key and each cutoff date, the last record (in ``order``, which
    must start with the date) dated at or before the cutoff.

    Each record is valid from its date until the next record's date; it
    claims the cutoffs inside that interval from the (bounded) cutoff list,
    so no key x cutoff product and no join is formed."""
    from pyspark.sql import Window
    w = Window.partitionBy(key).orderBy(*order)
    cuts = F.array(*[F.lit(c).cast("date") for c in sorted(cutoffs)])
    nxt = F.lead(date).over(w)
    bounded = events.withColumn("_next", nxt)
    covered = F.filter(cuts, lambda c: (c >= F.col(date)) & (F.col("_next").isNull() | (c < F.col("_next"))))
    return (bounded.withColumn("cutoff", F.explode(covered)).drop("_next"))


def followed_within(anchors: DataFrame, events: DataFrame, key: str, anchor_date: str,
                    event_date: str, days: int) -> DataFrame:
    """``anchors`` with ``followed``: whether some event of the same key is
    dated after the anchor date and less than ``days`` days after it.

    A band join on the key and a ``days``-wide date bucket: each anchor date probes
    its own bucket and the next one, so a key with many events is spread over
    many join tasks and no key's events are paired with all its anchors."""
    def bucket(c: str) -> Column:
        return F.floor(F.unix_date(F.col(c)) / days)

    probes = (anchors.select(key, F.col(anchor_date).alias("_ad")).distinct()
              .withColumn("_b", F.explode(F.array(bucket("_ad"), bucket("_ad") + 1))))
    ev = events.select(key, F.col(event_date).alias("_ed"), bucket(event_date).alias("_b"))
    hits = (probes.join(ev, [key, "_b"])
            .where((F.col("_ed") > F.col("_ad")) & (F.datediff("_ed", "_ad") < days))
            .select(key, F.col("_ad").alias(anchor_date)).distinct().withColumn("followed", F.lit(True)))
    return (anchors.join(hits, [key, anchor_date], "left").select(*anchors.columns, "followed")
            .withColumn("followed", F.coalesce("followed", F.lit(False))))


def group_features(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column],
                   attach: bool = False) -> DataFrame:
    """Named aggregates per key, returned alone or attached to every row of
    ``df`` (aggregate-and-join, so large groups are combined map-side)."""
    agg = df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])
    return df.join(agg, list(keys), "left") if attach else agg
