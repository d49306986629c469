"""Per-tag decision thresholds that maximise the mean F-beta of predicted tag sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.operators.stats import nan_to_null
from featureworks.sources import stored

#: Thresholds are whole multiples of 1 / STEPS below 1.
STEPS = 100


def threshold_level(score: Column) -> Column:
    """The greatest i below STEPS with i / STEPS <= ``score``; -1 for scores below 0 or missing."""
    score = nan_to_null(score.cast("double"))
    near = F.round(score * STEPS).cast("int")
    level = F.when(near / F.lit(float(STEPS)) <= score, near).otherwise(near - 1)
    return F.least(F.greatest(F.coalesce(level, F.lit(-1)), F.lit(-1)), F.lit(STEPS - 1))


def _fbeta(hits: Column, predicted: Column, true: Column, beta: float) -> Column:
    size = beta * beta * true + predicted
    return F.when(size == 0, 0.0).otherwise((1 + beta * beta) * hits / F.nullif(size, F.lit(0.0)))


def tune_thresholds(scores: DataFrame, item: str, tag: str, score: str, truth: str,
                    beta: float = 2.0, start: float = 0.18) -> DataFrame:
    """``tag, threshold, mean_fbeta``: thresholds that no single change improves.

    Every pass over the items sums, for all tags and score levels at once, what predicting the tag
    would add to the item's F-beta while the other tags stay as they are.  The best single change
    is then made, until none is left.  Only these sums, one per tag and level, reach the driver.
    An item's tags are held in one array, whose length the number of different tags bounds."""
    rows = scores.where(F.col(truth).isNotNull()).select(
        item, F.struct(F.col(tag).alias("tag"), F.col(truth).cast("int").alias("true"),
                       threshold_level(F.col(score)).alias("level")).alias("row"))
    items = stored(rows.groupBy(item).agg(F.collect_set("row").alias("rows")), "tag_levels")
    tags = [r["tag"] for r in items.select(F.explode("rows.tag").alias("tag")).distinct().orderBy("tag").collect()]
    chosen = dict.fromkeys(tags, round(start * STEPS))

    def with_score() -> DataFrame:
        limits = F.create_map(*[F.lit(x) for pair in chosen.items() for x in pair])
        marked = F.transform("rows", lambda r: F.struct(
            r["tag"].alias("tag"), r["level"].alias("level"), r["true"].alias("true"),
            (r["level"] >= F.element_at(limits, r["tag"])).cast("int").alias("on")))

        def total(value) -> Column:
            return F.aggregate("rows", F.lit(0), lambda n, r: n + value(r))

        return items.select(marked.alias("rows")).select(
            "rows", total(lambda r: r["true"]).alias("t"), total(lambda r: r["on"]).alias("p"),
            total(lambda r: r["on"] * r["true"]).alias("h"))

    def best_change() -> tuple[float, str, int]:
        """The greatest gain in summed F-beta by one new threshold, with its tag and level."""
        each = with_score().select("t", "p", "h", F.explode("rows").alias("r")).select(
            "r.*", "t", (F.col("p") - F.col("r.on")).alias("p"),
            (F.col("h") - F.col("r.on") * F.col("r.true")).alias("h"))
        gain = (_fbeta(F.col("h") + F.col("true"), F.col("p") + 1, F.col("t"), beta)
                - _fbeta(F.col("h"), F.col("p"), F.col("t"), beta))
        sums = {(r["tag"], r["level"]): r["gain"]
                for r in each.groupBy("tag", "level").agg(F.sum(gain).alias("gain")).collect()}
        best = (0.0, "", 0)
        for name in tags:
            above, reached = 0.0, {}
            for level in range(STEPS - 1, -1, -1):
                above += sums.get((name, level), 0.0)
                reached[level] = above
            level = max(reached, key=reached.get)
            best = max(best, (reached[level] - reached[chosen[name]], name, level))
        return best

    n = items.count()
    while tags:
        gain, name, level = best_change()
        if gain <= 1e-10 * n:
            break
        chosen[name] = level
    mean = with_score().agg(F.avg(_fbeta(F.col("h"), F.col("p"), F.col("t"), beta))).first()[0] if tags else None
    return scores.sparkSession.createDataFrame(
        [(name, level / STEPS, mean) for name, level in chosen.items()], "tag string, threshold double, mean_fbeta double")
