"""Median forecasts for many daily series at once.

Input is a long table ``(page, day, views)``.  A series has one row per day,
so its length is bounded by the calendar span and per-series windows and
exact medians are safe; the work spreads over series, which is what grows.
The table's last day is read first and becomes a constant, so that filters on
recent days reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureworks.functions.calendar import is_weekend

WIKI_SUFFIX = ".wikiverse.example"
DAYTYPES = ("weekday", "weekend")


def final_day(series: DataFrame) -> Column:
    """The table's last day as a constant (null for an empty table)."""
    return F.lit(series.agg(F.max("day")).first()[0]).cast("date")


def recent(series: DataFrame, days: int) -> DataFrame:
    """The non-null views of the table's last ``days`` days, with ``age`` = days before the last."""
    last = final_day(series)
    return (series.where((F.col("day") > F.date_sub(last, days)) & F.col("views").isNotNull())
            .withColumn("age", F.datediff(last, F.col("day"))))


def pages(series: DataFrame) -> DataFrame:
    return series.select("page").distinct()


def split_page_key(series: DataFrame) -> DataFrame:
    """Title, project, access, agent and language of each distinct page name
    ``TITLE_PROJECT_ACCESS_AGENT`` (the title may itself hold underscores)."""
    pattern = r"(?s)^(.*)_([^_]*)_([^_]*)_([^_]*)$"
    p = F.col("page")
    project = F.regexp_extract(p, pattern, 2)
    lang = F.regexp_extract(project, r"^(\p{L}{2})\.wikiverse\.example$", 1)
    return pages(series).select(
        "page", F.regexp_extract(p, pattern, 1).alias("title"), project.alias("project"),
        F.regexp_extract(p, pattern, 3).alias("access"), F.regexp_extract(p, pattern, 4).alias("agent"),
        F.when(lang != "", lang).otherwise(F.lit("na")).alias("lang"))


def forecast_keys(series: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One key per (page, future day): ``page_yyyy-MM-dd``, with an id of 12 hex digits.

    The id is the start of the key's MD5, so it depends on the key alone; should two keys ever
    share one, the job fails instead of returning it twice."""
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    keyed = pages(series).select("page", F.explode(days).alias("day"))
    key = F.concat(F.col("page"), F.lit("_"), F.date_format("day", "yyyy-MM-dd"))
    keyed = keyed.select(key.alias("key"), F.substring(F.md5(key), 1, 12).alias("id"), "page", "day")
    shared = F.count("*").over(Window.partitionBy("id")) > 1
    return keyed.withColumn("id", F.when(shared, F.raise_error(F.concat(F.lit("two keys share id "), "id")))
                            .otherwise(F.col("id")))


def trailing_median(series: DataFrame, days: int = 60) -> DataFrame:
    """Median of each page's non-null views over the table's last ``days``
    days; 0 when the page has none there."""
    med = recent(series, days).groupBy("page").agg(F.median("views").alias("m"))
    return pages(series).join(med, "page", "left").select(
        "page", F.coalesce("m", F.lit(0.0)).alias("forecast"))


def backoff_median(series: DataFrame, step: int = 49, tries: int = 8) -> DataFrame:
    """Median over the shortest trailing window (step, 2 step, ... tries x
    step days) holding a non-null value; 0 and window 0 when none does."""
    aged = recent(series, step * tries)
    bucket = F.floor(F.col("age") / step) + 1
    w = Window.partitionBy("page")
    chosen = aged.withColumn("_b", F.min(bucket).over(w)).where(F.col("age") < F.col("_b") * step)
    med = chosen.groupBy("page").agg((F.first("_b") * step).cast("int").alias("window_days"),
                                     F.median("views").alias("m"))
    return pages(series).join(med, "page", "left").select(
        "page", F.coalesce("window_days", F.lit(0)).alias("window_days"),
        F.coalesce("m", F.lit(0.0)).alias("forecast"))


def last_observed(series: DataFrame, n: int = 61, horizon: int = 365) -> DataFrame:
    """The newest ``n`` non-null views of each page within ``horizon`` days."""
    w = Window.partitionBy("page").orderBy(F.col("day").desc())
    return (recent(series, horizon).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("page", "rank", "day", "views"))


def daytype_median(series: DataFrame, n: int = 61, horizon: int = 365, weekend_n: int = 14,
                   weekday_n: int = 35) -> DataFrame:
    """Weekday and weekend forecasts per page from the newest observed values.

    Of the newest ``n`` non-null values within ``horizon`` days, the newest
    ``weekend_n`` weekend and ``weekday_n`` weekday values give one median
    each; a missing type takes the other's median, and 0 when both miss.
    """
    taken = last_observed(series, n, horizon).withColumn("_we", is_weekend(F.col("day")))
    w = Window.partitionBy("page", "_we").orderBy(F.col("day").desc())
    typed = (taken.withColumn("_r", F.row_number().over(w))
             .where(F.when(F.col("_we"), F.col("_r") <= weekend_n).otherwise(F.col("_r") <= weekday_n)))
    med = typed.groupBy("page").agg(
        F.median(F.when(~F.col("_we"), F.col("views"))).alias("wd"),
        F.median(F.when(F.col("_we"), F.col("views"))).alias("we"))
    both = pages(series).join(med, "page", "left")
    weekday = F.coalesce("wd", "we", F.lit(0.0))
    weekend = F.coalesce("we", "wd", F.lit(0.0))
    return both.select("page", F.explode(F.array(
        F.struct(F.lit("weekday").alias("day_type"), weekday.alias("forecast")),
        F.struct(F.lit("weekend").alias("day_type"), weekend.alias("forecast")))).alias("x")
    ).select("page", "x.day_type", "x.forecast")


def multiwindow_median(series: DataFrame, windows: Sequence[int] = (14, 31, 49, 90, 120, 180, 365)
                       ) -> DataFrame:
    """Median of day-type medians over several trailing windows, with missing
    days counted as 0, rounded half to even.

    Each page gets a day spine over the longest window (bounded by the window
    length), so absent days take part as zeros.
    """
    longest = max(windows)
    last = final_day(series)
    spine = pages(series).select("page", F.explode(F.sequence(F.date_sub(last, longest - 1), last)).alias("day"))
    seen = series.where(F.col("day") > F.date_sub(last, longest)).select("page", "day", "views")
    filled = (spine.join(seen, ["page", "day"], "left")
              .select("page", F.datediff(last, "day").alias("age"),
                      F.when(is_weekend(F.col("day")), "weekend").otherwise("weekday").alias("day_type"),
                      F.coalesce(F.col("views"), F.lit(0.0)).alias("v")))
    meds = filled.groupBy("page", "day_type").agg(
        *[F.median(F.when(F.col("age") < w, F.col("v"))).alias(f"m{w}") for w in windows])
    per_window = F.array(*[F.col(f"m{w}") for w in windows])
    return meds.select("page", "day_type", F.bround(_array_median(per_window), 0).alias("forecast"))


def _array_median(arr: Column) -> Column:
    """Median of the non-null elements of an array column."""
    s = F.array_sort(F.filter(arr, lambda x: x.isNotNull()))
    n = F.size(s)
    lo = F.element_at(s, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(s, F.ceil((n + 1) / 2).cast("int"))
    return F.when(n > 0, (lo + hi) / 2)


def growth_forecast(keys: DataFrame, daytype: DataFrame, langs: DataFrame, last_day: Column,
                    rates: dict[str, float], default_rate: float, period: int = 61) -> DataFrame:
    """Integer visits per key: floor(base x (1 + rate x days / period) + 0.5)."""
    k = keys.withColumn("day_type", F.when(is_weekend(F.col("day")), "weekend").otherwise("weekday"))
    rate_map = F.create_map(*[x for lang, r in rates.items() for x in (F.lit(lang), F.lit(r))])
    j = (k.join(daytype, ["page", "day_type"], "left")
         .join(langs.select("page", "lang"), "page", "left"))
    rate = F.coalesce(F.element_at(rate_map, F.col("lang")), F.lit(default_rate))
    days = F.datediff(F.col("day"), last_day)
    base = F.coalesce(F.col("forecast"), F.lit(0.0))
    return j.select("id", F.floor(base * (1 + rate * days / period) + 0.5).cast("long").alias("visits"))


def backtest(series: DataFrame, horizon: int) -> DataFrame:
    """``method, n, smape``: the last ``horizon`` days are held out, forecast from the days before by
    every median method, and compared where they have a value.

    A page without earlier days is forecast as 0; a value and forecast of 0 have no error."""
    split = F.date_sub(final_day(series), horizon)
    past = series.where(F.col("day") <= split)
    typed = {"daytype_median_forecast": daytype_median(past), "multiwindow_median_forecast": multiwindow_median(past)}
    flat = {"trailing_median_forecast": trailing_median(past), "backoff_median_forecast": backoff_median(past)}
    held = (series.where((F.col("day") > split) & F.col("views").isNotNull())
            .select("page", "views", F.when(is_weekend(F.col("day")), "weekend").otherwise("weekday").alias("day_type")))
    for keys, forecasts in ((["page", "day_type"], typed), (["page"], flat)):
        for method, forecast in forecasts.items():
            held = held.join(forecast.select(*keys, F.col("forecast").alias(method)), keys, "left")

    def error(method: str) -> Column:
        f, v = F.coalesce(method, F.lit(0.0)), F.col("views")
        size = F.abs(f) + F.abs(v)
        return F.when(size == 0, 0.0).otherwise(F.try_divide(200 * F.abs(f - v), size))

    methods = [*flat, *typed]
    row = held.agg(F.count("*").alias("n"), *[F.avg(error(m)).alias(m) for m in methods])
    return row.select(F.explode(F.array(*[F.struct(F.lit(m).alias("method"), "n", F.col(m).alias("smape"))
                                          for m in methods])).alias("r")).select("r.*")


def sigma_trimmed_mean(series: DataFrame, k: float = 1.0) -> DataFrame:
    """Mean of each page's views within ``k`` sample deviations of its mean;
    the plain mean with fewer than two values."""
    obs = series.where(F.col("views").isNotNull())
    w = Window.partitionBy("page")
    s = (obs.withColumn("_m", F.avg("views").over(w))
         .withColumn("_sd", F.stddev_samp("views").over(w))
         .withColumn("_n", F.count(F.lit(1)).over(w)))
    keep = (F.col("_n") < 2) | (F.abs(F.col("views") - F.col("_m")) <= k * F.col("_sd"))
    return s.groupBy("page").agg(F.avg(F.when(keep, F.col("views"))).alias("trimmed_mean"))


def series_coverage(series: DataFrame) -> DataFrame:
    """First and last observed day, observed count and observed share of the
    table's date range, per page."""
    span = series.agg((F.datediff(F.max("day"), F.min("day")) + 1).alias("_span"))
    obs = F.col("views").isNotNull()
    per = series.groupBy("page").agg(
        F.min(F.when(obs, F.col("day"))).alias("first_day"),
        F.max(F.when(obs, F.col("day"))).alias("last_day"),
        F.count_if(obs).alias("n_observed"))
    return (per.crossJoin(F.broadcast(span))  # one row: the table's span
            .select("page", "first_day", "last_day", "n_observed",
                    (F.col("n_observed") / F.col("_span")).alias("coverage")))


def widen_days(series: DataFrame, days: Sequence[str]) -> DataFrame:
    """One row per page with ``d_1`` ... ``d_n`` holding the views of the given days."""
    return series.groupBy("page").agg(*[
        F.max(F.when(F.col("day") == F.lit(d).cast("date"), F.col("views"))).alias(f"d_{i + 1}")
        for i, d in enumerate(days)])

