"""Forecast jobs over the daily ``page_views`` table.

Each job takes ``(spark, root)`` and returns a DataFrame; the SQL constants
state the same results over a view named ``page_views`` for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators import forecast as FC
from featureworks.sources import read_table, scratch_dir

GROWTH_RATES = {"en": 0.012, "fr": 0.012}
DEFAULT_GROWTH_RATE = 0.008


def _views(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_views")


def split_page_key(spark: SparkSession, root: str) -> DataFrame:
    """Title, project, access, agent and language of each page."""
    return FC.split_page_key(_views(spark, root))


def forecast_keys(spark: SparkSession, root: str, first_day: str = "2017-09-13",
                  last_day: str = "2017-11-13") -> DataFrame:
    """Forecast keys and unique ids for every page and future day."""
    return FC.forecast_keys(_views(spark, root), first_day, last_day)


def trailing_median_forecast(spark: SparkSession, root: str, days: int = 60) -> DataFrame:
    """Median of the last ``days`` days of views per page."""
    return FC.trailing_median(_views(spark, root), days)


def backoff_median_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Median over the shortest trailing window holding data."""
    return FC.backoff_median(_views(spark, root))


def daytype_median_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Weekday and weekend medians of the newest observed values."""
    return FC.daytype_median(_views(spark, root))


def multiwindow_median_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Median of day-type medians over seven windows, missing days as 0."""
    return FC.multiwindow_median(_views(spark, root))


def last_observed_values(spark: SparkSession, root: str, n: int = 61, horizon: int = 365
                         ) -> DataFrame:
    """Newest ``n`` non-null views per page within the horizon."""
    return FC.last_observed(_views(spark, root), n, horizon)


def sigma_trimmed_mean(spark: SparkSession, root: str, k: float = 1.0) -> DataFrame:
    """Per page mean of views within ``k`` sample deviations of the mean."""
    return FC.sigma_trimmed_mean(_views(spark, root), k)


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Observed span, count and share per page."""
    return FC.series_coverage(_views(spark, root))


def widen_daily_views(spark: SparkSession, root: str,
                      days: tuple[str, ...] = ("2017-09-04", "2017-09-05", "2017-09-06",
                                               "2017-09-07", "2017-09-08", "2017-09-09",
                                               "2017-09-10")) -> DataFrame:
    """One row per page with one column per chosen day."""
    return FC.widen_days(_views(spark, root), days)


def forecast_with_growth(spark: SparkSession, root: str, first_day: str = "2017-09-13",
                         last_day: str = "2017-11-13", output: str | None = None) -> DataFrame:
    """Integer visits per forecast key from day-type medians and a language
    growth rate, written as a headered CSV (Id, Visits) and read back."""
    views = _views(spark, root)
    keys = FC.forecast_keys(views, first_day, last_day)
    base = FC.daytype_median(views)
    langs = FC.split_page_key(views)
    out = FC.growth_forecast(keys, base, langs, FC.final_day(views), GROWTH_RATES, DEFAULT_GROWTH_RATE)
    path = output or scratch_dir(spark, "forecast_with_growth")
    (out.select(F.col("id").alias("Id"), F.col("visits").alias("Visits"))
     .write.mode("errorifexists").option("header", True).csv(path))
    return (spark.read.schema("Id string, Visits long").option("header", True).csv(path)
            .select(F.col("Id").alias("id"), F.col("Visits").alias("visits")))


def forecast_backtest(spark: SparkSession, root: str, horizon: int = 62) -> DataFrame:
    """Mean symmetric percentage error of each median method over the last ``horizon`` days."""
    return FC.backtest(_views(spark, root), horizon)


_AGED_SQL = """
WITH a AS (SELECT *, (SELECT max(day) FROM page_views) - day AS age FROM page_views),
p AS (SELECT DISTINCT page FROM page_views)
"""

SPLIT_PAGE_KEY_SQL = """
WITH p AS (SELECT DISTINCT page FROM page_views),
s AS (SELECT page, regexp_extract(page, '(?s)^(.*)_([^_]*)_([^_]*)_([^_]*)$', ['t', 'pr', 'ac', 'ag']) AS x
      FROM p)
SELECT page, x.t AS title, x.pr AS project, x.ac AS access, x.ag AS agent,
  coalesce(nullif(regexp_extract(x.pr, '^(\\p{L}{2})\\.wikiverse\\.example$', 1), ''), 'na') AS lang
FROM s
"""

TRAILING_MEDIAN_FORECAST_SQL = _AGED_SQL + """
SELECT p.page, coalesce(m.m, 0) AS forecast
FROM p LEFT JOIN (SELECT page, median(views) AS m FROM a WHERE age < 60 AND views IS NOT NULL
                  GROUP BY page) m USING (page)
"""

BACKOFF_MEDIAN_FORECAST_SQL = _AGED_SQL + """,
o AS (SELECT *, floor(age / 49) + 1 AS b FROM a WHERE views IS NOT NULL AND age < 392),
mb AS (SELECT page, min(b) AS b FROM o GROUP BY page),
m AS (SELECT o.page, (any_value(mb.b) * 49)::INTEGER AS window_days, median(views) AS m
      FROM o JOIN mb USING (page) WHERE o.age < mb.b * 49 GROUP BY o.page)
SELECT p.page, coalesce(window_days, 0) AS window_days, coalesce(m, 0) AS forecast
FROM p LEFT JOIN m USING (page)
"""

LAST_OBSERVED_VALUES_SQL = _AGED_SQL + """
SELECT page, rank, day, views FROM (
  SELECT page, row_number() OVER (PARTITION BY page ORDER BY day DESC) AS rank, day, views
  FROM a WHERE views IS NOT NULL AND age < 365) WHERE rank <= 61
"""

DAYTYPE_MEDIAN_FORECAST_SQL = "WITH lo AS (" + LAST_OBSERVED_VALUES_SQL + """),
t AS (SELECT *, isodow(day) >= 6 AS we FROM lo),
r AS (SELECT *, row_number() OVER (PARTITION BY page, we ORDER BY day DESC) AS r FROM t),
m AS (SELECT page, median(views) FILTER (WHERE NOT we AND r <= 35) AS wd,
             median(views) FILTER (WHERE we AND r <= 14) AS we FROM r GROUP BY page),
p AS (SELECT DISTINCT page FROM page_views)
SELECT p.page, 'weekday' AS day_type, coalesce(wd, we, 0) AS forecast FROM p LEFT JOIN m USING (page)
UNION ALL
SELECT p.page, 'weekend', coalesce(we, wd, 0) FROM p LEFT JOIN m USING (page)
"""

MULTIWINDOW_MEDIAN_FORECAST_SQL = """
WITH l AS (SELECT max(day) AS last FROM page_views),
p AS (SELECT DISTINCT page FROM page_views),
s AS (SELECT p.page, CAST(d AS DATE) AS day FROM p, l,
             range(l.last - INTERVAL 364 DAY, l.last + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
f AS (SELECT s.page, l.last - s.day AS age,
             CASE WHEN isodow(s.day) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
             coalesce(v.views, 0) AS v
      FROM s CROSS JOIN l LEFT JOIN page_views v ON v.page = s.page AND v.day = s.day),
m AS (SELECT page, day_type,
        [median(v) FILTER (WHERE age < 14), median(v) FILTER (WHERE age < 31),
         median(v) FILTER (WHERE age < 49), median(v) FILTER (WHERE age < 90),
         median(v) FILTER (WHERE age < 120), median(v) FILTER (WHERE age < 180),
         median(v) FILTER (WHERE age < 365)] AS ms
      FROM f GROUP BY page, day_type)
SELECT page, day_type, round_even(list_median(ms), 0) AS forecast FROM m
"""

SIGMA_TRIMMED_MEAN_SQL = """
WITH o AS (SELECT page, views, avg(views) OVER w AS m, stddev_samp(views) OVER w AS sd,
                  count(*) OVER w AS n
           FROM page_views WHERE views IS NOT NULL WINDOW w AS (PARTITION BY page))
SELECT page, avg(views) FILTER (WHERE n < 2 OR abs(views - m) <= sd) AS trimmed_mean
FROM o GROUP BY page
"""

SERIES_COVERAGE_SQL = """
SELECT page, min(day) FILTER (WHERE views IS NOT NULL) AS first_day,
  max(day) FILTER (WHERE views IS NOT NULL) AS last_day, count(views) AS n_observed,
  count(views) / ((SELECT max(day) - min(day) + 1 FROM page_views)) AS coverage
FROM page_views GROUP BY page
"""

WIDEN_DAILY_VIEWS_SQL = """
SELECT page,
  max(views) FILTER (WHERE day = DATE '2017-09-04') AS d_1,
  max(views) FILTER (WHERE day = DATE '2017-09-05') AS d_2,
  max(views) FILTER (WHERE day = DATE '2017-09-06') AS d_3,
  max(views) FILTER (WHERE day = DATE '2017-09-07') AS d_4,
  max(views) FILTER (WHERE day = DATE '2017-09-08') AS d_5,
  max(views) FILTER (WHERE day = DATE '2017-09-09') AS d_6,
  max(views) FILTER (WHERE day = DATE '2017-09-10') AS d_7
FROM page_views GROUP BY page
"""

FORECAST_KEYS_SQL = """
WITH p AS (SELECT DISTINCT page FROM page_views),
d AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2017-09-13', DATE '2017-11-14', INTERVAL 1 DAY) t(d))
SELECT p.page || '_' || strftime(d.day, '%Y-%m-%d') AS key,
  left(md5(p.page || '_' || strftime(d.day, '%Y-%m-%d')), 12) AS id, p.page, d.day
FROM p, d
"""

FORECAST_WITH_GROWTH_SQL = "WITH k AS (" + FORECAST_KEYS_SQL + "), dt AS (" + \
    DAYTYPE_MEDIAN_FORECAST_SQL + "), sp AS (" + SPLIT_PAGE_KEY_SQL + """)
SELECT k.id, floor(coalesce(dt.forecast, 0)
  * (1 + (CASE WHEN sp.lang IN ('en', 'fr') THEN 0.012 ELSE 0.008 END)
         * (k.day - (SELECT max(day) FROM page_views)) / 61) + 0.5)::BIGINT AS visits
FROM k LEFT JOIN sp USING (page)
LEFT JOIN dt ON dt.page = k.page
  AND dt.day_type = CASE WHEN isodow(k.day) >= 6 THEN 'weekend' ELSE 'weekday' END
"""
