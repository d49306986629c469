import os

import pytest

from featureworks.plans import forecast
from tests.oracle import assert_same_rows

CASES = [
    ("split_page_key", forecast.SPLIT_PAGE_KEY_SQL),
    ("forecast_keys", forecast.FORECAST_KEYS_SQL),
    ("trailing_median_forecast", forecast.TRAILING_MEDIAN_FORECAST_SQL),
    ("backoff_median_forecast", forecast.BACKOFF_MEDIAN_FORECAST_SQL),
    ("daytype_median_forecast", forecast.DAYTYPE_MEDIAN_FORECAST_SQL),
    ("multiwindow_median_forecast", forecast.MULTIWINDOW_MEDIAN_FORECAST_SQL),
    ("last_observed_values", forecast.LAST_OBSERVED_VALUES_SQL),
    ("sigma_trimmed_mean", forecast.SIGMA_TRIMMED_MEAN_SQL),
    ("series_coverage", forecast.SERIES_COVERAGE_SQL),
    ("widen_daily_views", forecast.WIDEN_DAILY_VIEWS_SQL),
    ("forecast_with_growth", forecast.FORECAST_WITH_GROWTH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, name, sql, which):
    root = os.path.join(data_dir, which)
    assert_same_rows(getattr(forecast, name)(spark, root), sql, root, ["page_views"])


def test_keys_unique_and_split(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    keys = forecast.forecast_keys(spark, root)
    assert keys.select("id").distinct().count() == keys.count()
    for r in keys.limit(50).collect():
        assert r["key"][-10:] == r["day"].isoformat() and r["key"][:-11] == r["page"]
        assert len(r["id"]) == 12 and r["id"] == r["id"].lower()


def test_split_title_with_underscores(spark):
    df = spark.createDataFrame([("A_b_(c)_fr.wikiverse.example_desktop_spider",),
                                ("Media_commons.mediahub.example_all-access_all-agents",)], "page string")
    from featureworks.operators.forecast import split_page_key
    got = {r["page"]: r for r in split_page_key(df).collect()}
    r = got["A_b_(c)_fr.wikiverse.example_desktop_spider"]
    assert (r["title"], r["project"], r["access"], r["agent"], r["lang"]) == \
        ("A_b_(c)", "fr.wikiverse.example", "desktop", "spider", "fr")
    assert got["Media_commons.mediahub.example_all-access_all-agents"]["lang"] == "na"


def test_backtest_uses_only_earlier_days(spark):
    from pyspark.sql import functions as F

    from featureworks.operators.forecast import backtest
    day = F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int"))
    steady = spark.range(162).select(F.lit("a").alias("page"), day.alias("day"),
                                     F.when(F.col("id") < 100, 10.0).otherwise(20.0).alias("views"))
    new = spark.range(160, 162).select(F.lit("b").alias("page"), day.alias("day"), F.lit(0.0).alias("views"))
    got = {r["method"]: (r["n"], r["smape"]) for r in backtest(steady.union(new), 62).collect()}
    assert len(got) == 4
    for n, smape in got.values():  # forecast 10 against 20 on 62 days, 0 against 0 on two
        assert n == 64 and abs(smape - 62 * 200 / 3 / 64) < 1e-9


def test_recent_days_are_filtered_in_the_scan(spark, data_dir):
    plan = forecast.trailing_median_forecast(spark, os.path.join(data_dir, "sf0.01")
                                             )._jdf.queryExecution().toString()
    assert "GreaterThan(day," in plan
