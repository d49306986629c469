import statistics

from pyspark.sql import functions as F

from featureworks.operators.encoding import oof_medians
from featureworks.operators.ordering import global_row_number
from featureworks.operators.stats import exact_median_by

BIG = 9007199254740993  # the first integer that a double cannot hold


def test_row_numbers_of_large_integers_over_many_slices(spark):
    rows = spark.range(2000).select((F.col("id") + BIG).alias("v"), F.when(F.col("id") % 2 == 0, "a").alias("g"))
    got = global_row_number(rows, "g", "v").collect()
    assert len(got) == 2000
    assert all(r["pos"] == (r["v"] - BIG) // 2 + 1 and r["n_in_group"] == 1000 for r in got)


def test_medians_with_one_value_on_half_of_the_rows(spark):
    values = [5.0 if i % 2 else float(i % 97) for i in range(700)]
    rows = [("a", i % 3, v) for i, v in enumerate(values)] + [("b", 0, 1.0), ("b", 1, 4.0), ("c", 2, None)]
    df = spark.createDataFrame(rows, "g string, fold int, y double")
    assert {r["g"]: r["median"] for r in exact_median_by(df, ["g"], "y").collect()} == {
        "a": statistics.median(values), "b": 2.5}
    want = {("a", h): statistics.median([v for i, v in enumerate(values) if i % 3 != h]) for h in range(3)}
    want |= {("b", 0): 4.0, ("b", 1): 1.0, ("b", 2): 2.5}
    assert {(r["g"], r["_held"]): r["oof_median"] for r in oof_medians(df, "g", "y", "fold", 3).collect()} == want
