import os

import pytest

from featureworks.plans import profiles
from tests.oracle import assert_same_rows

TABLES = ["subscriptions", "flats", "model_scores"]
CASES = [(n, getattr(profiles, n.upper() + "_SQL")) for n in
         ["plan_value_counts", "district_overlap", "district_price_deviation", "score_row_stats",
          "latest_label_per_member", "monthly_churn_rates", "membership_state_as_of"]]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, name, sql, which):
    root = os.path.join(data_dir, which)
    assert_same_rows(getattr(profiles, name)(spark, root), sql, root, TABLES)


def test_union_prefer_latest_rule(spark):
    from featureworks.operators.relational import union_prefer_latest
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("a", 2, "z"), ("b", 5, "w")],
                               "k string, m int, v string")
    got = {r["k"]: (r["m"], r["v"]) for r in union_prefer_latest(df, "k", "m").collect()}
    assert got == {"a": (3, "y"), "b": (5, "w")}
