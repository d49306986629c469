import os

import pytest

from featureworks.operators import subscriptions as subs


def payments(spark, rows):
    """Made-up payments (member, date, expiry, is_cancel) with the remaining columns filled in."""
    return spark.createDataFrame([(m, 41, 30, 149, 149, 1, d, e, c) for m, d, e, c in rows], subs.RAW_SCHEMA)


def test_survival_counts_running_spells(spark):
    # Spells over after 30, 30 and 60 days, and one that has been watched for 40 days.
    tx = payments(spark, [("a", 20160101, 20160131, 0), ("b", 20160201, 20160302, 0), ("c", 20160101, 20160301, 0),
                          ("d", 20160601, 20170101, 0), ("e", 20160711, 20160710, 0)])
    members = spark.createDataFrame([(m, 7) for m in "abcd"], "msno string, registered_via int")
    got = subs.membership_survival(subs.transactions(tx), members).orderBy("days").collect()
    assert [tuple(r) for r in got] == [(7, 30, 4, 2, 0.5), (7, 60, 1, 1, 0.0)]


def test_two_churn_definitions_side_by_side(spark):
    rows = [("left", 20170210, 20170310, 0),
            ("stayed", 20170210, 20170310, 0), ("stayed", 20170311, 20170410, 0),
            # Paid again in time, but the new period ends before the old one did.
            ("shorter", 20170210, 20170320, 0), ("shorter", 20170315, 20170316, 0)]
    got = {r["msno"]: (r["label_a"], r["label_b"], r["agree"]) for r in
           subs.compare_churn_labelings(subs.transactions(payments(spark, rows))).collect()}
    assert got == {"left": (1, 1, True), "stayed": (0, 0, True), "shorter": (0, 1, False)}
