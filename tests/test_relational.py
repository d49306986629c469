import datetime as dt

from pyspark.sql import functions as F

from featureworks.operators import relational as R


def test_cohort_joins_and_stacking(spark):
    people = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    events = spark.createDataFrame([("a", 1), ("a", 2), ("c", 3)], "k string, v int")
    assert sorted(r["k"] for r in R.restrict_to_cohort(events, people.where("k != 'c'"), "k")
                  .collect()) == ["a", "a"]
    assert [r["k"] for r in R.without_activity(people, events, "k").collect()] == ["b"]
    st = R.stack_tables({"train": people, "test": events})
    assert st.count() == 6 and set(st.columns) == {"k", "v", "source"}


def test_melt_and_fill_and_recode(spark):
    wide = spark.createDataFrame([("p", 1.0, None)], "page string, d1 double, d2 double")
    assert R.melt_series(wide, "page", ["d1", "d2"]).count() == 2
    df = spark.createDataFrame([("NA",), ("x",), (None,)], "s string")
    got = [r[0] for r in df.select(R.fill_sentinel(F.col("s"), "missing")).collect()]
    assert got == ["missing", "x", "missing"]
    nums = spark.createDataFrame([(float("nan"),), (2.0,)], "v double")
    assert [r[0] for r in nums.select(R.fill_sentinel(F.col("v"), -1.0)).collect()] == [-1.0, 2.0]
    g = spark.createDataFrame([("male",), ("x",)], "g string")
    assert [r[0] for r in g.select(R.recode(F.col("g"), {"male": 1, "female": 2}, -1)).collect()] == [1, -1]


def test_votes_tags_and_sets(spark):
    preds = spark.createDataFrame(
        [(1, "m1", 0, 0.4), (1, "m1", 1, 0.6), (1, "m2", 0, 0.8), (1, "m2", 1, 0.2),
         (2, "m1", 0, 0.5), (2, "m1", 1, 0.5)], "id long, model string, cls int, p double")
    got = {r["id"]: r["cls"] for r in R.soft_vote(preds, "id", "cls", "p").collect()}
    assert got == {1: 0, 2: 0}
    tags = spark.createDataFrame([(1, "cloudy", 0.3), (1, "road", 0.9), (2, "road", 0.1)],
                                 "id long, tag string, score double")
    thr = spark.createDataFrame([("cloudy", 0.2), ("road", 0.5)], "tag string, threshold double")
    dec = {r["id"]: r["tags"] for r in R.decode_multilabel(tags, "id", "tag", "score", thr).collect()}
    assert dec == {1: ["cloudy", "road"], 2: []}
    s = spark.createDataFrame([(["a", "b"], ["a"]), ([], [])], "t array<string>, p array<string>")
    f = [r[0] for r in s.select(R.set_fbeta(F.col("t"), F.col("p"), 2.0)).collect()]
    assert abs(f[0] - 5 * 1 / (4 * 2 + 1)) < 1e-12 and f[1] == 1.0
    hot = spark.createDataFrame([("a c",)], "t string").select(R.multi_hot(F.col("t"), ["a", "b", "c"]))
    assert hot.collect()[0][0] == [1, 0, 1]


def test_metrics_items_and_dates(spark):
    df = spark.createDataFrame([(1, 1), (0, 1), (1, 0), (0, 0)], "y int, p int")
    m = R.classification_metrics(df, "y", "p").collect()[0]
    assert m["accuracy"] == 0.5 and m["f1"] == 0.5
    items = spark.createDataFrame([(1, 3), (1, 2), (2, None)], "k long, i int")
    assert {r["k"]: r["items"] for r in R.collect_items(items, "k", "i").collect()} == {1: "2 3", 2: "None"}
    paths = spark.createDataFrame([("Men/Tops",)], "c string").select(*R.split_hierarchy(F.col("c")))
    assert tuple(paths.collect()[0]) == ("Men", "Tops", "")
    d = spark.createDataFrame([(dt.date(2017, 3, 1), dt.date(2017, 3, 1))], "a date, b date")
    assert d.select(R.days_since(F.col("a"), F.col("b"), -1)).collect()[0][0] == -1
    occ = R.occurrence_number(spark.createDataFrame([(1, 5), (1, 3)], "u int, o int"), ["u"], ["o"])
    assert sorted((r["o"], r["occurrence"]) for r in occ.collect()) == [(3, 1), (5, 2)]


def test_masks_and_counts(spark):
    df = spark.createDataFrame([(dt.date(2017, 5, 1), 1.0), (dt.date(2016, 5, 1), 2.0)], "d date, tax double")
    got = [r["tax"] for r in R.mask_unavailable(df, F.col("d"), ["tax"], "2017-01-01", "2017-12-31")
           .orderBy("d").collect()]
    assert got == [2.0, None]
    preds = spark.createDataFrame([(1, "pups", 3.7), (1, "pups", 4.2)], "id long, target string, v double")
    out = R.blend_counts(preds, "id", "target", "v", 1.1, {"pups": 0.5}).collect()[0]
    assert out["count"] == 2  # floor(round_half_up(3.5 * 1.1) * 0.5) = floor(4 * 0.5)


def test_state_as_of_and_followed_within(spark):
    D = dt.date
    ev = spark.createDataFrame([("a", D(2017, 1, 10), 1), ("a", D(2017, 2, 20), 2), ("b", D(2017, 3, 5), 3)],
                               "k string, d date, v int")
    got = {(r["k"], r["cutoff"]): r["v"] for r in
           R.state_as_of(ev, "k", "d", ["d"], ["2017-01-31", "2017-02-28", "2017-03-31"]).collect()}
    assert got == {("a", D(2017, 1, 31)): 1, ("a", D(2017, 2, 28)): 2, ("a", D(2017, 3, 31)): 2,
                   ("b", D(2017, 3, 31)): 3}
    anchors = spark.createDataFrame([("a", D(2017, 1, 1)), ("a", D(2017, 3, 1)), ("c", D(2017, 1, 1))],
                                    "k string, ad date")
    events = spark.createDataFrame([("a", D(2017, 1, 30)), ("a", D(2017, 4, 15))], "k string, ed date")
    f = {(r["k"], r["ad"]): r["followed"] for r in
         R.followed_within(anchors, events, "k", "ad", "ed", 30).collect()}
    assert f == {("a", D(2017, 1, 1)): True, ("a", D(2017, 3, 1)): False, ("c", D(2017, 1, 1)): False}
    gf = R.group_features(ev, ["k"], {"n": F.count(F.lit(1)), "top": F.max("v")}, attach=True)
    assert sorted((r["k"], r["n"], r["top"]) for r in gf.collect())[0] == ("a", 2, 2)
