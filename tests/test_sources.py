import datetime as dt
import os

from pyspark.sql import functions as F

from featureworks import sources as S


def test_csv_tsv_and_dates(spark, tmp_path):
    p = tmp_path / "a.csv"
    p.write_text("id,when,name\n1,20170301,x\n2,20170231,\"y, z\"\n")
    df = S.scan_csv(spark, str(p), "id int, when int, name string", date_cols={"when": "yyyyMMdd"})
    rows = sorted(df.collect())
    assert rows[0]["when"] == dt.date(2017, 3, 1) and rows[1]["when"] is None
    assert rows[1]["name"] == "y, z"
    t = tmp_path / "b.tsv"
    t.write_text("id\tname\n1\tx y\n")
    assert S.scan_tsv(spark, str(t), "id int, name string").collect()[0]["name"] == "x y"


def test_prediction_dir_names_models(spark, tmp_path):
    d = tmp_path / "preds"
    d.mkdir()
    (d / "gbt.csv").write_text("id,score\n1,0.5\n2,0.25\n")
    (d / "knn.csv").write_text("id,score\n1,0.75\n")
    df = S.scan_prediction_dir(spark, str(d), "id long, score double")
    got = sorted((r["model"], r["id"]) for r in df.collect())
    assert got == [("gbt", 1), ("gbt", 2), ("knn", 1)]


def test_token_pairs_and_vectors(spark, tmp_path):
    p = tmp_path / "tp.csv"
    p.write_text('sentence_id,token_id,class,before,after\n0,0,PLAIN,"a,b",<self>\n'
                 '0,1,PUNCT,.,sil\n0,2,,<eos>,\n1,0,CARDINAL,12,twelve\n')
    got = {(r["sentence_id"], r["token_id"]): r["after"] for r in S.scan_token_pairs(spark, str(p)).collect()}
    assert got == {(0, 0): "a,b", (0, 1): ".", (1, 0): "twelve"}
    v = tmp_path / "vec.txt"
    v.write_text("cat 0.5 1.5 2\ndog 1 2\nbird 1 2 3\n")
    rows = {r["token"]: r["vector"] for r in S.scan_word_vectors(spark, str(v), 3).collect()}
    assert set(rows) == {"cat", "bird"} and rows["cat"] == [0.5, 1.5, 2.0]


def test_prediction_writer_and_month_partitions(spark, tmp_path):
    df = spark.createDataFrame([(1, 0.1234565), (2, 0.5)], "id long, score double")
    out = str(tmp_path / "pred")
    S.write_predictions(df, out, ["id", "score"], decimals=6, single_file=True)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    lines = open(os.path.join(out, files[0])).read().split()
    assert lines[0] == "id,score" and "2,0.500000" in lines
    logs = spark.createDataFrame([(dt.date(2016, 1, 5), 1), (dt.date(2016, 2, 7), 2)], "d date, v int")
    mpath = str(tmp_path / "bymonth")
    S.write_by_month(logs, mpath, "d")
    S.write_by_month(logs, mpath, "d")
    assert sorted(f for f in os.listdir(mpath) if f.startswith("month=")) == [
        "month=2016-01-01", "month=2016-02-01"]
    assert spark.read.parquet(mpath).where(F.col("month") == "2016-02-01").count() == 1
