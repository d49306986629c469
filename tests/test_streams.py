import os

import pyarrow.parquet as pq
import pytest
from featureworks.plans import streams
from featureworks.streaming import churn as SC
from featureworks.streaming import labels as SL
from tests.oracle import assert_same_rows, duckdb_rows


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _split_logs(root, folder, parts):
    """Copy the log table into ``parts`` files ordered by arrival time."""
    t = pq.read_table(f"{root}/listening_logs.parquet").sort_by("logged_at")
    n = t.num_rows
    os.makedirs(folder, exist_ok=True)
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), p)
        paths.append(p)
    return paths


def test_label_history_one_file_at_a_time(spark, tmp_path):
    import datetime as dt
    rows = [(dt.date(2016, m, 1), "a", y) for m, y in [(1, 1), (2, 0), (3, 1)]]
    rows += [(dt.date(2016, 2, 1), "b", 1)]
    df = spark.createDataFrame(rows, "month date, msno string, is_churn int")
    SL.write_monthly_files(df, str(tmp_path / "in"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    SL.run_label_history(spark, str(tmp_path / "in"), out, ck, max_files_per_trigger=1)
    got = {(r["msno"], r["month"].month): r for r in SL.label_history(spark, out).collect()}
    assert got[("a", 1)]["label_count"] == -1 and got[("a", 1)]["last_is_churn"] == -1
    assert got[("a", 3)]["label_count"] == 2 and got[("a", 3)]["churn_rate"] == 0.5
    assert got[("a", 3)]["last_is_churn"] == 0 and got[("b", 2)]["churn_count"] == -1


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_churn_alerts_equal_sql(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    assert_same_rows(streams.stream_churn_alerts(spark, root), streams.STREAM_CHURN_ALERTS_SQL, root, ["subscriptions"])


def test_churn_alerts_are_raised_once_across_restarts(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    t = pq.read_table(f"{root}/subscriptions.parquet").sort_by("transaction_date")
    landing, out, ckpt = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "ckpt")
    landing.mkdir()
    seen = set()
    for i in range(3):  # the cuts fall inside dates, so a date's payments arrive in two files
        part = t.slice(i * t.num_rows // 3, (i + 1) * t.num_rows // 3 - i * t.num_rows // 3)
        pq.write_table(part, landing / f"part-{i}.parquet")
        SC.run_churn_alerts(spark, str(landing), out, ckpt)
        rows = [tuple(r) for r in SC.churn_alerts(spark, out).collect()]
        assert len(rows) == len(set(rows)) and seen < set(rows)
        newest = str(max(part["transaction_date"].to_pylist()))
        assert max(r[3] for r in rows).strftime("%Y%m%d") <= newest
        seen = set(rows)
    assert seen == set(duckdb_rows(streams.STREAM_CHURN_ALERTS_SQL, root, ["subscriptions"])[1])
