import os

import duckdb
import pytest

from featureworks.operators.thresholds import tune_thresholds
from featureworks.plans import votes
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_votes_and_tags_match_sql(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    assert_same_rows(votes.soft_vote(spark, root), votes.SOFT_VOTE_SQL, root, ["class_scores"])
    assert_same_rows(votes.decode_multilabel(spark, root), votes.DECODE_MULTILABEL_SQL, root, ["tag_scores"])


def mean_f2(images: dict, limits: dict) -> float:
    total = 0.0
    for rows in images.values():
        true = {t for t, _, present in rows if present}
        said = {t for t, s, _ in rows if s is not None and s == s and s >= limits[t]}
        total += 5 * len(true & said) / (4 * len(true) + len(said)) if true or said else 0.0
    return total / len(images)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_no_single_threshold_can_be_improved(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    images = {}
    for i, *row in duckdb.sql(f"""SELECT DISTINCT image_id, tag, score, present FROM
                              read_parquet('{root}/tag_scores.parquet') WHERE present IS NOT NULL""").fetchall():
        images.setdefault(i, []).append(tuple(row))
    found = votes.tune_tag_thresholds(spark, root).collect()
    limits = {r["tag"]: r["threshold"] for r in found}
    reached = mean_f2(images, limits)
    assert all(abs(r["mean_f2"] - reached) < 1e-9 for r in found)
    assert reached >= mean_f2(images, dict.fromkeys(limits, 0.18))
    for tag in limits:
        for step in range(0, 100, 3):
            assert mean_f2(images, limits | {tag: step / 100}) <= reached + 1e-9


def test_thresholds_of_a_table_without_labels(spark):
    rows = spark.createDataFrame([(1, "fog", 0.3, None)], "i long, tag string, s double, y int")
    assert tune_thresholds(rows, "i", "tag", "s", "y").count() == 0
