"""Jobs over the class and tag scores of image models: votes, tag lists and tag thresholds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators import relational as R
from featureworks.operators.thresholds import tune_thresholds
from featureworks.sources import read_table, scratch_dir, stored, write_csv_table

MODEL_WEIGHTS = {"net_r": 0.34, "net_s": 0.33, "net_t": 0.33}
TAG_THRESHOLDS = {"fog": 0.204, "river": 0.182, "field": 0.164, "quarry": 0.1, "track": 0.156,
                  "forest": 0.204, "village": 0.17, "orchard": 0.168}
OTHER_TAGS = 0.18


def soft_vote(spark: SparkSession, root: str, weights: Mapping[str, float] = MODEL_WEIGHTS,
              output: str | None = None) -> DataFrame:
    """Each row's class by a weighted vote of the models, with its total.

    The chosen classes are also written as a headered CSV (row_id, class_id)."""
    votes = stored(R.soft_vote(read_table(spark, root, "class_scores"), "row_id", "class_id", "score", weights),
                   "class_votes")
    write_csv_table(votes.select("row_id", "class_id"), output or scratch_dir(spark, "class_votes_csv"))
    return votes


def decode_multilabel(spark: SparkSession, root: str, thresholds: Mapping[str, float] = TAG_THRESHOLDS,
                      default: float = OTHER_TAGS, output: str | None = None) -> DataFrame:
    """Each image's tags whose score reaches the tag's threshold, as one string, and their number.

    The tag strings are also written as a headered CSV (image_id, tags)."""
    limits = spark.createDataFrame(list(thresholds.items()), "tag string, threshold double")
    found = R.decode_multilabel(read_table(spark, root, "tag_scores"), "image_id", "tag", "score", limits, default)
    tags = stored(found.select("image_id", F.array_join("tags", " ").alias("tags"), F.size("tags").alias("n_tags")),
                  "image_tags")
    write_csv_table(tags.select("image_id", "tags"), output or scratch_dir(spark, "image_tags_csv"))
    return tags


def tune_tag_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """One threshold per tag, chosen so that no single change raises the mean F2 of labelled images."""
    found = tune_thresholds(read_table(spark, root, "tag_scores"), "image_id", "tag", "score", "present",
                            beta=2.0, start=OTHER_TAGS)
    return found.withColumnRenamed("mean_fbeta", "mean_f2")


SOFT_VOTE_SQL = """
WITH s AS (SELECT DISTINCT row_id, class_id, model, CASE WHEN isnan(score) THEN NULL ELSE score END AS score
           FROM class_scores),
t AS (SELECT row_id, class_id, coalesce(sum(CASE model WHEN 'net_r' THEN 0.34::DOUBLE WHEN 'net_s' THEN 0.33::DOUBLE
        WHEN 'net_t' THEN 0.33::DOUBLE ELSE 0 END * score), 0) AS total FROM s GROUP BY ALL),
b AS (SELECT *, max(total) OVER (PARTITION BY row_id) AS best FROM t)
SELECT row_id, min(class_id) AS class_id, any_value(best) AS score FROM b WHERE total >= best - 1e-9 GROUP BY row_id
"""

DECODE_MULTILABEL_SQL = """
WITH limits(tag, threshold) AS (VALUES ('fog', 0.204::DOUBLE), ('river', 0.182), ('field', 0.164), ('quarry', 0.1),
  ('track', 0.156), ('forest', 0.204), ('village', 0.17), ('orchard', 0.168)),
hits AS (SELECT DISTINCT image_id, tag FROM tag_scores LEFT JOIN limits USING (tag)
         WHERE NOT isnan(score) AND score >= coalesce(threshold, 0.18::DOUBLE))
SELECT i.image_id, coalesce(string_agg(tag, ' ' ORDER BY tag), '') AS tags, count(tag)::INT AS n_tags
FROM (SELECT DISTINCT image_id FROM tag_scores) i LEFT JOIN hits USING (image_id) GROUP BY i.image_id
"""
