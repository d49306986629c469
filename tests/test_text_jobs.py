import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from featureworks.operators import text as X
from featureworks.plans import text
from tests.test_plans import _plan as physical_plan


def test_numbers_and_units_in_words(spark):
    said = {"0": "zero", "007": "seven", "13": "thirteen", "40": "forty", "1205": "one thousand two hundred five",
            "9,999": "nine thousand nine hundred ninety nine", "10000": "10000", "1,2,3": "1,2,3", "m": "m",
            "12 km2": "twelve square kilometers", "5 %": "five percent", "dr Who": "doctor Who", "3  m": "three  meters"}
    rows = spark.createDataFrame([(k,) for k in said], "t string")
    assert {r["t"]: r["s"] for r in rows.select("t", X.speak_parts(F.col("t")).alias("s")).collect()} == said


def test_accuracy_counts_known_and_right_tokens(spark):
    # Made-up sentences for the test.
    taught = spark.createDataFrame([("A", "x", "ex"), ("A", "x", "ex"), ("B", "x", "iks"), (None, "y", "<self>")],
                                   "class string, before string, after string")
    held = spark.createDataFrame([("A", "x", "ex"), ("B", "x", "ex"), ("C", "x", "ex"), ("C", "12", "twelve"),
                                  ("C", "z", "zed"), (None, "y", None), (None, "<eos>", None)], taught.schema)
    got = {r["class"]: tuple(r)[1:] for r in X.normalization_accuracy(taught, held).collect()}
    assert got == {"A": (1, 1, 1, 1.0), "B": (1, 1, 0, 0.0), "C": (3, 1, 2, 2 / 3), None: (1, 1, 1, 1.0)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_accuracy_covers_every_held_out_token(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    rows = text.normalization_accuracy(spark, root).collect()
    want = duckdb.sql(f"""SELECT class, count(*) FROM read_parquet('{root}/token_pairs.parquet')
                      WHERE sentence_id % 5 = 0 AND before <> '<eos>' GROUP BY class""").fetchall()
    assert {r["class"]: r["n"] for r in rows} == dict(want)
    assert sum(r["n_correct"] for r in rows) > 0.8 * sum(r["n"] for r in rows)


def test_pooled_vectors(spark):
    texts = spark.createDataFrame([("a", "one two"), ("b", "Two two ONE none"), ("c", ""), ("d", "none")], "q string, t string")
    vocab = spark.createDataFrame([("one", 1), ("two", 2), ("none", 3)], "token string, id int")
    vectors = spark.createDataFrame([(1, [1.0, -4.0]), (2, [3.0, -1.0]), (3, None)], "id long, vector array<float>")
    pooled = X.pool_vectors(texts, "q", "t", vocab, vectors)
    assert "Exchange" not in physical_plan(pooled)
    got = {r["q"]: (r["n_known"], r["features"]) for r in pooled.collect()}
    assert got["a"] == (2, [2.0, -2.5, 3.0, -1.0]) and got["c"] == got["d"] == (0, None)
    assert got["b"][0] == 3 and np.allclose(got["b"][1], [7 / 3, -2.0, 3.0, -1.0])


def test_every_question_is_pooled(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = text.pool_embeddings(spark, root).collect()
    assert len(rows) == spark.read.parquet(f"{root}/questions.parquet").count()
    assert all((r["features"] is None) == (r["n_known"] == 0) for r in rows)
