import collections
import os
import re
import unicodedata

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from featureworks.plans import text
from tests.oracle import assert_same_rows


def _questions(root):
    return duckdb.sql(f"SELECT qid, question_text, target FROM read_parquet('{root}/questions.parquet')"
                      ).fetchall()


def _py_normalize(s):
    s = "".join(" " if unicodedata.category(c) in ("Cf", "Zs", "Zl", "Zp", "Cc") else c for c in s)
    s = s.translate(str.maketrans({"’": "'", "‘": "'", "“": '"', "”": '"', "–": "-", "—": "-"}))
    s = "".join(c for c in unicodedata.normalize("NFKD", s) if unicodedata.category(c) != "Mn")
    return re.sub(" +", " ", s).strip(" ")


def _py_mask(s):
    def rep(m):
        n = len(m.group(0))
        return m.group(0) if n == 1 else "#" * min(n, 5)
    return re.sub("[0-9]+", rep, s)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_mask_digits_brute_force(spark, root):
    got = {r["qid"]: r["text"] for r in text.mask_digits(spark, root).collect()}
    for qid, t, _ in _questions(root):
        assert got[qid] == _py_mask(t), qid


def _texts(spark, fn, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    return [r["t"] for r in df.select("n", fn(F.col("t")).alias("t")).orderBy("n").collect()]


def test_text_stats_brute_force(spark, root):
    got = {r["qid"]: r for r in text.text_stats(spark, root).collect()}
    for qid, t, _ in _questions(root):
        r = got[qid]
        cats = [unicodedata.category(c) for c in t]
        assert r["n_words"] == len(t.split()), qid
        assert r["n_upper"] == sum(c == "Lu" for c in cats)
        assert r["n_letters"] == sum(c.startswith("L") for c in cats)
        assert r["n_digits"] == sum(c == "Nd" for c in cats)
        assert r["length"] == len(t)


def test_length_stats_brute_force(spark, root):
    r = text.question_length_stats(spark, root).collect()[0]
    w = np.array([len(t.split()) for _, t, _ in _questions(root)], dtype=float)
    assert r["n"] == len(w) and abs(r["mean"] - w.mean()) < 1e-9
    assert abs(r["std"] - w.std(ddof=1)) < 1e-9
    for q, name in ((25, "q25"), (50, "q50"), (75, "q75")):
        assert abs(r[name] - np.percentile(w, q)) < 1e-9
    assert r["min"] == w.min() and r["max"] == w.max()


def _py_vocab(root, size=90000):
    c = collections.Counter()
    for _, t, _ in _questions(root):
        c.update(_py_normalize(t).lower().split())
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    return {tok: (i + 1, n) for i, (tok, n) in enumerate(ranked) if i + 1 < size}


def test_vocabulary_and_sequences_brute_force(spark, root):
    vocab = _py_vocab(root)
    got = {r["token"]: (r["id"], r["count"]) for r in text.build_vocabulary(spark, root).collect()}
    assert got == vocab
    seqs = {r["qid"]: r["ids"] for r in text.encode_sequences(spark, root).collect()}
    for qid, t, _ in _questions(root):
        ids = [vocab[w][0] for w in _py_normalize(t).lower().split() if w in vocab][-72:]
        assert seqs[qid] == [0] * (72 - len(ids)) + ids, qid


def test_sequence_padding_rule(spark):
    vocab = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", 5)],
                                  "token string, id int")
    q = spark.createDataFrame([("x", "e"), ("y", "a b c d"), ("z", "zz")], "qid string, t string")
    from featureworks.operators.text import encode_sequences
    got = {r["qid"]: r["ids"] for r in encode_sequences(q, "qid", "t", vocab, 3).collect()}
    assert got == {"x": [0, 0, 5], "y": [2, 3, 4], "z": [0, 0, 0]}


def test_duplicate_questions_brute_force(spark, root):
    groups = collections.defaultdict(list)
    for qid, t, y in _questions(root):
        groups[_py_normalize(t)].append((qid, y))
    want = {t: (len(v), sorted(q for q, _ in v), sum(y == 1 for _, y in v))
            for t, v in groups.items() if len(v) >= 2}
    got = {r["text"]: (r["n"], r["qids"], r["n_insincere"])
           for r in text.duplicate_questions(spark, root).collect()}
    assert got == want


def test_stratified_folds_balanced(spark, root):
    df = text.stratified_folds(spark, root)
    sizes = collections.defaultdict(list)
    for r in df.groupBy("target", "fold").count().collect():
        sizes[r["target"]].append(r["count"])
    for t, s in sizes.items():
        assert max(s) - min(s) <= 1
    assert df.count() == len(_questions(root))


def test_learn_token_map_sql(spark, root):
    assert_same_rows(text.learn_token_map(spark, root), text.LEARN_TOKEN_MAP_SQL, root, ["token_pairs"])


def test_normalize_tokens_backoff(spark, root):
    out = text.normalize_tokens(spark, root)
    n_pairs = duckdb.sql(f"SELECT count(*) FROM read_parquet('{root}/token_pairs.parquet') "
                         "WHERE before <> '<eos>'").fetchall()[0][0]
    assert out.count() == n_pairs
    sources = {r["source"] for r in out.select("source").distinct().collect()}
    assert sources <= {"class", "token", "lexicon", "unchanged"} and "class" in sources


def test_normalize_tokens_rules(spark):
    from featureworks.operators.text import normalize_tokens
    maps = spark.createDataFrame(
        [("DATE", "12", "twelfth"), (None, "12", "twelve"), (None, "m²", "square meters"), (None, "4", "four"),
         (None, "7", "seven"), ("CARDINAL", "x2", "x two")], "class string, before string, after string")
    cases = [("DATE", "12", "twelfth", "class"), ("CARDINAL", "12", "twelve", "token"),
             ("MEASURE", "m²", "square meters", "token"), ("CARDINAL", "x₂", "x two", "class"),
             (None, "747", "seven four seven", "lexicon"), ("MEASURE", "74 km", "seven four kilometers", "lexicon"),
             ("MEASURE", "4m²", "four square meters", "lexicon"), ("PLAIN", "word", "word", "unchanged")]
    tokens = spark.createDataFrame([(1, i, c[0], c[1]) for i, c in enumerate(cases)],
                                   "sentence_id long, token_id int, class string, before string")
    got = {r["token_id"]: (r["after"], r["source"]) for r in normalize_tokens(tokens, maps).collect()}
    assert got == {i: c[2:] for i, c in enumerate(cases)}


def test_clean_questions_runs(spark, root):
    for variant in ("full", "short"):
        rows = text.clean_questions(spark, root, variant).collect()
        assert len(rows) == len(_questions(root))
        assert all(r["text"] is not None and "  " not in r["text"] for r in rows)
    short = {r["qid"]: r["text"] for r in text.clean_questions(spark, root, "short").collect()}
    assert all(v == v.lower() and not re.search("[0-9]{2}", v) for v in short.values())
