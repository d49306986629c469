"""Jobs over the ``questions`` texts and the ``token_pairs`` normalisation table.

Each job takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions import text as T
from featureworks.operators import text as X
from featureworks.operators.folds import balanced_folds
from featureworks.operators.word_vectors import token_vectors
from featureworks.sources import read_table


def _questions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "questions")


def _text_job(spark: SparkSession, root: str, fn) -> DataFrame:
    q = _questions(spark, root)
    return q.select("qid", fn(F.col("question_text")).alias("text"))


def clean_questions(spark: SparkSession, root: str, variant: str = "full") -> DataFrame:
    """Every question through the twelve-step cleaner (``full``) or the short
    lower-casing cleaner (``short``)."""
    fn = T.clean_full if variant == "full" else T.clean_short
    return _text_job(spark, root, fn)


def normalize_unicode(spark: SparkSession, root: str) -> DataFrame:
    """Spaces, quotes, dashes and accents normalised; case kept."""
    return _text_job(spark, root, T.normalize_unicode)


def mask_digits(spark: SparkSession, root: str) -> DataFrame:
    """Digit runs replaced by hash marks of their length class."""
    return _text_job(spark, root, T.mask_digits)


def squeeze_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Runs of repeated letters shortened by per-letter rules."""
    return _text_job(spark, root, T.squeeze_repeats)


def normalize_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Digits split from letters, ordinals rejoined, digit commas dropped."""
    return _text_job(spark, root, T.normalize_numbers)


def expand_contractions(spark: SparkSession, root: str) -> DataFrame:
    """Contractions expanded; leftover possessives and apostrophes removed."""
    return _text_job(spark, root, T.expand_contractions)


def question_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of word counts over all questions."""
    return X.length_stats(_questions(spark, root), "question_text")


def text_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per question word, letter, digit and length counts and ratios."""
    return X.text_stats(_questions(spark, root), "qid", "question_text")


def build_vocabulary(spark: SparkSession, root: str, size: int = 90000) -> DataFrame:
    """Token ids by falling count over normalised, lower-cased questions."""
    return X.vocabulary(_questions(spark, root), "question_text", size)


def encode_sequences(spark: SparkSession, root: str, size: int = 90000, length: int = 72
                     ) -> DataFrame:
    """Each question as the last ``length`` vocabulary ids, left-padded with 0."""
    q = _questions(spark, root)
    return X.encode_sequences(q, "qid", "question_text", X.vocabulary(q, "question_text", size),
                              length)


def duplicate_questions(spark: SparkSession, root: str) -> DataFrame:
    """Groups of questions with identical normalised text."""
    return X.duplicate_groups(_questions(spark, root), "qid", "question_text", "target")


def stratified_folds(spark: SparkSession, root: str, k: int = 4, seed: int = 0) -> DataFrame:
    """Folds balanced within each target value."""
    q = _questions(spark, root).select("qid", "target")
    return balanced_folds(q, "qid", k, seed, by=["target"]).select("qid", "target", "fold")


def learn_token_map(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent spoken form per (class, token) and per token."""
    return X.token_map(read_table(spark, root, "token_pairs"))


def normalize_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Spoken forms for every token, with maps learned from all sentences."""
    pairs = read_table(spark, root, "token_pairs").where(F.col("before") != X.END_MARKER)
    return X.normalize_tokens(pairs.select("sentence_id", "token_id", "class", "before"), X.token_map(pairs))


def normalization_accuracy(spark: SparkSession, root: str, held_every: int = 5) -> DataFrame:
    """How well maps learned from the other sentences speak every fifth one, per token class."""
    pairs = read_table(spark, root, "token_pairs")
    held = F.col("sentence_id") % held_every == 0
    return X.normalization_accuracy(pairs.where(~held), pairs.where(held))


def pool_embeddings(spark: SparkSession, root: str, size: int = 90000) -> DataFrame:
    """Each question as the mean and maximum of its words' vectors; ``embeddings`` holds the vector of
    the vocabulary's id i under vec_id i."""
    q = _questions(spark, root)
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return X.pool_vectors(q, "qid", "question_text", X.vocabulary(q, "question_text", size), vectors)


def embedding_table(spark: SparkSession, root: str, size: int = 90000) -> DataFrame:
    """One vector per vocabulary token, averaged over two sources.

    ``embeddings`` stands in for both: the first has the vector of the token's id, the second that of
    twice the id.  Tokens that a source lacks get repeatable noise instead."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    sources = {"first": vectors.select(F.col("vec_id").alias("id"), "vector"),
               "second": vectors.where("vec_id % 2 = 0").select((F.col("vec_id") / 2).cast("long").alias("id"), "vector")}
    return token_vectors(X.vocabulary(_questions(spark, root), "question_text", size), sources, vectors)


LEARN_TOKEN_MAP_SQL = """
WITH p AS (SELECT class, before,
             CASE WHEN after IS NULL OR after IN ('<self>', 'sil') THEN before ELSE after END AS after
           FROM token_pairs WHERE before <> '<eos>'),
c AS (SELECT class, before, after, count(*) AS c FROM p WHERE class IS NOT NULL GROUP BY ALL
      UNION ALL SELECT NULL, before, after, count(*) FROM p GROUP BY before, after),
r AS (SELECT *, row_number() OVER (PARTITION BY class, before ORDER BY c DESC, after) AS r,
             sum(c) OVER (PARTITION BY class, before) AS n,
             sum(CASE WHEN after <> before THEN c ELSE 0 END) OVER (PARTITION BY class, before) AS n_changed
      FROM c)
SELECT class, before, after, n, n_changed FROM r WHERE r = 1
"""
