"""Jobs that rewrite questions by rules learned from the data: spoken forms, glued and misspelt words, compounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.text import normalize_unicode
from featureworks.operators import words
from featureworks.operators.replacing import replace_phrases as replace_in_one_pass
from featureworks.operators.text import token_map
from featureworks.sources.tables import read_table, stored


def replace_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Questions as they are spoken: every number, unit, symbol or abbreviation whose most frequent
    spoken form ``token_pairs`` teaches is replaced, all in one pass."""
    spoken = token_map(read_table(spark, root, "token_pairs")).where("class is null and before <> '' and before <> after")
    questions = read_table(spark, root, "questions").select("qid", F.col("question_text").alias("text"))
    return replace_in_one_pass(questions, "text", spoken.select(F.col("before").alias("old"), F.col("after").alias("new")))


def _split(spark: SparkSession, root: str) -> DataFrame:
    questions = read_table(spark, root, "questions")
    # numbered once and written, so that a lost task can't number the rows anew
    texts = stored(questions.select(F.monotonically_increasing_id().alias("row"), "qid",
                                    normalize_unicode(F.col("question_text")).alias("text")), "question_texts")
    counts = stored(words.word_counts(texts), "word_counts")
    return words.rewrite_words(texts, counts, words.glued_words(counts), "n_split")


def split_joined_words(spark: SparkSession, root: str) -> DataFrame:
    """Questions with words that were written together set apart, where the pieces are likelier."""
    return _split(spark, root).select("qid", "text", "n_split")


def correct_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions with glued words set apart and then rare words corrected to far more frequent neighbours."""
    texts = stored(_split(spark, root).select("row", "qid", "text"), "split_texts")
    counts = stored(words.word_counts(texts), "word_counts")
    return (words.rewrite_words(texts, counts, words.misspelt_words(counts), "n_corrected")
            .select("qid", "text", "n_corrected"))


def known_compounds(spark: SparkSession, root: str) -> DataFrame:
    """Compounds that questions write apart as well as joined, dashed or dotted, with their association."""
    texts = read_table(spark, root, "questions").select(normalize_unicode(F.col("question_text")).alias("text"))
    return words.compounds(stored(texts, "question_texts"))
