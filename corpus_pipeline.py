"""Preparing a text corpus for training: drop toxic documents and near copies, redact, pack."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.packing import pack_documents
from featureworks.llm.personal_data import PersonalDataTagger, labelled_table, redact
from featureworks.llm.simhash import near_duplicates
from featureworks.llm.toxicity import score_toxicity, train_tagger
from featureworks.sources.tables import read_table, scratch_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under one half, by a tagger trained on the stored labels."""
    tagger = train_tagger(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, tagger, result="_toxicity").where("_toxicity.score < 0.5").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Different texts stored under that same id all stay; equal rows stay once.  Documents without an
    id belong to no group.
    """
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    found = near_duplicates(keyed, carry=("_text",))
    kept = (found.where("component_id is null or id = component_id")
            .select("id", F.col("_text").alias("_key")).distinct())
    same = keyed["doc_id"].eqNullSafe(kept["id"]) & (keyed["_text"] == kept["_key"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text"]).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with each piece of personal data replaced by its kind, and their new lengths."""
    return (redact(docs, PersonalDataTagger(labelled_table()))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces and their places in sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(docs, vocabulary).withColumnRenamed("id", "doc_id")


STAGES = [("toxicity", without_toxic), ("near_copies", without_near_copies),
          ("personal_data", without_personal_data), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; each result is written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
