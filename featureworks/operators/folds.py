"""Deterministic splits and fold assignments.

Assignments are functions of a seeded hash of the key, so they are the same
on every run and every partitioning.  The hash is an MD5 prefix, which other
engines can reproduce.  Exactly balanced folds rank keys by that hash with
the range-partitioned global rank and deal them round-robin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.operators.ordering import global_row_number


def seeded_hash(seed: int, key: Column) -> Column:
    """Non-negative 32-bit hash of (seed, key): the first 8 hex digits of
    md5('<seed>:<key>')."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def hash_fold(seed: int, key: Column, k: int) -> Column:
    """Fold in 0..k-1 from the seeded hash of ``key``."""
    return F.pmod(seeded_hash(seed, key), F.lit(k)).cast("int")


def assign_folds(df: DataFrame, key: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Add ``fold`` = seeded hash of ``key`` modulo k."""
    return df.withColumn("fold", hash_fold(seed, F.col(key), k))


def balanced_folds(df: DataFrame, key: str, k: int, seed: int = 0,
                   by: Sequence[str] = ()) -> DataFrame:
    """Add ``fold`` so that, within each ``by`` group, fold sizes differ by at
    most one: keys are ranked by their seeded hash (ties by key) and dealt
    round-robin."""
    keyed = df.withColumn("_h", seeded_hash(seed, F.col(key)))
    ranked = global_row_number(keyed, list(by), ["_h", key], name="_pos", total_name="_cnt")
    return ranked.withColumn("fold", F.pmod(F.col("_pos") - 1, F.lit(k)).cast("int")).drop(
        "_h", "_pos", "_cnt")


def time_split(df: DataFrame, date: Column, cutoff: str) -> Column:
    """'train' before ``cutoff`` (yyyy-MM-dd), 'valid' from it on."""
    return F.when(date < F.lit(cutoff).cast("date"), "train").otherwise("valid")


def holdout_flags(df: DataFrame, key: str, seeds: Sequence[int], share: float = 0.2
                  ) -> DataFrame:
    """One row per (seed, key): ``holdout`` when the seeded hash falls in
    the lowest ``share`` of the hash range."""
    bound = int(share * (1 << 32))
    return (df.select(key, F.explode(F.array(*[F.lit(s) for s in seeds])).alias("seed"))
            .select(F.col("seed").cast("int").alias("seed"), key,
                    (F.pmod(F.conv(F.substring(F.md5(F.concat(F.col("seed").cast("string"),
                                                             F.lit(":"),
                                                             F.col(key).cast("string"))), 1, 8),
                                   16, 10).cast("long"), F.lit(1 << 32)) < bound)
                    .alias("holdout")))
