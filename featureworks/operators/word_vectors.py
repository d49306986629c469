"""Vectors for the tokens of a vocabulary, with repeatable noise where a source lacks a token."""

from __future__ import annotations

from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normal_noise(key: Column, source: str, size: Column, mean: Column, deviation: Column) -> Column:
    """``size`` independent normal numbers that depend on ``key`` and ``source`` only.

    Each component turns two hashes into uniform numbers and these into a normal one (Box and Muller), so
    the noise is the same on every run, however rows are ordered or split."""
    def uniform(component: Column, part: int) -> Column:
        hashed = F.xxhash64(F.lit(source), key, component, F.lit(part))
        return (F.shiftrightunsigned(hashed, 11).cast("double") + 0.5) / float(1 << 53)

    return F.transform(F.sequence(F.lit(1), size), lambda i: mean + deviation
                       * F.sqrt(-2 * F.ln(uniform(i, 1))) * F.cos(2 * pi * uniform(i, 2)))


def token_vectors(vocabulary: DataFrame, sources: dict[str, DataFrame], like: DataFrame) -> DataFrame:
    """``token, id, n_known, vector``: the mean of each token's vectors over all sources.

    ``vocabulary`` has token and id, each source id and vector.  A source without a vector for a token
    gives it normal noise with the mean and population deviation of all components of ``like`` (vector).
    ``n_known`` counts the sources that have the token; where an id repeats in a source, its smallest
    vector counts.
    """
    spread = like.select(F.explode("vector").alias("v")).agg(F.avg("v").alias("_mean"), F.stddev_pop("v").alias("_dev"))
    size = like.agg(F.max(F.size("vector")).alias("_size"))
    found = vocabulary.select("token", "id")
    for name, source in sources.items():
        own = (vocabulary.select("id").join(source.where("vector is not null"), "id")
               .groupBy("id").agg(F.min(F.col("vector").cast("array<double>")).alias(name)))
        found = found.join(own, "id", "left")
    found = found.crossJoin(F.broadcast(spread)).crossJoin(F.broadcast(size))  # one row each
    vectors = [F.coalesce(name, normal_noise(F.col("token"), name, F.col("_size"), F.col("_mean"), F.col("_dev")))
               for name in sources]
    total = vectors[0]
    for vector in vectors[1:]:
        total = F.zip_with(total, vector, lambda a, b: a + b)
    return found.select("token", "id", sum(F.col(name).isNotNull().cast("int") for name in sources).alias("n_known"),
                        F.transform(total, lambda v: v / len(sources)).alias("vector"))
