"""Near-duplicate embeddings by an exact metric range join.

Unit vectors at a cosine of at least ``c`` lie within a chord of ``sqrt(2 - 2 c)``.  Each vector
lives in the cell of its nearest pivot; by the triangle inequality it can only have neighbours in
cells whose pivot is at most two chords farther away, and is copied to those.  Cells of any size are
cut into blocks, and each pair of blocks is one independent task of bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.components import Forest, connected_components
from featureworks.llm.lineage import cut
from featureworks.sources.tables import read_table

#: Pivots, vectors drawn to choose them, and vectors in a block at most on average.
PIVOTS, SAMPLE, BLOCK = 4, 2048, 4096
VALID = """label is not null and exists(vector, x -> x <> 0) and
           forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""


def unit(vectors: pd.Series) -> np.ndarray:
    """Rows of length one in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def choose_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those before."""
    chosen = [0]
    near = np.full(len(vectors), np.inf)
    while len(chosen) < min(count, len(vectors)):
        near = np.minimum(near, 2 - 2 * vectors @ vectors[chosen[-1]])
        chosen.append(int(near.argmax()))
    return vectors[chosen]


def link_vectors(vectors: DataFrame, cosine: float, *, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id, n_links, component_id, kept``, one row per row of ``vectors``.

    Vectors of equal label and size link at a cosine of at least ``cosine``.  Equal vectors are
    compared once and counted as often as they occur; no list of pairs is made.  ``component_id``
    is the smallest id reachable by links, itself included; ``kept`` marks it.  Vectors that are
    null, zero or hold null or non-finite numbers, and those without a label, link with nothing.
    Rows that repeat an id count as separate vectors; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("vector"))
    classes = cut(rows.where(VALID).groupBy("label", "vector")
                  .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                  .withColumn("class", F.monotonically_increasing_id()))
    found = cut(block_links(classes, cosine))
    components = connected_components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("class").agg(F.sum("links").alias("links"))
    groups = cut(classes.join(linked, "class", "left")
                 .join(components.withColumnRenamed("node", "class"), "class", "left")
                 .select("label", "vector", "id", F.coalesce("component", "class").alias("component"),
                         (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    named = (groups.join(groups.groupBy("component").agg(F.min("id").alias("component_id")), "component")
             .select("label", "vector", "n_links", "component_id"))
    result = rows.join(named, ["label", "vector"], "left")
    component = F.coalesce("component_id", "id")
    return result.select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def block_links(classes: DataFrame, cosine: float) -> DataFrame:
    """``class, links, root``: per pair of blocks, each linked class, how many vectors it links to
    there, and a class that stands for its component there."""
    reach = 2 * np.sqrt(2 - 2 * cosine) + 1e-9
    sample = (classes.withColumn("dims", F.size("vector")).orderBy(F.xxhash64("vector")).limit(SAMPLE)
              .select("dims", "vector").toPandas())
    pivots = {int(dims): choose_pivots(unit(own["vector"]), PIVOTS) for dims, own in sample.groupby("dims")}

    def distances(batch: pd.Series) -> np.ndarray:
        found = np.zeros((len(batch), PIVOTS))
        sizes = batch.map(len)
        for dims in sizes.unique():
            at = np.flatnonzero(sizes == dims)
            if dims in pivots:
                away = np.sqrt(np.maximum(0, 2 - 2 * unit(batch.iloc[at]) @ pivots[dims].T))
                found[at] = np.pad(away, ((0, 0), (0, PIVOTS - away.shape[1])), constant_values=9)
        return found

    @F.pandas_udf("cell int, near array<int>")
    def place(batch: pd.Series) -> pd.DataFrame:
        away = distances(batch)
        return pd.DataFrame({"cell": away.argmin(axis=1),
                             "near": [np.flatnonzero(row <= row.min() + reach) for row in away]})

    placed = cut(classes.select("class", "label", "vector", "copies", F.size("vector").alias("dims"),
                                place("vector").alias("at")).select("*", "at.*").drop("at"))
    keys = ["label", "dims"]
    sizes = (placed.groupBy(*keys, "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
             .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("cell", "blocks"))).alias("blocks")))
    own = "cell * 1000000000L + pmod(xxhash64(class), blocks[cell])"
    reached = """flatten(transform(filter(near, c -> blocks[c] is not null),
                 c -> transform(sequence(0L, blocks[c] - 1), b -> c * 1000000000L + b)))"""
    dealt = (placed.join(sizes, keys).withColumn("own", F.expr(own))
             .withColumn("other", F.explode(F.expr(reached)))
             .select("class", "copies", "vector", *keys, "own", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))

    def link(batch: pd.DataFrame) -> pd.DataFrame:
        rows = unit(batch["vector"])
        low, high = batch["low"].iloc[0], batch["high"].iloc[0]
        left, right = (np.flatnonzero(batch["own"] == side) for side in (low, high))
        copies, links = batch["copies"].to_numpy(), np.zeros(len(batch), np.int64)
        forest = Forest(len(batch))
        for at in range(0, len(left), 512):
            some = left[at:at + 512]
            near = rows[some] @ rows[right].T >= cosine
            near &= some[:, None] != right
            links[some] += near @ copies[right]
            if low != high:
                links[right] += copies[some] @ near
            a, b = np.nonzero(near)
            forest.link(some[a], right[b])
        linked, names = np.flatnonzero(links), batch["class"].to_numpy()
        return pd.DataFrame({"class": names[linked], "links": links[linked],
                             "root": names[forest.root[linked]]})

    return (dealt.groupBy(*keys, "low", "high").applyInPandas(link, "class long, links long, root long"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings with equal labels at a cosine of 0.93."""
    return link_vectors(read_table(spark, root, "embeddings"), 0.93).withColumnRenamed("id", "vec_id")
