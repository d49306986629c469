"""Near-duplicate documents by SimHash: vantage-point shards over the fingerprints.

Every text becomes a 64-bit fingerprint of its word shingles.  Fingerprints within a few bits of
each other are found exactly: vantage points cut the fingerprints into shards by Hamming distance,
a fingerprint is also sent to each shard its ball of ``max_bits`` reaches into, and inside a
shard the same cuts go on until few enough fingerprints are left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.components import Forest, connected_components
from featureworks.llm.lineage import cut
from featureworks.sources.tables import read_table

#: Fingerprints drawn to choose the vantage points, fingerprints aimed at per shard, and the
#: number of cuts that the drawn fingerprints can support.
SAMPLE, SHARD, MOST_CUTS = 1 << 15, 1 << 14, 9
#: Comparisons made at once inside a shard.
BLOCK = 1 << 22


def simhash(text: str | None, words: int) -> int:
    """The fingerprint of one text as an unsigned integer; 0 without words.

    A bit is 1 if it is set in over half of the hashes of the ``words``-word shingles.  Words are
    lower-cased (A-Z) and end at ASCII white space; a shorter text is one shingle.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(found) - words + 1, 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:last].tolist(), ends[-last:].tolist())], dtype="<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    bits = np.add.reduce(votes, axis=0, dtype=np.uint32) * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(words: int):
    """A column function from texts to fingerprints as signed 64-bit integers."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], dtype=np.uint64).view(np.int64))
    return of


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def vantage_point(points: np.ndarray) -> tuple[np.uint64, int]:
    """A point and the radius around it that halves ``points`` with the fewest near the edge."""
    best = (2.0, points[0], 0)
    for point in points[:: max(1, len(points) // 12)]:
        away = distance(points, point)
        for radius in {int(np.median(away)), int(np.median(away)) - 1}:
            inside = (away <= radius).mean()
            edge = (np.abs(away.astype(int) - radius) <= 4).mean()
            if 0 < inside < 1:
                best = min(best, (edge + abs(inside - 0.5), point, radius), key=lambda x: x[0])
    return best[1], best[2]


def grow_tree(points: np.ndarray, cuts: int) -> list[tuple[np.uint64, int]]:
    """Vantage points and radii in heap order: node ``i`` has ``2 i + 1`` inside, ``2 i + 2`` outside."""
    nodes, level = [], [points]
    for _ in range(cuts):
        below = []
        for part in level:
            point, radius = vantage_point(part) if len(part) else (np.uint64(0), 32)
            nodes.append((point, radius))
            near = distance(part, point) <= radius
            below += [part[near], part[~near]]
        level = below
    return nodes


def sides(away: np.ndarray, radius: int, lives: np.ndarray, reach: int
          ) -> tuple[np.ndarray, np.ndarray]:
    """Which points go inside and which outside one cut.

    Every point that lives here goes to its own side.  Visitors go wherever they can have a
    neighbour, and so do those inside that reach out; by the triangle inequality every pair within
    ``reach`` then meets on exactly one side.
    """
    inside = away <= radius
    inward, outward = away - reach <= radius, away + reach > radius
    return np.where(lives, inside, inward), np.where(lives & ~inside, True, outward)


def shards(points: np.ndarray, tree: list[tuple[np.uint64, int]], reach: int
           ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shard numbers with the positions of the points in them and whether each lives there."""
    work = [(0, np.arange(len(points)), np.ones(len(points), dtype=bool))]
    while work:
        node, rows, lives = work.pop()
        if node >= len(tree):
            yield node - len(tree), rows, lives
        elif len(rows):
            point, radius = tree[node]
            away = distance(points[rows], point).astype(np.int64)
            near, far = sides(away, radius, lives, reach)
            work.append((2 * node + 1, rows[near], lives[near]))
            work.append((2 * node + 2, rows[far], (lives & (away > radius))[far]))


def link_near(forest: Forest, points: np.ndarray, rows: np.ndarray, lives: np.ndarray,
              reach: int) -> None:
    """Link the pairs within ``reach`` bits of which at least one lives here."""
    own = rows[lives]
    if len(own) * len(rows) > 4 * BLOCK:
        point, radius = vantage_point(points[own])
        away = distance(points[rows], point).astype(np.int64)
        if 0 < (away[lives] <= radius).sum() < len(own):
            near, far = sides(away, radius, lives, reach)
            link_near(forest, points, rows[near], lives[near], reach)
            link_near(forest, points, rows[far], (lives & (away > radius))[far], reach)
            return
    step = max(1, BLOCK // max(1, len(rows)))
    for at in range(0, len(own), step):
        a, b = np.nonzero(distance(points[own[at:at + step], None], points[rows]) <= reach)
        forest.link(own[at + a], rows[b])


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 4, max_bits: int = 4, carry: tuple[str, ...] = ()) -> DataFrame:
    """``id, fingerprint, component_id`` and the columns ``carry``, one row per row of ``docs``.

    Fingerprints (signed 64-bit) link at ``max_bits`` or fewer differing bits; the component is the
    smallest id reachable.  All texts with equal fingerprints are one point, so copies never meet
    pairwise.  Null texts count as empty; texts without words have fingerprint 0.  Rows that repeat
    an id keep one row each.  Rows with a null id link nothing and have a null component.  An empty
    table gives an empty result; other columns are ignored.
    """
    rows = cut(docs.select(*carry, F.col(id_col).alias("id"),
                           fingerprints(words)(F.col(text_col)).alias("fingerprint")))
    classes = cut(rows.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")))
    groups = classes.join(connected_components(near_links(classes, max_bits))
                          .withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = cut(groups.select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("component")))
    named = cut(groups.join(groups.groupBy("component").agg(F.min("id").alias("component_id")), "component")
                .select("fingerprint", "component_id"))
    return (rows.join(named, "fingerprint", "left")
            .select(*carry, "id", "fingerprint", F.expr("if(id is null, null, component_id)").alias("component_id")))


def near_links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints of ``classes`` within ``max_bits`` bits.

    The vantage points come from at most ``SAMPLE`` fingerprints; all fingerprints are compared.
    """
    drawn = classes.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).select("fingerprint")
    points = drawn.toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)
    cuts = min(MOST_CUTS, max(0, int(np.ceil(np.log2(max(1, classes.count()) / SHARD)))))
    tree = grow_tree(points, cuts)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for shard, rows, lives in shards(values, tree, max_bits):
                yield batch.iloc[rows].assign(shard=shard, lives=lives)

    def link(batch: pd.DataFrame) -> pd.DataFrame:
        forest = Forest(len(batch))
        link_near(forest, batch["fingerprint"].to_numpy(np.int64).view(np.uint64),
                  np.arange(len(batch)), batch["lives"].to_numpy(bool), max_bits)
        a, b = forest.edges()
        values = batch["fingerprint"].to_numpy()
        return pd.DataFrame({"a": values[a], "b": values[b]})

    dealt = classes.select("fingerprint").mapInPandas(deal, "fingerprint long, shard int, lives boolean")
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
