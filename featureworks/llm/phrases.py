"""Phrases of two or three words that occur together more often than their parts would suggest.

A phrase can only be frequent if its parts are.  A sample proposes frequent words and pairs; a full
pass then counts, exactly, every phrase whose parts were proposed: the proposals and the border
around them.  Where the border turns out to hold frequent phrases, these are proposed too, and
another pass counts the phrases that now come within the border, until nothing new turns up.
The first pass is preceded by one that adds up short keys, which rules out most rare phrases without
moving their words.
Proposals travel as bit tables of fixed size, so a pass may count a few phrases more than it must,
but never fewer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.llm.lineage import cut
from featureworks.sources.tables import read_table

#: Punctuation and line ends become full stops, tabs become spaces; neither full stop nor space can
#: be part of a word.
MARKS = bytes.maketrans(b"\t,;:!?\n\x0b\x0c\r", b" .........")
#: Code points read at once, and phrases counted at once.
SLICE, STEP = 1 << 20, 1 << 20
#: Bits of a table of proposals, share of the documents in the sample, times a phrase must occur there.
BITS, SHARE, SAMPLED = 25, 0.1, 2
#: Bits of the keys that are added up.
KEY_BITS = 40
#: Parts into which the phrases that share a word or a language are dealt.
SPREAD = 8
COUNTS = "lang string, phrase string, words int, n long"


class Proposals:
    """A set of phrases as a bit table: it holds every phrase put in, and by chance a few others.

    Each phrase has two bits, so that one held by chance must meet two bits of others."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = np.zeros(1 << BITS - 3, np.uint8) if bits is None else bits

    @staticmethod
    def places(keys: np.ndarray, bit: int) -> np.ndarray:
        mixed = keys * np.uint64(0x9E3779B97F4A7C15) << np.uint64(bit * BITS)
        return (mixed >> np.uint64(64 - BITS)).astype(np.int64)

    def add(self, keys: np.ndarray) -> None:
        for bit in (0, 1):
            places = self.places(keys, bit)
            np.bitwise_or.at(self.bits, places >> 3, np.left_shift(1, places & 7).astype(np.uint8))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        held = np.arange(len(keys))
        for bit in (0, 1):  # most keys lack the first bit already
            places = self.places(keys[held], bit)
            held = held[(self.bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)]
        found = np.zeros(len(keys), bool)
        found[held] = True
        return found


def word_keys(lang: str, words: list[bytes]) -> np.ndarray:
    """A 64-bit number for each word of a language."""
    seed = xxhash.xxh64_intdigest(lang)
    return np.array([xxhash.xxh64_intdigest(word, seed) for word in words], np.uint64)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit number for each pair of words, from those of the words."""
    return (first ^ first >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) + second * np.uint64(0x94D049BB133111EB)


def split_words(texts: list[str]) -> list[bytes]:
    """The lower-cased words of all texts, with a full stop between pieces."""
    return b" . ".join(text.encode().translate(MARKS).lower().replace(b".", b" . ") for text in texts).split()


def border(lang: str, texts: list[str], now: list[Proposals | None], before: list[Proposals] | None
           ) -> Iterator[tuple[list[bytes], list[np.ndarray], np.ndarray, np.ndarray]]:
    """Phrases within the border of ``now`` that were not yet within that of ``before``.

    Proposals come as words and pairs; None stands for all of them.  Without ``before``, single words
    are given too.  Each step yields all words, and for some phrases the numbers of their words, how
    often they occur, and their keys.
    """
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    stop = numbers[b"."]
    tokens = split_words(texts)
    ids = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
    words = [*numbers]
    keys = word_keys(lang, words)

    if before is None:
        n = np.bincount(ids, minlength=len(words))
        n[stop] = 0
        some = np.flatnonzero(n)
        yield words, [some], n[some], keys[some]

    def within(keys: np.ndarray, level: int) -> np.ndarray:
        """0 for parts not proposed, 1 for newly proposed ones, 2 for those proposed before."""
        if now[level] is None:
            return np.ones(len(keys), np.int8)
        held = now[level].holds(keys).astype(np.int8)
        return held if before is None else held + before[level].holds(keys)

    known = within(keys, 0)
    known[stop] = 0
    for at in range(0, len(ids), STEP):
        # phrases that start here; two more words complete the last ones
        own, some = ids[at:at + STEP + 2], np.arange(len(words))
        if len(words) > 2 * STEP:  # three words must fit into 63 bits
            some, own = np.unique(own, return_inverse=True)
        width = len(some).bit_length()
        first, second, level = own[:-1][:STEP], own[1:][:STEP], known[some]
        both = np.minimum(level[own[:-1]], level[own[1:]])
        pairs, n = np.unique((first << width | second)[both[:STEP] == 1], return_counts=True)
        parts = [some[pairs >> width], some[pairs & (1 << width) - 1]]
        yield words, parts, n, pair_keys(*(keys[part] for part in parts))
        if len(now) < 2:
            continue
        pair = np.flatnonzero(both)
        inside = np.zeros(len(both), np.int8)
        inside[pair] = np.minimum(both[pair],
                                  within(pair_keys(keys[some[own[pair]]], keys[some[own[pair + 1]]]), 1))
        start = np.flatnonzero(np.minimum(inside[:-1], inside[1:])[:STEP] == 1)
        triples, n = np.unique((own[start] << width | own[start + 1]) << width | own[start + 2], return_counts=True)
        parts = [some[triples >> 2 * width], some[triples >> width & (1 << width) - 1], some[triples & (1 << width) - 1]]
        yield words, parts, n, pair_keys(pair_keys(*(keys[part] for part in parts[:2])), keys[parts[2]])


def per_slice(rows: DataFrame, use, schema: str) -> DataFrame:
    """What ``use(lang, texts)`` yields for slices of the texts of one language."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = defaultdict(list), defaultdict(int)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                waiting[lang].append(text)
                size[lang] += len(text)
                if size[lang] >= SLICE:
                    yield from use(lang, waiting.pop(lang))
                    size[lang] = 0
        while waiting:
            yield from use(*waiting.popitem())
    return rows.mapInPandas(read, schema)


@contextmanager
def sent(rows: DataFrame, *tables) -> Iterator[Broadcast]:
    """Tables of fixed size for all tasks; they are removed when the work is done."""
    shared = rows.sparkSession.sparkContext.broadcast(tables)
    yield shared
    shared.destroy()


def crowded_keys(rows: DataFrame, shared: Broadcast, least: int) -> DataFrame:
    """``key``: those keys that phrases in the border share at least ``least`` times between them.

    ``shared`` holds the proposals now and before.  Most phrases are rare, and only their keys are
    shuffled for them."""
    def keyed(lang: str, texts: list[str]) -> Iterator[pd.DataFrame]:
        for _, _, n, keys in border(lang, texts, *shared.value):
            yield pd.DataFrame({"key": (keys >> np.uint64(64 - KEY_BITS)).view(np.int64), "n": n})

    return per_slice(rows, keyed, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def count_phrases(rows: DataFrame, shared: Broadcast) -> DataFrame:
    """``lang, phrase, words, n`` over all rows, for phrases in the border that have a crowded key.

    ``shared`` holds the proposals now and before, and the crowded keys, None for all keys.  Without proposals before, an
    empty phrase has the language's number of words."""
    def counted(lang: str, texts: list[str]) -> Iterator[pd.DataFrame]:
        now, before, crowded = shared.value
        for words, parts, n, keys in border(lang, texts, now, before):
            if len(parts) == 1:
                yield pd.DataFrame({"lang": [lang], "phrase": [""], "words": [0], "n": [int(n.sum())]})
            kept = slice(None) if crowded is None else crowded.holds(keys >> np.uint64(64 - KEY_BITS))
            columns = [[words[i] for i in part[kept].tolist()] for part in parts]
            phrases = [b" ".join(phrase).decode() for phrase in zip(*columns)]
            yield pd.DataFrame({"lang": np.full(len(phrases), lang, object), "phrase": np.array(phrases, object),
                                "words": len(parts), "n": n[kept]})

    return per_slice(rows, counted, COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def merged(tables: DataFrame, start: list[Proposals]) -> list[Proposals]:
    """The tables ``start`` and, in addition, those in the rows (bits) of ``tables``, joined in a tree."""
    def add(bits: np.ndarray | None, more: np.ndarray | None) -> np.ndarray | None:
        return bits if more is None else more if bits is None else bits | more

    bits = tables.rdd.treeAggregate(None, lambda bits, row: add(bits, np.frombuffer(row.bits, np.uint8)), add, 4)
    return [Proposals(part) for part in np.split(add(np.concatenate([table.bits for table in start]), bits), len(start))]


def with_keys(keys: DataFrame) -> Proposals:
    """A table that holds every ``key``."""
    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = Proposals()
        for batch in batches:
            table.add(batch["key"].to_numpy().view(np.uint64))
        yield pd.DataFrame({"bits": [table.bits.tobytes()]})
    return merged(keys.select("key").mapInPandas(fill, "bits binary"), [Proposals()])[0]


def with_proposals(now: list[Proposals], phrases: DataFrame) -> list[Proposals]:
    """The tables ``now`` and, in addition, the given words and pairs."""
    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = [Proposals(), Proposals()]
        for batch in batches:
            for lang, some in batch.groupby("lang"):
                tables[0].add(word_keys(lang, [w.encode() for w in some["phrase"][some["words"] == 1]]))
                pairs = [p.encode().split(b" ") for p in some["phrase"][some["words"] == 2]]
                tables[1].add(pair_keys(*(word_keys(lang, [pair[i] for pair in pairs]) for i in (0, 1))))
        yield pd.DataFrame({"bits": [np.concatenate([t.bits for t in tables]).tobytes()]})

    parts = phrases.where("words in (1, 2)").select("lang", "phrase", "words")
    return merged(parts.mapInPandas(fill, "bits binary"), now)


def propose(sample: DataFrame) -> list[Proposals]:
    """Words and pairs that occur ``SAMPLED`` times in the sample."""
    with sent(sample, [None], None) as shared:
        crowded = with_keys(crowded_keys(sample, shared, SAMPLED))
    with sent(sample, [None], None, crowded) as shared:
        return with_proposals([Proposals(), Proposals()], count_phrases(sample, shared).where(F.col("n") >= SAMPLED))


def frequent_phrases(docs: DataFrame, *, least: int = 10, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``lang, phrase, words, n``: every phrase of one to three words that occurs ``least`` times in a language.

    All occurrences count, overlapping ones too; phrases do not run over punctuation or line ends.
    Latin letters A to Z are lower-cased.  An empty phrase of no words has the language's number of
    words.  A null language is ``und``; null and empty texts have no words; repeated rows count each
    time; other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    now, before, found = propose(rows.sample(SHARE, seed=11)), None, []
    while True:
        # the first border holds nearly all rare phrases, later ones only few phrases
        crowded = None
        if before is None:
            with sent(rows, now, before) as shared:
                crowded = with_keys(crowded_keys(rows, shared, least))
        with sent(rows, now, before, crowded) as shared:
            found.append(cut(count_phrases(rows, shared).where((F.col("n") >= least) | (F.col("words") == 0))))
        wider = with_proposals(now, found[-1])
        if all((a.bits == b.bits).all() for a, b in zip(now, wider)):
            break
        now, before = wider, now
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result


def collocations(phrases: DataFrame, *, covered: int = 50, most: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the firmest phrases of each language.

    ``phrases`` come from ``frequent_phrases``.  The score compares a phrase's occurrences ``a`` with
    those of its two parts, ``l`` and ``r``, at the cut where it is lowest: ``a * a / (l * r)`` in
    millionths, rounded down.  Phrases inside a longer one that has at least ``covered`` percent of
    their occurrences are left out; each language keeps its first ``most``.
    """
    word = F.split("phrase", " ")
    own = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    def part(name: str, start: int, length) -> F.Column:
        return F.struct(F.lit(name).alias("role"), F.array_join(F.slice(word, start, length), " ").alias("part"))

    pair = F.array(part("l1", 1, 1), part("r1", 2, F.col("words") - 1))
    parts = F.when(F.col("words") == 2, pair).otherwise(F.concat(pair, F.array(part("l2", 1, 2), part("r2", 3, 1))))
    # a common word is part of many phrases, so its row is repeated and they are dealt out; the far more numerous pairs
    # are each part of few phrases
    deal = F.when(F.contains("part", F.lit(" ")), 0).otherwise(F.pmod(F.hash("phrase"), F.lit(SPREAD)))
    asked = own.select("*", F.explode(parts).alias("p")).select("lang", "phrase", "a", "p.*").withColumn("deal", deal)
    deals = F.sequence(F.lit(0), F.when(F.col("words") == 1, SPREAD - 1).otherwise(0))
    known = phrases.where("words in (1, 2)").select("lang", F.col("phrase").alias("part"), "n",
                                                    F.explode(deals).alias("deal"))
    roles = [F.max(F.when(F.col("role") == role, F.col("n"))).alias(role) for role in ("l1", "r1", "l2", "r2")]
    scored = asked.join(known, ["lang", "part", "deal"]).groupBy("lang", "phrase", "a").agg(*roles)
    whole = [f"cast({c} as decimal(16, 0))" for c in ("a", "l1", "r1", "l2", "r2")]
    score = "{0} * {0} * 1000000 div ({1} * {2})"
    scored = (scored.withColumn("s1", F.expr(score.format(whole[0], *whole[1:3])))
              .withColumn("s2", F.expr(score.format(whole[0], *whole[3:])))
              .withColumn("second", F.coalesce(F.col("s2") < F.col("s1"), F.lit(False))))
    scored = scored.select("lang", "phrase", "a", *[F.when(F.col("second"), F.col(f"{c}2")).otherwise(F.col(f"{c}1"))
                                                    .alias(name) for c, name in (("l", "l"), ("r", "r"), ("s", "score"))])

    inner = F.array(*[F.array_join(F.slice(word, start, 2), " ") for start in (1, 2)])
    longer = (own.where("words = 3").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True))))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    deal = F.pmod(F.hash("phrase"), F.lit(SPREAD))
    first = (kept.withColumn("deal", deal)
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "deal").orderBy(*order)))
             .where(F.col("rank") <= most)
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
             .where(F.col("rank") <= most))
    totals = phrases.where("words = 0").select("lang", "n")
    return first.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                             "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The firmest phrases of the documents in each language."""
    return collocations(frequent_phrases(read_table(spark, root, "documents")))
