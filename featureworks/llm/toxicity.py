"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist per document.  Words and word beginnings that stand in many different contexts of
toxic documents, and hardly in clean ones, label the tokens; the field learns from those tokens
how far each sign counts and how tags follow each other.  A document's score is its strongest
token marginal; tokens likelier toxic than not give the offending spans.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.chain import Chain, fit_chain
from featureworks.sources.tables import read_table

#: Labelled documents of each class to learn from, and signs kept.
SAMPLE, SIGNS = 2000, 20000
#: Log-likelihood ratio from which a sign counts; words in a training stretch; words remembered.
EVIDENCE, STRETCH, REMEMBERED = 24.0, 32, 1 << 18
WORD = re.compile(r"[^\W\d_]+")


def signs_of(word: str) -> tuple[str, ...]:
    """The word itself and its beginnings of four to six letters."""
    return (f"{word} ", *(word[:n] for n in (4, 5, 6) if len(word) >= n))


def find_signs(texts: list[str], toxic: list[int]) -> dict[str, int]:
    """Signs of toxic texts, numbered from 1.

    A sign's weight is the number of different words before it, so text that was copied many
    times counts once.
    """
    seen: tuple[dict, dict] = (defaultdict(set), defaultdict(set))
    for text, label in zip(texts, toxic):
        before = ""
        for word in WORD.findall(text.lower()):
            for sign in signs_of(word):
                seen[label][sign].add(before)
            before = word
    clean, bad = (sum(map(len, side.values())) for side in seen)
    share = bad / max(1, bad + clean)
    found = []
    for sign, contexts in seen[1].items():
        a, b = len(contexts), len(seen[0].get(sign, ()))
        if a > 4 * (a + b) * share or b == 0:
            gain = 2 * (a * np.log(a / ((a + b) * share))
                        + (b * np.log(b / ((a + b) * (1 - share))) if b else 0))
            if gain >= EVIDENCE and a >= 9 * b:
                found.append((-gain, sign))
    return {sign: i + 1 for i, (_, sign) in enumerate(sorted(found)[:SIGNS])}


def features_of(word: str, signs: dict[str, int]) -> list[int]:
    """Sign numbers of a word, 0 where there is none, always four."""
    found = [signs.get(sign, 0) for sign in signs_of(word)]
    return found + [0] * (4 - len(found))


class ToxicTagger:
    """Signs and the fitted field."""

    def __init__(self, texts: list[str], toxic: list[int]):
        self.signs = find_signs(texts, toxic)
        rows, labels, lengths = [], [], []
        for number, (text, label) in enumerate(zip(texts, toxic)):
            words = WORD.findall(text.lower())
            for at in range(0, len(words), STRETCH):
                part = [features_of(w, self.signs) for w in words[at:at + STRETCH]]
                hits = [int(any(f)) for f in part]
                if any(hits) or (number + at // STRETCH) % 16 == 0:
                    rows += part
                    labels += [hit * label for hit in hits]
                    lengths.append(len(part))
        self.chain: Chain = fit_chain(np.array(rows, np.int64).reshape(-1, 4),
                                      np.array(labels, np.int64), np.array(lengths, np.int64),
                                      len(self.signs) + 1, 2)
        self.known: dict[str, int] = {}

    def tag(self, texts: list[str]) -> list[tuple[float, list[tuple[int, int]]]]:
        """Each text's score and the offsets of its toxic spans in code points."""
        words = [WORD.findall(text.lower()) for text in texts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, set().union(*words)
        rows, self_rows = np.array([features_of(w, self.signs) for w in new], np.int64).reshape(-1, 4), {}
        for word, score in zip(new, self.chain.scores(rows).tolist()):
            self_rows[word] = tuple(score)
        self.known.update(self_rows)
        lengths = np.array([len(own) for own in words], np.int64)
        scores = np.array([self.known[w] for own in words for w in own]).reshape(-1, 2)
        chance = self.chain.marginals(scores, lengths)[0][:, 1]
        found = []
        for text, end, length in zip(texts, np.cumsum(lengths), lengths):
            own = chance[end - length:end]
            spans = []
            if (own >= 0.5).any():
                places = [m.span() for m in WORD.finditer(text.lower())]
                spans = [places[i] for i in np.flatnonzero(own >= 0.5)]
            found.append((float(own.max(initial=self.base)), spans))
        return found

    @property
    def base(self) -> float:
        """The score of a text without words: that of one word without signs."""
        return float(self.chain.marginals(self.chain.scores(np.zeros((1, 4), np.int64)),
                                          np.ones(1, np.int64))[0][0, 1])


def train_tagger(docs: DataFrame, labels: DataFrame, *, sample: int = SAMPLE) -> ToxicTagger:
    """A tagger fitted on at most ``sample`` toxic and ``sample`` clean documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.  Rows with nulls
    teach nothing; without toxic or clean examples no word has a sign and all scores are equal.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
              for kind in (0, 1)]
    rows = (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(picked[0].union(picked[1])), "doc_id")
            .select("text", "toxic").toPandas())
    return ToxicTagger(rows["text"].tolist(), rows["toxic"].tolist())


def score_toxicity(docs: DataFrame, tagger: ToxicTagger, *, text_col: str = "text",
                   result: str = "toxicity") -> DataFrame:
    """``docs`` with the struct column ``result``: ``score`` (0 to 1) and toxic ``spans``.

    Whole texts are read.  Null and empty texts score like a harmless word.  A column that already
    has the name ``result`` is replaced; an empty table stays empty.
    """
    @F.pandas_udf("score double, spans array<struct<start:int,end:int>>")
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for at in range(0, len(texts), 500):
                found += tagger.tag([t or "" for t in texts.iloc[at:at + 500]])
            yield pd.DataFrame({"score": [s for s, _ in found],
                                "spans": [[{"start": a, "end": b} for a, b in p] for _, p in found]})
    return docs.withColumn(result, tag(F.col(text_col)))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; a fifth of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out)
    return (score_toxicity(docs, train_tagger(docs, labels))
            .select("doc_id", held_out.alias("held_out"), F.col("toxicity.score").alias("score"),
                    (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                    F.col("toxicity.spans").alias("spans")))
