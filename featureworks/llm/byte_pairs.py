"""Byte-level BPE encoding and decoding in numpy matrices.

A text is split by a pattern; the distinct pieces of a batch are laid out as rows of padded
matrices, one matrix per range of lengths.  In each round every row merges its leftmost pair of
minimum rank; ranks come from a hash table over pairs of ids, and merged rows are compacted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.tokens import SPLIT, read_ranks
from featureworks.sources.tables import read_table

NONE = np.int32(np.iinfo(np.int32).max)
#: Rows of over this many bytes are merged one at a time; code points split and distinct pieces
#: remembered at once.
WIDE, SLICE, REMEMBERED = 64, 1 << 20, 1 << 17


class Vocabulary:
    """Tokens by id and a hash table from pairs of ids to the rank of their merge."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        size = max(ranks.values()) + 1
        self.length = np.zeros(size, np.int64)
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
            self.length[rank] = len(token)
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        pairs = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, merged = np.array(pairs, np.int64).T
        self.bits = int(len(pairs)).bit_length() + 2
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        keys = left << 32 | right
        slots = self.slot(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = merged[placed]
            keys, merged = keys[~placed], merged[~placed]
            slots = (slots[~placed] + 1) & (len(self.keys) - 1)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, ``NONE`` where it does not merge."""
        keys = left.astype(np.int64) << 32 | right
        slots = self.slot(keys)
        found = np.where(self.keys[slots] == keys, self.values[slots], NONE)
        ask = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1) & (keys >= 0))
        while len(ask):
            slots[ask] = (slots[ask] + 1) & (len(self.keys) - 1)
            here = self.keys[slots[ask]]
            hit = here == keys[ask]
            found[ask[hit]] = self.values[slots[ask[hit]]]
            ask = ask[~hit & (here != -1)]
        return found

    def merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Encode the rows of a matrix of ids padded with -1 at the end."""
        done = np.full_like(ids, -1)
        rows = np.arange(len(ids))
        ranks = self.rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            every = np.arange(len(rows))
            best = ranks[every, at] if ranks.shape[1] else np.full(len(rows), NONE)
            over = best == NONE
            done[rows[over], :ids.shape[1]] = ids[over]
            rows, ids, ranks, at, best = rows[~over], ids[~over], ranks[~over], at[~over], best[~over]
            if not len(rows):
                break
            every = np.arange(len(rows))
            ids[every, at] = best
            kept = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, kept + (kept > at[:, None]), axis=1)
            ranks = np.take_along_axis(ranks, kept[:-1] + (kept[:-1] >= at[:, None]), axis=1)
            before, after = at > 0, at < ranks.shape[1]
            ranks[every[before], at[before] - 1] = self.rank(ids[every[before], at[before] - 1],
                                                             best[before])
            ranks[every[after], at[after]] = self.rank(best[after], ids[every[after], at[after] + 1])
        return done

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Encode one long row.

        The leftmost minimum-rank pairs of the next rounds are mostly the other places of the same
        pair.  One round merges all those, unless this would pass over a pair of lower rank.
        """
        ranks = self.rank(ids[:-1], ids[1:])
        while len(ranks) and (best := ranks.min()) != NONE:
            at = np.flatnonzero(ranks == best)
            run = np.concatenate(([0], np.flatnonzero(np.diff(at) > 1) + 1))
            first = np.repeat(at[run], np.diff(np.append(run, len(at))))
            at = at[(at - first) % 2 == 0]
            following = ids[np.minimum(at + 2, len(ids) - 1)]
            if len(at) > 1 and self.rank(np.full(len(at), best), following).min() < best:
                at = at[:1]
            merged, again = self.merge_at(ids, ranks, at, best)
            if len(at) > 1 and again.min(initial=NONE) < best:
                merged, again = self.merge_at(ids, ranks, at[:1], best)
            ids, ranks = merged, again
        return ids

    def merge_at(self, ids: np.ndarray, ranks: np.ndarray, at: np.ndarray, best: np.int32
                 ) -> tuple[np.ndarray, np.ndarray]:
        """The row and its ranks after merging the pairs that start at ``at``."""
        ids = ids.copy()
        ids[at] = best
        ids, ranks = np.delete(ids, at + 1), np.delete(ranks, at)
        at = at - np.arange(len(at))
        near = np.concatenate((at - 1, at))
        near = near[(near >= 0) & (near < len(ids) - 1)]
        ranks[near] = self.rank(ids[near], ids[near + 1])
        return ids, ranks

    def encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as 32-bit integers."""
        raw = [p.encode() for p in pieces]
        lengths = np.array([len(r) for r in raw], np.int64)
        found = [b""] * len(raw)
        low = 0
        for high in (4, 6, 8, 10, 12, 14, 16, 20, 24, 32, WIDE):
            rows = np.flatnonzero((lengths > low) & (lengths <= high))
            low = high
            if len(rows):
                padded = np.frombuffer(b"".join([raw[i].ljust(high, b"\0") for i in rows.tolist()]),
                                       np.uint8).reshape(-1, high)
                ids = self.single[padded]
                ids[np.arange(high) >= lengths[rows, None]] = -1
                merged = self.merge_rows(ids)
                ends = np.cumsum((merged >= 0).sum(axis=1) * 4).tolist()
                flat, start = merged[merged >= 0].tobytes(), 0
                for i, end in zip(rows.tolist(), ends):
                    found[i], start = flat[start:end], end
        for i in np.flatnonzero(lengths > WIDE).tolist():
            found[i] = self.merge_long(self.single[np.frombuffer(raw[i], np.uint8)]).tobytes()
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        lengths = self.length[ids]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.start[ids] - (ends - lengths), lengths)
        return self.bytes[shift + np.arange(len(shift))].tobytes()


@cache
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary per file and Python process."""
    return Vocabulary(path)


class PieceTable:
    """Ids of the pieces met so far; it starts anew when ``REMEMBERED`` pieces are exceeded."""

    def __init__(self, words: Vocabulary):
        self.words, self.known = words, {}
        self.split = regex.compile(SPLIT).findall

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        pieces = [self.split(text) for text in texts]
        every = set().union(*pieces)
        new = list(every.difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(every)
        self.known.update(zip(new, self.words.encode(new)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32)
                for own in pieces]


def slices(texts: pd.Series) -> Iterator[slice]:
    """Ranges of rows that hold about ``SLICE`` code points together."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= SLICE or end == len(texts):
            yield slice(start, end)
            start, size = end, 0


def encode_documents(docs: DataFrame, path: str, *, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id, ids, decoded``, one row per row of ``docs``.

    ``ids`` are those of the whole text by the file ``path``, ``decoded`` the bytes they decode to.
    Null and empty texts have no ids.  Repeated rows and null ids stay; other columns are ignored.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = vocabulary(path)
        table = PieceTable(words)
        for batch in batches:
            for rows in slices(batch["text"]):
                some = batch.iloc[rows]
                ids = table.ids([text or "" for text in some["text"]])
                yield pd.DataFrame({"id": some["id"].astype("Int64"), "ids": pd.Series(ids, some.index, dtype=object),
                                    "decoded": pd.Series(map(words.decode, ids), some.index, dtype=object)})

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(encode, "id long, ids array<int>, decoded binary"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number and digest of its ids, and the digest of the bytes decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return (encode_documents(read_table(spark, root, "documents"), path)
            .select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
