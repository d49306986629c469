"""How the tokens of two vocabularies correspond, from where they end in the same texts.

Two tokens are linked where they end at the same byte.  The shorter one's bytes then end the
longer one's, so the vocabularies alone bound the pairs that can be linked, however large the
corpus is.  A minimal perfect hash numbers these pairs.  A first pass over the texts counts links
in vectors indexed by it, which are summed in a tree; a second pass aligns the texts again and
looks the counts up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from featureworks.llm.byte_pairs import PieceTable, vocabulary
from featureworks.llm.packing import LONG_SPACE
from featureworks.llm.remembered import Remembered
from featureworks.llm.tokens import encoding, read_ranks
from featureworks.sources.tables import read_table

RESULT = ("id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups string")
#: Where a space follows another character, unless it ends the text: no piece stands for an empty word.
WORD_END = re.compile(r"(?<=\S)(?= )(?! \Z)")
#: Levels of the tree that sums the count vectors.
DEPTH = 4


class PairIndex:
    """A minimal perfect hash: each of ``n`` known keys has its own number from 0 to ``n - 1``.

    Keys that meet no other key in a table of twice their number get the next numbers; those that
    do go on to the next table.  The keys are kept by number, so unknown keys are told apart.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = np.zeros(len(keys), np.uint64)
        self.tables: list[np.ndarray] = []
        placed, left = 0, np.unique(keys.astype(np.uint64))
        while len(left):
            table = np.full(1 << (2 * len(left) - 1).bit_length(), -1, np.int32)
            slots = self.slots(left, len(self.tables), len(table))
            alone = np.bincount(slots, minlength=len(table))[slots] == 1
            numbers = np.arange(placed, placed + int(alone.sum()))
            table[slots[alone]] = numbers
            self.keys[numbers] = left[alone]
            self.tables.append(table)
            placed, left = placed + len(numbers), left[~alone]

    @staticmethod
    def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(level * 0x632BE59BD9B4E019 & (1 << 64) - 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        return (mixed >> np.uint64(65 - size.bit_length())).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for unknown ones."""
        found = np.full(len(keys), -1, np.int64)
        ask = np.arange(len(keys))
        for level, table in enumerate(self.tables):
            number = table[self.slots(keys[ask], level, len(table))]
            own = (number >= 0) & (self.keys[number] == keys[ask])
            found[ask[own]] = number[own]
            ask = ask[number < 0]
        return found


class Aligner:
    """Both vocabularies, their token bytes, and the index of the pairs that can be linked."""

    def __init__(self, a_path: str, b_path: str):
        ranks = read_ranks(a_path)
        self.a_path, self.encode_a = a_path, encoding(a_path).encode_ordinary
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_bytes[rank] = token
        self.pieces = SentencePieceProcessor(model_file=b_path)
        self.b_bytes = [b"" if self.pieces.is_control(i) or self.pieces.is_unknown(i)
                        else bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i)
                        else self.pieces.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(self.pieces.get_piece_size())]
        if any(re.search(rb"[^ ] ", token) for token in self.b_bytes):
            raise ValueError(f"{b_path} has pieces that hold a space behind other characters")
        self.a_size, self.b_size = (np.array([len(t) for t in own]) for own in (self.a_bytes, self.b_bytes))
        self.index = PairIndex(self.linkable())
        # each token's id with the character that follows it inside a group and at its end
        self.written = [f"{i}{end}" for i in range(len(self.a_bytes)) for end in ",|"]
        self.written += [f"{i}{end}" for i in range(len(self.b_bytes)) for end in ",;"]
        self.words = Remembered(self.align_words, most=1 << 19)

    def linkable(self) -> np.ndarray:
        """Keys of all pairs of which one token's bytes end the other's."""
        by_bytes: dict[bytes, list[int]] = {}
        for number, token in enumerate(self.b_bytes):
            if token:
                by_bytes.setdefault(token, []).append(number)
        of_a = {token: number for number, token in enumerate(self.a_bytes) if token}
        pairs = {(a, b) for token, a in of_a.items() for at in range(len(token)) for b in by_bytes.get(token[at:], ())}
        pairs |= {(of_a[token[at:]], b) for token, own in by_bytes.items() for at in range(len(token))
                  if token[at:] in of_a for b in own}
        return self.key(*np.array(sorted(pairs), np.uint64).reshape(-1, 2).T)

    @staticmethod
    def key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, str] | None]:
        """Numbers of tokens, numbers of the linked pairs, and groups of a space and each text.

        None for empty texts and those whose bytes a vocabulary does not keep.  Both vocabularies
        end a token where a space follows another character, so words that return are remembered.
        """
        spaced = [WORD_END.split(" " + text) if text else [] for text in texts]
        for own in self.words.all_of(spaced):
            if not own or None in own:
                yield None
                continue
            n_a, n_b, numbers, groups = zip(*own)
            yield sum(n_a), sum(n_b), np.frombuffer(b"".join(numbers), np.int32), ";".join(groups)

    def align_words(self, words: list[str]) -> Iterator[tuple[int, int, bytes, str] | None]:
        """As ``align``, for stretches that start with a space."""
        a = [PieceTable(vocabulary(self.a_path)).ids([word])[0].tolist() if LONG_SPACE.search(word)
             else self.encode_a(word) for word in words]
        b = self.pieces.encode([word[1:] for word in words], num_threads=1)
        kept = self.same_bytes(words, a, b)
        a_stops, b_stops = (np.cumsum([len(own) if k else 0 for own, k in zip(ids, kept)]).tolist() for ids in (a, b))
        a, b = (np.array([i for own, k in zip(ids, kept) if k for i in own], np.int64) for ids in (a, b))
        a_last, b_last, numbers = self.links(a, b)
        stops = np.searchsorted(a_last, a_stops).tolist()
        written = self.written_groups(a, b, a_last, b_last)
        numbers = numbers.astype(np.int32).tobytes()
        a_start = b_start = start = 0
        for k, a_stop, b_stop, stop in zip(kept, a_stops, b_stops, stops):
            yield (a_stop - a_start, b_stop - b_start, numbers[4 * start:4 * stop],
                   "".join(written[a_start + b_start:a_stop + b_stop])[:-1]) if k else None
            a_start, b_start, start = a_stop, b_stop, stop

    def same_bytes(self, words: list[str], a: list[list[int]], b: list[list[int]]) -> list[bool]:
        """Whether the tokens of both vocabularies hold exactly the bytes of each word."""
        def joined(tokens: list[bytes], ids: list[list[int]]) -> bytes:
            return b"\n\n".join([b"".join(map(tokens.__getitem__, own)) for own in ids])

        raw = [word.encode() for word in words]
        every = b"\n\n".join(raw)
        if joined(self.a_bytes, a) == every and joined(self.b_bytes, b) == every:
            return [True] * len(words)
        return [joined(self.a_bytes, [own_a]) == own == joined(self.b_bytes, [own_b])
                for own, own_a, own_b in zip(raw, a, b)]

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of the linked tokens in both lists, and the numbers of their pairs."""
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        at = np.searchsorted(b_ends, a_ends)
        linked = np.flatnonzero(b_ends[at] == a_ends)
        at = at[linked]
        numbers = self.index.numbers(self.key(a[linked], b[at]))
        if (numbers < 0).any():
            raise ValueError("linked tokens do not end alike")
        return linked, at, numbers

    def written_groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> list[str]:
        """Ids of both lists, group by group, each with the character that follows it."""
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[a_last] = ends_b[b_last] = 1
        codes = np.empty(len(a) + len(b), np.int64)
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        codes[np.arange(len(a)) + np.append(0, b_last + 1)[group_a]] = 2 * a + ends_a
        codes[np.arange(len(b)) + (a_last + 1)[group_b]] = 2 * (b + len(self.a_bytes)) + ends_b
        return [*map(self.written.__getitem__, codes.tolist())]


@cache
def aligner(a_path: str, b_path: str) -> Aligner:
    """One aligner per pair of files and Python process."""
    return Aligner(a_path, b_path)


def count_links(docs: DataFrame, a_path: str, b_path: str) -> np.ndarray:
    """Links of each pair over all texts in the column ``text``, by the pair's number."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = aligner(a_path, b_path)
        total = np.zeros(len(both.index.keys), np.int64)
        for batch in batches:
            for at in range(0, len(batch), 200):
                numbers = [found[2] for found in both.align(batch["text"].iloc[at:at + 200].tolist()) if found]
                if numbers:
                    total += np.bincount(np.concatenate(numbers), minlength=len(total))
        yield pd.DataFrame({"counts": [total.tobytes()]})

    def add(total: np.ndarray | None, more: np.ndarray | None) -> np.ndarray | None:
        return total if more is None else more if total is None else total + more

    vectors = docs.select("text").mapInPandas(count, "counts binary").rdd
    total = vectors.treeAggregate(None, lambda total, row: add(total, np.frombuffer(row.counts, np.int64)), add, DEPTH)
    return np.zeros(len(aligner(a_path, b_path).index.keys), np.int64) if total is None else total


def align_tokens(docs: DataFrame, a_path: str, b_path: str, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """How two vocabularies cut each text, one row per row of ``docs``.

    ``a_path`` is a file of byte-level ranks, ``b_path`` a model of word pieces that puts a space
    before the text.  ``n_a`` and ``n_b`` count tokens, ``groups`` lists the ids of both between their
    common ends, ``n_links`` counts tokens that end together, ``count_sum`` adds up how often the
    linked pairs are linked in all texts, and ``n_best`` counts links to which no other first token
    is preferred there for the second.  Null and empty texts, and those whose bytes a vocabulary does
    not keep, have no tokens, zeros and an empty ``groups``.  Repeated rows count each time; null ids
    stay; other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counts = count_links(rows, a_path, b_path)
    # as many numbers as the vocabularies allow pairs, whatever the size of the corpus
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, counts = aligner(a_path, b_path), shared.value
        second = (both.index.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        best = np.zeros(len(both.b_bytes), np.int64)
        np.maximum.at(best, second, counts)
        is_best = counts == best[second]
        for batch in batches:
            for start in range(0, len(batch), 200):
                some = batch.iloc[start:start + 200]
                found = []
                for own in both.align(some["text"].tolist()):
                    n_a, n_b, numbers, groups = own or (0, 0, np.zeros(0, np.int32), "")
                    found.append((n_a, n_b, len(numbers), len(numbers), int(is_best[numbers].sum()),
                                  int(counts[numbers].sum()), groups))
                result = pd.DataFrame(found, columns=["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                                      "groups"])
                result.insert(0, "id", some["id"].astype("Int64").to_numpy())
                yield result

    return rows.mapInPandas(align, RESULT)


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of every document by a byte-level and a word-piece vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                           os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return (aligned.withColumn("groups_sha256", digest).drop("groups").withColumnRenamed("id", "doc_id"))
