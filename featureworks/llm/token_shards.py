"""Token ids of a corpus in grammar-compressed shards that decode from any position.

Documents are written in the order of their ids.  Each shard replaces frequent pairs of
neighbouring symbols by new symbols, round after round, and stores the pairs as rules together
with the number of ids that each new symbol stands for.  A reader finds a position by those
numbers and expands only the symbols around it.

A set of shards is a Parquet folder with one row per shard, so that it can lie in any store that
Spark writes to, and so that lost tasks leave nothing behind:

======== ==================================================================================
part     position of the shard's partition in the corpus
start    ids before the shard within its partition
base     symbols from here on are rules, rule ``r`` being symbol ``base + r``
rules    two symbols per rule, little-endian unsigned 32-bit integers
lengths  ids that each rule stands for, little-endian unsigned 32-bit integers
symbols  the compressed ids, little-endian unsigned 32-bit integers
ids      document ids
ends     where each document ends, in ids from the start of the shard
======== ==================================================================================
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from struct import pack

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from featureworks.sources.tables import read_table, scratch_dir

SHARD = ("part int, start long, base long, rules binary, lengths binary, symbols binary, "
         "ids array<long>, ends array<long>")
#: Ids in a shard, occurrences that make a pair frequent, and text bytes in a partition.
SHARD_IDS, FREQUENT, PART_BYTES = 1 << 18, 16, 16 << 20


def chosen_pairs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, keys and table slots of the pairs to replace next; no two share a symbol.

    Pairs are counted by slot, so rarely too high, never too low.  Of overlapping pairs the more
    frequent one wins; in a stretch of equally frequent ones it is every second, from the left.
    """
    slots = ids[:-1] * np.uint32(0x9E3779B1)
    slots += ids[1:] * np.uint32(0x85EBCA77)
    slots = (slots >> np.uint32(32 - slot_bits(ids))).astype(np.int64)
    uses = np.bincount(slots).astype(np.int32)
    uses[uses < FREQUENT] = 0
    counts = uses[slots]
    first = np.append(0, np.flatnonzero(counts[1:] != counts[:-1]) + 1)
    level = np.concatenate(([0], counts[first], [0]))
    peak = (level[1:-1] > level[:-2]) & (level[1:-1] > level[2:])
    some = (np.diff(first, append=len(counts))[peak] + 1) // 2
    at = np.repeat(first[peak] - 2 * (np.cumsum(some) - some), some) + 2 * np.arange(some.sum())
    return at, ids[at].astype(np.uint64) << np.uint64(32) | ids[at + 1], slots[at]


def slot_bits(ids: np.ndarray) -> int:
    return max(10, (len(ids) - 1).bit_length())


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """``base, rules, lengths, symbols`` of the ids, as the shards store them."""
    symbols = ids.astype(np.uint32)
    base = int(symbols.max(initial=0)) + 1
    rules, lengths = [np.zeros((0, 2), np.uint32)], np.zeros(0, np.uint32)
    while len(symbols) > 1:
        at, keys, slots = chosen_pairs(symbols)
        # one pair per slot; others that share it wait for their turn
        pairs = np.zeros(1 << slot_bits(symbols), np.uint64)
        pairs[slots] = keys
        own = pairs[slots] == keys
        at, slots = at[own], slots[own]
        uses = np.bincount(slots, minlength=len(pairs))
        frequent = np.flatnonzero(uses >= FREQUENT)
        if not len(frequent):
            break
        kept = uses[slots] >= FREQUENT
        at, slots, pairs = at[kept], slots[kept], pairs[frequent]
        uses[frequent] = base + len(lengths) + np.arange(len(frequent))
        new = np.stack((pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)), axis=1).astype(np.uint32)
        symbols[at] = uses[slots].astype(np.uint32)
        symbols = np.delete(symbols, at + 1)
        lengths = np.append(lengths, symbol_lengths(new, base, lengths).sum(axis=1, dtype=np.uint32))
        rules.append(new)
    return base, np.concatenate(rules), lengths, symbols


def symbol_lengths(symbols: np.ndarray, base: int, lengths: np.ndarray) -> np.ndarray:
    """The number of ids that each symbol stands for."""
    found = np.ones(symbols.shape, np.int64)
    rule = symbols >= base
    found[rule] = lengths[symbols[rule] - base]
    return found


def decode(base: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray,
           start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a shard; only symbols that reach into this range are expanded."""
    ends = np.cumsum(symbol_lengths(symbols, base, lengths))
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
    before = int(ends[low - 1]) if low else 0
    some = symbols[low:high]
    rule = some >= base
    # the rules in use are expanded once, behind the symbols themselves, and copied to where they stand
    used = np.zeros(len(rules), bool)
    used[some[rule] - base] = True
    used = np.flatnonzero(used)
    source = np.concatenate((some, expanded(base, rules, (base + used).astype(np.uint32))))
    starts = np.zeros(len(rules), np.int64)
    starts[used] = len(some) + np.cumsum(lengths[used], dtype=np.int64) - lengths[used]
    at = np.arange(len(some))
    at[rule] = starts[some[rule] - base]
    sizes = symbol_lengths(some, base, lengths)
    at -= np.cumsum(sizes) - sizes
    whole = np.repeat(at, sizes)
    whole += np.arange(len(whole))
    return source[whole[start - before:end - before]]


def expanded(base: int, rules: np.ndarray, some: np.ndarray) -> np.ndarray:
    """The ids that the symbols stand for."""
    while (rule := some >= base).any():
        at = np.cumsum(1 + rule) - 1 - rule
        wider = np.empty(len(some) + int(rule.sum()), np.uint32)
        wider[at] = some
        pairs = rules[some[rule] - base]
        wider[at[rule]], wider[at[rule] + 1] = pairs[:, 0], pairs[:, 1]
        some = wider
    return some


def write_shards(docs: DataFrame, path: str, encode: Callable[[list[str]], list[np.ndarray]], end_id: int, *,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every text to a new folder ``path``, in ascending order of document ids.

    ``encode`` turns a list of texts into their ids; each document then ends with ``end_id``.  Null
    and empty texts are that id alone.  Null document ids come first; rows with equal ids follow
    each other in the order of their texts.  An empty table gives a folder without shards; other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(size // PART_BYTES, docs.sparkSession.sparkContext.defaultParallelism)
    ordered = (rows.repartitionByRange(int(parts), "id").sortWithinPartitions("id", "text")
               .withColumn("part", F.spark_partition_id()))

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start, names, waiting, held, part = 0, [], [], 0, 0

        def shard() -> pd.DataFrame:
            base, rules, lengths, symbols = compress(np.concatenate(waiting))
            row = {"part": part, "start": start, "base": base, "rules": rules.astype("<u4").tobytes(),
                   "lengths": lengths.astype("<u4").tobytes(), "symbols": symbols.astype("<u4").tobytes(),
                   "ids": names, "ends": np.cumsum([len(w) for w in waiting])}
            return pd.DataFrame([row])

        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else part
            for at in range(0, len(batch), 200):
                some = batch.iloc[at:at + 200]
                for name, ids in zip(some["id"], encode(some["text"].tolist())):
                    names.append(None if pd.isna(name) else int(name))
                    waiting.append(np.append(ids, end_id).astype(np.uint32))
                    held += len(waiting[-1])
                    if held >= SHARD_IDS:
                        yield shard()
                        start, names, waiting, held = start + held, [], [], 0
        if waiting:
            yield shard()

    ordered.mapInPandas(shards, SHARD).write.parquet(path)


def read_shards(spark: SparkSession, path: str, *, wanted: list[int] | None = None) -> DataFrame:
    """``id, start, ids`` of every document in the folder ``path``, or of those ``wanted``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit
    integers.  Wanted documents are decoded from their own positions, without the rest of their
    shards; shards that hold none of them are skipped.
    """
    shards = spark.read.parquet(path)
    # one row per partition of the writing job
    totals = shards.groupBy("part").agg(F.max(F.col("start") + F.element_at("ends", -1)).alias("size"))
    ahead = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("ahead"))
    if wanted is not None:
        shards = shards.where(F.arrays_overlap("ids", F.lit(wanted).cast("array<long>")))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        only = None if wanted is None else set(wanted)
        for batch in batches:
            for row in batch.itertuples(index=False):
                rules, lengths, symbols = (np.frombuffer(b, "<u4") for b in (row.rules, row.lengths, row.symbols))
                stored = row.base, rules.reshape(-1, 2), lengths, symbols
                ends = np.asarray(row.ends)
                starts = np.append(0, ends[:-1])
                if only is None:
                    whole = decode(*stored, 0, int(ends[-1]))
                    found = [(name, a, whole[a:b]) for name, a, b in zip(row.ids, starts, ends)]
                else:
                    found = [(name, a, decode(*stored, a, b)) for name, a, b in zip(row.ids, starts, ends)
                             if name in only]
                yield pd.DataFrame({"id": pd.array([None if pd.isna(f[0]) else int(f[0]) for f in found], "Int64"),
                                    "start": [row.ahead + row.start + int(f[1]) for f in found],
                                    "ids": [f[2].tobytes() for f in found]})

    return shards.join(F.broadcast(totals), "part").mapInPandas(documents, "id long, start long, ids binary")


#: Letters that never combine with others, the parts into which the word tokenizer cuts words of these and
#: ASCII, and the same with all other words whole.
LETTERS = "À-ÖØ-öø-ÿ"
PLAIN_PARTS = re.compile(rf"'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])|[A-Za-z{LETTERS}]+|[0-9]|[!-/:-@\[-`{{-~]+")
PARTS = re.compile(rf"(?<![^ \n])[!-~{LETTERS}]*+[^ -~\n{LETTERS}][^ \n]*|{PLAIN_PARTS.pattern}")
PLAIN, OTHER = re.compile(rf"[!-~{LETTERS}]+"), re.compile(rf"[^ -~\n{LETTERS}]")
#: Parts met lately that are remembered, and the longest one remembered.
REMEMBERED, LONGEST = 1 << 17, 64


def part_merges(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The tokenizer's merges for plain parts in lower case, each with a space behind it.

    The space stands for the mark of tokens that end a part.  Merges are numbered in their order, so
    that the numbers serve as ranks.
    """
    end = tokenizer.model.end_of_word_suffix
    # bytes that do not print are known by the characters from 256 on
    unseen = [b for b in range(256) if chr(b) not in ByteLevel.alphabet()]
    ranks = {bytes(ord(c) if ord(c) < 256 else unseen[ord(c) - 256] for c in token.removesuffix(end))
             + b" " * token.endswith(end): rank for token, rank in tokenizer.get_vocab(with_added_tokens=False).items()}
    return tiktoken.Encoding("parts", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})


class PartIds(dict):
    """Ids of the parts met so far, as little-endian unsigned 32-bit integers.

    Plain parts go to the tokenizer's merges at once, other words through all its steps.  When
    ``REMEMBERED`` parts are held, they become the older ones, of which those that return are kept.
    """

    def __init__(self, path: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merge = part_merges(self.tokenizer).encode_ordinary

    def __missing__(self, part: str) -> bytes:
        found = self.older.get(part)
        if found is None:
            found = self.computed(part)
        if len(part) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[part] = found
        return found

    def computed(self, part: str) -> bytes:
        if PLAIN.fullmatch(part):
            ids = self.merge(part.lower() + " ")
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)


@cache
def word_ids(path: str) -> Callable[[list[str]], list[np.ndarray]]:
    """An encoder by the word-level tokenizer file ``path``, which drops white space.

    Such a tokenizer gives each word the same ids everywhere.  Texts of plain parts alone are merged
    in one call; in others, the ids of parts that return are remembered.
    """
    known = PartIds(path)

    def encode(text: str) -> np.ndarray:
        if OTHER.search(text):
            return np.frombuffer(b"".join(map(known.__getitem__, PARTS.findall(text))), "<u4")
        return np.array(known.merge(" ".join([*PLAIN_PARTS.findall(text.lower()), ""])), np.uint32)

    return lambda texts: [encode(text) for text in texts]


def document_ids(spark: SparkSession, root: str) -> DataFrame:
    """Place, number and checksum of every document's ids, as read back from its shards."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_dir(spark, "token_shards")
    write_shards(read_table(spark, root, "documents"), path, lambda texts: word_ids(vocabulary)(texts), end_id=2)
    return (read_shards(spark, path)
            .select(F.col("id").alias("doc_id"), "start", F.expr("length(ids) div 4").alias("n_tokens"),
                    F.crc32("ids").alias("ids_crc32")))
