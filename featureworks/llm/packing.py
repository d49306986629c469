"""Packing tokenised documents into sequences of fixed length by the sum-of-squares rule."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.byte_pairs import PieceTable, vocabulary as byte_pairs
from featureworks.llm.lineage import cut
from featureworks.llm.tokens import encoding
from featureworks.sources.tables import read_table

#: Pieces packed together in one group; only the last few sequences of a group stay part empty.
GROUP = 1 << 15
#: The library encoder's pattern overflows its stack on very long runs of white space.
LONG_SPACE = re.compile(r"\s{10000}")
PIECE = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


def piece_bounds(tokens: int, size: int) -> range:
    """Ends of the pieces of a document: all of ``size`` tokens but for the first."""
    return range((tokens - 1) % size + 1, tokens + 1, size)


def token_pieces(vocabulary: str, size: int):
    """A column function from a text to its pieces; every document ends with id 0."""
    @F.pandas_udf(PIECE)
    def of(texts: pd.Series) -> pd.Series:
        encode = encoding(vocabulary).encode_ordinary

        def cut_up(text: str | None) -> list[dict]:
            text = text or ""
            ids = (PieceTable(byte_pairs(vocabulary)).ids([text])[0] if LONG_SPACE.search(text)
                   else encode(text))
            ids = np.append(np.asarray(ids, dtype="<u4"), np.zeros(1, "<u4"))
            pieces, start = [], 0
            for number, end in enumerate(piece_bounds(len(ids), size)):
                pieces.append({"piece": number, "start": start, "length": end - start,
                               "ids_crc32": zlib.crc32(ids[start:end].tobytes())})
                start = end
            return pieces

        return texts.map(cut_up, na_action=None)
    return of


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, longest pieces first.

    A piece goes where the sum over all residual gaps of the squared number of open sequences
    with that gap becomes smallest: into an open sequence or a new one, the tighter gap on ties.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(size + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    used = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        gap = size
        if length < size:
            # moving a sequence from gap g to g - length changes the sum by 2 (N[g-length] - N[g] + 1);
            # a full sequence is closed and a new one had no gap yet, so those terms are absent
            change = 2 * (count[:size - length] - count[length:size] + 1)
            change[0] -= 1
            change[count[length:size] == 0] = np.iinfo(np.int64).max
            best = int(change.argmin())
            if change[best] <= 2 * count[size - length] + 1:
                gap = best + length
        if gap < size:
            sequence[item] = waiting[gap].pop()
            count[gap] -= 1
        else:
            sequence[item] = used
            used += 1
        offset[item] = size - gap
        if gap > length:
            waiting[gap - length].append(sequence[item])
            count[gap - length] += 1
    return sequence, offset


def pack_documents(docs: DataFrame, vocabulary: str, *, size: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id, piece, start, length, ids_crc32, sequence_id, offset``, one row per piece.

    A document's ids are those of its whole text by the file ``vocabulary``, then id 0; a null or
    empty text is that id alone.  Only documents of over ``size`` ids are cut.  Pieces are dealt
    to groups of about ``GROUP`` by hash and packed there, so packing needs lengths only and its
    groups grow in number, not in size.  Repeated rows and null ids are packed like any other;
    an empty table gives an empty result; other columns are ignored.
    """
    pieces = cut(docs.select(F.col(id_col).alias("id"),
                             F.explode(token_pieces(vocabulary, size)(F.col(text_col))).alias("p"))
                 .select("id", "p.*"))
    groups = max(1, round(pieces.count() / GROUP))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = sum_of_squares(group["length"].to_numpy(), size)
        return group.drop(columns="part").assign(
            sequence_id=(int(group["part"].iloc[0]) << 40) + sequence, offset=offset)

    columns = "id long, piece int, start long, length long, ids_crc32 long"
    return (pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
            .groupBy("part").applyInPandas(pack, f"{columns}, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return (pack_documents(read_table(spark, root, "documents"), vocabulary)
            .withColumnRenamed("id", "doc_id"))
