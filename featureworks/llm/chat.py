"""Conversations as marked-up training text that reads back exactly.

The grammar, with every mark as written here and nothing between the parts:

    conversation = turn*
    turn         = "[INST]" text "[/INST]"                       role user
                 | "<s>" text "</s>"                             role assistant
                 | "<<SYS>>" text "<</SYS>>"                     role system
                 | "[ROLE]" role "[/ROLE]" text "[/TURN]"        any other role

A text that holds a mark gets a backslash after the first character of each, one more where some
are there already.  Only texts that would not read back as they were are escaped.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
OTHER, ROLE_END = ("[ROLE]", "[/TURN]"), "[/ROLE]"
EVERY = [mark for pair in (*MARKS.values(), OTHER) for mark in pair] + [ROLE_END]
CONFLICT = re.compile("|".join(rf"{re.escape(m[0])}(?=\\*{re.escape(m[1:])})" for m in EVERY))
ESCAPED = re.compile("|".join(rf"(?<={re.escape(m[0])})\\(?=\\*{re.escape(m[1:])})" for m in EVERY))
Turn = tuple[str, str]


def escape(text: str) -> str:
    return CONFLICT.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Take back one backslash from each escaped mark."""
    return ESCAPED.sub("", text)


def render(turns: list[Turn]) -> str:
    """The turns' texts, already escaped where needed, between their marks."""
    parts = []
    for role, text in turns:
        start, end = MARKS.get(role, OTHER)
        parts += [start, "" if role in MARKS else escape(role) + ROLE_END, text, end]
    return "".join(parts)


def parse(formatted: str) -> list[tuple[str, int, int]]:
    """Role and text offsets of every turn; reading stops where no turn begins."""
    found, at = [], 0
    while at < len(formatted):
        role = next((r for r, (start, _) in MARKS.items() if formatted.startswith(start, at)), None)
        start, end = MARKS.get(role, OTHER)
        if not formatted.startswith(start, at):
            break
        at += len(start)
        if role is None:
            close = formatted.find(ROLE_END, at)
            if close < 0:
                break
            role, at = unescape(formatted[at:close]), close + len(ROLE_END)
        close = formatted.find(end, at)
        if close < 0:
            break
        found.append((role, at, close))
        at = close + len(end)
    return found


def format_turns(turns: list[Turn]) -> str:
    """Render turns, parse the result, and escape the texts that differ until none does."""
    texts, escaped = [text for _, text in turns], [False] * len(turns)
    while True:
        formatted = render([(role, text) for (role, _), text in zip(turns, texts)])
        read = [(role, unescape(formatted[a:b])) for role, a, b in parse(formatted)]
        if read == turns:
            return formatted
        wrong = [i for i, turn in enumerate(turns)
                 if not escaped[i] and (i >= len(read) or read[i] != turn)]
        if not wrong:
            raise ValueError("a conversation does not read back")
        for i in wrong:
            texts[i], escaped[i] = escape(texts[i]), True


def format_conversations(rows: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id, formatted, loss``: one text per conversation and the spans a model learns from.

    ``loss`` lists start and end (exclusive, in code points) of each assistant text.  Turns stand
    in order of their number, null first, then role and text; repeated rows are repeated turns.
    Null roles and texts count as empty, a null id is a conversation of its own, an empty table
    gives an empty result, and other columns are ignored.  A conversation is one value of the
    result, so it has to fit one row.
    """
    @F.pandas_udf("formatted string, loss array<struct<start:int,end:int>>")
    def form(conversations: pd.Series) -> pd.DataFrame:
        formatted = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in conversations]
        loss = [[{"start": a, "end": b} for role, a, b in parse(text) if role == "assistant"]
                for text in formatted]
        return pd.DataFrame({"formatted": formatted, "loss": loss})

    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return (rows.groupBy(F.col(id_col).alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", form("turns").alias("made")).select("conv_id", "made.*"))


def read_turns(formatted: Column) -> Column:
    """The turns of formatted text: an array of ``role`` and unescaped ``text``."""
    @F.pandas_udf("array<struct<role:string,text:string>>")
    def read(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"role": role, "text": unescape(t[a:b])} for role, a, b in parse(t)])
    return read(formatted)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss spans, unescaped and joined."""
    @F.pandas_udf("string")
    def read(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(["".join(unescape(t[s["start"]:s["end"]]) for s in own)
                          for t, own in zip(texts, spans)], dtype=object)
    return read(formatted, loss)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Per conversation, what reads back from its formatted text: turns and text under the loss."""
    made = format_conversations(rows)
    read = made.select("*", read_turns(F.col("formatted")).alias("turns"),
                       read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
