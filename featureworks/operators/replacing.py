"""Replacing many phrases in one pass over each text.

All rules go into one Aho-Corasick automaton, which finds every phrase of a text while reading it
once.  Tasks share the rules while they are few enough to send around; larger tables of rules are
joined to the stretches of text that could match them.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

RESULT = StructType([StructField("text", StringType()), StructField("n_replaced", LongType())])
#: Characters of all rules together up to which every task gets them all.
SHARED = 20_000_000


def is_boundary(text: str, at: int) -> bool:
    """Whether a phrase may start or end before character ``at``: not inside a word or a number,
    nor beside a comma between two digits."""
    before, after = text[at - 1:at], text[at:at + 1]
    if before.isalnum() and after.isalnum():
        return False
    if after == "," and before.isdigit() and text[at + 1:at + 2].isdigit():
        return False
    return not (before == "," and after.isdigit() and at > 1 and text[at - 2].isdigit())


def replace_matches(text: str, matches: list[tuple[int, int, str]]) -> tuple[str, int]:
    """The text with its matches (start, end, new text) replaced, from left to right and the longest
    first; replaced text is not read again."""
    parts, done, replaced = [], 0, 0
    for start, end, new in sorted(matches, key=lambda m: (m[0], -m[1])):
        if start >= done:
            parts += [text[done:start], new]
            done, replaced = end, replaced + 1
    return "".join([*parts, text[done:]]), replaced


def _with_automaton(rules: list[tuple[str, str]]):
    @F.pandas_udf(RESULT)
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        found = ahocorasick.Automaton()
        for old, new in rules:
            found.add_word(old, (len(old), new))
        found.make_automaton()

        def one(text: str | None) -> tuple[str | None, int]:
            if not text or not rules:
                return text, 0
            matches = [(last + 1 - size, last + 1, new) for last, (size, new) in found.iter(text)
                       if is_boundary(text, last + 1) and is_boundary(text, last + 1 - size)]
            return replace_matches(text, matches) if matches else (text, 0)

        for texts in batches:
            yield pd.DataFrame([one(text) for text in texts], columns=["text", "n_replaced"])
    return replace


def _stretches(longest: int):
    """Stretches of a text between two boundaries, of at most ``longest`` characters."""
    @F.pandas_udf("array<struct<start:int,end:int,old:string>>")
    def cut(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> list[dict]:
            text = text or ""
            ends = [at for at in range(len(text) + 1) if is_boundary(text, at)]
            found, first = [], 0
            for number, end in enumerate(ends):
                while end - ends[first] > longest:
                    first += 1
                found += [{"start": start, "end": end, "old": text[start:end]} for start in ends[first:number]]
            return found
        return texts.map(one, na_action=None)
    return cut


@F.pandas_udf(RESULT)
def _replace_found(texts: pd.Series, matches: pd.Series) -> pd.DataFrame:
    rows = [(text, 0) if found is None else replace_matches(text, [(m["start"], m["end"], m["new"]) for m in found])
            for text, found in zip(texts, matches)]
    return pd.DataFrame(rows, columns=["text", "n_replaced"])


def replace_phrases(df: DataFrame, text: str, rules: DataFrame, *, shared: int = SHARED) -> DataFrame:
    """``df`` with ``text`` rewritten by ``rules`` (old, new), and the number of replacements ``n_replaced``.

    At each place the longest phrase that fits is replaced and reading goes on behind it.  A phrase
    fits if it neither starts nor ends inside a word, a number, or beside a comma between digits; case
    and white space must match exactly.  ``old`` values are unique and not empty.  Null texts stay
    null.  Rules of over ``shared`` characters in all are joined instead of sent to every task.
    """
    size, longest = rules.agg(F.sum(F.length("old") + F.length("new")), F.max(F.length("old"))).first()
    if (size or 0) <= shared:
        found = df.withColumn("_found", _with_automaton([tuple(r) for r in rules.select("old", "new").collect()])(text))
    else:
        texts = df.select(F.col(text).alias("_text")).where("_text is not null").distinct()
        matches = (texts.select("_text", F.inline(_stretches(longest)("_text"))).join(rules, "old")
                   .groupBy("_text").agg(F.collect_list(F.struct("start", "end", "new")).alias("_matches")))
        found = (df.join(matches, F.col(text) == F.col("_text"), "left")
                 .withColumn("_found", _replace_found(F.col(text), F.col("_matches"))).drop("_text", "_matches"))
    return found.withColumn(text, F.col("_found.text")).withColumn("n_replaced", F.col("_found.n_replaced")).drop("_found")
