"""Personal data in texts: exact patterns, and a conditional random field for what they miss.

The patterns take the longest run of characters, so neighbouring numbers hide each other, and know
phones by their plus sign only.  The field reads the pieces around digits and ``@`` by their shapes, learned from a small labelled
table, and finds the parts; what it adds must pass the checks of its kind.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.chain import Chain, fit_chain
from featureworks.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Phones as the field may find them, with or without a plus sign.
ANY_PHONE = re.compile(r"\+?\(?[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]+")
PIECE = re.compile(r"[0-9]+|[^\W\d_]+|\s+|[\W_]")
SPANS = "array<struct<kind:string,start:int,end:int,exact:boolean>>"
#: Characters between two hints that still belong together, and texts decoded at once.
GAP, BATCH = 24, 500


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their ``@``."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", at + 1)


def valid(kind: str, found: str) -> bool:
    """The check that a match of each kind has to pass."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(part) <= 3 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in found.split(".")))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the four patterns that pass their checks."""
    found = [("email", a, b) for a, b in emails(text)]
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m.group())]
    return found


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around digits and ``@`` with the words they touch and one more on each side."""
    start = end = -1
    for hint in HINT.finditer(text):
        if start >= 0 and hint.start() - end <= GAP:
            end = hint.end()
            continue
        if start >= 0:
            yield start, end
        start, end = hint.span()
    if start >= 0:
        yield start, end


def shape(piece: str) -> str:
    """Digits and letters by their number, white space as one, other characters as they are."""
    if piece[0] in "0123456789":
        return f"9{min(len(piece), 20)}"
    return f"a{min(len(piece), 3)}" if piece[0].isalpha() else " " if piece.isspace() else piece[0]


def signs(pieces: list[str]) -> list[list[str]]:
    """Shapes of each piece and its neighbours, alone and in pairs."""
    s = ["<<", "<", *map(shape, pieces), ">", ">>"]
    return [[f"0{s[i]}", f"1{s[i - 1]}", f"2{s[i + 1]}", f"3{s[i - 1]}|{s[i]}", f"4{s[i]}|{s[i + 1]}",
             f"5{s[i - 2]}|{s[i - 1]}|{s[i]}", f"6{s[i]}|{s[i + 1]}|{s[i + 2]}"]
            for i in range(2, len(s) - 2)]


def labelled_table(rows: int = 600) -> list[list[tuple[str, str]]]:
    """Invented examples: each row lists texts with their kind, empty for harmless ones."""
    pick = random.Random(7)

    def number(n: int) -> str:
        return "".join(pick.choice("0123456789") for _ in range(n))

    def word() -> str:
        return "".join(pick.choice("abcdefghiklmnoprstuvwz") for _ in range(pick.randint(1, 9)))

    makers = {
        "email": [lambda: f"{word()}.{number(2)}@{word()}.example.com", lambda: f"{word()}@{word()}{number(1)}.example.org",
                  lambda: f"{word()}_{word()}@{word()}.example"],
        "ip": [lambda: ".".join(str(pick.randint(0, 255)) for _ in range(4))],
        "card": [lambda: number(16), lambda: " ".join(number(4) for _ in range(4)),
                 lambda: "-".join(number(4) for _ in range(4))],
        "phone": [lambda: f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}", lambda: f"+{number(2)} {number(3)} {number(7)}",
                  lambda: f"+{number(11)}", lambda: f"+{number(1)}-{number(3)}-{number(3)}-{number(4)}",
                  lambda: f"({number(3)}) {number(3)}-{number(4)}", lambda: f"{number(3)}-{number(3)}-{number(4)}",
                  lambda: f"{number(3)}.{number(3)}.{number(4)}"],
        "": [lambda: f"{number(1)}.{number(1)}", lambda: number(pick.randint(1, 12)), lambda: f"20{number(2)}-0{number(1)}-1{number(1)}",
             lambda: f"{number(1)},{number(3)}.{number(2)}", lambda: f"{word()}={word()}{number(3)}{word()}{number(2)}",
             lambda: f"{number(2)}:{number(2)}", lambda: number(pick.randint(20, 30)), lambda: f"@{word()}",
             lambda: f"{number(4)}-{number(2)}-{number(2)}", lambda: f"{number(3)}-{number(2)}-{number(4)}",
             lambda: f"{number(3)} {number(3)} {number(3)}", lambda: f"({number(4)})"],
    }
    table = []
    for _ in range(rows):
        row = [(f"{word()} ", "")]
        for _ in range(pick.randint(1, 4)):
            kind = pick.choice([*KINDS, ""])
            row += [(pick.choice(makers[kind])(), kind), (pick.choice([" ", " ", ", ", ". ", "; ", "\n"]), "")]
        # texts are read from the word that touches a number on, so half the rows start and end there
        table.append([*row[pick.randrange(2):], *[(word(), "")] * pick.randrange(2)])
    return table


class PersonalDataTagger:
    """A field over piece shapes; label 0 is harmless, then come first and further pieces by kind."""

    def __init__(self, table: list[list[tuple[str, str]]]):
        self.numbers: dict[str, int] = {}
        rows, labels, lengths = [], [], []
        for row in table:
            pieces, own = [], []
            for text, kind in row:
                parts = PIECE.findall(text)
                pieces += parts
                first = 1 + 2 * KINDS.index(kind) if kind else 0
                own += [first, *[first + 1 if kind else 0] * (len(parts) - 1)] if parts else []
            rows += [[self.numbers.setdefault(s, len(self.numbers) + 1) for s in some] for some in signs(pieces)]
            labels += own
            lengths.append(len(pieces))
        self.chain: Chain = fit_chain(np.array(rows), np.array(labels), np.array(lengths),
                                      len(self.numbers) + 1, 1 + 2 * len(KINDS), turns=80)

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Exact and added spans of each text, by kind in order and then by start."""
        found = [[(*span, True) for span in exact_spans(text)] for text in texts]
        rows, lengths, places = [], [], []
        for number, text in enumerate(texts):
            for start, end in regions(text):
                low = max(0, start - GAP)
                start = max(text.rfind(" ", low, start), text.rfind("\n", low, start), start - GAP) + 1
                stop = text.find(" ", end, end + GAP)
                pieces = [(m.group(), m.start(), m.end())
                          for m in PIECE.finditer(text, max(0, start), stop + 1 if stop > 0 else end + 1)]
                rows += [[self.numbers.get(s, 0) for s in some] for some in signs([p[0] for p in pieces])]
                lengths.append(len(pieces))
                places += [(number, a, b) for _, a, b in pieces]
        if rows:
            labels = self.chain.best_labels(self.chain.scores(np.array(rows)), np.array(lengths))
            firsts = set((np.cumsum(lengths) - lengths).tolist())
            self.add(texts, found, labels.tolist(), places, firsts)
        return [sorted(own, key=lambda s: (KINDS.index(s[0]), s[1])) for own in found]

    @staticmethod
    def add(texts, found, labels, places, firsts) -> None:
        """Add decoded spans that pass their check and touch no exact span."""
        at = 0
        # decoded spans come in the order of their texts and starts
        taken = [sorted((a, b) for _, a, b, _ in own) for own in found]
        ends = [[*accumulate((b for _, b in own), max)] for own in taken]
        added = [0] * len(texts)
        while at < len(labels):
            label, upto = labels[at], at + 1
            if label % 2:
                while upto < len(labels) and labels[upto] == label + 1 and upto not in firsts:
                    upto += 1
                kind = KINDS[(label - 1) // 2]
                number, start, end = places[at][0], places[at][1], places[upto - 1][2]
                pattern = {"ip": IP, "card": CARD, "phone": ANY_PHONE}.get(kind)
                text = texts[number][start:end]
                whole = pattern.fullmatch(text) if pattern else list(emails(text)) == [(0, len(text))]
                before = bisect_left(taken[number], (end,))
                free = start >= max(added[number], ends[number][before - 1] if before else 0)
                if whole and free and valid(kind, text):
                    found[number].append((kind, start, end, False))
                    added[number] = end
            at = upto


def find_personal_data(docs: DataFrame, tagger: PersonalDataTagger, *, text_col: str = "text",
                       result: str = "personal_data") -> DataFrame:
    """``docs`` with the array column ``result`` of spans: ``kind, start, end, exact``.

    Offsets count code points, the end is exclusive.  ``exact`` marks matches of the patterns.
    Null and empty texts have no spans; an existing column ``result`` is replaced.
    """
    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        keys = ("kind", "start", "end", "exact")
        return pd.Series([[dict(zip(keys, span)) for span in own]
                          for at in range(0, len(texts), BATCH)
                          for own in tagger.spans([t or "" for t in texts.iloc[at:at + BATCH]])], dtype=object)
    return docs.withColumn(result, find(F.col(text_col)))


def redact(docs: DataFrame, tagger: PersonalDataTagger, *, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; null texts stay null."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(texts), BATCH):
            some = texts.iloc[at:at + BATCH].tolist()
            for text, own in zip(some, tagger.spans([t or "" for t in some])):
                parts, done = [], 0
                for kind, start, end, _ in sorted(own, key=lambda s: s[1]):
                    if start >= done:
                        parts += [text[done:start], f"[{kind}]"]
                    done = max(done, end)
                found.append("".join([*parts, text[done:]]) if own else text)
        return pd.Series(found, dtype=object)
    return docs.withColumn(text_col, clean(F.col(text_col)))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Numbers and digest of the exact spans of every document, and all its spans."""
    docs = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"),
                              PersonalDataTagger(labelled_table()))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    exact = F.filter("personal_data", lambda s: s.exact)
    return docs.select("doc_id",
                       F.size(F.filter(exact, lambda s: s.kind == "email")).cast("long").alias("n_email"),
                       F.size(F.filter(exact, lambda s: s.kind == "ip")).cast("long").alias("n_ip"),
                       F.size(F.filter(exact, lambda s: s.kind == "card")).cast("long").alias("n_card"),
                       F.size(F.filter(exact, lambda s: s.kind == "phone")).cast("long").alias("n_phone"),
                       F.sha2(listed(exact), 256).alias("base_sha256"),
                       listed(F.col("personal_data")).alias("spans"))
